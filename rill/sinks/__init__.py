"""Batch writers for results: text lines, pipe-delimited files, console, message topic.

Writers never overwrite: a target folder that exists is an error, so a job
cannot delete data it did not create.  Streaming counterparts live in
``rill.streaming.sinks``.
"""

from rill.sinks.batch import read_text_folder, write_console, write_delimited, write_text, write_topic

__all__ = ["read_text_folder", "write_console", "write_delimited", "write_text", "write_topic"]
