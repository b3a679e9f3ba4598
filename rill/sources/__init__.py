"""Readers for the feeds: stored tables (batch) and file-backed or Kafka streams."""

from rill.sources.tables import read_edits, read_lines, read_table
from rill.sources.streams import stream_edits, stream_lines, stream_table

__all__ = ["read_edits", "read_lines", "read_table", "stream_edits", "stream_lines", "stream_table"]
