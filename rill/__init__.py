"""rill: event-stream analytics on Spark.

Turns raw access logs, token feeds and page-edit feeds into typed tables,
computes per-key totals over tumbling event-time windows, detects ordered
patterns (repeated download failures, an ``a`` event directly followed by a
``b`` event) and writes the results as JSON, text or pipe-delimited lines.

Every operator is a ``DataFrame -> DataFrame`` function that works on batch
tables; the ``rill.streaming`` package runs the same logic as Structured
Streaming queries with watermarks, late-data dropping and checkpointed restart.
"""

__version__ = "0.1.0"
