"""Structured Streaming forms of the jobs.

Sources are file-backed or Kafka streams in the line schema; event time gets a
bounded-disorder watermark; windowed aggregations emit each window once it
closes (append mode); order-dependent logic (the pairwise-folded window time,
failure-alarm pairing, the a-then-b detector) runs in stateful processors
(``transformWithStateInPandas``) with event-time timers.  Every query
checkpoints to a folder under the session's shared folder and can be stopped
and restarted from it.
"""
