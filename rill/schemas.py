"""Declared schemas of the feeds and of the typed tables the jobs produce.

Nothing is inferred from data: every read and every streaming source uses one
of these, so a malformed file fails loudly instead of changing types.
"""

from pyspark.sql import types as T

# A raw delivered line: arrival number, arrival time, the text as sent.
LINE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# A typed edit event of the encyclopedia feed.
EDIT = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("diff_url", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("byte_diff", T.IntegerType()),
    T.StructField("summary", T.StringType()),
    T.StructField("is_minor", T.BooleanType()),
    T.StructField("is_new", T.BooleanType()),
    T.StructField("is_bot", T.BooleanType()),
    T.StructField("is_unpatrolled", T.BooleanType()),
    T.StructField("is_special", T.BooleanType()),
    T.StructField("is_talk", T.BooleanType()),
])

# One parsed access-log line.
DOWNLOAD = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("package", T.StringType()),
    T.StructField("success", T.IntegerType()),
    T.StructField("failure", T.IntegerType()),
    T.StructField("parse_status", T.StringType()),
])

# Per package and window: outcome sums and a representative time.
WINDOW_COUNT = T.StructType([
    T.StructField("package", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("time_ms", T.LongType()),
    T.StructField("success", T.LongType()),
    T.StructField("failure", T.LongType()),
])

ALARM = T.StructType([
    T.StructField("package", T.StringType()),
    T.StructField("time_ms", T.LongType()),
    T.StructField("first_window_start", T.TimestampType()),
    T.StructField("second_window_start", T.TimestampType()),
    T.StructField("failure_rate", T.DoubleType()),
    T.StructField("failure_rate_int", T.IntegerType()),
])

TOKEN = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("parse_status", T.StringType()),
])

MATCH = T.StructType([
    T.StructField("first_seq", T.LongType()),
    T.StructField("second_seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("result", T.StringType()),
])

EDIT_TOTAL = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("byte_diff", T.LongType()),
])

# Parse outcomes shared by every parser.
OK, SENTINEL, REJECT = "ok", "sentinel", "reject"
