"""Small builders for hand-made input tables."""

import datetime as dt

BASE_MS = 1704067200000  # 2024-01-01 00:00:00 UTC


def ts(ms_after_base: int) -> dt.datetime:
    return dt.datetime.fromtimestamp((BASE_MS + ms_after_base) / 1000, tz=dt.timezone.utc)


def lines(spark, rows):
    """rows: (seq, ms after base, value) -> a line table."""
    return spark.createDataFrame([(s, ts(m), v) for s, m, v in rows], "seq long, ingest_ts timestamp, value string")


def log_line(status="200", target="/apk/app-1.0.apk", time="[20/Jun/2017:09:30:00 +0800]", tail=' 1024 "-" "agent"'):
    return f'192.0.2.1 - - {time} "GET {target} HTTP/1.1" {status}{tail}'
