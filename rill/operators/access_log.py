"""Access-log lines to typed download rows.

A line is in Combined Log Format::

    ip - user [dd/Mon/yyyy:HH:mm:ss +zzzz] "METHOD target HTTP/1.1" status bytes "referrer" "agent"

Rules (one output row per input row, never a failure):

* Split on ``"`` dropping trailing empty fields.  Fewer than four fields
  (empty lines, junk, lines cut off, Common Log Format without referrer and
  agent) gives a *sentinel*: package ``Illegal_MSG`` with zero counts.  The
  sentinel stays in the counts so the feed's health is visible downstream.
* Otherwise the line is *ok* only when the part before the request has a
  ``[`` followed by some text before any next ``[``, the request's second
  word (the target) is not made only of ``/``, and the first word after the
  request parses as a 32-bit integer status.  Anything else is a *reject*,
  routed to quarantine instead of stopping the job.
* The package is the target's last ``/`` segment after dropping trailing
  ``/``; query strings and case are kept.  Status 200 is a success; every
  other status, 206 and 304 included, is a failure.

The parser is a few stacked projections of built-in expressions: each
intermediate (the split line, the trimmed fields) is computed once per row and
the whole chain runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.functions.text import field, java_trim, parse_int32, split_fields
from rill.operators.fence import fence
from rill.schemas import OK, REJECT, SENTINEL

SENTINEL_PACKAGE = "Illegal_MSG"

# Reason codes for quarantined lines, in the order the rules are checked.
REASON_NULL = "null_line"
REASON_TIME = "no_bracket_time"
REASON_TARGET = "no_target"
REASON_STATUS = "bad_status"


def _staged(lines: DataFrame, value: str, carry: list[Column]) -> DataFrame:
    """Columns every rule needs, each computed once: ``_v, _n, _time, _target, _status, parse_status``."""
    parts = lines.select(*carry, F.col(value).alias("_v"), split_fields(F.col(value), '"').alias("_parts"))
    names = [c for c in parts.columns if c not in ("_v", "_parts")]
    fields = parts.select(
        *names, "_v",
        F.size("_parts").alias("_n"),
        java_trim(field(F.col("_parts"), 0)).alias("_head"),
        field(split_fields(java_trim(field(F.col("_parts"), 1)), " "), 1).alias("_target"),
        field(split_fields(java_trim(field(F.col("_parts"), 2)), " "), 0).alias("_status_word"),
        field(split_fields(java_trim(field(F.col("_parts"), 2)), " "), 1).alias("_size_word"),
    )
    checks = fields.select(
        *names, "_v", "_n", "_target", "_head", "_size_word",
        # '[' followed by at least one character that is not '['.
        F.col("_head").rlike(r"^[^\[]*\[[^\[]").alias("_time"),
        (F.col("_target").isNotNull() & ~F.col("_target").rlike(r"\A/+\z")).alias("_has_target"),
        parse_int32(F.col("_status_word")).alias("_status"),
    )
    status = (F.when(F.col("_v").isNull(), F.lit(REJECT))
              .when(F.col("_n") < 4, F.lit(SENTINEL))
              .when(F.col("_time") & F.col("_has_target") & F.col("_status").isNotNull(), F.lit(OK))
              .otherwise(F.lit(REJECT)))
    return checks.select("*", status.alias("parse_status"))


def package_of(target: Column) -> Column:
    """Last ``/`` segment of a request target after removing trailing ``/``."""
    return F.substring_index(F.rtrim(target, F.lit("/")), "/", -1)


def _reason() -> Column:
    return (F.when(F.col("parse_status") != F.lit(REJECT), F.lit(None).cast("string"))
            .when(F.col("_v").isNull(), F.lit(REASON_NULL))
            .when(~F.col("_time"), F.lit(REASON_TIME))
            .when(~F.col("_has_target"), F.lit(REASON_TARGET))
            .otherwise(F.lit(REASON_STATUS)))


def parse_access_log(lines: DataFrame, value: str = "value", seq: str = "seq",
                     ts: str = "ingest_ts", keep: tuple[str, ...] = (), log_time: bool = False,
                     quarantine: bool = False, request: bool = False) -> DataFrame:
    """Typed download rows: ``seq, ts, package, success, failure, parse_status``.

    ``ts`` is the arrival time; ``keep`` names extra input columns to carry.
    ``log_time`` adds ``log_ts``, the server's bracketed time as an instant.
    ``quarantine`` adds ``raw`` (the line, for rejects only) and ``reason``.
    ``request`` adds ``client``, ``status`` and ``bytes`` (null unless 1 to 12 digits).
    """
    carry = [F.col(seq).alias("seq"), F.col(ts).alias("ts"), *[F.col(c) for c in keep]]
    staged = _staged(lines, value, carry)
    extra = []
    if log_time:
        extra.append(_log_time_of_head(F.col("_head")).alias("log_ts"))
    if quarantine:
        extra += [F.when(F.col("parse_status") == F.lit(REJECT), F.col("_v")).alias("raw"), _reason().alias("reason")]
    if request:
        size = F.when(F.col("_size_word").rlike(r"\A[0-9]{1,12}\z"), F.col("_size_word").try_cast("long"))
        extra += [F.substring_index("_head", " ", 1).alias("client"), F.col("_status").alias("status"), size.alias("bytes")]
    is_ok = F.col("parse_status") == F.lit(OK)
    is_sentinel = F.col("parse_status") == F.lit(SENTINEL)
    success = (F.col("_status") == 200).cast("int")
    return staged.select(
        "seq", "ts",
        F.when(is_ok, package_of(F.col("_target"))).when(is_sentinel, F.lit(SENTINEL_PACKAGE)).alias("package"),
        F.when(is_ok, success).when(is_sentinel, F.lit(0)).alias("success"),
        F.when(is_ok, 1 - success).when(is_sentinel, F.lit(0)).alias("failure"),
        "parse_status",
        *keep,
        *extra,
    )


def access_log_rejects(lines: DataFrame, value: str = "value") -> DataFrame:
    """The quarantine: lines that cannot be parsed, unchanged, with a reason code."""
    parsed = fence(parse_access_log(lines, value=value, quarantine=True))
    return (parsed.where(F.col("parse_status") == F.lit(REJECT))
            .select("seq", F.col("ts").alias("ingest_ts"), F.col("raw").alias(value), "reason"))


# Server log time: day/English month/year:hour:minute:second and a signed
# four-digit zone offset, on the 24-hour clock.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def log_time(value: Column) -> Column:
    """The bracketed server time of a line as a UTC instant; null when it does not fit."""
    text = F.regexp_extract(value, r"\[([^\]]*)\]", 1)
    return F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))


def _log_time_of_head(head: Column) -> Column:
    """Log time read from the part before the request (where an ok line's bracket is)."""
    return log_time(head)


def with_log_time(lines: DataFrame, value: str = "value") -> DataFrame:
    return lines.withColumn("log_ts", log_time(F.col(value)))
