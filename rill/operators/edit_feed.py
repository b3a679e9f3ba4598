"""JSON messages of the edit feed to typed edit events, with validation.

A message is *ok* when it is exactly one complete JSON object whose ``ts`` is
an integer number (epoch milliseconds) and whose other known keys, when
present and not null, have the right JSON type: ``channel``, ``title`` and
``user`` strings, ``byte_diff`` an integer in the 32-bit range, ``is_bot`` and
``is_minor`` booleans.  A quoted number is the wrong type.  Unknown keys are
ignored.  Everything else (keep-alive text, cut-off messages, ISO-text times,
out-of-range numbers) is a *reject* with all typed columns null.

Messages are parsed once into Spark's ``VARIANT`` type, which keeps each
value's JSON type, so type checks are exact and stay on the JVM.  The message
is wrapped as ``[message]`` before parsing so that text after the object
makes the whole message invalid instead of being ignored.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.operators.fence import fence
from rill.schemas import OK, REJECT

# Known keys and the variant type each must have when present and not null.
# Years 1 to 9999, the times a timestamp column can hold.
MIN_TS_MS, MAX_TS_MS = -62135596800000, 253402300799999
STRING_KEYS = ("channel", "title", "user")
BOOLEAN_KEYS = ("is_bot", "is_minor")
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def _member(obj: Column, key: str) -> Column:
    return F.try_variant_get(obj, f"$.{key}", "variant")


# Variant type name of a JSON null value.
JSON_NULL_TYPE = "VOID"


def _json_type(obj: Column, key: str) -> Column:
    """Variant type name of a key, ``VOID`` for JSON null, SQL null when absent."""
    return F.schema_of_variant(_member(obj, key))


def _absent_or(obj: Column, key: str, *types: str) -> Column:
    t = _json_type(obj, key)
    return t.isNull() | t.isin(JSON_NULL_TYPE, *types)


def parse_edit_feed(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``seq, ingest_ts, ts, channel, title, user, byte_diff, is_bot, is_minor, parse_status``.

    ``keep`` names extra input columns to carry (the quarantine keeps the raw text).
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit("]")))
    carried = ("seq", "ingest_ts", *keep)
    staged = lines.select(
        *carried,
        wrapped.alias("_w"),
    ).select(
        *carried,
        F.try_variant_get("_w", "$", "array<variant>").alias("_items"),
        F.try_variant_get("_w", "$[0]", "variant").alias("_obj"),
    )
    obj = F.col("_obj")
    byte_diff = F.try_variant_get(obj, "$.byte_diff", "bigint")
    checks = [
        F.size("_items") == 1,
        F.schema_of_variant(obj).startswith("OBJECT"),
        _json_type(obj, "ts") == "BIGINT",
        F.try_variant_get(obj, "$.ts", "bigint").between(MIN_TS_MS, MAX_TS_MS),
        *[_absent_or(obj, k, "STRING") for k in STRING_KEYS],
        *[_absent_or(obj, k, "BOOLEAN") for k in BOOLEAN_KEYS],
        _absent_or(obj, "byte_diff", "BIGINT"),
        byte_diff.isNull() | byte_diff.between(INT32_MIN, INT32_MAX),
    ]
    # Validity is its own column so each typed column below reads it instead of re-checking.
    checked = staged.select(*carried, "_obj",
                           F.coalesce(functools.reduce(lambda a, b: a & b, checks), F.lit(False)).alias("_ok"))
    ok = F.col("_ok")

    def typed(path: str, sql_type: str) -> Column:
        return F.when(ok, F.try_variant_get(obj, path, sql_type))

    return checked.select(
        "seq", "ingest_ts",
        F.timestamp_millis(typed("$.ts", "bigint")).alias("ts"),
        typed("$.channel", "string").alias("channel"),
        typed("$.title", "string").alias("title"),
        typed("$.user", "string").alias("user"),
        typed("$.byte_diff", "int").alias("byte_diff"),
        typed("$.is_bot", "boolean").alias("is_bot"),
        typed("$.is_minor", "boolean").alias("is_minor"),
        F.when(ok, F.lit(OK)).otherwise(F.lit(REJECT)).alias("parse_status"),
        *keep,
    )


def edit_feed_rejects(lines: DataFrame, value: str = "value") -> DataFrame:
    """Quarantine: edit-feed messages that fail validation, with their text unchanged."""
    parsed = fence(parse_edit_feed(lines, value=value, keep=(value,)))
    return parsed.where(F.col("parse_status") == F.lit(REJECT)).select("seq", "ingest_ts", value)


def feed_edits(parsed: DataFrame) -> DataFrame:
    """The ok messages as edit events in the typed edit layout used by the totals."""
    return fence(parsed).where(F.col("parse_status") == F.lit(OK)).select("ts", "channel", "title", "user", "byte_diff",
                                                                     "is_bot", "is_minor")
