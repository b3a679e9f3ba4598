"""Token lines ``"<type> <integer>"`` to typed token events.

Split on single spaces dropping trailing empty fields.  Anything but exactly
two fields is the sentinel event ``("error", 0)``, which stays in the stream
and so breaks adjacency patterns.  With two fields the type is kept as is
(case matters) and the value must be a 32-bit integer with an optional sign
and decimal digits of any script; otherwise the line is a reject, which is
quarantined but still occupies its place in the sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.functions.text import field, parse_int32, split_fields
from rill.operators.fence import fence
from rill.schemas import OK, REJECT, SENTINEL

SENTINEL_TYPE = "error"


def _staged(lines: DataFrame, value: str, carry: list[Column]) -> DataFrame:
    """``_words``, ``_number`` and ``parse_status``, each computed once per row."""
    words = lines.select(*carry, F.col(value).alias("_v"), split_fields(F.col(value), " ").alias("_words"))
    names = [c for c in words.columns if c not in ("_v", "_words")]
    numbered = words.select(*names, "_v", "_words", parse_int32(field(F.col("_words"), 1)).alias("_number"))
    status = (F.when(F.col("_v").isNull(), F.lit(REJECT))
              .when(F.size("_words") != 2, F.lit(SENTINEL))
              .when(F.col("_number").isNotNull(), F.lit(OK))
              .otherwise(F.lit(REJECT)))
    return numbered.select("*", status.alias("parse_status"))


def parse_tokens(lines: DataFrame, value: str = "value", seq: str = "seq",
                 ts: str = "ingest_ts", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed token events: ``seq, ts, event_type, value, parse_status``."""
    carry = [F.col(seq).alias("seq"), F.col(ts).alias("ts"), *[F.col(c) for c in keep]]
    staged = _staged(lines, value, carry)
    is_ok = F.col("parse_status") == F.lit(OK)
    is_sentinel = F.col("parse_status") == F.lit(SENTINEL)
    return staged.select(
        "seq", "ts",
        F.when(is_ok, field(F.col("_words"), 0)).when(is_sentinel, F.lit(SENTINEL_TYPE)).alias("event_type"),
        F.when(is_ok, F.col("_number")).when(is_sentinel, F.lit(0)).alias("value"),
        "parse_status",
        *keep,
    )


def token_rejects(lines: DataFrame, value: str = "value") -> DataFrame:
    """Quarantine: token lines whose value is not an integer (and null lines), unchanged."""
    carry = [F.col(c) for c in lines.columns if c != value]
    staged = fence(_staged(lines, value, carry))
    return (staged.where(F.col("parse_status") == F.lit(REJECT))
            .select(*[F.col("_v").alias(c) if c == value else F.col(c) for c in lines.columns]))
