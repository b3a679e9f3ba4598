"""Column-expression building blocks shared by the parsers and exports.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from rill.functions.text import (
    field,
    java_trim,
    parse_int32,
    split_fields,
)
from rill.functions.time import epoch_ms, from_epoch_ms, window_bounds

__all__ = [
    "epoch_ms",
    "field",
    "from_epoch_ms",
    "java_trim",
    "parse_int32",
    "split_fields",
    "window_bounds",
]
