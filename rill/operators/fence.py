"""Keep row filters from being pushed into a parser.

Catalyst pushes a filter on a computed column (``parse_status = 'ok'``) down
through the projections that compute it, substituting the expression.  For a
parser built from stacked projections that inlines the whole parser into the
scan-side predicate, where shared intermediates (the split line, the trimmed
fields) are recomputed for every reference.  Passing the rows through a
one-row generator stops that: predicates on generated columns are evaluated
above it, on values computed once.  Use it only where a filter follows; it
costs a little per row otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, with later filters kept above this point."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
