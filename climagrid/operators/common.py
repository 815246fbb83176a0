"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables broadcast only after a row-count check against this bound.
DIMENSION_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check is cheap.  A
    larger table is returned unchanged and the optimizer (with adaptive
    execution) picks a shuffled join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the session's shared checkpoint folder.

    Used before a size check on a derived table (such as the distinct lookup
    keys of a large input), so that counting it and joining it do not both
    recompute it; the stored copy also cuts the lineage.
    """
    from climagrid.session import shared_root

    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
