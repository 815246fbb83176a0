"""Long facts <-> wide scenario rows, and comparisons against the baseline.

A wide row holds, for one dataset and cell, the low, mid and high value of
each of the six warming scenarios in 18 columns ``data_{stem}_{role}``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climagrid.schema import (BARREN_VALUE, CHANGE_STEMS, ERROR_VALUE, ROLES, SCENARIOS,
                              STEM_OF, WIDE_COLUMNS)

KEY = ["dataset_id", "coordinate_hash"]
ROLE_COLUMN = {"low": "low_value", "mid": "mid_value", "high": "high_value"}
# Occurrences of one dataset and cell are generated in chunks of this many, so a
# value repeated millions of times is expanded by many tasks.
OCCURRENCE_CHUNK = 100_000


def valid_scenarios(facts: DataFrame) -> DataFrame:
    """Facts whose scenario text is exactly one of the six labels."""
    return facts.where(F.col("warming_scenario").isin(*SCENARIOS))


def _wide_aggregates(value_of) -> list[Column]:
    aggs = []
    for label in SCENARIOS:
        stem = STEM_OF[label]
        for role in ROLES:
            aggs.append(F.max(F.when(F.col("warming_scenario") == label,
                                     value_of(role))).alias(f"data_{stem}_{role}"))
    return aggs


def pivot_scenarios_max(facts: DataFrame) -> DataFrame:
    """Exactly one wide row per dataset and cell; each column is the largest value.

    One hash aggregate keyed by (dataset, cell): the partial aggregate folds
    duplicates before the shuffle.  Cells whose facts have no valid scenario
    still give a row of NULLs.
    """
    return facts.groupBy(*KEY).agg(*_wide_aggregates(lambda r: F.col(ROLE_COLUMN[r])))


def pivot_scenarios(facts: DataFrame) -> DataFrame:
    """Wide rows keeping repeated facts, numbered by ``occurrence``.

    Within each (dataset, cell, scenario) facts are ordered by mid, low, high
    (NULLs last); the n-th fact of every scenario goes to wide row n.
    Identical facts are first counted, not shuffled one by one; each distinct
    fact gets the range of occurrence numbers its copies take.  Ranges are cut
    at multiples of the chunk size and hashed by (dataset, cell, chunk), so a
    heavily repeated fact is expanded by many tasks, and the final aggregate
    needs no further shuffle.
    """
    scen_key = KEY + ["warming_scenario"]
    vals = ["low_value", "mid_value", "high_value"]
    copies = (valid_scenarios(facts).groupBy(*scen_key, *vals)
              .agg(F.count(F.lit(1)).alias("_c")))
    w = (Window.partitionBy(*scen_key)
         .orderBy(F.col("mid_value").asc_nulls_last(), F.col("low_value").asc_nulls_last(),
                  F.col("high_value").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, 0))
    size = F.lit(OCCURRENCE_CHUNK)
    start, end = F.col("_end") - F.col("_c") + 1, F.col("_end")
    chunks = F.sequence(F.floor((start - 1) / size), F.floor((end - 1) / size))
    chunked = (copies.withColumn("_end", F.sum("_c").over(w))
               .withColumn("_chunk", F.explode(chunks))
               .repartition(*KEY, "_chunk"))
    numbers = F.sequence(F.greatest(start, F.col("_chunk") * size + 1),
                         F.least(end, (F.col("_chunk") + 1) * size))
    return (chunked.withColumn("occurrence", F.explode(numbers.cast("array<int>")))
            .groupBy(*KEY, "_chunk", "occurrence")
            .agg(*_wide_aggregates(lambda r: F.col(ROLE_COLUMN[r]))).drop("_chunk"))


def _sentinel_rule(a: Column, b: Column, value: Column) -> Column:
    """-99999 if either side is -99999, else -88888 if either is, else ``value``."""
    err = F.lit(ERROR_VALUE)
    barren = F.lit(BARREN_VALUE)
    return (F.when((a == err) | (b == err), err)
            .when((a == barren) | (b == barren), barren)
            .otherwise(value))


def percent_of(mid: Column, base: Column, compat: bool = False) -> Column:
    """``100 * mid / base`` rounded half away from zero, with sentinels kept.

    Decimal division keeps eight fractional digits; two one-decimal values can
    never give a quotient that close to a half without being exactly on it, so
    the rounding is exact.  A zero or NULL baseline gives NULL.

    ``compat`` reproduces the older view: only -99999 is guarded (so barren
    over barren gives 100) and a zero baseline fails the query.
    """
    if compat:
        err = F.lit(ERROR_VALUE)
        value = F.round(mid * F.lit(Decimal(100)) / base, 0).cast("int")
        return F.when((mid == err) | (base == err), err).otherwise(value).cast("int")
    exact = F.try_divide(mid * F.lit(Decimal(100)), base)
    rounded = F.round(exact, 0).try_cast("int")
    value = F.when(mid.isNull() | base.isNull() | (base == 0), F.lit(None).cast("int")) \
        .otherwise(rounded)
    return _sentinel_rule(mid, base, value).cast("int")


def percent_of_baseline(wide: DataFrame, keys: list[str], compat: bool = False) -> DataFrame:
    """Each non-baseline mid as a percentage of the baseline mid of the same row."""
    base = F.col("data_baseline_mid")
    cols = [percent_of(F.col(f"data_{stem}_mid"), base, compat).alias(f"data_{stem}_mid_percent")
            for stem in CHANGE_STEMS]
    return wide.select(*keys, base.alias("data_baseline_mid"), *cols)


def rebase_baseline(wide: DataFrame, keys: list[str], neutral_low_high: float = 0.0,
                    neutral_mid: float = 1.0, compat: bool = False) -> DataFrame:
    """Move baseline values to ``data_baseline_absolute_*`` and neutralise the baseline.

    NULL and both sentinels in the old value are kept as they were.  ``compat``
    reproduces the older view, whose baseline mid is the neutral mid even
    where the old value was NULL or a sentinel.
    """
    neutral = {"low": neutral_low_high, "mid": neutral_mid, "high": neutral_low_high}
    cols = []
    for role in ROLES:
        old = F.col(f"data_baseline_{role}")
        keep = old.isNull() | old.isin(ERROR_VALUE, BARREN_VALUE)
        if compat and role == "mid":
            keep = F.lit(False)
        new = F.when(keep, old).otherwise(F.lit(Decimal(str(neutral[role]))).cast("decimal(6,1)"))
        cols.append(new.cast("decimal(6,1)").alias(f"data_baseline_{role}"))
    absolute = [F.col(f"data_baseline_{r}").alias(f"data_baseline_absolute_{r}") for r in ROLES]
    return wide.select(*keys, *cols, *absolute)


def absolute(delta: Column, base: Column, compat: bool = False) -> Column:
    """A change added to its baseline; a sentinel on either side is kept (not with ``compat``)."""
    total = F.when(delta.isNull() | base.isNull(), F.lit(None)).otherwise(delta + base)
    return (total if compat else _sentinel_rule(delta, base, total)).cast("decimal(7,1)")


def change_to_absolute(wide_max: DataFrame, compat: bool = False) -> DataFrame:
    """Scenario deltas plus the baseline of the same role, sentinels kept.

    The sum of two ``decimal(6,1)`` values is exact as ``decimal(7,1)``.
    ``compat`` reproduces the older view, which adds sentinels like values
    (barren plus barren gives -177776).
    """
    cols = [F.col(f"data_baseline_{r}") for r in ROLES]
    for stem in CHANGE_STEMS:
        for role in ROLES:
            d = F.col(f"data_{stem}_{role}")
            b = F.col(f"data_baseline_{role}")
            cols.append(absolute(d, b, compat).alias(f"data_{stem}_{role}"))
    return wide_max.select(*KEY, *cols)


def export_projection(facts: DataFrame, catalog: DataFrame, cells: DataFrame,
                      cell_columns: tuple[str, ...] = ()) -> DataFrame:
    """The export's 18 values per cell: absolute values for change datasets.

    Change datasets take ``change_to_absolute`` (one row per cell, occurrence
    1); all others the occurrence-preserving pivot.  Facts of datasets missing
    from the catalog and cells missing from the grid are dropped.  The catalog
    is a size-checked broadcast; the cell join is left to adaptive execution,
    which broadcasts the cell table when it is small enough and shuffles it
    otherwise.
    """
    from climagrid.operators.common import bounded_broadcast

    kinds = bounded_broadcast(catalog.select(F.col("id").alias("dataset_id"), "is_change"))
    tagged = facts.join(kinds, "dataset_id", "inner")
    change = change_to_absolute(pivot_scenarios_max(
        tagged.where(F.col("is_change")).drop("is_change"))).withColumn("occurrence", F.lit(1))
    plain = pivot_scenarios(tagged.where(~F.col("is_change")).drop("is_change"))
    wide_cols = [F.col(c).cast("decimal(7,1)").alias(c) for c in WIDE_COLUMNS]
    both = (change.select(*KEY, "occurrence", *wide_cols)
            .unionByName(plain.select(*KEY, "occurrence", *wide_cols)))
    extra = [c for c in cell_columns if c not in ("lon", "lat")]
    return (both.join(cells.select("coordinate_hash", "lon", "lat", *extra), "coordinate_hash")
            .select(*KEY, "occurrence", "lon", "lat", *extra, *WIDE_COLUMNS))


def attach_cells(wide: DataFrame, cells: DataFrame) -> DataFrame:
    """Inner join of wide rows to their cell's centre and box on the cell key."""
    cell_cols = cells.select("coordinate_hash", "grid", "lon", "lat",
                             "west", "south", "east", "north")
    return (wide.join(cell_cols, "coordinate_hash")
            .select(*KEY, "occurrence", "grid", "lon", "lat", "west", "south", "east",
                    "north", *WIDE_COLUMNS))
