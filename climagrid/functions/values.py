"""Quantising raw values to the stored one-decimal form, and scenario labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from climagrid.schema import SCENARIOS

STAT_TYPE = "decimal(6,1)"


def missing_to_null(c: Column) -> Column:
    """NaN becomes NULL; everything else passes through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def _tenths_to_decimal(tenths: Column) -> Column:
    """A signed whole number of tenths as ``decimal(6,1)`` (NULL on overflow).

    ``k / 10.0`` is the double nearest to k tenths, and Spark turns a double
    into a decimal through its shortest text, which for that double is exactly
    k tenths.
    """
    return (tenths.cast("double") / F.lit(10.0)).try_cast(STAT_TYPE)


def nearest_tenth_even(x: Column) -> Column:
    """Signed tenths nearest to the exact binary value of ``x``, ties to even.

    Away from a tie ``rint(10 |x|)`` is right: ``10 |x|`` is off by at most
    one rounding, which can only matter next to a half.  Near a tie ``a = |x|``
    sits by ``n / 20`` with ``n`` odd; the sign of ``20a - n`` decides the
    direction and is computed exactly as ``(16a - n) + 4a``: ``16a`` and ``4a``
    are exact, ``16a - n`` is exact (the operands are within a factor of two),
    and the final rounding cannot change the sign of a sum.  A zero sign is an
    exact binary tie, which goes to the even one of the two tenths
    ``(n - 1) / 2`` and ``(n + 1) / 2``, that is ``2 ceil((n - 1) / 4)``.
    """
    a = F.abs(x)
    n = F.rint(a * F.lit(20.0))
    near_tie = (F.pmod(n, F.lit(2.0)) == 1.0) & (F.abs(a * F.lit(20.0) - n) < F.lit(1e-9))
    side = F.signum((a * F.lit(16.0) - n) + a * F.lit(4.0))
    tie = F.when(side == 0.0, F.ceil((n - 1) / 4) * 2).otherwise((n + side) / 2)
    tenths = F.when(near_tie, tie).otherwise(F.rint(a * F.lit(10.0)))
    return (F.signum(x) * tenths).cast("long")


def round_tenth_even(x: Column) -> Column:
    """``x`` to the nearest tenth of its exact value, ties to even, as decimal(6,1)."""
    return F.when(~is_missing(x), _tenths_to_decimal(nearest_tenth_even(x)))


def truncate_value(x: Column) -> Column:
    """``x`` truncated toward zero, as decimal(6,1) (NULL on overflow)."""
    return F.when(~is_missing(x), x).try_cast("long").try_cast(STAT_TYPE)


def quantize(x: Column, unit: Column) -> Column:
    """Stored form of a raw value by the dataset's unit.

    ``z-score`` keeps the nearest tenth (ties to even); every other unit
    truncates toward zero.  NaN and NULL give NULL; the sentinels -99999 and
    -88888 are whole numbers and pass through unchanged.  A value that the
    stored type cannot hold fails the job and is named.
    """
    limit = F.when(unit == "z-score", F.lit(99999.95)).otherwise(F.lit(100000.0))
    too_large = F.raise_error(F.concat(F.lit("value too large to store: "), x.cast("string")))
    return (F.when(is_missing(x), F.lit(None).cast(STAT_TYPE))
            .when(F.abs(x) >= limit, too_large.cast(STAT_TYPE))
            .when(unit == "z-score", round_tenth_even(x))
            .otherwise(truncate_value(x)))


def scenario_label(wl: Column) -> Column:
    """Warming level printed with one decimal, e.g. 1.0 -> '1.0'."""
    return F.format_string("%.1f", normalize_level(wl))


def normalize_level(wl: Column) -> Column:
    return wl + F.lit(0.0)


def is_known_scenario(label: Column) -> Column:
    return label.isin(*SCENARIOS)


def legacy_days(ns: Column) -> Column:
    """Whole days of a nanosecond duration, rounded down."""
    day = F.lit(86_400_000_000_000)
    return F.round((ns - F.pmod(ns, day)) / day).cast("long")


def pack_array(values: Column, unit: Column) -> Column:
    """Drop missing entries (later ones move forward), quantise the rest."""
    kept = F.filter(values, lambda v: ~is_missing(v))
    return F.transform(kept, lambda v: quantize(v, unit))
