"""Parsing the text of source CSV lines used to check published tiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Commas outside double quotes separate fields.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
LEADING_INT = r"^([+-]?[0-9]+)"


def split_fields(line: Column) -> Column:
    return F.split(line, FIELD_SEPARATOR)


def unquote(field: Column) -> Column:
    return F.regexp_replace(F.trim(field), r'^"(.*)"$', "$1")


def parse_number(text: Column) -> Column:
    """A plain decimal number as a double; anything else is NULL."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER), t.try_cast("double"))


def whole_part(text: Column) -> Column:
    """A plain decimal number cut at its point, however many decimals it has; else NULL."""
    t = F.trim(text)
    digits = F.regexp_extract(t, r"^([+-]?[0-9]*)", 1)
    whole = F.when(digits.isin("", "+", "-"), F.lit(0).cast("decimal(38,0)")).otherwise(digits.try_cast("decimal(38,0)"))
    return F.when(t.rlike(NUMBER), whole)


def floored(text: Column) -> Column:
    """The greatest whole number that is not above a plain decimal number; else NULL."""
    below = F.trim(text).rlike(r"^-.*\..*[1-9]")
    return whole_part(text) - F.when(below, 1).otherwise(0)


def one_decimal(text: Column) -> Column:
    """A plain decimal number rounded to one decimal, halves away from zero; else NULL.

    The second decimal decides, so later ones are cut off before anything is rounded.
    """
    t = F.trim(text)
    start = F.regexp_extract(t, r"^([+-]?[0-9]*\.?[0-9]{0,2})", 1)
    return F.when(t.rlike(NUMBER), F.round(start.try_cast("decimal(38,2)"), 1))


def coords_pair(field: Column) -> tuple[Column, Column]:
    """Longitude and latitude of a '(lon,lat)' field."""
    bare = F.regexp_replace(field, r'["()\s]', "")
    parts = F.split(bare, ",")
    return parse_number(F.get(parts, 0)), parse_number(F.get(parts, 1))


def leading_integer(text: Column) -> Column:
    """The optional sign and leading digits as a number ('-12.7' -> -12)."""
    digits = F.regexp_extract(F.trim(text), LEADING_INT, 1)
    return F.when(digits != "", digits.try_cast("double"))


def normalize_source_value(text: Column, unit: Column) -> Column:
    """Value as the tile checker reads it: z-scores to one decimal (halves away
    from zero), every other unit the leading integer."""
    zscore = one_decimal(text).cast("double")
    return F.when(unit == "z-score", zscore).otherwise(leading_integer(text))


def normalize_source_value_v1(text: Column, unit: Column) -> Column:
    """The older rule: days truncate; degrees, likelihoods and percents round to one
    decimal then floor; everything else floors."""
    return (F.when(unit == "days", whole_part(text))
            .when(unit.isin("°C", "likelihood", "%"), F.floor(one_decimal(text)))
            .otherwise(floored(text))).cast("double")
