"""Lenient parsing of provider and form text into typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from profitloom.functions.columns import col_of

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def try_decimal(c, precision: int = 12, scale: int = 2) -> Column:
    """Text to decimal, null when it does not parse.  White space around the
    number and exponents are accepted; extra digits round half up."""
    return col_of(c).try_cast(f"decimal({precision},{scale})")


def lenient_decimal(c, precision: int = 12, scale: int = 2) -> Column:
    """Text to decimal; null, empty or unparsable text gives 0."""
    return F.coalesce(try_decimal(c, precision, scale), F.lit(0).cast(f"decimal({precision},{scale})"))


def try_number(c) -> Column:
    """Text to double, null when it does not parse ('3.0' is 3)."""
    return col_of(c).try_cast("double")


def lenient_number(c) -> Column:
    return F.coalesce(try_number(c), F.lit(0.0))


def iso_instant(c) -> Column:
    """ISO-8601 text with a zone offset to an instant; unparsable gives null."""
    return col_of(c).try_cast("timestamp")


def iso_date(c) -> Column:
    """Strict yyyy-MM-dd text to a date; anything else (padded, partial,
    impossible days) gives null."""
    c = col_of(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def js_trim(c) -> Column:
    """Trim all leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")
