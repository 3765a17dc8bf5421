"""Small column helpers: name-or-column coercion, guarded maths, calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Least common multiple of 28, 29, 30 and 31: monthly overhead times
# (LCM / days in month) is an exact integer multiple, so prorated overhead is
# summed exactly and divided once at the end.
MONTH_DAYS_LCM = 377580


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den) -> Column:
    """num / den as double when den > 0, else 0 (never a division by zero)."""
    num, den = col_of(num).cast("double"), col_of(den).cast("double")
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def signed_change(current, previous) -> Column:
    """(current - previous) / previous, dividing by the signed previous value;
    0 when previous is 0."""
    current, previous = col_of(current).cast("double"), col_of(previous).cast("double")
    return F.when(previous != 0, (current - previous) / previous).otherwise(F.lit(0.0))


def days_in_month(d) -> Column:
    return F.dayofmonth(F.last_day(col_of(d)))


def overhead_units(monthly, d) -> Column:
    """Exact daily overhead scaled by MONTH_DAYS_LCM: monthly * (LCM / days)."""
    factor = (F.lit(MONTH_DAYS_LCM) / days_in_month(d)).cast("int")
    return col_of(monthly).cast("decimal(12,2)") * factor.cast("decimal(10,0)")


def units_to_money(units) -> Column:
    """Scaled overhead units back to money, as double."""
    return col_of(units).cast("double") / F.lit(float(MONTH_DAYS_LCM))


def order_date(processed_at="processed_at", created_at="created_at_shop") -> Column:
    """UTC date of processed_at, else of the shop's creation time."""
    return F.to_date(F.coalesce(col_of(processed_at), col_of(created_at)))


def counted_status(status="financial_status", excluded=("cancelled",)) -> Column:
    """True unless the raw status is exactly one of ``excluded``; null counts."""
    s = col_of(status)
    return F.when(s.isNull(), F.lit(True)).otherwise(~s.isin(*excluded))
