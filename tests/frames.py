"""Small hand-built tables for operator tests (all values made up for tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from profitloom.schemas import TABLE_DDL


def D(x) -> Decimal:
    return Decimal(str(x))


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def table(spark, name: str, rows: list[dict]):
    """A frame with the stored table's schema; missing columns are null."""
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(TABLE_DDL[name])
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def pages(spark, rows: list[dict]):
    return table(spark, "feed_pages", rows)
