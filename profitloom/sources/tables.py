"""Typed reads of the stored tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.functions.columns import order_date
from profitloom.schemas import ORDER_COLUMNS, TABLE_DEFAULTS, table_schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str, defaults: bool = False) -> DataFrame:
    """Read one stored table with its declared schema (no inference); with
    ``defaults``, nulls in columns that have a table default take it."""
    df = spark.read.schema(table_schema(name)).parquet(table_path(root, name))
    return with_defaults(name, df) if defaults else df


def with_defaults(name: str, df: DataFrame) -> DataFrame:
    """Replace nulls by the table's column defaults, keeping each column's type."""
    fills = TABLE_DEFAULTS.get(name, {})
    if not fills:
        return df
    types = dict(df.dtypes)
    cols = [
        f"coalesce(`{c}`, CAST({fills[c]} AS {types[c]})) AS `{c}`" if c in fills else f"`{c}`" for c in df.columns
    ]
    return df.selectExpr(*cols)


# How many times larger rows are in memory than in the stored files.  Spark goes by the files when it decides which tables
# are small enough to send to every executor, by way of the driver.
ROWS_TO_FILES = "spark.sql.sources.fileCompressionFactor", "10"


class TableSet:
    """Lazily loaded stored tables of one root folder, by name; ``newer`` holds tables to use in place of stored ones.

    Dates in every job are UTC dates of instants, so the session time zone is
    set to UTC when a job opens its tables."""

    def __init__(self, spark: SparkSession, root: str, newer: dict[str, DataFrame] | None = None):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        if spark.conf.get(ROWS_TO_FILES[0], None) is None:
            spark.conf.set(*ROWS_TO_FILES)
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(newer or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


# ---- typed load with quarantine --------------------------------------------------------------

ORDER_MONEY = ("total", "subtotal", "total_discounts", "total_tax", "transaction_fee", "refunded_amount")


def split_shop_orders(orders: DataFrame, shops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the stored-orders defaults (null money 0, null currency GBP), derive
    order_date, and set aside rows that break the table's keys: a null
    order_id, an order_id that occurs more than once (every copy), or a null or
    unknown store_id.  Returns (typed rows, quarantined rows with ``reason``)."""
    dup = orders.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("_copies"))
    known = shops.select("store_id", F.lit(True).alias("_known")).dropDuplicates(["store_id"])
    o = orders.join(dup, "order_id", "left").join(known, "store_id", "left")
    reason = (
        F.when(F.col("order_id").isNull(), "null_order_id")
        .when(F.col("_copies") > 1, "duplicate_order_id")
        .when(F.col("store_id").isNull(), "null_store_id")
        .when(F.col("_known").isNull(), "unknown_store_id")
    )
    o = o.withColumn("reason", reason)
    typed = o.withColumns(
        {
            **{c: F.coalesce(F.col(c), F.lit(0).cast("decimal(12,2)")) for c in ORDER_MONEY},
            "currency": F.coalesce("currency", F.lit("GBP")),
            "order_date": order_date(),
        }
    )
    columns = [*ORDER_COLUMNS[:5], "order_date", *ORDER_COLUMNS[5:]]
    clean = typed.filter(F.col("reason").isNull()).select(*columns)
    quarantined = typed.filter(F.col("reason").isNotNull()).select(*columns, "reason")
    return clean, quarantined


def write_split(clean: DataFrame, quarantined: DataFrame, out_dir: str, name: str = "shop_orders") -> None:
    """Write the typed table and its quarantine as new snapshots."""
    base = out_dir.rstrip("/")
    quarantined.write.mode("errorifexists").parquet(f"{base}/{name}_quarantine.parquet")
    clean.write.mode("errorifexists").parquet(f"{base}/{name}.parquet")
