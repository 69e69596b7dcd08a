"""Batch reports over the transaction stream table.

Redelivered copies of a transaction are identical rows, so every report
counts each ``txn_id`` once. De-duplication is done on the narrowest
projection a report needs, so the shuffle it costs carries only those
columns. Days and hours are UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.copies import one_per_key
from ledgerlens.operators.topn import since_latest_minutes, top_n

DEFAULT_AS_OF = dt.datetime(2024, 3, 31, 12, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_RECENT = 10
TXN_COLUMNS = ("txn_id", "ts", "ingest_ts", "customer_id", "product",
               "quantity", "price")


def txn_revenue() -> Column:
    """quantity x price as DOUBLE, null if either is null."""
    return F.col("quantity").cast("double") * F.col("price")


def utc_date(ts: Column | str = "ts") -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


HOUR_MICROS = 3_600_000_000


def utc_hour(ts: Column | str = "ts") -> Column:
    """Start of the UTC clock hour of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))


def txn_dedup(txns: DataFrame) -> DataFrame:
    """The stream with redelivered copies removed: one row per ``txn_id``."""
    return one_per_key(txns.select(*TXN_COLUMNS), "txn_id")


def _distinct(txns: DataFrame, *cols: str, deduplicated: bool = False) -> DataFrame:
    """The needed columns, one row per ``txn_id``. ``deduplicated`` says the
    input already holds one row per ``txn_id`` (for example the table built by
    the streaming ingest), which saves the de-duplication shuffle."""
    rows = txns.select("txn_id", *cols)
    return rows if deduplicated else one_per_key(rows, "txn_id")


def daily_txn_summary(txns: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per UTC day: transactions, revenue and mean transaction value."""
    rows = _distinct(txns, "ts", "quantity", "price", deduplicated=deduplicated)
    return (rows.select(utc_date("ts").alias("timestamp"), txn_revenue().alias("rev"))
            .groupBy("timestamp")
            .agg(F.count("*").alias("transactions_count"),
                 F.sum("rev").alias("daily_revenue"),
                 F.avg("rev").alias("avg_transaction"))
            .orderBy("timestamp"))


def product_txn_revenue(txns: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per product: units and revenue, highest revenue first."""
    rows = _distinct(txns, "product", "quantity", "price", deduplicated=deduplicated)
    return (rows.groupBy("product")
            .agg(F.sum("quantity").alias("total_sold"),
                 F.sum(txn_revenue()).alias("product_revenue"))
            .orderBy(F.col("product_revenue").desc_nulls_last(),
                     F.col("product").asc_nulls_last()))


def hourly_sales(txns: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per UTC clock hour holding a transaction: transactions and revenue."""
    rows = _distinct(txns, "ts", "quantity", "price", deduplicated=deduplicated)
    return (rows.select(F.window("ts", "1 hour").start.alias("hour"),
                        txn_revenue().alias("rev"))
            .groupBy("hour")
            .agg(F.count("*").alias("transactions_count"),
                 F.sum("rev").alias("revenue"))
            .orderBy("hour"))


def kpi_snapshot(txns: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                 deduplicated: bool = False) -> DataFrame:
    """Headline figures over transactions up to ``as_of``.

    ``realtime_sales`` counts transactions in ``(as_of - 24 h, as_of]``.
    """
    as_of_col = F.lit(as_of).cast("timestamp")
    window_start = as_of_col - F.expr("INTERVAL 24 HOURS")
    rows = _distinct(txns.where(F.col("ts") <= as_of_col),
                     "ts", "customer_id", "quantity", "price", deduplicated=deduplicated)
    return rows.agg(
        F.count("*").alias("total_sales"),
        F.sum(txn_revenue()).alias("total_revenue"),
        F.count_if(F.col("ts") > window_start).alias("realtime_sales"),
        F.count_distinct("customer_id").alias("unique_customers"),
    ).select("total_sales", "total_revenue", "realtime_sales", "unique_customers",
             as_of_col.alias("timestamp"))


def recent_transactions(txns: DataFrame, n: int = DEFAULT_RECENT,
                        deduplicated: bool = False) -> DataFrame:
    """The ``n`` latest transactions by event time, larger ``txn_id`` first on ties."""
    if deduplicated:
        return top_n(txns.select(*TXN_COLUMNS), n, F.col("ts").desc(), F.col("txn_id").desc())
    rows = since_latest_minutes(txns.select(*TXN_COLUMNS), n, "ts")
    return top_n(one_per_key(rows, "txn_id").select(*TXN_COLUMNS), n,
                 F.col("ts").desc(), F.col("txn_id").desc())


# Relative standard deviation of the distinct-count sketch: 1 %, so a 5 %
# error is five standard deviations away.
APPROX_RSD = 0.01


def daily_unique_customers_approx(txns: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct customers per UTC day (HyperLogLog++, map-side merged)."""
    return (txns.select(utc_date("ts").alias("day"), "customer_id")
            .groupBy("day")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("unique_customers")))
