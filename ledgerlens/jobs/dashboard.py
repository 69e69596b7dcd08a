"""Keep the six dashboard datasets current at the cost of what has arrived.

A refresh adds the figures of new sales to the stored ones. It reads transactions by
arrival time and sales files as a stream of files, so none is read twice. All copies of
a transaction have the same arrival time and so meet in one refresh. Late transactions
correct the hours they belong to.

Three things are kept for later refreshes beside the datasets: the transactions of the
last 24 hours (and those dated ahead), the customers seen, one row each, and the sums of
each batch of sales files.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.parse import iso_date
from ledgerlens.jobs.versions import Version
from ledgerlens.operators.cleaning import sales_with_rev
from ledgerlens.operators.copies import one_per_key
from ledgerlens.operators.shares import with_share
from ledgerlens.plans import transactions
from ledgerlens.plans.transactions import TXN_COLUMNS, txn_revenue, utc_hour
from ledgerlens.sources.paths import path_exists
from ledgerlens.sources.tables import SCHEMAS, SALE_FILE
from ledgerlens.streaming.source import start

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
DAY = 86_400_000_000  # microseconds
KPIS = ("total_sales BIGINT, total_revenue DOUBLE, realtime_sales BIGINT, unique_customers BIGINT, "
        "timestamp TIMESTAMP")
DATASETS = ("kpi_snapshot", "category_share", "revenue_trend", "region_share", "hourly_sales",
            "recent_transactions")
SALES_BY = {"category": 0b011, "region": 0b101, "period": 0b110}  # grouping ids


def refresh_dashboard(spark: SparkSession, txns: DataFrame, sales_source: str, out_dir: str,
                      times: list[dt.datetime] | None = None) -> DataFrame:
    """Bring the datasets of ``out_dir`` up to date and return the KPI row of every refresh so far.

    ``times`` are the moments to refresh for: usually now, or several after an outage, which are
    made good in one pass. Transactions that arrived before a moment have to be in ``txns``.
    Without ``times``, it is the end of each UTC day on which transactions arrived. Moments up to the
    last refresh are done and change nothing. A stopped run leaves the datasets as they were, and the
    next one takes in what it would have.

    ``sales_source`` is the path of the sales files, as Parquet.
    """
    version = Version(spark, out_dir)
    since = version.facts.get("refreshed")
    arrival = F.unix_micros("ingest_ts")
    txns = txns.where("ts is not null and ingest_ts is not null")
    if since is not None:
        txns = txns.where(F.col("ingest_ts") >= F.timestamp_micros(F.lit(since)))
    if times is None:
        ends = txns.select(((F.floor(arrival / DAY) + 1) * DAY).alias("end")).distinct()
        moments = {r.end for r in ends.collect()}
    else:
        moments = {(t - EPOCH) // dt.timedelta(microseconds=1) for t in times}
    due = sorted(m for m in moments if since is None or m > since)
    if due:
        txns = txns.where(F.col("ingest_ts") < F.timestamp_micros(F.lit(due[-1])))
        _add_transactions(version, txns, due)
        _add_sales(version, sales_source)
        version.facts["refreshed"] = due[-1]
        version.publish()
    if not version.number:
        return spark.createDataFrame([], KPIS)
    return version.read("kpi_history").select("total_sales", "total_revenue", "realtime_sales",
                                              "unique_customers", "timestamp")


def read_dashboard(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The six datasets, all of the same refresh."""
    version = Version(spark, out_dir)
    return {name: version.read(name) for name in DATASETS} if version.number else {}


def _add_transactions(version: Version, txns: DataFrame, due: list[int]) -> None:
    rows = one_per_key(txns.select("txn_id", "ts", "ingest_ts", "customer_id", "quantity", "price"),
                       "txn_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _add_kpis(version, rows, due)
        version.merge_by_month("hourly_sales", rows.groupBy(utc_hour("ts").alias("hour")).agg(
            F.count("*").alias("transactions_count"), F.sum(txn_revenue()).alias("revenue")), "hour")
    finally:
        rows.unpersist()
    latest = transactions.recent_transactions(txns)
    if "recent_transactions" in version.parts:
        latest = transactions.recent_transactions(
            latest.unionByName(version.read("recent_transactions")), deduplicated=True)
    version.replace("recent_transactions", latest.select(*TXN_COLUMNS))


def _first_of(due: list[int], micros: Column, after: bool = False) -> Column:
    """The number of the first moment at (or only after) a time; ``len(due)`` if there is none."""
    moments, side = np.array(due), "right" if after else "left"
    find = F.arrow_udf(lambda at: pa.array(np.searchsorted(moments, at.to_numpy(), side)), "bigint")
    return find(micros)


def _add_kpis(version: Version, rows: DataFrame, due: list[int]) -> None:
    """Add the KPI row of every moment in ``due``.

    A transaction enters the totals at the first moment when it has both happened and arrived,
    and leaves the sales of the last 24 hours at the first moment a day after it happened.
    Summed up by moment, that gives all rows at once.
    """
    spark, n, happened = version.spark, len(due), F.unix_micros("ts")
    moves = rows.select("ts", "customer_id", txn_revenue().alias("rev"), F.greatest(
        _first_of(due, happened), _first_of(due, F.unix_micros("ingest_ts"), after=True)).alias("enters"))
    before = (0, None, 0, 0)
    if version.number:
        counted = happened <= version.facts["refreshed"]
        moves = moves.unionByName(version.read("open_transactions").withColumn(
            "enters", F.when(counted, -1).otherwise(_first_of(due, happened))))
        before = version.read("kpi_snapshot").first()
    moves = moves.withColumn("leaves", F.greatest("enters", _first_of(due, happened + DAY), F.lit(0)))

    known = "customers" in version.parts
    customers = moves.where((F.col("enters") >= 0) & (F.col("enters") < n) & F.col("customer_id").isNotNull()
                            ).groupBy("customer_id").agg(F.min("enters").alias("enters"))
    if known:
        # The customers of a refresh are few beside all customers, so these stay where they are.
        again = version.read("customers").join(customers, "customer_id", "left_semi")
        customers = customers.join(again, "customer_id", "left_anti")
    customers = customers.persist(StorageLevel.MEMORY_AND_DISK)

    new = F.when(F.col("enters") >= 0, 1).otherwise(0)
    sums = moves.groupBy("enters", "leaves").agg(
        F.sum(new).alias("sales"), F.sum(F.when(new == 1, F.col("rev"))).alias("revenue"),
        F.count("*").alias("rows"))
    steps = sums.select(F.greatest("enters", F.lit(0)).alias("at"), "sales", "revenue",
                        F.col("rows").alias("recent"), F.lit(0).alias("customers")).unionByName(
        sums.select(F.col("leaves").alias("at"), F.lit(0).alias("sales"),
                    F.lit(None).cast("double").alias("revenue"), (-F.col("rows")).alias("recent"),
                    F.lit(0).alias("customers"))).unionByName(
        customers.groupBy(F.col("enters").alias("at")).agg(
            F.lit(0).alias("sales"), F.lit(None).cast("double").alias("revenue"),
            F.lit(0).alias("recent"), F.count("*").alias("customers")))
    # One row per moment, as many as the caller asked for.
    found = {r.at: r for r in steps.where(F.col("at") < n).groupBy("at").agg(
        *(F.sum(c).alias(c) for c in ("sales", "revenue", "recent", "customers"))).collect()}
    (sales, revenue, _, people), recent, kpis = before[:4], 0, []
    for i, moment in enumerate(due):
        if i in found:
            step = found[i]
            sales, recent, people = sales + step.sales, recent + step.recent, people + step.customers
            if step.revenue is not None:
                revenue = (revenue or 0.0) + step.revenue
        kpis.append((sales, revenue, recent, people, EPOCH + dt.timedelta(microseconds=moment)))
    version.merge_by_month("kpi_history", spark.createDataFrame(kpis, KPIS), "timestamp")
    version.replace("kpi_snapshot", spark.createDataFrame(kpis[-1:], KPIS))
    version.append("customers", customers.select("customer_id"))
    version.replace("open_transactions", moves.where(happened > due[-1] - DAY).select(
        "ts", "customer_id", "rev"))
    customers.unpersist()


def _add_sales(version: Version, source: str) -> None:
    """Take in the sales files that have arrived; a batch that is run again replaces its own sums."""
    spark, sums_dir = version.spark, f"{version.root}/sales_sums"

    def store(batch: DataFrame, batch_id: int) -> None:
        lines = sales_with_rev(batch, "category", "region", iso_date("date").alias("period"))
        lines.groupingSets([[F.col(c)] for c in SALES_BY], *SALES_BY).agg(
            F.grouping_id().alias("level"), F.sum("rev").alias("revenue")).write.mode(
            "overwrite").parquet(f"{sums_dir}/batch={batch_id}")

    files = spark.readStream.schema(SCHEMAS[SALE_FILE]).parquet(source)
    start(files.writeStream.foreachBatch(store).option(
        "checkpointLocation", f"{version.root}/sales_checkpoint"))

    first = after = version.facts.get("sales_batches", 0)
    while path_exists(spark, f"{sums_dir}/batch={after}"):
        after += 1
    if first == after:
        return
    sums = spark.read.parquet(*(f"{sums_dir}/batch={i}" for i in range(first, after)))
    for name, key in (("category_share", "category"), ("region_share", "region")):
        parts = sums.where(F.col("level") == SALES_BY[key]).select(key, "revenue")
        if name in version.parts:
            parts = parts.unionByName(version.read(name).select(key, "revenue"))
        revenue = F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue")
        version.replace(name, with_share(parts.groupBy(key).agg(revenue), "revenue", "revenue_share"))
    days = sums.where((F.col("level") == SALES_BY["period"]) & F.col("period").isNotNull())
    version.merge_by_month("revenue_trend", days.groupBy("period").agg(
        F.sum("revenue").alias("revenue")), "period")
    version.facts["sales_batches"] = after
