"""Active and returning customers of any period, from small summaries of each day.

The summary of a day is a theta sketch of its customers. Sketches can be united and
intersected, so a report on any periods reads one row per day and no transactions.
Adding a customer again changes nothing, so copies and batches that are run again do
no harm, and late transactions are added to the day they belong to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.jobs.versions import Version
from ledgerlens.plans.transactions import utc_date
from ledgerlens.streaming.source import start, txn_stream

SKETCH_BITS = 14  # at most 128 KB a day, and a standard error of 0.8 %
SUMMARIES = "day DATE, customers BINARY"


def _united(sketches: Column | str) -> Column:
    return F.theta_union_agg(sketches, SKETCH_BITS)


def run_daily_customers(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_batch: int | None = None, every: str | None = None):
    """Keep the summaries of ``out_dir`` current with the transactions that arrive in ``source_dir``."""
    def store(batch: DataFrame, batch_id: int) -> None:
        version = Version(spark, out_dir)
        version.merge_by_month("days", batch.where("ts IS NOT NULL").groupBy(utc_date("ts").alias("day")).agg(
            F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("customers")), "day", _united)
        version.publish()

    stream = txn_stream(spark, source_dir, max_files_per_batch=max_files_per_batch)
    return start(stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir), every)


def daily_customers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored summaries, one row per day with a transaction."""
    version = Version(spark, out_dir)
    return version.read("days") if version.number else spark.createDataFrame([], SUMMARIES)


def _counts(now: Column, earlier: Column) -> list[Column]:
    """Estimates of the customers of one period, and of those of both."""
    return [F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(name)
            for name, sketch in (("active_customers", now),
                                 ("returning_customers", F.theta_intersection(now, earlier)))]


def compare_periods(summaries: DataFrame, period: tuple[dt.date, dt.date],
                    earlier: tuple[dt.date, dt.date]) -> DataFrame:
    """One row: the customers of ``period`` and how many of them bought in the ``earlier`` one too.

    Periods include their first and last day, and may be of any length.
    """
    now, before = (F.col("day").between(*map(F.lit, days)) for days in (period, earlier))
    return summaries.where(now | before).agg(
        _united(F.when(now, F.col("customers"))).alias("now"),
        _united(F.when(before, F.col("customers"))).alias("before")).select(
        *_counts(F.col("now"), F.col("before")))


def rolling_customers(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per day with a transaction: the customers of the ``days`` days up to it, and how many of them
    bought in as many days before, too."""
    reports = summaries.select("day", F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1))).alias("ago"))
    return (reports.withColumn("of", F.date_sub("day", F.col("ago")))
            .join(summaries.select(F.col("day").alias("of"), "customers"), "of")
            .groupBy("day")
            .agg(_united(F.when(F.col("ago") < days, F.col("customers"))).alias("now"),
                 _united(F.when(F.col("ago") >= days, F.col("customers"))).alias("before"))
            .select("day", *_counts(F.col("now"), F.col("before"))))
