"""Live revenue of each product and day, beside its usual revenue in the sales file.

The ingested transaction table, which holds each transaction once, is read as a stream. A
micro-batch adds its sums to the days and products that it touches, late ones included, and
publishes them together with its number, so a batch that is run again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parse import iso_date
from ledgerlens.jobs.versions import Version
from ledgerlens.operators.cleaning import sales_with_rev
from ledgerlens.plans.transactions import txn_revenue, utc_date
from ledgerlens.streaming.ingest import ingested_stream
from ledgerlens.streaming.source import start


def run_live_products(spark: SparkSession, table_dir: str, out_dir: str, checkpoint_dir: str,
                      every: str | None = None):
    """Keep the daily product revenue of ``out_dir`` current with the ingested table."""
    def store(batch: DataFrame, batch_id: int) -> None:
        version = Version(spark, out_dir)
        if batch_id <= version.facts.get("batch", -1):
            return
        sums = batch.where("ts IS NOT NULL").groupBy(utc_date("ts").alias("day"), "product").agg(
            F.sum(txn_revenue()).alias("revenue"))
        version.merge_by_month("revenue", sums, "day", within=("product",))
        version.facts["batch"] = batch_id
        version.publish()

    return start(ingested_stream(spark, table_dir).writeStream.foreachBatch(store)
                 .option("checkpointLocation", checkpoint_dir), every)


def live_products(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored revenue per day and product."""
    version = Version(spark, out_dir)
    return version.read("revenue") if version.number else spark.createDataFrame(
        [], "day DATE, product STRING, revenue DOUBLE")


def compare_with_history(live: DataFrame, raw: DataFrame, days: int = 28) -> DataFrame:
    """Each live day and product with the mean daily revenue of the ``days`` days before it.

    Days without sales count as 0. Live and past days of a product meet in one window, of which the
    calendar bounds the rows, so the sales file is shuffled once, as daily sums.
    """
    past = (sales_with_rev(raw, iso_date("date").alias("day"), "product").where("day IS NOT NULL")
            .groupBy("day", "product").agg(F.sum("rev").alias("past")))
    before = Window.partitionBy("product").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    usual = F.coalesce(F.sum("past").over(before).cast("double"), F.lit(0.0)) / days
    return (live.select("day", "product", "revenue", F.lit(True).alias("live"))
            .unionByName(past, allowMissingColumns=True)
            .withColumn("usual_revenue", usual).where("live")
            .select("day", "product", "revenue", "usual_revenue",
                    F.when(F.col("usual_revenue") > 0, F.col("revenue") / F.col("usual_revenue")).alias("ratio")))
