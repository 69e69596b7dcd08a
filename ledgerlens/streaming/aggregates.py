"""Running aggregates over the de-duplicated transaction stream.

Both read the ingested table as a stream and replace the stored result after
every micro-batch. The product ranking keeps Spark's own aggregation state in
the checkpoint; the KPI row carries its state in stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.transactions import txn_revenue
from ledgerlens.streaming.ingest import DAY_COL, ingested_stream
from ledgerlens.streaming.source import start

SKETCH_BITS = 14  # of the customer sketch: a standard error of 0.8 %


def product_revenue_stream(ingested: DataFrame) -> DataFrame:
    """Units and revenue per product over every transaction received."""
    return (ingested.groupBy("product")
            .agg(F.sum("quantity").alias("total_sold"),
                 F.sum(txn_revenue()).alias("product_revenue")))


def rank_products(totals: DataFrame) -> DataFrame:
    """Highest revenue first, then product name."""
    return totals.orderBy(F.col("product_revenue").desc_nulls_last(),
                          F.col("product").asc_nulls_last())


def run_product_revenue(spark: SparkSession, table_dir: str, out_dir: str,
                        checkpoint_dir: str, every: str | None = None):
    """Keep the product ranking of ``out_dir`` current with the ingested table.

    The state is one row per product, held by Spark in the checkpoint; the
    complete ranking replaces the stored one after every micro-batch.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = (product_revenue_stream(ingested_stream(spark, table_dir))
              .writeStream.outputMode("complete").foreachBatch(store)
              .option("checkpointLocation", checkpoint_dir))
    return start(writer, every)


KPI_STATE = ("total_sales BIGINT, total_revenue DOUBLE, as_of TIMESTAMP, customers BINARY")


def run_kpi_snapshot(spark: SparkSession, table_dir: str, out_dir: str,
                     checkpoint_dir: str, every: str | None = None):
    """Keep the KPI row of ``out_dir/snapshot`` current with the ingested table.

    Every figure comes from the transactions of the batches so far, so they belong
    together while the table keeps growing. Carried from batch to batch are one row
    of totals, with a sketch of the customers, and the event times of the last 24
    hours. A replayed batch starts from its predecessor's state and replaces its own.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        totals_dir, recent_dir = (f"{out_dir}/{part}/batch=" for part in ("totals", "recent"))
        rows = batch.select("ts", "customer_id", txn_revenue().alias("rev")).persist()
        totals = rows.agg(
            F.count("*").alias("total_sales"), F.sum("rev").alias("total_revenue"),
            F.max("ts").alias("as_of"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))
        times = rows.select("ts")
        if batch_id > 0:
            earlier = spark.read.schema(KPI_STATE).parquet(f"{totals_dir}{batch_id - 1}")
            totals = totals.unionByName(earlier).agg(
                F.sum("total_sales").alias("total_sales"),
                F.sum("total_revenue").alias("total_revenue"), F.max("as_of").alias("as_of"),
                F.hll_union_agg("customers").alias("customers"))
            times = times.unionByName(
                spark.read.schema("ts TIMESTAMP").parquet(f"{recent_dir}{batch_id - 1}"))
        totals.write.mode("overwrite").parquet(f"{totals_dir}{batch_id}")
        totals = spark.read.schema(KPI_STATE).parquet(f"{totals_dir}{batch_id}")
        day_before = totals.select(F.col("as_of") - F.expr("INTERVAL 24 HOURS")).scalar()
        (times.where(F.col("ts") > day_before)
         .write.mode("overwrite").parquet(f"{recent_dir}{batch_id}"))
        rows.unpersist()
        recent = spark.read.schema("ts TIMESTAMP").parquet(f"{recent_dir}{batch_id}")
        (totals.select("total_sales", "total_revenue",
                       F.lit(recent.count()).cast("bigint").alias("realtime_sales"),
                       F.hll_sketch_estimate("customers").alias("unique_customers"), "as_of")
         .write.mode("overwrite").parquet(f"{out_dir}/snapshot"))

    writer = (ingested_stream(spark, table_dir).writeStream.foreachBatch(store)
              .option("checkpointLocation", checkpoint_dir))
    return start(writer, every)
