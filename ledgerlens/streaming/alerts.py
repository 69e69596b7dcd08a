"""Alerts on live transactions of high value, with whom to contact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.transactions import txn_revenue
from ledgerlens.streaming.ingest import ingested_stream
from ledgerlens.streaming.source import path_exists, start

DEFAULT_THRESHOLD = 1000
ALERT_SCHEMA = ("txn_id BIGINT, ts TIMESTAMP, customer_id STRING, product STRING, quantity INT, "
                "price DOUBLE, amount DOUBLE, name STRING, email STRING, city STRING")


def run_high_value_alerts(spark: SparkSession, table_dir: str, customers: DataFrame, out_dir: str,
                          checkpoint_dir: str, threshold: float = DEFAULT_THRESHOLD,
                          every: str | None = None):
    """Append an alert for each ingested transaction worth more than ``threshold``.

    The ingested table holds each transaction once and the checkpoint knows which
    of its files were read; a batch has its own folder, which a replay replaces. So
    a transaction alerts exactly once. One without a customer document alerts too.
    """
    contacts = customers.select(F.col("_id").alias("customer_id"), "name", "email", "city")

    def store(batch: DataFrame, batch_id: int) -> None:
        high = batch.withColumn("amount", txn_revenue()).where(F.col("amount") > F.lit(threshold))
        (high.join(contacts, "customer_id", "left")
         .select("txn_id", "ts", "customer_id", "product", "quantity", "price", "amount",
                 "name", "email", "city")
         .write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}"))

    writer = (ingested_stream(spark, table_dir).writeStream.foreachBatch(store)
              .option("checkpointLocation", checkpoint_dir))
    return start(writer, every)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts so far; none if no transaction has arrived."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(out_dir).drop("batch")
