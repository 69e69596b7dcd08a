"""Exactly-once ingest of the transaction stream into a de-duplicated table.

Each micro-batch drops redelivered copies within the batch and then anti-joins
against the stored table, restricted to the event days present in the batch
(the table is partitioned by the UTC day of ``ts``, and copies are identical,
so a copy always lands in the same day partition). The anti-join also makes a
replayed batch idempotent: rows a failed attempt already stored are skipped.
No row is dropped for lateness; late transactions are appended on arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.transactions import TXN_COLUMNS, utc_date
from ledgerlens.sources.tables import SCHEMAS, TXN_EVENTS
from ledgerlens.streaming.source import path_exists, start, txn_stream

DAY_COL = "ts_date"


def _once_by_day(rows: DataFrame) -> DataFrame:
    """``rows`` without copies, dealt out to be stored by day.

    Ranges of day and id bring copies together and also give each day few files, so
    that whole rows are shuffled once. A heavy day is split across tasks.
    """
    return rows.repartitionByRange(DAY_COL, "txn_id").dropDuplicates([DAY_COL, "txn_id"])


def _append_new(spark: SparkSession, table_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        rows_new = batch.select(*TXN_COLUMNS).withColumn(DAY_COL, utc_date("ts"))
        bounds = path_exists(spark, table_dir) and batch.agg(
            F.collect_set(utc_date("ts")).alias("days"),
            F.min(F.unix_micros("ingest_ts")).alias("lo"),
            F.max(F.unix_micros("ingest_ts")).alias("hi")).first()
        if bounds and bounds["days"]:
            # Copies are identical, so a stored copy has the same event day and
            # arrival time: only the batch's day partitions are read, and the
            # arrival-time range lets Parquet statistics skip other files.
            stored = (spark.read.parquet(table_dir)
                      .where(F.col(DAY_COL).isin(bounds["days"]))
                      .where(F.col("ingest_ts").between(
                          F.timestamp_micros(F.lit(bounds["lo"])),
                          F.timestamp_micros(F.lit(bounds["hi"]))))
                      .select(DAY_COL, "txn_id"))
            rows_new = rows_new.join(stored, [DAY_COL, "txn_id"], "left_anti")
        _once_by_day(rows_new).write.mode("append").partitionBy(DAY_COL).parquet(table_dir)
    return process


def run_txn_ingest(spark: SparkSession, source_dir: str, table_dir: str,
                   checkpoint_dir: str, glob: str | None = None,
                   max_files_per_batch: int | None = None, every: str | None = None):
    """Append every arrived transaction once to ``table_dir``."""
    stream = txn_stream(spark, source_dir, glob, max_files_per_batch)
    writer = (stream.writeStream.foreachBatch(_append_new(spark, table_dir))
              .option("checkpointLocation", checkpoint_dir))
    return start(writer, every)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The de-duplicated transaction table, with its seven columns."""
    return spark.read.parquet(table_dir).select(*TXN_COLUMNS)


def ingested_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """The de-duplicated table read as a stream (for downstream aggregates)."""
    schema = f"{SCHEMAS[TXN_EVENTS]}, {DAY_COL} DATE"
    return (spark.readStream.schema(schema).option("basePath", table_dir)
            .parquet(table_dir))
