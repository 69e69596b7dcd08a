"""Event-time window totals with a watermark, and the rows it drops as late.

Arrival is measured in UTC clock hours of ``ingest_ts``. The watermark of a
row is ``lateness`` before the largest event time among rows that arrived in
an earlier ingest hour; a row whose window ends at or before its watermark is
late: it is dropped from the totals and stored as a side output. This is the
watermark a stream triggered once per ingest hour would apply. Here it is
computed per ingest hour inside each micro-batch, so the totals do not depend
on how arrivals are grouped into micro-batches: a backlog replayed in one
batch gives the same windows as an hourly trigger.

The query is a Structured Streaming query (checkpointed offsets, available-now
trigger) with a ``foreachBatch`` sink. Between batches it carries a small
state: the largest event time before the latest ingest hour, that hour and
its largest event time, the ids accepted in that hour (an hour may be split
across batches) and the partial totals of windows still open. Every folder a
batch writes is named after its batch id and overwritten on replay, so a
restart neither loses nor double counts a transaction.

Output folders below ``out_dir``: ``windows`` (per batch, the windows that
closed in it, emitted once, and the partial totals of windows still open),
``late`` (dropped rows), ``state`` and ``last_hour_ids``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.plans.transactions import utc_hour
from ledgerlens.streaming.source import path_exists, start, txn_stream

# Carried event times are epoch microseconds, so no time zone is involved.
STATE_SCHEMA = "base_max BIGINT, last_hour BIGINT, last_max BIGINT"
OPEN_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, n BIGINT, "
               "rev_sum DOUBLE, rev_n BIGINT")
IDS_SCHEMA = "txn_id BIGINT"


def _interval(duration: str):
    return F.expr(f"INTERVAL {duration}")


def _ts(micros) -> F.Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _batch_writer(spark: SparkSession, out_dir: str, window: str, lateness: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        prev = f"batch={batch_id - 1}"
        state = _read_or_empty(spark, f"{out_dir}/state/{prev}", STATE_SCHEMA)
        open_prev = _read_or_empty(spark, f"{out_dir}/windows/{prev}/closed=false", OPEN_SCHEMA)
        ids_prev = _read_or_empty(spark, f"{out_dir}/last_hour_ids/{prev}", IDS_SCHEMA)
        state_row = state.first()
        base_max = state_row["base_max"] if state_row else None
        last_hour = state_row["last_hour"] if state_row else None
        last_max = state_row["last_max"] if state_row else None

        # Not persisted: each use reads few columns of the arrived files, which are far
        # smaller than the rows in memory.
        rows = batch.select(
            "txn_id", "ts", "ingest_ts", "quantity", "price",
            utc_hour("ingest_ts").alias("ingest_hour"),
            F.window("ts", window).alias("w"))

        # Largest event time per ingest hour, including the carried hour.
        hours = rows.groupBy("ingest_hour").agg(F.max("ts").alias("hmax"))
        if last_hour is not None:
            hours = hours.unionByName(spark.range(1).select(
                _ts(last_hour).alias("ingest_hour"), _ts(last_max).alias("hmax")))
        hours = hours.groupBy("ingest_hour").agg(F.max("hmax").alias("hmax"))
        # One row per ingest hour of this batch: a few dozen rows, ordered in
        # a single task to take the running maximum of earlier hours.
        earlier = Window.orderBy("ingest_hour").rowsBetween(Window.unboundedPreceding, -1)
        before = F.max("hmax").over(earlier)
        if base_max is not None:
            before = F.greatest(before, _ts(base_max))
        hours = hours.select("ingest_hour", "hmax",
                             (before - _interval(lateness)).alias("watermark"))
        hours = hours.persist()

        marked = (rows.join(F.broadcast(hours.select("ingest_hour", "watermark")),
                            "ingest_hour")
                  .withColumn("late", F.coalesce(F.col("w.end") <= F.col("watermark"),
                                                 F.lit(False))))
        part = f"batch={batch_id}"

        (marked.where("late").dropDuplicates(["txn_id"])
         .select("txn_id", "ts", "ingest_ts", "watermark")
         .write.mode("overwrite").parquet(f"{out_dir}/late/{part}"))

        rev = F.col("quantity").cast("double") * F.col("price")
        accepted = (marked.where(~F.col("late"))
                    .select("txn_id", "ingest_hour", "w", rev.alias("rev"))
                    .dropDuplicates(["txn_id"]))
        if last_hour is not None:
            # Copies of a transaction arrive in the same ingest hour; that hour
            # may have started in the previous batch.
            accepted = accepted.join(
                ids_prev.withColumn("ingest_hour", _ts(last_hour)),
                ["ingest_hour", "txn_id"], "left_anti")
        accepted = accepted.persist()

        partial = (accepted.groupBy(F.col("w.start").alias("window_start"),
                                    F.col("w.end").alias("window_end"))
                   .agg(F.count("*").alias("n"), F.sum("rev").alias("rev_sum"),
                        F.count("rev").alias("rev_n")))
        merged = (partial.unionByName(open_prev)
                  .groupBy("window_start", "window_end")
                  .agg(F.sum("n").alias("n"), F.sum("rev_sum").alias("rev_sum"),
                       F.sum("rev_n").alias("rev_n")))

        # The state carried to the next batch comes from the latest ingest
        # hour: its largest event time, and the largest event time before it
        # (its watermark plus the lateness).
        latest = (hours.orderBy(F.col("ingest_hour").desc())
                  .select(F.unix_micros("ingest_hour").alias("h"),
                          F.unix_micros("hmax").alias("m"),
                          F.unix_micros(F.col("watermark") + _interval(lateness)).alias("b"))
                  .first())
        new_last, last_hour_max = (latest["h"], latest["m"]) if latest else (None, None)
        new_base = max([v for v in (base_max, latest and latest["b"]) if v is not None],
                       default=None)
        (spark.createDataFrame([(new_base, new_last, last_hour_max)], STATE_SCHEMA)
         .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/state/{part}"))
        hour_ids = accepted.where(F.col("ingest_hour") == _ts(new_last)).select("txn_id")
        if last_hour is not None and new_last == last_hour:
            hour_ids = hour_ids.unionByName(ids_prev)  # the hour goes on: keep all its ids
        (hour_ids.write.mode("overwrite")
         .parquet(f"{out_dir}/last_hour_ids/{part}"))

        # A window closes once no later row can enter it. The next rows may
        # still belong to the latest ingest hour, whose watermark comes from
        # the hours before it, so that is the watermark used to close.
        if new_base is None:
            closes = F.lit(False)
        else:
            closes = F.col("window_end") <= (_ts(new_base) - _interval(lateness))
        (merged.withColumn("closed", closes)
         .write.mode("overwrite").partitionBy("closed")
         .parquet(f"{out_dir}/windows/{part}"))
        for df in (accepted, hours):
            df.unpersist()

    return process


def run_window_totals(spark: SparkSession, source_dir: str, out_dir: str,
                      checkpoint_dir: str, window: str = "1 hour",
                      lateness: str = "1 hour", glob: str | None = None,
                      max_files_per_batch: int | None = None,
                      every: str | None = None):
    """Process the arrived transaction files (see ``source.start`` for ``every``)."""
    stream = txn_stream(spark, source_dir, glob, max_files_per_batch)
    writer = (stream.writeStream
              .foreachBatch(_batch_writer(spark, out_dir, window, lateness))
              .option("checkpointLocation", checkpoint_dir))
    return start(writer, every)


def window_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every window once: the closed windows plus the still-open ones of the
    latest batch (their totals so far)."""
    names = ["window_start", "window_end", "n", "rev_sum", "rev_n"]
    windows = spark.read.schema(f"{OPEN_SCHEMA}, batch BIGINT, closed BOOLEAN").parquet(
        f"{out_dir}/windows")
    latest = windows.agg(F.max("batch")).first()[0]
    keep = F.col("closed") | (F.col("batch") == F.lit(latest))
    return windows.where(keep).select(*names)


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Transactions dropped as late, one row per ``txn_id``."""
    late = spark.read.parquet(f"{out_dir}/late")
    return late.drop("batch").dropDuplicates(["txn_id"])


def hourly_totals(totals: DataFrame) -> DataFrame:
    """Transactions and revenue per closed-or-open clock hour."""
    return (totals.select(
        "window_start", "window_end", F.col("n").alias("transactions_count"),
        F.when(F.col("rev_n") > 0, F.col("rev_sum")).alias("revenue"))
        .orderBy("window_start"))


def daily_totals(totals: DataFrame) -> DataFrame:
    """Transactions, revenue and mean transaction value per day."""
    return (totals.select(
        "window_start", "window_end", F.col("n").alias("transactions_count"),
        F.when(F.col("rev_n") > 0, F.col("rev_sum")).alias("daily_revenue"),
        F.try_divide(F.col("rev_sum"), F.col("rev_n")).alias("avg_transaction"))
        .orderBy("window_start"))
