"""Loading the sales file into the clean sales table, and into the documents.

``sale_file_ingest`` is the full load: it replaces the clean table and the
quarantine with the result of one pass over all lines.

``incremental_sale_file_ingest`` loads only upload files not loaded before.
It is a Structured Streaming query over the folder of raw line files, run
with an available-now trigger each time the job is started, so Spark's
checkpoint records which input files were read. Inside each micro-batch the
lines already covered by the log of loaded ranges (``jobs.loaded``) are skipped, and everything the batch writes goes to folders named after
the batch id and is overwritten on replay: a run stopped at any point is
replayed from the checkpoint without losing or repeating a line.

A line is the unit: an upload file may arrive in several landing files, which
may fall into different micro-batches. A file uploaded again adds only lines
that it did not have before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.jobs.loaded import (BATCH_COL, FILES, RANGES, line_ranges, not_in_ranges,
                                    read_log)
from ledgerlens.operators.cleaning import quarantined_lines, typed_sales
from ledgerlens.sources.collections import read_collection, write_collection
from ledgerlens.sources.delimited import number_lines, text_lines, uploaded_lines
from ledgerlens.sources.tables import SALE_DOCS, SCHEMAS, SALE_FILE
from ledgerlens.streaming.source import start


def sale_file_ingest(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Store the clean sales table and the quarantined lines; return the table."""
    typed_sales(raw).write.mode("overwrite").parquet(f"{out_dir}/sales")
    quarantined_lines(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/sales")


def _load_batch(spark: SparkSession, out_dir: str, prepare=None, whole_files: bool = False):
    """The function that stores one micro-batch.

    ``prepare`` turns the batch into raw lines. With ``whole_files`` a batch has
    all of a file in it, and a file is loaded once, whatever it holds the next time.
    """
    log_dir = f"{out_dir}/loaded_files" if whole_files else f"{out_dir}/loaded_ranges"

    def load(batch: DataFrame, batch_id: int) -> None:
        if prepare is not None and not whole_files:
            batch = prepare(batch)
        # Read by several writes below; keep it rather than re-read the files.
        batch = batch.persist()
        loaded = read_log(spark, log_dir, FILES if whole_files else RANGES, batch, batch_id)
        new = batch
        if whole_files:
            new = batch if loaded is None else batch.join(loaded, "file_name", "left_anti")
            log, lines = new.select("file_name").distinct(), prepare(new)
        else:
            new = batch if loaded is None else not_in_ranges(batch, loaded)
            log, lines = line_ranges(new).persist(), new
            # Landing files of one batch may overlap; most don't, and need no shuffle of whole lines.
            if log.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] != new.count():
                lines = new.dropDuplicates(["file_name", "line_no"])
        lines = lines.persist()
        part = f"{BATCH_COL}={batch_id}"
        typed_sales(lines).write.mode("overwrite").parquet(f"{out_dir}/sales/{part}")
        quarantined_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine/{part}")
        # The log is written last: a line counts as loaded only once it is stored.
        log.write.mode("overwrite").parquet(f"{log_dir}/{part}")
        for df in (log, lines, batch):
            df.unpersist()

    return load


def incremental_sale_file_ingest(spark: SparkSession, source_dir: str, out_dir: str,
                                 checkpoint_dir: str, glob: str | None = None,
                                 max_files_per_batch: int | None = None,
                                 every: str | None = None):
    """Load newly arrived raw line files into the clean sales table.

    ``source_dir`` holds Parquet files of the raw line table; ``glob``
    optionally restricts which files of it are read. Without ``every`` it
    loads what has arrived and returns the clean table (all batches stored so
    far); with ``every`` it keeps running and returns the streaming query.
    """
    reader = spark.readStream.schema(SCHEMAS[SALE_FILE])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream
              .foreachBatch(_load_batch(spark, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    query = start(writer, every)
    return query if every else read_loaded_sales(spark, out_dir)


def incremental_upload_ingest(spark: SparkSession, landing_dir: str, out_dir: str,
                              checkpoint_dir: str, glob: str = "*.csv", sep: str = ",",
                              max_files_per_batch: int | None = None,
                              every: str | None = None):
    """Load newly arrived CSV upload files into the clean sales table.

    The landing folder is read as a text stream; inside each micro-batch the
    lines are numbered per file (``sources.delimited.number_lines``) and then
    loaded exactly like the raw line table: each upload file once, with the
    same typing, quarantine and restart safety. Without ``every`` it loads
    what has arrived and returns the clean table; with ``every`` it keeps
    running and returns the streaming query.
    """
    reader = spark.readStream.option("pathGlobFilter", glob)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = text_lines(reader.text(landing_dir), landing_dir)
    writer = (stream.writeStream
              .foreachBatch(_load_batch(spark, out_dir,
                                        prepare=lambda b: number_lines(b, sep=sep)))
              .option("checkpointLocation", checkpoint_dir))
    query = start(writer, every)
    return query if every else read_loaded_sales(spark, out_dir)


def incremental_upload_rows_ingest(spark: SparkSession, source_dir: str, out_dir: str,
                                   checkpoint_dir: str, max_files_per_batch: int | None = None,
                                   every: str | None = None):
    """Load uploads that arrive as rows of ``file_name`` and ``content``.

    Like :func:`incremental_upload_ingest`, for a landing table that holds one CSV
    file per row. A file is known by its whole name; delivered again, it adds nothing,
    even if it has changed.
    """
    reader = spark.readStream.schema("file_name STRING, content STRING")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(_load_batch(spark, out_dir, whole_files=True, prepare=lambda b: uploaded_lines(
                  b.dropDuplicates(["file_name"]))))
              .option("checkpointLocation", checkpoint_dir))
    query = start(writer, every)
    return query if every else read_loaded_sales(spark, out_dir)


def read_loaded_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean sales table built by the incremental loads."""
    return spark.read.parquet(f"{out_dir}/sales").drop(BATCH_COL)


# ---------------------------------------------------------------------------
# Loading usable lines into the sales document collection.

DOC_COLUMNS = ("_id", "date", "product", "category", "quantity", "price",
               "customer_id", "region", "total_value")


def usable_sale_documents(raw: DataFrame, load: str) -> DataFrame:
    """Clean lines with a date, quantity and price, shaped as sales documents.

    The id is ``load``, ten random hex digits that tell parallel loads apart, and
    fourteen for a row number that is unique within the load.
    """
    sales = typed_sales(raw).where(F.col("date").isNotNull()
                                   & F.col("quantity").isNotNull()
                                   & F.col("price").isNotNull())
    quantity = F.col("quantity").cast("bigint")
    price = F.col("price").cast("double")
    exact_total = (F.col("quantity") * F.col("price")).cast("double")
    return sales.select(
        F.format_string(f"{load}%014x", F.monotonically_increasing_id()).alias("_id"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "product", "category", quantity.alias("quantity"), price.alias("price"),
        "customer_id", "region",
        exact_total.alias("total_value"))


def sale_docs_load(spark: SparkSession, raw: DataFrame, collection_path: str,
                   fmt: str = "parquet") -> DataFrame:
    """Append the usable lines as documents; returns the documents appended."""
    load = uuid.uuid4().hex[:10]
    docs = usable_sale_documents(raw, load)
    write_collection(docs, collection_path, fmt)
    appended = read_collection(spark, collection_path, SCHEMAS[SALE_DOCS], fmt)
    return appended.where(F.col("_id").startswith(load))


SALE_COLUMNS = DOC_COLUMNS[1:-1]
COPIES = 100_000  # of one document, made at a time


def missing_sale_documents(docs: DataFrame, collection: DataFrame) -> DataFrame:
    """The documents that ``collection`` lacks, without ids.

    Sales pair one to one: of m equal sales in ``docs`` and n in the collection, m - n are missing.
    Neither ids nor totals matter. Both sides are counted in one grouping, so equal sales meet as
    counts, however many there are.
    """
    both = (docs.select(*SALE_COLUMNS, "total_value", F.lit(1).alias("n")).unionByName(
        collection.select(*SALE_COLUMNS, F.lit(None).cast("double").alias("total_value"), F.lit(-1).alias("n"))))
    blocks = F.sequence(F.lit(0), F.floor((F.col("missing") - 1) / COPIES))
    return (both.groupBy(*SALE_COLUMNS).agg(F.sum("n").alias("missing"), F.max("total_value").alias("total_value"))
            .where("missing > 0")
            .withColumn("block", F.explode(blocks))
            .withColumn("copy", F.explode(F.sequence(
                F.lit(1), F.least(F.lit(COPIES), F.col("missing") - F.col("block") * COPIES))))
            .select(*SALE_COLUMNS, "total_value"))


def sale_docs_sync(spark: SparkSession, raw: DataFrame, collection_path: str,
                   fmt: str = "parquet") -> DataFrame:
    """Append the usable lines that the collection lacks; returns the documents appended.

    A second run appends nothing, and a run after a stop only what is still missing.
    """
    load = uuid.uuid4().hex[:10]
    collection = read_collection(spark, collection_path, SCHEMAS[SALE_DOCS], fmt)
    missing = missing_sale_documents(usable_sale_documents(raw, load), collection)
    write_collection(missing.select(
        F.format_string(f"{load}%014x", F.monotonically_increasing_id()).alias("_id"), "*"), collection_path, fmt)
    appended = read_collection(spark, collection_path, SCHEMAS[SALE_DOCS], fmt)
    return appended.where(F.col("_id").startswith(load))
