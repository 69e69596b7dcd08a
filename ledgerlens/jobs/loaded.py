"""The log of what an incremental load has stored, so that nothing is loaded twice.

Lines are remembered as ranges of line numbers, not one by one: an upload file
that arrived whole is one row per 65,536 lines, whatever its size, and pieces of
a file that arrive in any order each add a range. A batch looks up only the part
of the log between its own first and last file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.paths import path_exists

BATCH_COL = "load_batch"
BLOCK = 1 << 16  # no range crosses a multiple of this, so that hot files are spread over tasks
RANGES = "file_name STRING, block BIGINT, first BIGINT, last BIGINT"
FILES = "file_name STRING"


def line_ranges(lines: DataFrame) -> DataFrame:
    """The lines (``file_name``, ``line_no``) as ranges without gaps."""
    block = F.floor(F.col("line_no") / BLOCK).alias("block")
    order = Window.partitionBy("file_name", "block").orderBy("line_no")
    return (lines.select("file_name", block, "line_no").distinct()
            .withColumn("island", F.col("line_no") - F.row_number().over(order))
            .groupBy("file_name", "block", "island")
            .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
            .select("file_name", "block", "first", "last"))


def not_in_ranges(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose line lies in none of the ``ranges``."""
    line = F.col("l.line_no")
    return lines.alias("l").join(
        ranges.alias("r"),
        (F.col("l.file_name") == F.col("r.file_name")) & (F.floor(line / BLOCK) == F.col("r.block"))
        & line.between(F.col("r.first"), F.col("r.last")), "left_anti")


def read_log(spark: SparkSession, log_dir: str, schema: str, batch: DataFrame, batch_id: int) -> DataFrame | None:
    """What earlier batches logged about the files of ``batch``, or None if there is no log yet."""
    if not path_exists(spark, log_dir):
        return None
    names = batch.agg(F.min("file_name").alias("a"), F.max("file_name").alias("b")).first()
    return (spark.read.schema(f"{schema}, {BATCH_COL} BIGINT").parquet(log_dir)
            .where(F.col("file_name").between(names.a, names.b) & (F.col(BATCH_COL) != batch_id))
            .drop(BATCH_COL))
