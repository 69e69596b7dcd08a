"""Delimited sales files.

``read_sale_lines`` turns uploaded comma-separated files into the raw line
table (``file_name``, ``line_no`` and the seven text fields) without a driver
pass and without sorting the text: lines are numbered per file from their
position in their input split plus the line counts of the earlier splits of
the same file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import SALE_FILE_FIELDS


MOST_FIELDS = 20_000  # what Spark's CSV parser takes by default, a little less


def first_fields(line: F.Column, count: int, sep: str = ",") -> F.Column:
    """``line``, cut after ``count`` fields if it has more than the CSV parser takes."""
    comma = re.escape(sep)
    field = f'(?:"[^"]*+(?:""[^"]*+)*+"|[^{comma}]*+)'
    seps = F.length(line) - F.length(F.replace(line, F.lit(sep), F.lit("")))
    return F.when(seps >= MOST_FIELDS * len(sep),
                  F.regexp_extract(line, f"^{field}(?:{comma}{field}){{0,{count - 1}}}", 0)).otherwise(line)


def split_fields(line: F.Column, fields=SALE_FILE_FIELDS, sep: str = ",") -> list:
    """The positional fields of one delimited line, parsed by Spark's CSV
    parser: quoted fields may hold the separator, surrounding spaces are
    kept, empty fields are null, missing trailing fields are null and extra
    fields are ignored."""
    schema = ", ".join(f"`{name}` STRING" for name in fields)
    parsed = F.from_csv(first_fields(line, len(fields), sep), schema, {"sep": sep, "mode": "PERMISSIVE",
                                       "ignoreLeadingWhiteSpace": "false",
                                       "ignoreTrailingWhiteSpace": "false"})
    return [F.col("_fields")[name].alias(name) for name in fields], parsed


def text_lines(reader_df: DataFrame, root: str) -> DataFrame:
    """The lines of a text read with the file and split each came from.

    A file is named by its place below ``root``, the folder read, so that equal
    base names in different folders stay apart; if ``root`` is a pattern, by its
    whole path.
    """
    root = re.sub("^[A-Za-z0-9]+:(//[^/]*)?", "", root).rstrip("/")
    path, base = F.col("_metadata.file_path"), F.col("_metadata.file_name")
    folder = F.regexp_replace(F.substring_index(path, f"{root}/", -1), "[^/]+$", "")
    return reader_df.select(F.col("value"),
                            F.when(path.endswith(root), base).otherwise(F.concat(folder, base))
                            .alias("file_name"),
                            F.col("_metadata.file_block_start").alias("split_start"))


def number_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Turn text lines (``value``, ``file_name``, ``split_start``) into the raw
    line table with per-file line numbers.

    Lines are numbered without sorting or shuffling the text. One task reads
    each input split from start to end, so within a split
    ``monotonically_increasing_id`` is consecutive and a line's position in
    the split is its id minus the split's first id. A small table with one
    row per split (line count and first id, map-side aggregated) gives each
    split the number of lines in the earlier splits of its file.
    """
    raw = lines.withColumn("row_id", F.monotonically_increasing_id())
    earlier = (Window.partitionBy("file_name").orderBy("split_start")
               .rowsBetween(Window.unboundedPreceding, -1))
    splits = (raw.groupBy("file_name", "split_start")
              .agg(F.count("*").alias("n"), F.min("row_id").alias("first_id"))
              .select("file_name", "split_start", "first_id",
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    joined = raw.join(splits, ["file_name", "split_start"])
    line_no = F.col("offset") + F.col("row_id") - F.col("first_id") + F.lit(1)
    fields, parsed = split_fields(F.col("value"), sep=sep)
    return (joined.select("file_name", line_no.cast("bigint").alias("line_no"),
                          parsed.alias("_fields"))
            .select("file_name", "line_no", *fields))


def read_sale_lines(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read uploaded sales files as the raw line table.

    Every physical line is kept (headers and empty lines included) so that
    line numbers match the file. ``file_name`` is the file's place below ``path``.
    """
    return number_lines(text_lines(spark.read.text(path), path), sep=sep)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Header names and inferred types, as a header-and-inference read does.

    This costs an extra pass over the files; production jobs should declare
    the schema instead (see ``infer_sale_file_schema`` for a distributed
    inference over the raw line table).
    """
    return spark.read.csv(path, header=True, inferSchema=True, sep=sep)


def uploaded_lines(uploads: DataFrame) -> DataFrame:
    """The raw line table of uploads given as ``file_name`` and ``content``.

    Lines end at LF, CR LF or CR. Blank lines are counted but give no row; a
    byte order mark is dropped; empty fields are null, quoted or not.
    """
    text = F.regexp_replace(F.col("content").cast("string"), "^\\x{FEFF}", "")
    lines = uploads.select("file_name", F.posexplode(F.split(text, "\\r\\n|\\n|\\r"))
                           .alias("at", "line")).where(F.col("line").rlike("\\S"))
    parsed = F.from_csv(first_fields(F.col("line"), len(SALE_FILE_FIELDS)), ", ".join(f"`{c}` STRING" for c in SALE_FILE_FIELDS), {
        "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return (lines.select("file_name", (F.col("at") + 1).cast("bigint").alias("line_no"),
                         parsed.alias("f"))
            .select("file_name", "line_no",
                    *(F.nullif(F.col(f"f.{c}"), F.lit("")).alias(c) for c in SALE_FILE_FIELDS)))
