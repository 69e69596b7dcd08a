"""Stored reports: folders of comma-separated part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.sources.collections import _as_struct


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",") -> None:
    """Replace the folder at ``path`` with the rows of ``df`` as CSV.

    Dates are written ``yyyy-MM-dd`` and timestamps in ISO form so that
    ``read_report`` gets back the same values. Text is written exactly:
    Spark's CSV writer trims surrounding spaces unless told not to.
    """
    (df.write.mode("overwrite")
       .option("header", str(header).lower())
       .option("sep", sep)
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .option("escape", '"')
       .option("dateFormat", "yyyy-MM-dd")
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
       .csv(path))


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Headerless delimited text output, replacing earlier output."""
    write_csv(df, path, header=False, sep=sep)


def read_report(spark: SparkSession, path: str, schema: str | StructType,
                header: bool = False, sep: str = ",") -> DataFrame:
    """Read a stored report back from all its part files with a given schema.

    Text may hold line breaks, so a part file is read by one task. A field
    without any text is null, a quoted one without text is empty.
    """
    return (spark.read.schema(_as_struct(schema))
            .option("header", str(header).lower())
            .option("sep", sep)
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("escape", '"')
            .option("multiLine", "true")
            .option("mode", "PERMISSIVE")
            .option("nullValue", "\0")  # stands for a missing field inside the parser
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .csv(path))
