"""File-system checks through Hadoop, so they work for any cluster storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(jpath)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies directly in a folder; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return [f.getPath().getName() for f in
            jpath.getFileSystem(sc._jsc.hadoopConfiguration()).listStatus(jpath)]
