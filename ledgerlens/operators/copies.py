"""Copy detection and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def copy_sets(df: DataFrame, same_cols: list[str], id_col: str,
              first_name: str) -> DataFrame:
    """Sets of two or more rows that agree in ``same_cols`` (null equals null).

    One row per set with the shared values, ``copies`` (the set size) and the
    smallest ``id_col``. Rows are dealt out by id and grouped there before the
    groups are brought together: a task holds few groups however many rows one
    stored file packs, and a key held by many rows never travels as a whole group.
    """
    return (df.repartition(id_col).groupBy(*same_cols)
              .agg(F.min(id_col).alias(first_name), F.count("*").alias("copies"))
              .where(F.col("copies") >= 2))


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key value, for tables whose rows equal in ``key`` are copies."""
    return df.dropDuplicates([key])
