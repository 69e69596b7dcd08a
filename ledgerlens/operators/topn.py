"""Top-n selections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows in ``order``.

    Planned as TakeOrderedAndProject: each partition keeps its own top ``n``
    and only those rows meet in one task, so no full sort or shuffle happens.
    """
    return df.orderBy(*order).limit(n)


def since_latest_minutes(df: DataFrame, n: int, time_col: str) -> DataFrame:
    """The rows from the ``n``-th latest minute that has any rows on.

    These hold the ``n`` latest distinct rows, whatever copies there are. Rows
    are summed up by minute before anything is shuffled.
    """
    minute = F.floor(F.unix_micros(time_col) / 60_000_000)
    latest = (df.where(F.col(time_col).isNotNull()).select(minute.alias("minute")).distinct()
              .orderBy(F.col("minute").desc()).limit(n))
    first = latest.agg(F.min("minute").alias("first_minute"))
    return (df.join(F.broadcast(first), minute >= F.col("first_minute"))  # one row
              .drop("first_minute"))
