"""Share of a total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_share(grouped: DataFrame, value_col: str, share_col: str) -> DataFrame:
    """Adds ``value / total`` as DOUBLE, null when the total is zero or null.

    The total is a scalar subquery over the grouped table: Spark computes it
    once and inlines it, so no join or single-partition window is needed.
    """
    total = grouped.agg(F.sum(value_col)).scalar()
    share = F.try_divide(F.col(value_col).cast("double"), total.cast("double"))
    return grouped.withColumn(
        share_col, F.when(total.cast("double") != 0, share))
