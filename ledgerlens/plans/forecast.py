"""Forecasts that extend the revenue trend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parse import iso_date
from ledgerlens.operators.cleaning import sales_with_rev

PRIOR_WEEKS = 4  # weeks of even trade that a weekday's own figures are weighed against


def revenue_forecast(raw: DataFrame, start: dt.date | None = None, days: int = 30) -> DataFrame:
    """Per category and day from ``start`` on, the revenue to expect.

    It is the category's mean daily revenue before ``start``, days without sales
    included, times how the weekday fares over all categories (0.5 to 2). By default
    the forecast ends on the last day with sales, to be compared with them.
    """
    sales = (sales_with_rev(raw, "category", iso_date("date").alias("day"))
             .where("day IS NOT NULL"))
    daily = sales.groupBy("category", "day").agg(
        F.coalesce(F.sum("rev").cast("double"), F.lit(0.0)).alias("revenue"))
    ends = sales.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    begin = F.date_sub(ends["last"], days - 1) if start is None else F.lit(start)
    past = (daily.withColumn("start", begin).withColumn("first", ends["first"])
            .where("day < start")
            .groupBy("category", "start", "first", F.weekday("day").alias("weekday"))
            .agg(F.sum("revenue").alias("revenue")))  # seven rows a category

    length = F.datediff("start", "first")
    after_first = F.pmod(F.col("weekday") - F.weekday("first"), F.lit(7))
    occurred = F.floor((length - 1 - after_first) / 7) + 1  # how often before start
    mean = F.sum("revenue").over(Window.partitionBy(F.lit(0))) / length
    weekdays = (past.groupBy("weekday", "start", "first").agg(F.sum("revenue").alias("revenue"))
                .select("weekday", F.coalesce(F.try_divide("revenue", mean), occurred)
                        .alias("mean_days")))  # its revenue, in mean days
    factor = (F.coalesce("mean_days", F.lit(0)) + PRIOR_WEEKS) / (occurred + PRIOR_WEEKS)
    return (past.groupBy("category", "start", "first").agg(F.sum("revenue").alias("revenue"))
            .select("category", "start", "first", (F.col("revenue") / length).alias("level"),
                    F.explode(F.sequence("start", F.date_add("start", days - 1))).alias("day"))
            .withColumn("weekday", F.weekday("day")).join(weekdays, "weekday", "left")
            .select("category", "day", (F.col("level") * F.least(
                F.greatest(factor, F.lit(0.5)), F.lit(2.0))).alias("forecast_revenue")))
