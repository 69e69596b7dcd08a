"""How customers buy: retention by cohort, products bought together, scores, clean profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parse import is_iso_date, iso_date
from ledgerlens.functions.text import nfc
from ledgerlens.operators.cleaning import sales_with_rev


def customer_retention(raw: DataFrame) -> DataFrame:
    """Per month of first purchase, the customers who buy again in each later month.

    A customer's months are one small array, since the calendar bounds them, so
    the lines are shuffled once. Months without active customers have a row too.
    """
    months = (raw.select("customer_id", F.trunc(iso_date("date"), "month").alias("month"))
              .where("customer_id IS NOT NULL AND month IS NOT NULL")
              .groupBy("customer_id").agg(F.collect_set("month").alias("months")))
    active = (months.select(F.array_min("months").alias("cohort_month"),
                            F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count("*").alias("n")))
    cohorts = (active.groupBy("cohort_month")
               .agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("active"),
                    F.max("month").alias("last"))
               .withColumn("last", F.max("last").over(Window.partitionBy(F.lit(0)))))
    size = F.col("active")[F.col("cohort_month")]
    return (cohorts.select("cohort_month", "active", size.alias("cohort_size"), F.explode(
                F.sequence("cohort_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
            .select("cohort_month",
                    F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                    "cohort_size",
                    F.coalesce(F.col("active")[F.col("month")], F.lit(0)).alias("active_customers"))
            .withColumn("retention", F.col("active_customers") / F.col("cohort_size")))


def products_bought_together(raw: DataFrame) -> DataFrame:
    """Pairs of products that share a basket (a customer's day), with their lift."""
    items = raw.where(F.col("customer_id").isNotNull() & F.col("product").isNotNull()
                      & is_iso_date("date")).select("customer_id", "date", "product").distinct()
    baskets = items.groupBy("product").agg(F.count("*").alias("n"))
    everything = items.select("customer_id", "date").distinct().agg(F.count("*")).scalar()
    pairs = (items.withColumnRenamed("product", "product_a")
             .join(items.withColumnRenamed("product", "product_b"), ["customer_id", "date"])
             .where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_together")))
    return (pairs.join(baskets.toDF("product_a", "baskets_a"), "product_a")
            .join(baskets.toDF("product_b", "baskets_b"), "product_b")
            .select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b",
                    (F.col("baskets_together").cast("double") * everything
                     / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))


def _text(c) -> F.Column:
    """A text without surrounding spaces; null if nothing is left."""
    return F.nullif(F.trim(c), F.lit(""))


def customer_docs_clean(customers: DataFrame) -> DataFrame:
    """Customers with one spelling per city, lower-case emails and possible ages only.

    A city takes its most frequent spelling (Unicode NFC, trimmed), the first in
    code-point order among equals. Only distinct spellings are normalised.
    """
    stored = (customers.where("city IS NOT NULL").groupBy("city").agg(F.count("*").alias("n"))
              .select("city", "n", _text(nfc("city")).alias("spelling")))
    best = (stored.where("spelling IS NOT NULL")
            .groupBy("spelling").agg(F.sum("n").alias("n"))
            .groupBy(F.lower("spelling").alias("key"))
            .agg(F.min(F.struct(-F.col("n"), "spelling")).alias("first")))
    cities = stored.join(best, F.lower("spelling") == F.col("key")).select(
        "city", F.col("first.spelling").alias("clean_city"))
    return customers.join(cities, "city", "left").select(
        F.col("_id").alias("customer_id"), "name",
        F.lower(_text(F.col("email"))).alias("email"),
        F.when(F.col("age").between(1, 120), F.col("age")).cast("int").alias("age"),
        F.col("clean_city").alias("city"))


SCORES = 5
SLICES = 200  # ranges of values that are ranked apart from each other


def _score_limits(measures: DataFrame) -> DataFrame:
    """One row: per column an array of the values that a customer has to exceed for each further score.

    The k-th limit is the exact value below or at which k fifths of the customers are. Equal values are
    counted first; then they are ranked in slices of about equal size, so no task ranks all of them.
    """
    columns = measures.columns
    values = (measures.select(F.explode(F.array(*(
                  F.struct(F.lit(c).alias("measure"), F.col(c).cast("decimal(38,2)").alias("value"))
                  for c in columns))).alias("m")).select("m.*")
              .groupBy("measure", "value").agg(F.count("*").alias("n")))
    ends = values.groupBy("measure").agg(F.percentile_approx(
        "value", [i / SLICES for i in range(1, SLICES)]).alias("ends"))
    sliced = values.join(F.broadcast(ends), "measure").select(
        "measure", "value", "n", F.size(F.filter("ends", lambda e: e < F.col("value"))).alias("slice"))
    in_order = Window.partitionBy("measure").orderBy("slice")
    before = (sliced.groupBy("measure", "slice").agg(F.sum("n").alias("n"))
              .select("measure", "slice", (F.sum("n").over(in_order) - F.col("n")).alias("before"),
                      F.sum("n").over(Window.partitionBy("measure")).alias("everyone")))
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy("measure", "slice").orderBy("value"))
    wanted = F.floor((F.col("k") * F.col("everyone") + SCORES - 1) / SCORES)
    limits = (sliced.join(F.broadcast(before), ["measure", "slice"])
              .select("measure", "value", "n", "everyone", up_to.alias("up_to"))
              .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(SCORES - 1))))
              .where((wanted <= F.col("up_to")) & (wanted > F.col("up_to") - F.col("n"))))
    return limits.agg(*(F.collect_list(F.when(F.col("measure") == c, F.col("value"))).alias(c)
                        for c in columns))


def _score(limits: str, value: Column) -> Column:
    return F.size(F.filter(limits, lambda limit: limit < value)) + 1


def customer_rfm_scores(raw: DataFrame) -> DataFrame:
    """Customers scored from 1 to 5 by how recently, how often and for how much they bought.

    A score is one more than the fifths of all customers with a lower value, rounded down, so equal
    customers get equal scores and 5 is best. Lines without a customer or a real date don't count.
    """
    customers = (sales_with_rev(raw, "customer_id", iso_date("date").alias("day"))
                 .where("customer_id IS NOT NULL AND day IS NOT NULL")
                 .groupBy("customer_id")
                 .agg(F.max("day").alias("last_purchase"), F.count("*").alias("purchases"),
                      F.coalesce(F.sum("rev"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))
    measures = {"recency_score": F.unix_date("last_purchase"), "frequency_score": F.col("purchases"),
                "revenue_score": F.col("revenue")}
    limits = _score_limits(customers.select(*(v.alias(c) for c, v in measures.items())))
    # The limits are a single row.
    return customers.crossJoin(F.broadcast(limits)).select(
        *customers.columns,
        *(_score(c, v).alias(c) for c, v in measures.items()))
