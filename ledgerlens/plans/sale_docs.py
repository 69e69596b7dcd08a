"""Reports over the sales and customer document collections.

Document reports use the stored ``total_value`` as it is, never recomputed.
Every document counts, including sales inserted twice under a new ``_id``.
Customer joins match ``customer_id`` to the customer ``_id`` exactly; a null
code never matches. Where a join result is aggregated, the sales side is
aggregated per customer first, so a wholesale customer holding a large share
of the documents becomes one row before any shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import mean_of, money
from ledgerlens.functions.parse import iso_date
from ledgerlens.functions.text import canonical_text
from ledgerlens.operators.copies import copy_sets

DEFAULT_MIN_AGE = 25
DOC_FIELDS = ("date", "product", "category", "quantity", "price",
              "customer_id", "region", "total_value")


def category_revenue(docs: DataFrame) -> DataFrame:
    """Per category: documents, units, stored revenue and mean unit price."""
    return (docs.groupBy("category")
            .agg(F.count("*").alias("total_orders"),
                 F.sum("quantity").alias("total_quantity"),
                 F.sum("total_value").alias("total_revenue"),
                 F.avg("price").alias("avg_price")))


def regional_order_value(docs: DataFrame) -> DataFrame:
    """Per region text: documents, stored revenue and mean stored order value."""
    return (docs.groupBy("region")
            .agg(F.count("*").alias("orders_count"),
                 F.sum("total_value").alias("total_revenue"),
                 F.avg("total_value").alias("avg_order_value")))


def doc_category_totals(docs: DataFrame) -> DataFrame:
    """Per category: number of documents and stored revenue."""
    return (docs.groupBy("category")
            .agg(F.count("*").alias("mongo_orders"),
                 F.sum("total_value").alias("mongo_revenue")))


def _customer_side(customers: DataFrame, *cols: str) -> DataFrame:
    return customers.select(F.col("_id").alias("customer_id"), *cols)


def sales_with_customers(docs: DataFrame, customers: DataFrame) -> DataFrame:
    """Each sale document with the customer who made it (unmatched dropped).

    A row-level equi-join: Spark broadcasts the customer side when its
    measured size allows and otherwise sort-merge joins, with AQE splitting a
    skewed customer partition across tasks.
    """
    sales = docs.where(F.col("customer_id").isNotNull()).select(
        F.col("_id").alias("sale_id"), "date", "product", "quantity", "price",
        "customer_id")
    return (sales.join(_customer_side(customers, "name", "email", "city"),
                       "customer_id")
            .select("sale_id", "date", "product", "quantity", "price",
                    "name", "email", "city"))


def _sales_per_customer(docs: DataFrame) -> DataFrame:
    return (docs.groupBy("customer_id")
            .agg(F.count("*").alias("n"),
                 F.sum("total_value").alias("revenue"),
                 F.count("total_value").alias("n_valued")))


def city_revenue(docs: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer city: matched documents and stored revenue, highest first."""
    per_customer = _sales_per_customer(docs.where(F.col("customer_id").isNotNull()))
    matched = per_customer.join(_customer_side(customers, "city"), "customer_id")
    return (matched.groupBy("city")
            .agg(F.sum("n").alias("total_orders"),
                 # null when no matched document of the city has a stored total
                 F.when(F.sum("n_valued") > 0, F.sum("revenue")).alias("city_revenue"))
            .orderBy(F.col("city_revenue").desc_nulls_last(),
                     F.col("city").asc_nulls_last()))


def unmatched_sale_customers(docs: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer codes of sales with no customer document (null code included)."""
    per_customer = _sales_per_customer(docs)
    known = customers.select(F.col("_id").alias("customer_id"))
    unmatched = per_customer.join(known, "customer_id", "left_anti")
    return unmatched.select(
        "customer_id", F.col("n").alias("sale_count"),
        F.when(F.col("n_valued") > 0, F.col("revenue")).alias("revenue"))


def customers_older_than(customers: DataFrame, age: int = DEFAULT_MIN_AGE) -> DataFrame:
    """Customer documents whose age is strictly greater than ``age``."""
    return (customers.where(F.col("age") > F.lit(age))
            .select(F.col("_id").alias("customer_id"), "name", "age"))


def average_customer_age(customers: DataFrame) -> DataFrame:
    """Mean of the stored ages (implausible ones included); one row."""
    return customers.agg(mean_of("age").alias("average_age"))


def normalize_sale_docs(docs: DataFrame, *others: str) -> DataFrame:
    """Documents with typed columns: real dates, INT quantity, exact cents; ``others`` are kept as they are."""
    return docs.select(
        F.col("_id").alias("sale_id"),
        iso_date("date").alias("date"),
        "product", "category",
        F.col("quantity").try_cast("int").alias("quantity"),
        money("price").alias("price"),
        "customer_id", "region",
        money("total_value").alias("total_value"), *others)


MISMATCH_TOLERANCE = 0.005


def stored_total_mismatch(docs: DataFrame, tolerance: float = MISMATCH_TOLERANCE) -> DataFrame:
    """Documents whose stored total differs from quantity x price by more than
    ``tolerance`` (half a cent by default)."""
    computed = F.col("quantity").cast("double") * F.col("price")
    rows = docs.where(F.col("quantity").isNotNull() & F.col("price").isNotNull()
                      & F.col("total_value").isNotNull())
    return (rows.select(F.col("_id").alias("sale_id"), "quantity", "price",
                        "total_value", computed.alias("computed_value"))
            .withColumn("difference", F.col("total_value") - F.col("computed_value"))
            .where(F.abs(F.col("difference")) > F.lit(tolerance)))


def duplicate_sale_docs(docs: DataFrame) -> DataFrame:
    """Sets of documents that agree in every field but ``_id``."""
    sets = copy_sets(docs, list(DOC_FIELDS), "_id", "first_id")
    return sets.select("first_id", "copies", *DOC_FIELDS)


def city_spelling_variants(customers: DataFrame) -> DataFrame:
    """Customer cities spelled more than one way.

    City text arrives with case, surrounding-space and Unicode-form (NFC and
    NFD) variants, which city reports keep apart. The collection is first
    reduced to its distinct spellings with their customer counts (map-side
    combined), and only those few rows are normalised. One row per canonical
    city (NFC, trimmed, lower case) with two or more spellings: the number of
    spellings, the customers and the spellings in code-point order.
    """
    spellings = (customers.where(F.col("city").isNotNull())
                 .groupBy("city").agg(F.count("*").alias("n"))
                 .withColumn("canonical_city", canonical_text("city")))
    return (spellings.groupBy("canonical_city")
            .agg(F.count("*").alias("spellings"), F.sum("n").alias("customers"),
                 F.array_sort(F.collect_list("city")).alias("variants"))
            .where(F.col("spellings") >= 2))
