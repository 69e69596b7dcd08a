"""Reports over the delimited sales file.

Every report reads the raw line table (``file_name``, ``line_no`` and seven
text fields). Clean rows are the lines that are not headers and carry a date
text; quantity and price are typed strictly (see ``ledgerlens.functions``),
``rev`` is quantity x price. Keys are used exactly as stored, a null key is its
own group and repeated lines all count. Aggregations are algebraic, so Spark
combines them map-side and a hot key (one wholesale customer holds several
percent of the lines) never reaches the shuffle as a whole group.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import mean_of
from ledgerlens.functions.parse import (
    SIGNED_INTEGER_TEXT,
    is_decimal_number_text,
    is_iso_date,
    iso_date,
)
from ledgerlens.operators.cleaning import (
    data_lines,
    quarantined_lines,
    sales_with_rev,
    typed_sales,
)
from ledgerlens.operators.copies import copy_sets
from ledgerlens.operators.shares import with_share
from ledgerlens.operators.topn import top_n
from ledgerlens.sources.tables import SALE_FILE_FIELDS

DEFAULT_TOP_K = 5
DEFAULT_HIGH_VALUE = 1000
DEFAULT_VALUABLE = 1500


def clean_sales(raw: DataFrame) -> DataFrame:
    """The clean, typed sales table (one row per usable line)."""
    return typed_sales(raw)


def category_summary(raw: DataFrame) -> DataFrame:
    """Per category: sales, units and plain (unweighted) mean unit price."""
    return (sales_with_rev(raw, "category").groupBy("category")
            .agg(F.count("*").alias("total_orders"),
                 F.sum("quantity").alias("total_quantity"),
                 mean_of("price").alias("avg_price")))


def top_products(raw: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` products with the most units; ties by product name."""
    totals = (sales_with_rev(raw, "product").groupBy("product")
              .agg(F.sum("quantity").alias("total_sold")))
    return top_n(totals, k, F.col("total_sold").desc_nulls_last(),
                 F.col("product").asc_nulls_last())


def regional_summary(raw: DataFrame) -> DataFrame:
    """Per region text: sales and revenue."""
    return (sales_with_rev(raw, "region").groupBy("region")
            .agg(F.count("*").alias("orders_count"),
                 F.sum("rev").alias("total_revenue")))


def high_value_sales(raw: DataFrame, threshold=DEFAULT_HIGH_VALUE) -> DataFrame:
    """Lines whose value is strictly above ``threshold``; no total is added."""
    lines = sales_with_rev(raw, "file_name", "line_no", "date", "product",
                           "category", "customer_id", "region")
    return (lines.where(F.col("rev") > F.lit(threshold))
            .select("file_name", "line_no", "date", "product", "category",
                    "quantity", "price", "customer_id", "region"))


def month_key(date_text: str = "date"):
    """First seven characters of the date text (the whole text if shorter)."""
    return F.substring(F.col(date_text), 1, 7)


def monthly_summary(raw: DataFrame) -> DataFrame:
    """Per month text: sales, revenue and mean line value."""
    return (sales_with_rev(raw, month_key().alias("month")).groupBy("month")
            .agg(F.count("*").alias("total_transactions"),
                 F.sum("rev").alias("monthly_revenue"),
                 mean_of("rev").alias("avg_transaction_value")))


def customer_summary(raw: DataFrame) -> DataFrame:
    """Per customer code: purchases (lines) and lifetime value."""
    return (sales_with_rev(raw, "customer_id").groupBy("customer_id")
            .agg(F.count("*").alias("purchase_frequency"),
                 F.sum("rev").alias("customer_lifetime_value")))


def valuable_customers(raw: DataFrame, threshold=DEFAULT_VALUABLE) -> DataFrame:
    """Customers whose lifetime value is strictly above ``threshold``."""
    return customer_summary(raw).where(
        F.col("customer_lifetime_value") > F.lit(threshold))


def valuable_customer_profiles(raw: DataFrame, customers: DataFrame,
                               threshold=DEFAULT_VALUABLE) -> DataFrame:
    """Valuable customers with their profile (null fields when none exists).

    The sales side is aggregated to one row per customer before the join, so
    the join sees no hot key.
    """
    valuable = valuable_customers(raw, threshold).where(F.col("customer_id").isNotNull())
    profiles = customers.select(F.col("_id").alias("customer_id"),
                                "name", "email", "age", "city")
    return valuable.join(profiles, "customer_id", "left")


def category_price_summary(raw: DataFrame) -> DataFrame:
    """Per category: sales, units, mean and highest price; busiest first."""
    return (sales_with_rev(raw, "category").groupBy("category")
            .agg(F.count("*").alias("total_orders"),
                 F.sum("quantity").alias("total_quantity"),
                 mean_of("price").alias("avg_price"),
                 F.max("price").alias("max_price"))
            .orderBy(F.col("total_orders").desc(), F.col("category").asc_nulls_last()))


# Regional revenue as SQL over the clean sales view.
REGION_REVENUE_SQL = """
SELECT region,
       COUNT(*) AS order_count,
       SUM(quantity * price) AS total_revenue
FROM {sales}
GROUP BY region
ORDER BY total_revenue DESC NULLS LAST, region ASC NULLS LAST
"""


def region_revenue_sql(raw: DataFrame) -> DataFrame:
    """Per region, as a SQL report over the clean sales: highest revenue first."""
    sales = sales_with_rev(raw, "region")
    return raw.sparkSession.sql(REGION_REVENUE_SQL, sales=sales)


def category_share(raw: DataFrame) -> DataFrame:
    """Each category's revenue and its share of the total revenue."""
    grouped = (sales_with_rev(raw, "category").groupBy("category")
               .agg(F.coalesce(F.sum("rev"), F.lit(0).cast("decimal(38,2)"))
                    .alias("revenue")))
    return with_share(grouped, "revenue", "revenue_share")


def region_share(raw: DataFrame) -> DataFrame:
    """Each region's revenue and its share of the total revenue."""
    grouped = (sales_with_rev(raw, "region").groupBy("region")
               .agg(F.coalesce(F.sum("rev"), F.lit(0).cast("decimal(38,2)"))
                    .alias("revenue")))
    return with_share(grouped, "revenue", "revenue_share")


def revenue_trend(raw: DataFrame, grain: str = "day") -> DataFrame:
    """Revenue per day or month over rows with a real date, ascending."""
    if grain not in ("day", "month"):
        raise ValueError("grain must be 'day' or 'month'")
    day = iso_date("date")
    period = day if grain == "day" else F.trunc(day, "month")
    rows = sales_with_rev(raw, period.alias("period")).where(F.col("period").isNotNull())
    return (rows.groupBy("period").agg(F.sum("rev").alias("revenue"))
            .orderBy("period"))


CUBE_DIMENSIONS = ("month", "category", "region")


def sales_cube(raw: DataFrame) -> DataFrame:
    """Sales, revenue and customers by month, category and region, with every subtotal.

    ``level`` names the dimensions of a row, since a category may itself be null. Lines are summed up
    per customer and combination first, which leaves few rows of even the busiest customer. These are
    dealt out by customer: each task makes all levels of its own customers, and only totals leave it.
    """
    month = F.trunc(iso_date("date"), "month").alias("month")
    lines = sales_with_rev(raw, month, "category", "region", "customer_id").where("month IS NOT NULL")
    levels = F.array(*(
        F.struct(F.lit(",".join(kept) or "all").alias("level"),
                 *(F.when(F.lit(c in kept), F.col(c)).alias(c) for c in CUBE_DIMENSIONS))
        for size in range(len(CUBE_DIMENSIONS) + 1) for kept in combinations(CUBE_DIMENSIONS, size)))
    keys = [*CUBE_DIMENSIONS, "customer_id"]
    tasks = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (lines.repartition(tasks, *keys).groupBy(*keys)
            .agg(F.count("*").alias("n"), F.sum("rev").alias("rev"))
            .repartition(tasks, "customer_id")
            .select(F.explode(levels).alias("group"), "customer_id", "n", "rev")
            .select("group.*", "customer_id", "n", "rev")
            .groupBy("level", *keys).agg(F.sum("n").alias("n"), F.sum("rev").alias("rev"))
            .groupBy("level", *CUBE_DIMENSIONS)
            .agg(F.sum("n").alias("sales"), F.sum("rev").cast("decimal(38,2)").alias("revenue"),
                 F.count("customer_id").alias("customers")))


def sale_file_quarantine(raw: DataFrame) -> DataFrame:
    """Unusable lines, each with the first reason that applies."""
    return quarantined_lines(raw)


def duplicate_sale_lines(raw: DataFrame) -> DataFrame:
    """Sets of data lines of one file that agree in all seven text fields."""
    sets = copy_sets(data_lines(raw), ["file_name", *SALE_FILE_FIELDS],
                     "line_no", "first_line")
    return sets.select("file_name", "first_line", "copies", *SALE_FILE_FIELDS)


# Candidate types in inference order, each with its bit in a value's mask.
_INFERENCE_ORDER = (("INT", 1), ("BIGINT", 2), ("DOUBLE", 4), ("DATE", 8))


def _type_mask(text) -> F.Column:
    """Bitmask of the candidate types a non-null text satisfies."""
    digits = text.rlike(SIGNED_INTEGER_TEXT)
    int32 = digits & text.try_cast("INT").isNotNull()
    int64 = digits & text.try_cast("BIGINT").isNotNull()
    return (F.when(int32, 1).otherwise(0)
            + F.when(int64, 2).otherwise(0)
            + F.when(is_decimal_number_text(text), 4).otherwise(0)
            + F.when(is_iso_date(text), 8).otherwise(0))


def infer_sale_file_schema(raw: DataFrame) -> DataFrame:
    """A type for each of the seven fields, inferred from all their values.

    Values are every line except line 1 of each file; nulls are ignored. The
    type is the first of INT, BIGINT, DOUBLE, DATE that every value satisfies,
    else STRING. Each value gets a bitmask of the types it satisfies; one
    aggregation pass ANDs the masks per field (map-side combined), so the
    first bit left standing names the type. The result is unpivoted into
    seven rows.
    """
    values = raw.where(F.col("line_no") != 1)
    masks = values.select(*[
        F.when(F.col(name).isNotNull(), _type_mask(F.col(name))).alias(name)
        for name in SALE_FILE_FIELDS])
    # bit_and skips nulls; a field with no value at all stays null (STRING).
    flags = masks.agg(*[F.bit_and(name).alias(name) for name in SALE_FILE_FIELDS])
    rows = []
    for position, name in enumerate(SALE_FILE_FIELDS, start=1):
        chosen = F.lit("STRING")
        for type_name, bit in reversed(_INFERENCE_ORDER):
            chosen = F.when(F.coalesce(F.col(name), F.lit(0)).bitwiseAND(bit) != 0,
                            F.lit(type_name)).otherwise(chosen)
        rows.append(F.struct(F.lit(position).alias("position"),
                             F.lit(name).alias("column_name"),
                             chosen.alias("inferred_type")))
    return flags.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def region_spelling_variants(raw: DataFrame) -> DataFrame:
    """Regions of the sales file spelled more than one way.

    Region text arrives with case and surrounding-space variants ('North',
    'north', ' North '), which the regional reports keep apart. One row per
    canonical region (trimmed, lower case) that has two or more spellings
    among clean lines: the number of spellings, the clean lines and the
    spellings themselves in code-point order, for fixing upstream or mapping.
    """
    lines = sales_with_rev(raw, "region").where(F.col("region").isNotNull())
    spellings = (lines.groupBy("region").agg(F.count("*").alias("n"))
                 .withColumn("canonical_region", F.lower(F.trim("region"))))
    return (spellings.groupBy("canonical_region")
            .agg(F.count("*").alias("spellings"), F.sum("n").alias("lines"),
                 F.array_sort(F.collect_list("region")).alias("variants"))
            .where(F.col("spellings") >= 2))


def monthly_category_revenue(raw: DataFrame) -> DataFrame:
    """Sales and revenue per calendar month and category, for a stacked trend.

    Only lines whose date text is a real ``yyyy-MM-dd`` day take part (a
    malformed date has no month); ``month`` is the first day of the month.
    One row per month and category text with such a line, ordered by month
    then category.
    """
    month = F.trunc(iso_date("date"), "month")
    rows = sales_with_rev(raw, month.alias("month"), "category").where(
        F.col("month").isNotNull())
    return (rows.groupBy("month", "category")
            .agg(F.count("*").alias("sales"), F.sum("rev").alias("revenue"))
            .orderBy("month", F.col("category").asc_nulls_last()))
