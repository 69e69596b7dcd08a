"""Jobs that build a table for other jobs to read. A rerun replaces the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import line_total, money
from ledgerlens.operators.cleaning import typed_sales
from ledgerlens.plans import customers, sale_docs, sale_file
from ledgerlens.plans.transactions import txn_dedup, utc_date
from ledgerlens.sources.collections import read_collection, write_collection

SALE_FIELDS = ("date", "product", "category", "quantity", "price", "customer_id", "region")
RESULTS_SCHEMA = ("report STRING, group_key STRING, orders BIGINT, quantity BIGINT, "
                  "revenue DOUBLE, avg_price DOUBLE, avg_order_value DOUBLE")


def unified_sales(raw: DataFrame, docs: DataFrame, txns: DataFrame) -> DataFrame:
    """The sales of the file, the documents and the transaction stream, one row each."""
    def rows(source: str, df: DataFrame, source_id, total) -> DataFrame:
        return df.select(F.lit(source).alias("source"), source_id.alias("source_id"), *SALE_FIELDS,
                         total.cast("decimal(38,2)").alias("line_total"))

    total = line_total("quantity", "price")
    nothing = F.lit(None).cast("string")
    stream = (txn_dedup(txns).withColumn("date", utc_date("ts")).withColumn("price", money("price"))
              .withColumn("category", nothing).withColumn("region", nothing))
    return (rows("file", typed_sales(raw), F.concat("file_name", F.lit(":"), "line_no"), total)
            .unionByName(rows("document", sale_docs.normalize_sale_docs(docs), F.col("sale_id"),
                              F.col("total_value")))
            .unionByName(rows("stream", stream, F.col("txn_id").cast("string"), total)))


def unified_sales_build(spark: SparkSession, raw: DataFrame, docs: DataFrame, txns: DataFrame,
                        out_dir: str) -> DataFrame:
    """Store the unified sales in one folder per month, so that a report on a month
    (``month = '2024-01'``) reads that folder alone."""
    sales = unified_sales(raw, docs, txns)
    (sales.withColumn("month", F.date_format("date", "yyyy-MM")).hint("rebalance", "month")
     .write.mode("overwrite").partitionBy("month").parquet(out_dir))
    return spark.read.schema(sales.schema.add("month", "string")).parquet(out_dir).drop("month")


def sales_cube_build(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Store the sales cube in one folder per level, so that a chart reads its own level alone."""
    cube = sale_file.sales_cube(raw)
    cube.hint("rebalance", "level").write.mode("overwrite").partitionBy("level").parquet(out_dir)
    return spark.read.schema(cube.schema).parquet(out_dir).select(*cube.columns)


def customer_docs_clean(spark: SparkSession, docs: DataFrame, out_dir: str) -> DataFrame:
    """Store the clean customer table."""
    customers.customer_docs_clean(docs).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def results_collection_publish(spark: SparkSession, docs: DataFrame, path: str | None,
                               fmt: str = "parquet",
                               options: dict[str, str] | None = None) -> DataFrame:
    """Replace the results collection with the category and regional reports of the sales documents."""
    by_category = sale_docs.category_revenue(docs).select(
        F.lit("category_analysis").alias("report"), F.col("category").alias("group_key"),
        F.col("total_orders").alias("orders"), F.col("total_quantity").alias("quantity"),
        F.col("total_revenue").alias("revenue"), "avg_price")
    by_region = sale_docs.regional_order_value(docs).select(
        F.lit("regional_analysis").alias("report"), F.col("region").alias("group_key"),
        F.col("orders_count").alias("orders"), F.col("total_revenue").alias("revenue"),
        "avg_order_value")
    write_collection(by_category.unionByName(by_region, allowMissingColumns=True), path, fmt,
                     options, mode="overwrite")
    return read_collection(spark, path, RESULTS_SCHEMA, fmt, options)
