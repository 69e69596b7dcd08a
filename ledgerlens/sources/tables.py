"""The raw input tables.

Each raw table is a Parquet dataset named after the table inside a tables
folder. Readers return the scan untouched; later projections and filters are
pushed into the Parquet scan by Catalyst, so only the needed columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALE_FILE = "shop_sale_file"
SALE_DOCS = "sale_docs"
CUSTOMER_DOCS = "customer_docs"
TXN_EVENTS = "txn_events"
BENCH_MEASURES = "bench_measures"

# The seven positional fields of a sales-file line, in file order.
SALE_FILE_FIELDS = ("date", "product", "category", "quantity", "price",
                    "customer_id", "region")

# Declared schemas, so readers never need an inference pass.
SCHEMAS = {
    SALE_FILE: "file_name STRING, line_no BIGINT, date STRING, product STRING, "
               "category STRING, quantity STRING, price STRING, "
               "customer_id STRING, region STRING",
    SALE_DOCS: "_id STRING, date STRING, product STRING, category STRING, "
               "quantity BIGINT, price DOUBLE, customer_id STRING, region STRING, "
               "total_value DOUBLE",
    CUSTOMER_DOCS: "_id STRING, name STRING, email STRING, age INT, city STRING",
    TXN_EVENTS: "txn_id BIGINT, ts TIMESTAMP, ingest_ts TIMESTAMP, "
                "customer_id STRING, product STRING, quantity INT, price DOUBLE",
    BENCH_MEASURES: "id BIGINT, category STRING, value DOUBLE, timestamp DATE",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one raw table of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def sale_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SALE_FILE)


def sale_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SALE_DOCS)


def customer_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CUSTOMER_DOCS)


def txn_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TXN_EVENTS)


def bench_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BENCH_MEASURES)
