"""Report jobs: compute several reports from one read and store them.

Each job reads its input once, keeps the cleaned projection persisted
(memory, spilling to disk) while the reports are written, and returns one
row per report with the number of rows stored. Storing replaces the previous
run's folders, so a rerun gives the same output.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import clean_lines
from ledgerlens.operators.copies import one_per_key
from ledgerlens.plans import combined, sale_docs, sale_file, transactions
from ledgerlens.sources.reports import read_report, write_csv, write_delimited

COUNT_SCHEMA = "report STRING, row_count BIGINT"


def _counts(spark: SparkSession, counts: list[tuple[str, int]],
            schema: str = COUNT_SCHEMA) -> DataFrame:
    return spark.createDataFrame(counts, schema)


def _stored_counts(spark: SparkSession, folders: list[tuple[str, str, str]]) -> dict[str, int]:
    """Rows actually stored in each folder, read back from the part files in a
    single Spark job. ``folders`` lists (name, path, format) with format
    ``csv``, ``csv_header`` or ``parquet``."""
    parts = []
    for name, path, fmt in folders:
        if fmt == "parquet":
            df = spark.read.parquet(path)
        else:
            df = read_report(spark, path, "line STRING", header=fmt == "csv_header")
        parts.append(df.select(F.lit(name).alias("report")))
    stored = reduce(DataFrame.unionByName, parts).groupBy("report").count().collect()
    counts = {r["report"]: r["count"] for r in stored}
    return {name: counts.get(name, 0) for name, _, _ in folders}


# Stored names of the sales-file reports, with the report that fills each.
FILE_REPORTS = (
    ("category_analysis", sale_file.category_summary),
    ("top_products", sale_file.top_products),
    ("regional_analysis", sale_file.regional_summary),
    ("high_value_sales", sale_file.high_value_sales),
    ("monthly_analysis", sale_file.monthly_summary),
    ("valuable_customers", sale_file.valuable_customers),
)


def file_report_batch(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Store the six sales-file reports as headerless comma-separated text."""
    base = clean_lines(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, report in FILE_REPORTS:
            write_delimited(report(base), f"{out_dir}/{name}")
    finally:
        base.unpersist()
    counts = _stored_counts(spark, [(name, f"{out_dir}/{name}", "csv") for name, _ in FILE_REPORTS])
    return _counts(spark, list(counts.items()))


def doc_report_batch(spark: SparkSession, docs: DataFrame, customers: DataFrame,
                     out_dir: str) -> DataFrame:
    """Store the category and regional document reports as CSV with a header,
    and deliver the customer join reports as Parquet.

    Each report scans the collection for the columns it needs. A collection
    read through a slow connector rather than from Parquet should be
    persisted by the caller before it is passed in.
    """
    write_csv(sale_docs.category_revenue(docs), f"{out_dir}/category_analysis")
    write_csv(sale_docs.regional_order_value(docs), f"{out_dir}/regional_analysis")
    (sale_docs.sales_with_customers(docs, customers)
     .write.mode("overwrite").parquet(f"{out_dir}/sales_with_customers"))
    (sale_docs.city_revenue(docs, customers)
     .write.mode("overwrite").parquet(f"{out_dir}/city_revenue"))
    counts = _stored_counts(spark, [
        ("category_analysis", f"{out_dir}/category_analysis", "csv_header"),
        ("regional_analysis", f"{out_dir}/regional_analysis", "csv_header"),
        ("sales_with_customers", f"{out_dir}/sales_with_customers", "parquet"),
        ("city_revenue", f"{out_dir}/city_revenue", "parquet")])
    return _counts(spark, list(counts.items()))


SALES_VIEW = "ledgerlens_clean_sales"


def combined_report_batch(spark: SparkSession, raw: DataFrame, docs: DataFrame,
                          out_dir: str) -> DataFrame:
    """Store the category price summary, deliver the SQL regional report and,
    when the document collection has rows, the document and combined reports."""
    # The three sales reports here use only these columns: cache just them.
    base = (clean_lines(raw).select("date", "category", "region", "quantity", "price")
            .persist(StorageLevel.MEMORY_AND_DISK))
    folders = [("sales_summary", f"{out_dir}/sales_summary", "csv_header"),
               ("region_revenue_sql", f"{out_dir}/region_revenue_sql", "parquet")]
    try:
        write_csv(sale_file.category_price_summary(base), f"{out_dir}/sales_summary")
        # The regional report is a SQL query over a named view of the clean sales.
        sale_file.sales_with_rev(base, "region").createOrReplaceTempView(SALES_VIEW)
        regional = spark.sql(sale_file.REGION_REVENUE_SQL.format(sales=SALES_VIEW))
        regional.write.mode("overwrite").parquet(f"{out_dir}/region_revenue_sql")
        if not docs.isEmpty():
            for name, df in (("doc_category_totals", sale_docs.doc_category_totals(docs)),
                             ("combined_revenue", combined.combined_revenue(docs, base))):
                df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
                folders.append((name, f"{out_dir}/{name}", "parquet"))
    finally:
        spark.catalog.dropTempView(SALES_VIEW)
        base.unpersist()
    return _counts(spark, list(_stored_counts(spark, folders).items()))


def dashboard_refresh(spark: SparkSession, raw: DataFrame, txns: DataFrame,
                      out_dir: str,
                      as_of: dt.datetime = transactions.DEFAULT_AS_OF,
                      txns_deduplicated: bool = False) -> DataFrame:
    """Recompute and store the six dashboard datasets as of ``as_of``.

    The sales datasets each scan the sales file for the few columns they
    need, which is cheaper than caching every column of it. The transaction
    totals share one de-duplicated table: pass the table built by the
    streaming ingest with ``txns_deduplicated=True``, otherwise the raw
    stream is de-duplicated once, in the columns they need, and kept persisted
    while they are written.
    Each dataset replaces its previous version; the same inputs and
    ``as_of`` give the same stored datasets, so the job can run on a refresh
    interval.
    """
    unique_txns = txns if txns_deduplicated else (
        one_per_key(txns.select("txn_id", "ts", "customer_id", "quantity", "price"), "txn_id")
        .persist(StorageLevel.MEMORY_AND_DISK))
    datasets = (
        ("kpi_snapshot", lambda: transactions.kpi_snapshot(unique_txns, as_of,
                                                           deduplicated=True)),
        ("category_share", lambda: sale_file.category_share(raw)),
        ("revenue_trend", lambda: sale_file.revenue_trend(raw, "day")),
        ("region_share", lambda: sale_file.region_share(raw)),
        ("hourly_sales", lambda: transactions.hourly_sales(unique_txns, deduplicated=True)),
        ("recent_transactions", lambda: transactions.recent_transactions(
            txns, 10, deduplicated=txns_deduplicated)),
    )
    try:
        for name, build in datasets:
            build().write.mode("overwrite").parquet(f"{out_dir}/{name}")
    finally:
        if not txns_deduplicated:
            unique_txns.unpersist()
    counts = _stored_counts(spark, [(name, f"{out_dir}/{name}", "parquet")
                                    for name, _ in datasets])
    return _counts(spark, list(counts.items()), "dataset STRING, row_count BIGINT")


CATEGORY_ANALYSIS_SCHEMA = ("category STRING, total_orders BIGINT, "
                            "total_quantity BIGINT, avg_price DOUBLE")


def report_readback(spark: SparkSession, path: str,
                    schema: str = CATEGORY_ANALYSIS_SCHEMA,
                    header: bool = False) -> DataFrame:
    """Read a stored report folder back from all its part files."""
    return read_report(spark, path, schema, header=header)
