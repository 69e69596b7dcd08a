"""Jobs store exactly what their reports return, and approximate reports stay
within their error bound."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.jobs import ingest, reports
from ledgerlens.plans import sale_docs, sale_file, transactions
from ledgerlens.sources.reports import read_report
from ledgerlens.sources.tables import SCHEMAS
from tests.compare import assert_same_rows
from tests.conftest import data_root

FILE_REPORT_SCHEMAS = {
    "category_analysis": "category STRING, total_orders BIGINT, total_quantity BIGINT, avg_price DOUBLE",
    "top_products": "product STRING, total_sold BIGINT",
    "regional_analysis": "region STRING, orders_count BIGINT, total_revenue DECIMAL(38,2)",
    "high_value_sales": "file_name STRING, line_no BIGINT, date STRING, product STRING, "
                        "category STRING, quantity INT, price DECIMAL(18,2), "
                        "customer_id STRING, region STRING",
    "monthly_analysis": "month STRING, total_transactions BIGINT, "
                        "monthly_revenue DECIMAL(38,2), avg_transaction_value DOUBLE",
    "valuable_customers": "customer_id STRING, purchase_frequency BIGINT, "
                          "customer_lifetime_value DECIMAL(38,2)",
}


def _raw(spark, table_set="sf0.001"):
    return spark.read.parquet(f"{data_root()}/{table_set}/shop_sale_file.parquet")


def _same(a, b):
    assert_same_rows(a.collect(), a.columns, b.columns, b.collect())


def test_file_report_batch_stores_each_report(spark, scratch):
    raw = _raw(spark, "odd")
    counts = {r["report"]: r["row_count"] for r in
              reports.file_report_batch(spark, raw, scratch).collect()}
    for name, report in reports.FILE_REPORTS:
        stored = read_report(spark, f"{scratch}/{name}", FILE_REPORT_SCHEMAS[name])
        expected = report(raw)
        _same(stored, expected)
        assert counts[name] == expected.count()


def test_doc_report_batch_stores_csv_with_header(spark, scratch):
    base = f"{data_root()}/odd"
    docs = spark.read.parquet(f"{base}/sale_docs.parquet")
    customers = spark.read.parquet(f"{base}/customer_docs.parquet")
    counts = {r["report"]: r["row_count"] for r in
              reports.doc_report_batch(spark, docs, customers, scratch).collect()}
    stored = read_report(spark, f"{scratch}/category_analysis",
                         "category STRING, total_orders BIGINT, total_quantity BIGINT, "
                         "total_revenue DOUBLE, avg_price DOUBLE", header=True)
    _same(stored, sale_docs.category_revenue(docs))
    assert counts["sales_with_customers"] == sale_docs.sales_with_customers(docs, customers).count()
    assert counts["regional_analysis"] == sale_docs.regional_order_value(docs).count()


def test_dashboard_refresh_stores_each_dataset(spark, scratch):
    base = f"{data_root()}/sf0.001"
    raw = _raw(spark)
    txns = spark.read.parquet(f"{base}/txn_events.parquet")
    as_of = dt.datetime(2024, 2, 15, 12, tzinfo=dt.timezone.utc)
    counts = {r["dataset"]: r["row_count"] for r in
              reports.dashboard_refresh(spark, raw, txns, scratch, as_of).collect()}
    expected = {
        "kpi_snapshot": transactions.kpi_snapshot(txns, as_of),
        "category_share": sale_file.category_share(raw),
        "revenue_trend": sale_file.revenue_trend(raw),
        "region_share": sale_file.region_share(raw),
        "hourly_sales": transactions.hourly_sales(txns),
        "recent_transactions": transactions.recent_transactions(txns),
    }
    for name, df in expected.items():
        _same(spark.read.parquet(f"{scratch}/{name}"), df)
        assert counts[name] == df.count()


def test_sale_docs_load_is_one_document_per_usable_line(spark, scratch):
    raw = _raw(spark)
    appended = ingest.sale_docs_load(spark, raw, f"{scratch}/collection")
    usable = (sale_file.clean_sales(raw)
              .where("date IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL")
              .select(F.date_format("date", "yyyy-MM-dd").alias("date"), "product",
                      "category", F.col("quantity").cast("bigint").alias("quantity"),
                      F.col("price").cast("double").alias("price"), "customer_id", "region",
                      (F.col("quantity") * F.col("price")).cast("double").alias("total_value")))
    _same(appended.drop("_id"), usable)
    ids = appended.select("_id")
    assert ids.distinct().count() == appended.count()
    assert ids.where(~F.col("_id").rlike("^[0-9a-f]{24}$")).count() == 0


def test_daily_unique_customers_within_five_percent(spark):
    txns = spark.read.parquet(f"{data_root()}/sf0.01/txn_events.parquet")
    approx = {r["day"]: r["unique_customers"] for r in
              transactions.daily_unique_customers_approx(txns).collect()}
    exact = {r["day"]: r["n"] for r in
             txns.groupBy(transactions.utc_date("ts").alias("day"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, (day, approx[day], n)


def test_stored_document_collection_reads_back(spark, scratch):
    docs = spark.read.parquet(f"{data_root()}/odd/sale_docs.parquet")
    docs.write.json(f"{scratch}/export")
    back = ingest.read_collection(spark, f"{scratch}/export", SCHEMAS["sale_docs"], "json")
    _same(back, docs)


def test_reports_over_a_deduplicated_table_skip_no_transaction(spark):
    txns = spark.read.parquet(f"{data_root()}/odd/txn_events.parquet")
    unique = transactions.txn_dedup(txns)
    for report in (transactions.daily_txn_summary, transactions.product_txn_revenue,
                   transactions.hourly_sales, transactions.kpi_snapshot,
                   transactions.recent_transactions):
        _same(report(unique, deduplicated=True), report(txns))


def test_job_counts_match_their_statements(spark, scratch):
    from ledgerlens import queries as q
    from ledgerlens.plans import check_sql as sql
    from tests.compare import duck_rows

    tables_dir = f"{data_root()}/sf0.001"
    for job, statement in ((q.file_report_batch, sql.FILE_REPORT_BATCH_SQL),
                           (q.doc_report_batch, sql.DOC_REPORT_BATCH_SQL),
                           (q.combined_report_batch, sql.COMBINED_REPORT_BATCH_SQL),
                           (q.dashboard_refresh, sql.DASHBOARD_REFRESH_SQL)):
        got = job(spark, tables_dir)
        cols, expected = duck_rows(tables_dir, statement)
        assert_same_rows(got.collect(), got.columns, cols, expected)
