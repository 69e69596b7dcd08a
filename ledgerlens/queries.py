"""One entry point per report, taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the raw tables as ``<name>.parquet``
(``shop_sale_file``, ``sale_docs``, ``customer_docs``, ``txn_events``,
``bench_measures``). Each function reads the tables it needs and returns the
report as a lazy DataFrame with default parameters; nothing is collected.
Jobs that store output or keep state (``ledgerlens.jobs``,
``ledgerlens.streaming``) write below the session's shared folder
(``spark.checkpoint.dir``), in a sub-folder per job and input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.jobs import dashboard, ingest, reports, requests, tables
from ledgerlens.plans import (combined, customers, forecast, sale_docs, sale_file,
                              sql_functions, transactions)
from ledgerlens.session import work_dir
from ledgerlens.sources.delimited import uploaded_lines
from ledgerlens.sources.reports import write_delimited
from ledgerlens.sources import tables as t
from ledgerlens.streaming import active_customers, aggregates, alerts, live_products, windowed
from ledgerlens.streaming import ingest as stream_ingest


def _arriving(tables_dir: str, table: str) -> str:
    """A stream path that takes in a table stored as one file or as a folder of parts."""
    return f"{tables_dir}/{table}.parque[t]"


# --- sales file -------------------------------------------------------------

def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.category_summary(t.sale_file(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.top_products(t.sale_file(spark, tables_dir))


def regional_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.regional_summary(t.sale_file(spark, tables_dir))


def high_value_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.high_value_sales(t.sale_file(spark, tables_dir))


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.monthly_summary(t.sale_file(spark, tables_dir))


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.customer_summary(t.sale_file(spark, tables_dir))


def valuable_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.valuable_customers(t.sale_file(spark, tables_dir))


def valuable_customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.valuable_customer_profiles(
        t.sale_file(spark, tables_dir), t.customer_docs(spark, tables_dir))


def category_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.category_price_summary(t.sale_file(spark, tables_dir))


def region_revenue_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.region_revenue_sql(t.sale_file(spark, tables_dir))


def sql_reports_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best sellers with their sales of high value, by a statement that calls the reports."""
    return sql_functions.run_statement(spark, t.sale_file(spark, tables_dir))


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.category_share(t.sale_file(spark, tables_dir))


def region_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.region_share(t.sale_file(spark, tables_dir))


def revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.revenue_trend(t.sale_file(spark, tables_dir))


def sale_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.sale_file_quarantine(t.sale_file(spark, tables_dir))


def infer_sale_file_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.infer_sale_file_schema(t.sale_file(spark, tables_dir))


def duplicate_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.duplicate_sale_lines(t.sale_file(spark, tables_dir))


def monthly_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.monthly_category_revenue(t.sale_file(spark, tables_dir))


def region_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_file.region_spelling_variants(t.sale_file(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_retention(t.sale_file(spark, tables_dir))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_rfm_scores(t.sale_file(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.products_bought_together(t.sale_file(spark, tables_dir))


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.revenue_forecast(t.sale_file(spark, tables_dir))


def sale_file_lines_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploaded_lines(spark.read.parquet(f"{tables_dir}/sale_uploads.parquet"))


# --- document collections ---------------------------------------------------

def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_docs.category_revenue(t.sale_docs(spark, tables_dir))


def regional_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_docs.regional_order_value(t.sale_docs(spark, tables_dir))


def doc_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_docs.doc_category_totals(t.sale_docs(spark, tables_dir))


def sales_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_docs.sales_with_customers(
        t.sale_docs(spark, tables_dir), t.customer_docs(spark, tables_dir))


def city_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_docs.city_revenue(
        t.sale_docs(spark, tables_dir), t.customer_docs(spark, tables_dir))


def unmatched_sale_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_docs.unmatched_sale_customers(
        t.sale_docs(spark, tables_dir), t.customer_docs(spark, tables_dir))


def customers_older_than(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_docs.customers_older_than(t.customer_docs(spark, tables_dir))


def average_customer_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_docs.average_customer_age(t.customer_docs(spark, tables_dir))


def city_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_docs.city_spelling_variants(t.customer_docs(spark, tables_dir))


def normalize_sale_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_docs.normalize_sale_docs(t.sale_docs(spark, tables_dir))


def stored_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_docs.stored_total_mismatch(t.sale_docs(spark, tables_dir))


def duplicate_sale_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_docs.duplicate_sale_docs(t.sale_docs(spark, tables_dir))


# --- file and documents together --------------------------------------------

def combined_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combined.combined_revenue(
        t.sale_docs(spark, tables_dir), t.sale_file(spark, tables_dir))


def file_doc_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combined.file_doc_overlap(
        t.sale_docs(spark, tables_dir), t.sale_file(spark, tables_dir))


# --- measurements -----------------------------------------------------------


# --- transactions (batch) ---------------------------------------------------

def txn_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.txn_dedup(t.txn_events(spark, tables_dir))


def daily_txn_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.daily_txn_summary(t.txn_events(spark, tables_dir))


def product_txn_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.product_txn_revenue(t.txn_events(spark, tables_dir))


def hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.hourly_sales(t.txn_events(spark, tables_dir))


def kpi_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.kpi_snapshot(t.txn_events(spark, tables_dir))


def recent_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.recent_transactions(t.txn_events(spark, tables_dir))


def daily_unique_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.daily_unique_customers_approx(t.txn_events(spark, tables_dir))


# --- jobs that store output -------------------------------------------------
# These write below the session's shared folder, in a folder per job and
# input, replacing what an earlier run of the same job stored there.

def sale_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "sale_file_ingest", tables_dir)
    return ingest.sale_file_ingest(spark, t.sale_file(spark, tables_dir), out)


def sale_file_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "sale_file_incremental_ingest", tables_dir)
    return ingest.incremental_sale_file_ingest(
        spark, _arriving(tables_dir, t.SALE_FILE), f"{out}/table", f"{out}/checkpoint")


def sale_upload_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "sale_upload_incremental_ingest", tables_dir)
    return ingest.incremental_upload_rows_ingest(
        spark, _arriving(tables_dir, "sale_uploads"), f"{out}/table", f"{out}/checkpoint")


def report_request_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "report_request_batch", tables_dir)
    return requests.report_request_batch(spark, t.sale_file(spark, tables_dir),
                                         t.txn_events(spark, tables_dir), out)


def file_report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "file_report_batch", tables_dir)
    return reports.file_report_batch(spark, t.sale_file(spark, tables_dir), out)


def doc_report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "doc_report_batch", tables_dir)
    return reports.doc_report_batch(spark, t.sale_docs(spark, tables_dir),
                                    t.customer_docs(spark, tables_dir), out)


def combined_report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "combined_report_batch", tables_dir)
    return reports.combined_report_batch(spark, t.sale_file(spark, tables_dir),
                                         t.sale_docs(spark, tables_dir), out)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "dashboard_refresh", tables_dir)
    return reports.dashboard_refresh(spark, t.sale_file(spark, tables_dir),
                                     t.txn_events(spark, tables_dir), out)


def dashboard_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI row at the end of every day on which transactions arrived."""
    out = work_dir(spark, "dashboard_incremental_refresh", tables_dir)
    return dashboard.refresh_dashboard(spark, t.txn_events(spark, tables_dir),
                                       _arriving(tables_dir, t.SALE_FILE), out)


def report_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category report, stored as headerless text and read back."""
    out = work_dir(spark, "report_readback", tables_dir)
    write_delimited(sale_file.category_summary(t.sale_file(spark, tables_dir)),
                    f"{out}/category_analysis")
    return reports.report_readback(spark, f"{out}/category_analysis")


def unified_sales_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "unified_sales_build", tables_dir)
    return tables.unified_sales_build(spark, t.sale_file(spark, tables_dir),
                                      t.sale_docs(spark, tables_dir),
                                      t.txn_events(spark, tables_dir), out)


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "sales_cube", tables_dir)
    return tables.sales_cube_build(spark, t.sale_file(spark, tables_dir), out)


def customer_docs_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "customer_docs_clean", tables_dir)
    return tables.customer_docs_clean(spark, t.customer_docs(spark, tables_dir), out)


def results_collection_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "results_collection_publish", tables_dir)
    return tables.results_collection_publish(spark, t.sale_docs(spark, tables_dir), out)


# --- streaming jobs ---------------------------------------------------------
# The transaction table is read as a stream of arriving Parquet files with an
# available-now trigger; each call processes what arrived since the previous
# call (resuming from the checkpoint) and returns the result so far.

def _txn_pipeline(spark: SparkSession, tables_dir: str) -> str:
    out = work_dir(spark, "txn_stream", tables_dir)
    stream_ingest.run_txn_ingest(spark, _arriving(tables_dir, t.TXN_EVENTS), f"{out}/table",
                                 f"{out}/checkpoint")
    return out


def txn_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _txn_pipeline(spark, tables_dir)
    return stream_ingest.read_ingested(spark, f"{out}/table")


def stream_product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _txn_pipeline(spark, tables_dir)
    aggregates.run_product_revenue(spark, f"{out}/table", f"{out}/product_revenue",
                                   f"{out}/product_revenue_checkpoint")
    return aggregates.rank_products(spark.read.parquet(f"{out}/product_revenue"))


def stream_kpi_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _txn_pipeline(spark, tables_dir)
    aggregates.run_kpi_snapshot(spark, f"{out}/table", f"{out}/kpis", f"{out}/kpis_checkpoint")
    return spark.read.parquet(f"{out}/kpis/snapshot")


def stream_high_value_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _txn_pipeline(spark, tables_dir)
    alerts.run_high_value_alerts(spark, f"{out}/table", t.customer_docs(spark, tables_dir),
                                 f"{out}/alerts", f"{out}/alerts_checkpoint")
    return alerts.read_alerts(spark, f"{out}/alerts")


def live_sales_vs_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _txn_pipeline(spark, tables_dir)
    live_products.run_live_products(spark, f"{out}/table", f"{out}/live_products",
                                    f"{out}/live_products_checkpoint")
    return live_products.compare_with_history(live_products.live_products(spark, f"{out}/live_products"),
                                              t.sale_file(spark, tables_dir))


def active_customers_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "active_customers", tables_dir)
    active_customers.run_daily_customers(spark, _arriving(tables_dir, t.TXN_EVENTS), f"{out}/days",
                                         f"{out}/checkpoint")
    return active_customers.rolling_customers(active_customers.daily_customers(spark, f"{out}/days"))


def _window_job(spark: SparkSession, tables_dir: str, name: str, window: str) -> str:
    out = work_dir(spark, name, tables_dir)
    windowed.run_window_totals(spark, _arriving(tables_dir, t.TXN_EVENTS), f"{out}/result",
                               f"{out}/checkpoint", window=window, lateness="1 hour")
    return f"{out}/result"


def stream_hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _window_job(spark, tables_dir, "stream_hourly_sales", "1 hour")
    return windowed.hourly_totals(windowed.window_totals(spark, out))


def stream_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _window_job(spark, tables_dir, "stream_hourly_sales", "1 hour")
    return windowed.late_rows(spark, out)


def stream_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _window_job(spark, tables_dir, "stream_daily_summary", "1 day")
    return windowed.daily_totals(windowed.window_totals(spark, out))
