"""Requested reports, each with its own parameters and folder."""

from __future__ import annotations

import datetime as dt
import inspect
import re
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import sale_file, transactions

FILE_REPORTS = {f.__name__: f for f in (
    sale_file.category_summary, sale_file.top_products, sale_file.regional_summary,
    sale_file.high_value_sales, sale_file.monthly_summary, sale_file.customer_summary,
    sale_file.valuable_customers, sale_file.category_price_summary, sale_file.category_share,
    sale_file.region_share, sale_file.revenue_trend)}
TXN_REPORTS = {f.__name__: f for f in (
    transactions.daily_txn_summary, transactions.product_txn_revenue, transactions.hourly_sales,
    transactions.kpi_snapshot, transactions.recent_transactions)}


class Request(NamedTuple):
    """A report to store under ``name``, with the parameters of its function."""
    name: str
    report: str
    parameters: dict[str, Any] = {}


DEFAULT_REQUESTS = (
    Request("big_sales", "high_value_sales", {"threshold": 2500}),
    Request("top_clients", "valuable_customers", {"threshold": 20000}),
    Request("top_twenty", "top_products", {"k": 20}),
    Request("monthly_trend", "revenue_trend", {"grain": "month"}),
    Request("january_kpis", "kpi_snapshot",
            {"as_of": dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)}),
)


def check_requests(requests: Sequence[Request]) -> None:
    """Raise ``ValueError`` for an unknown report or parameter, or an unusable or repeated name."""
    names = set()
    for name, report, parameters in requests:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(f"not a folder name: {name!r}")
        if name.lower() in names:
            raise ValueError(f"repeated name: {name}")
        names.add(name.lower())
        function = FILE_REPORTS.get(report) or TXN_REPORTS.get(report)
        if function is None:
            raise ValueError(f"unknown report: {report}")
        known = list(inspect.signature(function).parameters)[1:]  # the first is the table
        if unknown := set(parameters).difference(known).union({"deduplicated"} & set(parameters)):
            raise ValueError(f"unknown parameters of {report}: {', '.join(sorted(unknown))}")


def report_request_batch(spark: SparkSession, raw: DataFrame, txns: DataFrame, out_dir: str,
                         requests: Sequence[Request] = DEFAULT_REQUESTS) -> DataFrame:
    """Store each requested report as Parquet in ``out_dir/<name>``, replacing an earlier one.

    Returns name, report and the number of rows stored. Nothing is stored unless
    all requests are valid.
    """
    check_requests(requests)
    built = [(r, FILE_REPORTS[r.report](raw, **r.parameters) if r.report in FILE_REPORTS
              else TXN_REPORTS[r.report](txns, **r.parameters)) for r in requests]
    counts = []
    for r, report in built:
        report.write.mode("overwrite").parquet(f"{out_dir}/{r.name}")
        counts.append((r.name, r.report, spark.read.parquet(f"{out_dir}/{r.name}").count()))
    return spark.createDataFrame(counts, "name STRING, report STRING, row_count BIGINT")
