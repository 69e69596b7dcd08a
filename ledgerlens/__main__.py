"""Command line: run a report or a job on a folder of raw tables.

    python -m ledgerlens report category_summary /data/shop /reports/cs --format csv
    python -m ledgerlens report top_products /data/shop -    # print to stdout
    python -m ledgerlens job file_report_batch /data/shop

``report`` runs one entry point of ``ledgerlens.queries`` and stores the
result (Parquet by default, or CSV with a header), or shows it with ``-``.
``job`` runs a storing or streaming entry point and prints what it returns;
those write below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlens import queries
from ledgerlens.session import build_session
from ledgerlens.sources.reports import write_csv

JOBS = {"sale_file_ingest", "sale_file_incremental_ingest", "file_report_batch",
        "doc_report_batch", "combined_report_batch", "dashboard_refresh",
        "report_readback", "txn_stream_ingest", "stream_product_revenue",
        "stream_kpi_snapshot", "stream_hourly_sales", "stream_late_rows",
        "stream_daily_summary", "stream_high_value_alerts", "sale_upload_incremental_ingest",
        "report_request_batch", "unified_sales_build", "customer_docs_clean",
        "results_collection_publish", "sales_cube", "dashboard_incremental_refresh",
        "active_customers_rolling", "live_sales_vs_history"}


def _entry_points() -> dict:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if fn.__module__ == queries.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    names = _entry_points()
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report and store or show it")
    rep.add_argument("name", choices=sorted(set(names) - JOBS))
    rep.add_argument("tables_dir")
    rep.add_argument("out", help="output folder, or - to show the rows")
    rep.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    job = sub.add_parser("job", help="run a job that stores output or keeps state")
    job.add_argument("name", choices=sorted(JOBS & set(names)))
    job.add_argument("tables_dir")
    args = parser.parse_args(argv)

    spark = build_session()
    df = names[args.name](spark, args.tables_dir)
    if args.command == "job" or args.out == "-":
        df.show(1000, truncate=False)
    elif args.format == "csv":
        write_csv(df, args.out, header=True)
    else:
        df.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
