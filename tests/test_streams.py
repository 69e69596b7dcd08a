"""Streaming jobs: equal to their SQL statements, independent of how arrivals
are split into micro-batches, and safe to stop and restart."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens import queries as q
from ledgerlens.plans import check_sql as sql
from ledgerlens.plans import transactions
from ledgerlens.streaming import aggregates, ingest, windowed
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_root

CASES = [
    (q.stream_hourly_sales, sql.STREAM_HOURLY_SALES_SQL, True),
    (q.stream_daily_summary, sql.STREAM_DAILY_SUMMARY_SQL, True),
    (q.stream_late_rows, sql.STREAM_LATE_ROWS_SQL, False),
    (q.txn_stream_ingest, sql.TXN_STREAM_INGEST_SQL, False),
    (q.stream_product_revenue, sql.STREAM_PRODUCT_REVENUE_SQL, True),
]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, table_set, job, statement, ordered):
    tables_dir = f"{data_root()}/{table_set}"
    df = job(spark, tables_dir)
    cols, expected = duck_rows(tables_dir, statement)
    assert_same_rows(df.collect(), df.columns, cols, expected, ordered=ordered)


def test_stream_kpi_snapshot(spark):
    tables_dir = f"{data_root()}/odd"
    got = q.stream_kpi_snapshot(spark, tables_dir).first()
    txns = transactions.txn_dedup(spark.read.parquet(f"{tables_dir}/txn_events.parquet"))
    as_of = txns.agg(F.max("ts")).first()[0]
    exact = txns.agg(F.count("*"), F.count_distinct("customer_id")).first()
    assert got["total_sales"] == exact[0]
    assert got["as_of"] == as_of
    assert abs(got["unique_customers"] - exact[1]) <= 0.05 * exact[1]
    recent = txns.where((F.col("ts") <= F.lit(as_of))
                        & (F.col("ts") > F.lit(as_of) - F.expr("INTERVAL 24 HOURS"))).count()
    assert got["realtime_sales"] == recent


def _split_arrivals(spark, tables_dir, land, pieces):
    """Write the transactions as ``pieces`` files in arrival order, with
    increasing modification times, as a landing folder would receive them."""
    src = spark.read.parquet(f"{tables_dir}/txn_events.parquet")
    bounds = src.select(F.percentile_approx(
        F.unix_micros("ingest_ts"), [i / pieces for i in range(1, pieces)])).first()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(pieces):
        part = src
        if edges[i] is not None:
            part = part.where(F.unix_micros("ingest_ts") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.unix_micros("ingest_ts") <= edges[i + 1])
        out = f"{land}/piece{i:03d}"
        part.coalesce(1).write.parquet(out)
        files = [f for f in os.listdir(out) if f.endswith(".parquet")]
        for f in files:
            os.utime(f"{out}/{f}", (1_000_000 + i, 1_000_000 + i))
        paths.append(out)
    return paths


def test_windows_do_not_depend_on_batching_and_survive_restart(spark, scratch):
    tables_dir = f"{data_root()}/sf0.001"
    pieces = _split_arrivals(spark, tables_dir, f"{scratch}/pieces", 6)
    land = f"{scratch}/land"
    os.makedirs(land)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    # First run sees half of the arrivals, the second run the rest.
    for batch_paths in (pieces[:3], pieces[3:]):
        for p in batch_paths:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.link(f"{p}/{f}", f"{land}/{os.path.basename(p)}-{f}")
        windowed.run_window_totals(spark, land, out, ck, window="1 hour",
                                   max_files_per_batch=1)
    got = windowed.hourly_totals(windowed.window_totals(spark, out))
    cols, expected = duck_rows(tables_dir, sql.STREAM_HOURLY_SALES_SQL)
    assert_same_rows(got.collect(), got.columns, cols, expected, ordered=True)
    late = windowed.late_rows(spark, out)
    cols, expected = duck_rows(tables_dir, sql.STREAM_LATE_ROWS_SQL)
    assert_same_rows(late.collect(), late.columns, cols, expected)


def test_ingest_restart_neither_loses_nor_repeats(spark, scratch):
    tables_dir = f"{data_root()}/sf0.001"
    pieces = _split_arrivals(spark, tables_dir, f"{scratch}/pieces", 4)
    land = f"{scratch}/land"
    os.makedirs(land)
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    for p in pieces:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(f"{p}/{f}", f"{land}/{os.path.basename(p)}-{f}")
        ingest.run_txn_ingest(spark, land, table, ck)
    # A replayed batch (the same arrivals again) must not add rows.
    ingest.run_txn_ingest(spark, land, table, ck)
    got = ingest.read_ingested(spark, table)
    assert got.count() == got.select("txn_id").distinct().count()
    cols, expected = duck_rows(tables_dir, sql.TXN_DEDUP_SQL)
    assert_same_rows(got.collect(), got.columns, cols, expected)
    aggregates.run_product_revenue(spark, table, f"{scratch}/pr", f"{scratch}/pr_ck")
    ranking = aggregates.rank_products(spark.read.parquet(f"{scratch}/pr"))
    cols, expected = duck_rows(tables_dir, sql.PRODUCT_TXN_REVENUE_SQL)
    assert_same_rows(ranking.collect(), ranking.columns, cols, expected, ordered=True)


def test_an_ingest_hour_split_across_batches(spark, scratch):
    """Rows of one ingest hour arriving in two micro-batches use the same
    watermark, and no window is emitted twice."""
    import datetime as dt

    from ledgerlens.sources.tables import SCHEMAS

    def t(hour, minute=0):
        return dt.datetime(2024, 1, 1, hour, minute, tzinfo=dt.timezone.utc)

    first = [(1, t(5, 30), t(5, 31), "C1", "p", 1, 1.0),     # ingest hour 05
             (5, t(7, 10), t(9, 5), "C1", "p", 1, 8.0),      # ingest hour 09
             (2, t(9, 10), t(9, 11), "C1", "p", 1, 1.0)]     # ingest hour 09, max ts 09:10
    second = [(3, t(7, 30), t(9, 40), "C1", "p", 1, 2.0),    # still ingest hour 09:
              (3, t(7, 30), t(9, 40), "C1", "p", 1, 2.0),    # watermark 04:30, not late
              (4, t(7, 45), t(10, 5), "C1", "p", 1, 4.0)]    # hour 10: watermark 08:10, late
    land = f"{scratch}/land"
    for i, rows in enumerate((first, second)):
        path = f"{land}/part{i}"
        spark.createDataFrame(rows, SCHEMAS["txn_events"]).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.rename(f"{path}/{f}", f"{land}/{i}-{f}")
                os.utime(f"{land}/{i}-{f}", (1_000_000 + i, 1_000_000 + i))
    out = f"{scratch}/out"
    windowed.run_window_totals(spark, land, out, f"{scratch}/ck", window="1 hour",
                               max_files_per_batch=1)
    got = [(r["window_start"].hour, r["transactions_count"], r["revenue"])
           for r in windowed.hourly_totals(windowed.window_totals(spark, out)).collect()]
    assert got == [(5, 1, 1.0), (7, 2, 10.0), (9, 1, 1.0)]
    late = [(r["txn_id"], r["watermark"].hour, r["watermark"].minute)
            for r in windowed.late_rows(spark, out).collect()]
    assert late == [(4, 8, 10)]


def test_continuous_trigger_keeps_running_until_stopped(spark, scratch):
    tables_dir = f"{data_root()}/sf0.001"
    query = ingest.run_txn_ingest(spark, tables_dir, f"{scratch}/table", f"{scratch}/ck",
                                  glob="txn_events.parquet", every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    got = ingest.read_ingested(spark, f"{scratch}/table")
    assert got.count() == got.select("txn_id").distinct().count() > 0
