"""Watermarked windows on random arrivals, cut into micro-batches at random
points (also in the middle of an ingest hour), equal the SQL statement of the
rule."""

import datetime as dt
import os
import random

import duckdb
import pytest

from ledgerlens.plans import check_sql as sql
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming import windowed
from tests.compare import assert_same_rows


def random_arrivals(seed: int, n: int = 400):
    """Transactions in arrival order: most on time, some minutes or hours
    late, a few delivered twice (identical copies)."""
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows, clock = [], start
    for txn_id in range(1, n + 1):
        clock += dt.timedelta(seconds=rng.randint(1, 900))
        lag = rng.choice([0, 0, 0, 0, 5, 30, 90, 200, 3000]) * 60 + rng.randint(0, 59)
        ts = clock - dt.timedelta(seconds=lag)
        price = None if rng.random() < 0.03 else round(rng.uniform(1, 500), 2)
        row = (txn_id, ts, clock, f"C{rng.randint(1, 40):03d}", f"P{rng.randint(1, 9)}",
               rng.randint(1, 5), price)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    return rows


def duck(tables_dir, statement):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW txn_events AS SELECT * FROM read_parquet('{tables_dir}/txn_events.parquet')")
    rel = con.execute(statement)
    return [d[0] for d in rel.description], rel.fetchall()


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_batches_match_the_rule(spark, scratch, seed):
    rows = random_arrivals(seed)
    table = spark.createDataFrame(rows, SCHEMAS["txn_events"])
    table.coalesce(1).write.parquet(f"{scratch}/whole")
    whole = next(f for f in os.listdir(f"{scratch}/whole") if f.endswith(".parquet"))
    os.link(f"{scratch}/whole/{whole}", f"{scratch}/txn_events.parquet")

    rng = random.Random(seed)
    cuts = sorted(rng.sample(range(1, len(rows)), 5))
    land = f"{scratch}/land"
    os.makedirs(land)
    for i, (lo, hi) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        piece = f"{scratch}/piece{i}"
        spark.createDataFrame(rows[lo:hi], SCHEMAS["txn_events"]).coalesce(1).write.parquet(piece)
        name = next(f for f in os.listdir(piece) if f.endswith(".parquet"))
        os.link(f"{piece}/{name}", f"{land}/{i:03d}.parquet")
        os.utime(f"{land}/{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))

    for window, statement, shape in (("1 hour", sql.STREAM_HOURLY_SALES_SQL, windowed.hourly_totals),
                                     ("1 day", sql.STREAM_DAILY_SUMMARY_SQL, windowed.daily_totals)):
        out = f"{scratch}/out-{window.replace(' ', '')}"
        windowed.run_window_totals(spark, land, out, f"{out}-ck", window=window,
                                   max_files_per_batch=1)
        got = shape(windowed.window_totals(spark, out))
        cols, expected = duck(scratch, statement)
        assert_same_rows(got.collect(), got.columns, cols, expected, ordered=True)
        if window == "1 hour":
            late = windowed.late_rows(spark, out)
            cols, expected = duck(scratch, sql.STREAM_LATE_ROWS_SQL)
            assert_same_rows(late.collect(), late.columns, cols, expected)
            assert expected, "the arrivals should include late rows"
