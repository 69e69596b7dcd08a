"""Refreshing the dashboard step by step equals computing it anew. All rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs import dashboard
from ledgerlens.jobs.versions import Version
from ledgerlens.plans import sale_file, transactions
from ledgerlens.sources.tables import SCHEMAS, SALE_FILE, TXN_EVENTS
from tests.compare import assert_same_rows

START = dt.datetime(2024, 1, 30, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def made_up_txns(rng, n=150):
    rows = []
    for i in range(n):
        arrived = START + rng.randrange(100) * HOUR
        # On time, late by up to four days, or dated ahead by a clock that is wrong.
        happened = arrived + rng.choice((0, 0, -1, -30, -90, 5, 40)) * HOUR
        rows.append((i, happened, arrived, rng.choice((None, *"abcdefgh")), "Lamp",
                     rng.choice((None, 1, 3)), float(rng.randrange(9))))
    return rows + rng.sample(rows, 20)  # delivered again


def made_up_lines(rng, name):
    return [(name, i, rng.choice(("2024-01-31", "2024-02-01", "2023-05-07", "soon", "date", None)), "Lamp",
             rng.choice((None, "Home", "Toys")), rng.choice(("2", "-1", "x")), "1.50", "C1",
             rng.choice((None, "North"))) for i in range(12)]


def same(found, expected):
    assert_same_rows([tuple(r) for r in found.collect()], found.columns, expected.columns,
                     [tuple(r) for r in expected.collect()])


@pytest.mark.parametrize("seed", [1, 2])
def test_refreshes_equal_full_recomputation(spark, scratch, seed):
    rng = random.Random(seed)
    rows = made_up_txns(rng)
    txns = spark.createDataFrame(rows, SCHEMAS[TXN_EVENTS]).cache()
    times = [START + h * HOUR for h in sorted(rng.sample(range(1, 100), 7))] + [START + 200 * HOUR]
    lines, before = [], START - HOUR
    for i, run in enumerate((times[:1], times[1:5], times[5:7], times[4:])):
        lines += made_up_lines(rng, f"{i}.csv")
        spark.createDataFrame(lines[-12:], SCHEMAS[SALE_FILE]).coalesce(1).write.mode("append").parquet(
            f"{scratch}/in")
        # Only what arrived since the last refresh is there to be read.
        history = dashboard.refresh_dashboard(
            spark, txns.where(F.col("ingest_ts") >= F.lit(before)), f"{scratch}/in", f"{scratch}/out", run)
        before = run[-1]

    kpis = {r.timestamp: r for r in history.withColumn("timestamp", F.unix_micros("timestamp")).collect()}
    assert len(kpis) == len(times)
    for at in times:
        full = transactions.kpi_snapshot(txns.where(F.col("ingest_ts") < F.lit(at)), at).first()
        assert kpis[int(at.timestamp()) * 1_000_000][:4] == pytest.approx(full[:4])

    stored, raw = dashboard.read_dashboard(spark, f"{scratch}/out"), spark.createDataFrame(
        lines, SCHEMAS[SALE_FILE])
    same(stored["kpi_snapshot"], transactions.kpi_snapshot(txns, times[-1]))
    same(stored["hourly_sales"], transactions.hourly_sales(txns))
    same(stored["recent_transactions"], transactions.recent_transactions(txns))
    same(stored["category_share"], sale_file.category_share(raw))
    same(stored["region_share"], sale_file.region_share(raw))
    same(stored["revenue_trend"], sale_file.revenue_trend(raw))


def test_readers_see_the_old_datasets_until_a_stopped_refresh_is_made_good(spark, scratch, monkeypatch):
    rng = random.Random(3)
    txns = spark.createDataFrame(made_up_txns(rng), SCHEMAS[TXN_EVENTS])

    def refresh(hours):
        spark.createDataFrame(made_up_lines(rng, f"{hours}.csv"), SCHEMAS[SALE_FILE]).coalesce(
            1).write.mode("append").parquet(f"{scratch}/in")
        return dashboard.refresh_dashboard(spark, txns, f"{scratch}/in", f"{scratch}/out",
                                           [START + hours * HOUR])

    def shown():
        return {k: sorted(map(str, v.collect())) for k, v in
                dashboard.read_dashboard(spark, f"{scratch}/out").items()}

    def stop(self):
        raise InterruptedError

    refresh(30)
    old = shown()
    with monkeypatch.context() as m:
        m.setattr(Version, "publish", stop)
        with pytest.raises(InterruptedError):
            refresh(60)
    assert shown() == old
    refresh(200)
    same(dashboard.read_dashboard(spark, f"{scratch}/out")["category_share"],
         sale_file.category_share(spark.read.parquet(f"{scratch}/in")))
    same(dashboard.read_dashboard(spark, f"{scratch}/out")["hourly_sales"], transactions.hourly_sales(txns))


def test_without_transactions_there_is_no_refresh(spark, scratch):
    none = spark.createDataFrame([], SCHEMAS[TXN_EVENTS])
    assert dashboard.refresh_dashboard(spark, none, f"{scratch}/in", f"{scratch}/out").count() == 0
    assert dashboard.read_dashboard(spark, f"{scratch}/out") == {}


def test_many_small_runs_leave_few_parts(spark, scratch):
    for i in range(11):
        version = Version(spark, scratch)
        version.append("ids", spark.range(i, i + 1))
        version.publish()
    version = Version(spark, scratch)
    assert sorted(version.parts["ids"]) == ["0", "1", "3"]  # 11 = 1 + 2 + 8
    assert sorted(r.id for r in version.read("ids").collect()) == list(range(11))
