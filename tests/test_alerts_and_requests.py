"""Alerts, KPI snapshots, uploads, requested reports and forecasts on small rows. All
names, addresses and sales are made up for the tests."""

import datetime as dt
import os

import pytest

from ledgerlens.jobs import ingest, requests
from ledgerlens.plans.forecast import revenue_forecast
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming import aggregates, alerts
from ledgerlens.streaming import ingest as stream_ingest


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def land(spark, folder, n, rows, schema):
    """Store rows as the ``n``-th file to arrive in a folder."""
    path = f"{folder}-parts/{n}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.link(f"{path}/{f}", f"{folder}/{n}-{f}")


def test_alerts_and_kpis_over_several_arrivals(spark, scratch):
    first = (1, at(1, 1), at(1, 1), "a", "p", 2, 600.0)
    arrivals = [[first, (2, at(1, 2), at(1, 2), "a", "p", 1, 1000.0)],
                [first, (3, at(2, 1), at(2, 1), None, "p", 1, 1000.5)],  # 1 is redelivered
                [(4, at(1, 3), at(2, 2), "x", "p", 3, 500.0), (5, at(2, 1), at(2, 2), "b", "p", None, 9e9)]]
    people = spark.createDataFrame([("a", "Ann", "a@x", 30, "Ulm"), ("b", "Bo", "b@x", 30, "Ulm")],
                                   SCHEMAS["customer_docs"])
    table, snapshots = f"{scratch}/table", []
    for n, rows in enumerate(arrivals):
        land(spark, f"{scratch}/land", n, rows, SCHEMAS["txn_events"])
        stream_ingest.run_txn_ingest(spark, f"{scratch}/land", table, f"{scratch}/c1")
        alerts.run_high_value_alerts(spark, table, people, f"{scratch}/alerts", f"{scratch}/c2")
        aggregates.run_kpi_snapshot(spark, table, f"{scratch}/kpis", f"{scratch}/c3")
        snapshots.append(tuple(spark.read.parquet(f"{scratch}/kpis/snapshot").drop("as_of").first()))
    found = alerts.read_alerts(spark, f"{scratch}/alerts").select("txn_id", "amount", "name").collect()
    assert sorted(map(tuple, found)) == [(1, 1200.0, "Ann"), (3, 1000.5, None), (4, 1500.0, None)]
    # The last 24 hours leave out their first moment: at 01:00 of day 2, transaction 1 is gone.
    assert snapshots == [(2, 2200.0, 2, 1), (3, 3200.5, 2, 1), (5, 4700.5, 4, 3)]
    assert alerts.read_alerts(spark, f"{scratch}/nothing").count() == 0


def test_uploads_load_once(spark, scratch):
    head = "date,product,category,quantity,price,customer_id,region\n"
    one = ("x/a.csv", head + "2024-01-05,p,c,2,1.50,k,r\n,p,c,1,1,k,r")
    two = ("y/a.csv", "2024-02-30,p,c,two,1.555,k,r")
    for n, rows in enumerate(([one], [one, two], [two])):
        land(spark, f"{scratch}/land", n, rows, "file_name string, content string")
        loaded = ingest.incremental_upload_rows_ingest(
            spark, f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck")
    rows = loaded.select("file_name", "line_no", "date", "date_text", "quantity", "price").collect()
    assert sorted((*r[:5], str(r.price)) for r in rows) == [
        ("x/a.csv", 2, dt.date(2024, 1, 5), "2024-01-05", 2, "1.50"),
        ("y/a.csv", 1, None, "2024-02-30", None, "None")]
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 3


def sales(spark, rows):
    return spark.createDataFrame([("f", i, day, "p", category, "1", price, "k", "r")
                                  for i, (day, category, price) in enumerate(rows)],
                                 SCHEMAS["shop_sale_file"])


def test_requested_reports(spark, scratch):
    raw = sales(spark, [("2024-01-01", "c", "5"), ("2024-01-02", "c", "50")])
    txns = spark.createDataFrame([], SCHEMAS["txn_events"])
    R = requests.Request
    wanted = [R("all", "high_value_sales", {"threshold": 1}), R("few", "high_value_sales", {"threshold": 9}),
              R("kpis", "kpi_snapshot")]
    for _ in range(2):
        found = requests.report_request_batch(spark, raw, txns, f"{scratch}/out", wanted)
    assert sorted(map(tuple, found.collect())) == [
        ("all", "high_value_sales", 2), ("few", "high_value_sales", 1), ("kpis", "kpi_snapshot", 1)]
    assert spark.read.parquet(f"{scratch}/out/few").first().line_no == 1
    for bad in (R("all", "top_products"), R("x", "nothing"), R("x", "top_products", {"n": 1}),
                R("../x", "top_products"), R("x", "kpi_snapshot", {"deduplicated": True})):
        with pytest.raises(ValueError):
            requests.report_request_batch(spark, raw, txns, f"{scratch}/bad", [wanted[0], bad])
    assert not os.path.exists(f"{scratch}/bad")


def test_forecast_follows_weekdays_and_ignores_later_sales(spark):
    first, start = dt.date(2024, 1, 1), dt.date(2024, 4, 1)  # 13 whole weeks from a Monday
    past = [(str(first + dt.timedelta(days=i)), c, "70") for i in range(0, 91, 7) for c in ("a", None)]
    found = {(r.category, r.day): r.forecast_revenue
             for r in revenue_forecast(sales(spark, past), start).collect()}
    assert len(found) == 60 and found[None, start] == found["a", start] == 20.0  # twice the mean
    assert found["a", dt.date(2024, 4, 2)] == 5.0  # half of it
    later = sales(spark, past + [("2024-04-03", "a", "900"), ("2024-05-01", "new", "1")])
    assert found == {(r.category, r.day): r.forecast_revenue
                     for r in revenue_forecast(later, start).collect()}
    assert revenue_forecast(later).agg({"day": "max"}).first()[0] == dt.date(2024, 5, 1)
    assert revenue_forecast(later.limit(0)).count() == 0
