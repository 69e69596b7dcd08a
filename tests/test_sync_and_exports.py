"""Adding only missing sales, loading exports, scores and live revenue. All rows are made up for the tests."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest

from ledgerlens.jobs import exports, ingest
from ledgerlens.plans import check_sql as sql
from ledgerlens.plans import customers
from ledgerlens.sources import tables as t
from ledgerlens.streaming import ingest as stream_ingest
from ledgerlens.streaming import live_products
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_root


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_sync_appends_what_is_missing_once(spark, scratch, table_set):
    tables_dir, path = f"{data_root()}/{table_set}", f"{scratch}/docs"
    before = t.sale_docs(spark, tables_dir)
    before.write.parquet(path)
    raw = t.sale_file(spark, tables_dir)
    appended = ingest.sale_docs_sync(spark, raw, path)
    found = appended.drop("_id")
    assert_same_rows(found.collect(), found.columns, *duck_rows(tables_dir, sql.SALE_DOCS_SYNC_SQL))
    after = spark.read.parquet(path)
    assert after.exceptAll(appended).exceptAll(before).isEmpty()
    assert after.count() == before.count() + appended.count()
    assert appended.select("_id").distinct().count() == appended.count()
    assert ingest.sale_docs_sync(spark, raw, path).isEmpty()


def test_sync_pairs_equal_sales_one_to_one(spark, monkeypatch):
    monkeypatch.setattr(ingest, "COPIES", 3)
    schema = t.SCHEMAS[t.SALE_DOCS]

    def docs(**n):
        return spark.createDataFrame([(f"{k}{i}", "2024-01-01", k, None, 2, 1.5, None, "r", 3.0)
                                      for k, m in n.items() for i in range(m)], schema)

    missing = ingest.missing_sale_documents(docs(a=10, b=2, c=1), docs(a=3, b=2, d=4))
    assert sorted(r.product for r in missing.collect()) == ["a"] * 7 + ["c"]
    assert ingest.missing_sale_documents(docs(a=1).limit(0), docs(a=1)).isEmpty()


def test_export_keeps_values_of_any_form(spark, scratch):
    text = 'a "b"\\ \n\t\r é é   '
    full = {"_id": {"$oid": "1"}, "date": "2024-02-29", "product": text, "quantity": 3, "price": 2.5,
            "total_value": 7.5, "customer_id": "C1", "region": " North"}
    lines = [
        full,
        full | {"_id": "2", "quantity": "3", "price": {"$numberDouble": "2.5"}, "total_value": "7.5"},
        dict(reversed((full | {"_id": {"$oid": "3"}, "quantity": {"$numberLong": "3"}, "price": "2.50",
                               "total_value": {"$numberDecimal": "7.5"}, "more": {"price": [1, {"x": None}]}}).items())),
        full | {"_id": {"$oid": "4"}, "quantity": 3.0, "price": {"$numberInt": "2"}, "total_value": None},
        {"_id": {"$oid": "5"}, "date": "2024-02-30", "quantity": "three", "price": "1e30", "total_value": 0.125},
        {"_id": {"$oid": "6"}, "quantity": 2.5, "price": 1e-3},
    ]
    others = ["{broken", "[1]", "7", ""]
    with open(f"{scratch}/export.json", "w", encoding="utf-8", newline="") as file:
        file.write("\n".join([*map(json.dumps, lines), *others]) + "\n")
    found = {r.sale_id: r for r in exports.load_sale_export(
        spark, f"{scratch}/export.json", f"{scratch}/out").collect()}
    same = (dt.date(2024, 2, 29), text, None, 3, Decimal("2.50"), "C1", " North", Decimal("7.50"))
    assert len(found) == 6 and all(tuple(found[i])[1:] == same for i in "123")
    assert (found["4"].quantity, found["4"].price, found["4"].total_value) == (3, 2, None)
    assert tuple(found["5"])[1:] == (None,) * 7 + (Decimal("0.13"),)
    assert found["6"].price == 0
    assert sorted((r.sale_id, r.field) for r in exports.untyped_values(spark, f"{scratch}/out").collect()) == [
        ("5", "date"), ("5", "price"), ("5", "quantity"), ("6", "quantity")]
    assert sorted(r.line for r in exports.other_lines(spark, f"{scratch}/out").collect()) == sorted(others)


@pytest.mark.parametrize("n", [1, 4, 5, 7, 1000])
def test_scores_equal_counting(spark, n):
    rng = random.Random(n)
    rows = [("f", i, f"2024-01-{rng.randint(1, 28):02}", "p", "c", str(rng.choice([1, 1, 1, rng.randint(-5, 900)])),
             "1.50", f"C{i % n}", "r") for i in range(2 * n)]
    found = customers.customer_rfm_scores(spark.createDataFrame(rows, t.SCHEMAS[t.SALE_FILE])).collect()
    assert len(found) == n
    for measure, score in (("last_purchase", "recency_score"), ("purchases", "frequency_score"),
                           ("revenue", "revenue_score")):
        values = [r[measure] for r in found]
        lower = {v: sum(w < v for w in values) for v in set(values)}
        assert all(r[score] == 1 + 5 * lower[r[measure]] // n for r in found)


def test_no_customers_no_scores(spark):
    assert customers.customer_rfm_scores(spark.createDataFrame([], t.SCHEMAS[t.SALE_FILE])).isEmpty()


def test_live_revenue_over_batches_and_a_repeated_batch(spark, scratch, monkeypatch):
    def arrive(*rows):
        spark.createDataFrame([(i, dt.datetime(2024, 2, day, tzinfo=dt.timezone.utc),
                                dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), None, product, 2, price)
                               for i, day, product, price in rows],
                              t.SCHEMAS[t.TXN_EVENTS]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    def run():
        stream_ingest.run_txn_ingest(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ingest")
        live_products.run_live_products(spark, f"{scratch}/table", f"{scratch}/live", f"{scratch}/live-check")

    arrive((1, 1, "a", 1.0), (1, 1, "a", 1.0), (2, 2, "a", 1.0), (3, 2, None, None))
    run()
    arrive((1, 1, "a", 1.0), (4, 1, "a", 4.0), (5, 3, "b", 1.0))
    publish = live_products.Version.publish

    def stop(version):  # after the figures became visible, before Spark notes the batch as done
        publish(version)
        raise RuntimeError("stopped")

    monkeypatch.setattr(live_products.Version, "publish", stop)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.undo()
    run()
    live = live_products.live_products(spark, f"{scratch}/live")
    raw = spark.createDataFrame([("f", i, day, product, "c", "1", price, None, "r") for i, (day, product, price) in
                                 enumerate([("2024-01-31", "a", "3"), ("2024-01-30", "a", "1"), ("2024-02-01", "a", "9"),
                                            ("2024-01-03", "a", "50"), ("2024-02-01", None, "6")])], t.SCHEMAS[t.SALE_FILE])
    found = live_products.compare_with_history(live, raw, days=2).collect()
    assert {(r.day.day, r.product, r.revenue, r.usual_revenue, r.ratio) for r in found} == {
        (1, "a", 10.0, 2.0, 5.0), (2, "a", 2.0, 6.0, 2.0 / 6), (2, None, None, 3.0, None), (3, "b", 2.0, 0.0, None)}
    assert len(found) == 4
