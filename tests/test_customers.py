"""Customer reports, built tables and uploads on small rows. All names, addresses
and texts are made up for the tests."""

import datetime as dt
from itertools import combinations

from ledgerlens.jobs import tables
from ledgerlens.plans import customers
from ledgerlens.sources.delimited import uploaded_lines
from ledgerlens.sources.tables import SCHEMAS

D = dt.date


def sales(spark, *rows):
    return spark.createDataFrame([("f", i, day, product, "c", "1", "2.50", who, "r")
                                  for i, (day, who, product) in enumerate(rows)],
                                 SCHEMAS["shop_sale_file"])


def test_retention(spark):
    raw = sales(spark, ("2024-01-31", "a", "x"), ("2024-01-31", "a", "x"), ("2024-03-01", "a", "x"),
                ("2024-01-02", "b", "x"), ("2024-04-02", "c", None), ("2024-02-30", "d", "x"),
                ("date", "customer_id", "x"), (None, "a", "x"), ("2023-01-01", None, "x"))
    assert sorted(map(tuple, customers.customer_retention(raw).collect())) == [
        (D(2024, 1, 1), 0, 2, 2, 1.0), (D(2024, 1, 1), 1, 2, 0, 0.0), (D(2024, 1, 1), 2, 2, 1, 0.5),
        (D(2024, 1, 1), 3, 2, 0, 0.0), (D(2024, 4, 1), 0, 1, 1, 1.0)]
    assert customers.customer_retention(raw.limit(0)).count() == 0


def test_products_bought_together(spark):
    rows = [("2024-01-01", "a", "x"), ("2024-01-01", "a", "y"), ("2024-01-01", "a", "y"),
            ("2024-01-02", "a", "x"), ("2024-01-01", "b", "y"), ("2024-01-01", "b", "z"),
            ("2024-01-01", "b", "x"), ("2024-01-01", None, "z"), ("never", "a", "z"),
            ("2024-01-01", "a", None)]
    baskets = {}
    for day, who, product in rows:
        if who and product and day != "never":
            baskets.setdefault((day, who), set()).add(product)
    expected = []
    for a, b in combinations("xyz", 2):
        n, na, nb = (sum(s <= p for p in baskets.values()) for s in ({a, b}, {a}, {b}))
        expected.append((a, b, n, na, nb, n * len(baskets) / (na * nb)))
    found = customers.products_bought_together(sales(spark, *rows)).collect()
    assert sorted(map(tuple, found)) == expected


def test_clean_customers(spark):
    docs = spark.createDataFrame([
        ("1", "A", " Ann@X.com ", 0, "Zürich "), ("2", "B", " ", 120, "Zürich"),
        ("3", "C", None, 121, "ZÜRICH"), ("4", None, "d", None, " "), ("5", "E", "e", 5, "b"),
        ("6", "F", "f", 1, "B"), ("7", "G", "g", 9, None)], SCHEMAS["customer_docs"])
    assert sorted(map(tuple, customers.customer_docs_clean(docs).collect())) == [
        ("1", "A", "ann@x.com", None, "Zürich"), ("2", "B", None, 120, "Zürich"),
        ("3", "C", None, None, "Zürich"), ("4", None, "d", None, None),
        ("5", "E", "e", 5, "B"), ("6", "F", "f", 1, "B"), ("7", "G", "g", 9, None)]


def test_uploaded_lines(spark):
    text = '﻿date,product\r\n\n2024-01-01,"a ""b"", c",x\\,1,"",k, r ,more\r \t \nlast'
    rows = uploaded_lines(spark.createDataFrame([("d/a.csv", text), ("e/a.csv", "")],
                                                "file_name string, content string")).collect()
    assert sorted(map(tuple, rows)) == [
        ("d/a.csv", 1, "date", "product", None, None, None, None, None),
        ("d/a.csv", 3, "2024-01-01", 'a "b", c', "x\\", "1", None, "k", " r "),
        ("d/a.csv", 5, "last", None, None, None, None, None, None)]


def test_unified_sales_and_published_results(spark, scratch):
    raw = sales(spark, ("2024-01-31", "a", "x"), ("bad", "b", "y"))
    docs = spark.createDataFrame([("i", "2024-02-01", "p", None, 2, 1.5, "a", "n", 9.0)],
                                 SCHEMAS["sale_docs"])
    txn = (7, dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 1), "a", "p", 2, 1.25)
    txns = spark.createDataFrame([txn, txn], "txn_id bigint, ts timestamp, ingest_ts timestamp, "
                                 "customer_id string, product string, quantity int, price double")
    for _ in range(2):  # a rerun replaces the table
        found = tables.unified_sales_build(spark, raw, docs, txns, f"{scratch}/sales")
    assert sorted((r.source_id, str(r.date), float(r.line_total)) for r in found.collect()) == [
        ("7", "2024-02-01", 2.5), ("f:0", "2024-01-31", 2.5), ("f:1", "None", 2.5),
        ("i", "2024-02-01", 9.0)]
    for _ in range(2):
        found = tables.results_collection_publish(spark, docs, f"{scratch}/results", "orc")
    assert sorted(map(tuple, found.collect())) == [
        ("category_analysis", None, 1, 2, 9.0, 1.5, None),
        ("regional_analysis", "n", 1, None, 9.0, None, 9.0)]
