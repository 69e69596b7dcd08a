"""Small hand-built inputs for the cases the shipped tables rarely reach."""

import datetime as dt
import decimal
import os

import pytest

from ledgerlens.jobs import ingest, reports
from ledgerlens.operators import cleaning
from ledgerlens.plans import combined, sale_docs, sale_file, transactions
from ledgerlens.sources import collections, delimited
from ledgerlens.sources.reports import read_report, write_csv
from ledgerlens.sources.tables import SCHEMAS
from tests.conftest import data_root

LINE_SCHEMA = SCHEMAS["shop_sale_file"]
D = decimal.Decimal


def lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_headers_and_dateless_lines_are_not_sales(spark):
    raw = lines(spark, [
        ("f", 1, "date", "product", "category", "quantity", "price", "customer_id", "region"),
        ("f", 2, "2024-01-15", "Laptop", "Electronics", "2", "1200.00", "C1", "North"),
        ("f", 3, "date", "product", "category", "quantity", "price", "customer_id", "region"),
        ("f", 4, None, "Phone", "Electronics", "1", "800", "C2", "South"),
        ("f", 5, "2024/01/16", "Phone", "Electronics", "two", "800", "C2", "South"),
        ("f", 6, "2024-01-17", "Book", "Education", "3", None, None, None),
    ])
    got = {r["category"]: r for r in sale_file.category_summary(raw).collect()}
    assert got["Electronics"]["total_orders"] == 2          # bad values still count
    assert got["Electronics"]["total_quantity"] == 2
    assert got["Education"]["avg_price"] is None
    reasons = {r["line_no"]: r["reason"] for r in sale_file.sale_file_quarantine(raw).collect()}
    assert reasons == {1: "header", 3: "header", 4: "missing_date", 5: "bad_date"}
    clean = sale_file.clean_sales(raw).orderBy("line_no").collect()
    assert [r["line_no"] for r in clean] == [2, 5, 6]
    assert clean[1]["date"] is None and clean[1]["quantity"] is None


def test_strict_typing(spark):
    raw = lines(spark, [
        ("f", i, "2024-02-29" if i != 9 else "2023-02-29", "p", "c", q, p, "C", "R")
        for i, (q, p) in enumerate([
            ("-3", "1,299.00"), ("+3", "$25.00"), (" 3", "25.5"), ("3.5", "25.555"),
            ("2147483648", "12."), ("007", "0.5"), ("", "N/A"), ("1", "10"), ("1", "1")],
            start=1)])
    got = {r["line_no"]: r for r in sale_file.clean_sales(raw).collect()}
    assert got[1]["quantity"] == -3 and got[1]["price"] is None
    assert got[2]["quantity"] is None and got[2]["price"] is None
    assert got[3]["quantity"] is None and got[3]["price"] == D("25.50")
    assert got[4]["quantity"] is None and got[4]["price"] is None
    assert got[5]["quantity"] is None and got[5]["price"] is None
    assert got[6]["quantity"] == 7 and got[6]["price"] == D("0.50")
    assert got[9]["date"] is None and got[8]["date"] == dt.date(2024, 2, 29)


def test_thresholds_are_strict_and_values_exact(spark):
    raw = lines(spark, [
        ("f", 2, "2024-01-01", "A", "c", "1", "1000.00", "C1", "R"),   # exactly 1000: out
        ("f", 3, "2024-01-01", "B", "c", "3", "333.34", "C1", "R"),    # 1000.02: in
        ("f", 4, "2024-01-01", "C", "c", "2", "800", "C2", "R"),
        ("f", 5, "2024-01-02", "C", "c", "2", "800", "C2", "R"),
    ])
    assert [r["line_no"] for r in sale_file.high_value_sales(raw).collect()] == [3, 4, 5]
    valuable = {r["customer_id"]: r["customer_lifetime_value"]
                for r in sale_file.valuable_customers(raw).collect()}
    assert valuable == {"C1": D("2000.02"), "C2": D("3200.00")}
    assert [r["customer_id"] for r in
            sale_file.valuable_customers(raw, threshold=3200).collect()] == []


def test_top_products_ties_break_by_name(spark):
    raw = lines(spark, [("f", i, "2024-01-01", name, "c", q, "1", "C", "R")
                        for i, (name, q) in enumerate(
                            [("b", "5"), ("a", "5"), ("c", "5"), ("d", "1"), ("e", None)], start=2)])
    got = [(r["product"], r["total_sold"]) for r in sale_file.top_products(raw, k=3).collect()]
    assert got == [("a", 5), ("b", 5), ("c", 5)]
    assert sale_file.top_products(raw, k=10).collect()[-1]["product"] == "e"


def test_months_of_two_years_and_malformed_dates(spark):
    raw = lines(spark, [
        ("f", 2, "2023-01-05", "p", "c", "1", "1", "C", "R"),
        ("f", 3, "2024-01-05", "p", "c", "1", "1", "C", "R"),
        ("f", 4, "15-01-2024", "p", "c", "1", "1", "C", "R"),
        ("f", 5, "2024", "p", "c", "1", "1", "C", "R"),
    ])
    months = sorted(r["month"] for r in sale_file.monthly_summary(raw).collect())
    assert months == ["15-01-2", "2023-01", "2024", "2024-01"]
    trend = sale_file.revenue_trend(raw, "month").collect()
    assert [r["period"] for r in trend] == [dt.date(2023, 1, 1), dt.date(2024, 1, 1)]


def test_share_with_zero_total_is_null(spark):
    raw = lines(spark, [("f", 2, "2024-01-01", "p", "A", "1", "10", "C", "R"),
                        ("f", 3, "2024-01-01", "p", "B", "-1", "10", "C", "R")])
    assert all(r["revenue_share"] is None for r in sale_file.category_share(raw).collect())


def test_duplicate_lines_and_docs(spark):
    raw = lines(spark, [
        ("f", 2, None, "p", None, "1", "1", "C", "R"),
        ("f", 3, None, "p", None, "1", "1", "C", "R"),
        ("g", 4, None, "p", None, "1", "1", "C", "R"),
        ("f", 5, "date", "product", "category", "quantity", "price", "customer_id", "region"),
        ("f", 6, "date", "product", "category", "quantity", "price", "customer_id", "region"),
    ])
    got = sale_file.duplicate_sale_lines(raw).collect()
    assert [(r["file_name"], r["first_line"], r["copies"]) for r in got] == [("f", 2, 2)]
    docs = spark.createDataFrame([
        ("b", None, "p", "c", 1, 2.0, "C", "R", 2.0),
        ("a", None, "p", "c", 1, 2.0, "C", "R", 2.0),
        ("c", None, "p", "c", 1, 2.0, "C", "R", 2.5)], SCHEMAS["sale_docs"])
    got = sale_docs.duplicate_sale_docs(docs).collect()
    assert [(r["first_id"], r["copies"]) for r in got] == [("a", 2)]


def test_combined_revenue_keeps_both_null_categories(spark):
    docs = spark.createDataFrame([
        ("1", "2024-01-01", "p", None, 1, 5.0, "C", "R", 5.0),
        ("2", "2024-01-01", "p", "Gift Cards", 1, 7.0, "C", "R", 7.0)], SCHEMAS["sale_docs"])
    raw = lines(spark, [("f", 2, "2024-01-01", "p", None, "2", "3", "C", "R"),
                        ("f", 3, "2024-01-01", "p", "Clearance", "1", "4", "C", "R")])
    got = sorted((r["category"] or "", r["mongo_orders"], r["mongo_revenue"], r["hdfs_revenue"])
                 for r in combined.combined_revenue(docs, raw).collect())
    assert got == [("", 0, 0.0, 6.0), ("", 1, 5.0, 0.0), ("Clearance", 0, 0.0, 4.0),
                   ("Gift Cards", 1, 7.0, 0.0)]


def test_customer_joins_drop_unknown_and_null_codes(spark):
    docs = spark.createDataFrame([
        ("1", "2024-01-01", "p", "c", 1, 5.0, "C1", "R", 5.0),
        ("2", "2024-01-01", "p", "c", 1, 5.0, "C9", "R", None),
        ("3", "2024-01-01", "p", "c", 1, 5.0, None, "R", 4.0)], SCHEMAS["sale_docs"])
    # A made-up customer for the test.
    customers = spark.createDataFrame([("C1", "Ann", " ANN@X.TEST ", 30, "Oslo")],
                                      SCHEMAS["customer_docs"])
    joined = sale_docs.sales_with_customers(docs, customers).collect()
    assert [(r["sale_id"], r["email"]) for r in joined] == [("1", " ANN@X.TEST ")]
    unmatched = {r["customer_id"]: (r["sale_count"], r["revenue"])
                 for r in sale_docs.unmatched_sale_customers(docs, customers).collect()}
    assert unmatched == {"C9": (1, None), None: (1, 4.0)}


def test_kpi_window_bounds(spark):
    as_of = dt.datetime(2024, 1, 2, 12, tzinfo=dt.timezone.utc)
    rows = [(1, as_of, as_of, "C1", "p", 1, 1.0),
            (2, as_of - dt.timedelta(hours=24), as_of, "C2", "p", 1, 1.0),
            (3, as_of + dt.timedelta(seconds=1), as_of, "C3", "p", 1, 1.0),
            (1, as_of, as_of, "C1", "p", 1, 1.0)]
    txns = spark.createDataFrame(rows, SCHEMAS["txn_events"])
    got = transactions.kpi_snapshot(txns, as_of).first()
    assert (got["total_sales"], got["realtime_sales"], got["unique_customers"]) == (2, 1, 2)
    recent = transactions.recent_transactions(txns, 2).collect()
    assert [r["txn_id"] for r in recent] == [3, 1]


@pytest.mark.parametrize("split_bytes", ["2048", None])
def test_read_sale_lines_numbers_every_line(spark, scratch, split_bytes):
    # Made-up upload files for the test.
    os.makedirs(f"{scratch}/in")
    body = ["date,product,category,quantity,price,customer_id,region",
            "2024-01-15,Laptop,Electronics,2,1200.00,C001,North", "",
            "2024-01-16,Phone,Electronics,1", "date,product,category,quantity,price,customer_id,region",
            "2024-01-17,Tablet,Electronics,3,500.00,C003,East,extra"]
    for name in ("a.csv", "b.csv"):
        with open(f"{scratch}/in/{name}", "w") as fh:
            fh.write("\n".join(body * 50) + "\n")
    if split_bytes:   # many small splits per file, one task each
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = delimited.read_sale_lines(spark, f"{scratch}/in").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 2 * 300
    by = {(r["file_name"], r["line_no"]): r for r in got}
    assert sorted(n for f, n in by if f == "a.csv") == list(range(1, 301))
    assert by[("a.csv", 7)]["date"] == "date" and by[("a.csv", 8)]["product"] == "Laptop"
    assert by[("b.csv", 3)]["date"] is None
    assert by[("b.csv", 4)]["price"] is None and by[("b.csv", 6)]["region"] == "East"


def test_json_collection_round_trip(spark, scratch):
    path = f"{scratch}/docs"
    with open(f"{scratch}/export.json", "w") as fh:   # made-up export for the test
        fh.write('{"_id": {"$oid": "65a000000000000000000001"}, "date": "2024-01-15", '
                 '"product": "Laptop", "category": "Electronics", "quantity": 2, '
                 '"price": 1200.0, "customer_id": "C001", "region": "North", "total_value": 2400}\n')
    docs = collections.read_collection(spark, f"{scratch}/export.json",
                                       SCHEMAS["sale_docs"], fmt="json")
    row = docs.first()
    assert row["_id"] == "65a000000000000000000001" and row["total_value"] == 2400.0
    collections.write_collection(docs, path, fmt="json")
    collections.write_collection(docs, path, fmt="json")
    assert collections.read_collection(spark, path, SCHEMAS["sale_docs"], "json").count() == 2


def test_sale_docs_load_appends_new_unique_ids(spark, scratch):
    raw = lines(spark, [("f", 2, "2024-01-15", "Laptop", "E", "2", "1200.10", "C1", "N"),
                        ("f", 3, "2024-01-15", "Laptop", "E", "2", "1200.10", "C1", "N"),
                        ("f", 4, "2024-01-15", "Laptop", "E", None, "1", "C1", "N")])
    path = f"{scratch}/collection"
    spark.createDataFrame([("ffffffff0000000000000001", None, None, None, None, None, None,
                            None, None)], SCHEMAS["sale_docs"]).write.parquet(path)
    first = ingest.sale_docs_load(spark, raw, path).collect()
    second = ingest.sale_docs_load(spark, raw, path).collect()
    assert len(first) == len(second) == 2 and first[0]["total_value"] == 2400.2
    ids = [r["_id"] for r in spark.read.parquet(path).collect()]
    assert len(ids) == 5 and len(set(ids)) == 5 and all(len(i) == 24 for i in ids)


def test_report_jobs_rerun_and_read_back(spark, scratch):
    raw = lines(spark, [("f", 1, "date", "product", "category", "quantity", "price", "c", "r"),
                        ("f", 2, "2024-01-15", "Laptop", "E,x", "2", "1200", "C1", "N")])
    for _ in range(2):
        counts = {r["report"]: r["row_count"]
                  for r in reports.file_report_batch(spark, raw, scratch).collect()}
    assert counts == {"category_analysis": 1, "top_products": 1, "regional_analysis": 1,
                      "high_value_sales": 1, "monthly_analysis": 1, "valuable_customers": 1}
    back = reports.report_readback(spark, f"{scratch}/category_analysis").collect()
    assert [tuple(r) for r in back] == [("E,x", 1, 2, 1200.0)]
    empty = spark.createDataFrame([], SCHEMAS["sale_docs"])
    counts = {r["report"] for r in
              reports.combined_report_batch(spark, raw, empty, f"{scratch}/c").collect()}
    assert counts == {"sales_summary", "region_revenue_sql"}


def test_incremental_ingest_loads_each_file_once(spark, scratch):
    src = f"{scratch}/src"
    raw_a = lines(spark, [("a", 1, "date", "product", "category", "quantity", "price", "c", "r"),
                          ("a", 2, "2024-01-15", "Laptop", "E", "2", "1200", "C1", "N")])
    raw_b = lines(spark, [("b", 2, "2024-01-16", "Phone", "E", "x", "800", "C2", "S")])
    raw_a.write.parquet(f"{src}/a")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    first = ingest.incremental_sale_file_ingest(spark, f"{src}/*", out, ck).count()
    raw_b.write.parquet(f"{src}/b")
    raw_a.write.parquet(f"{src}/a_again")     # a re-upload of an already loaded file
    table = ingest.incremental_sale_file_ingest(spark, f"{src}/*", out, ck)
    assert first == 1
    assert sorted((r["file_name"], r["line_no"]) for r in table.collect()) == [("a", 2), ("b", 2)]
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted(r["reason"] for r in quarantine) == ["bad_quantity", "header"]


def test_schema_inference_outcomes(spark):
    # date: DATE; product: BIGINT; category: DOUBLE; quantity: INT (line 1 of
    # each file is skipped, a later header-like text is data); price: a
    # spaced number is not a number -> STRING; customer_id: all null ->
    # STRING; region: INT and DATE values mixed -> STRING.
    raw = lines(spark, [
        ("f", 1, "date", "product", "category", "quantity", "price", None, "region"),
        ("f", 2, "2024-01-15", "3000000000", "1.5", "1", "10", None, "7"),
        ("f", 3, "2024-02-29", "-5", "2e3", "-2", " 10", None, "2024-01-01"),
        ("g", 1, "date", "product", "category", "quantity", "price", None, "region"),
        ("g", 2, None, "7", ".5", None, "3", None, None),
    ])
    got = {r["column_name"]: r["inferred_type"]
           for r in sale_file.infer_sale_file_schema(raw).collect()}
    assert got == {"date": "DATE", "product": "BIGINT", "category": "DOUBLE",
                   "quantity": "INT", "price": "STRING", "customer_id": "STRING",
                   "region": "STRING"}


def test_upload_files_round_trip_through_the_reader(spark, scratch):
    """The sales file, written back as CSV upload files (fields holding a
    comma are quoted), reads back line for line."""
    import csv

    table = spark.read.parquet(f"{data_root()}/odd/shop_sale_file.parquet")
    rows = table.orderBy("file_name", "line_no").collect()
    os.makedirs(f"{scratch}/uploads")
    for name in sorted({r["file_name"] for r in rows}):
        with open(f"{scratch}/uploads/{name}", "w", newline="") as fh:
            writer = csv.writer(fh, lineterminator="\n")
            for r in rows:
                if r["file_name"] == name:
                    writer.writerow(["" if r[f] is None else r[f] for f in
                                     ("date", "product", "category", "quantity", "price",
                                      "customer_id", "region")])
    got = delimited.read_sale_lines(spark, f"{scratch}/uploads")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in rows)


def test_prices_too_large_are_quarantined(spark):
    rows = [("a.csv", 1, "2024-01-01", "Lamp", "Home", "1", price, "C1", "North")
            for price in ("99999999999999999999.00", "9999999999999999.99", None)]
    found = cleaning.quarantined_lines(lines(spark, rows)).collect()
    assert [(r.price, r.reason) for r in found] == [("99999999999999999999.00", "bad_price")]


def test_lines_with_very_many_fields(spark):
    text = '2024-01-01,"a, ""b""",Home,1,2.00,C1,North' + "," * 30_000 + "\nx" + "," * 30_000
    rows = delimited.uploaded_lines(spark.createDataFrame([("a.csv", text)], "file_name string, content string"))
    assert [tuple(r)[2:] for r in rows.orderBy("line_no").collect()] == [
        ("2024-01-01", 'a, "b"', "Home", "1", "2.00", "C1", "North"), ("x", *[None] * 6)]


def test_empty_text_of_a_stored_report_stays(spark, scratch):
    rows = [("", None, 1), (None, "", None), (" x", '"', 3)]
    df = spark.createDataFrame(rows, "a string, b string, c int")
    write_csv(df, f"{scratch}/report")
    assert {tuple(r) for r in read_report(spark, f"{scratch}/report", df.schema, header=True).collect()} == set(rows)
