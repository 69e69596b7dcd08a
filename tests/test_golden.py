"""Golden results on the shop's small seed data: a ten-line sales file, three
sales documents, three customers, 100 generated transactions and 10,000
generated measurements. Expected rows are worked out by hand from the seed."""

import datetime as dt

import pytest

from ledgerlens.plans import combined, sale_docs, sale_file, transactions
from ledgerlens.sources.tables import SCHEMAS

HEADER = ("date", "product", "category", "quantity", "price", "customer_id", "region")
SEED = [
    ("2024-01-15", "Laptop", "Electronics", "2", "1200.00", "C001", "North"),
    ("2024-01-16", "Phone", "Electronics", "1", "800.00", "C002", "South"),
    ("2024-01-17", "Tablet", "Electronics", "3", "500.00", "C003", "East"),
    ("2024-01-18", "Chair", "Furniture", "4", "150.00", "C004", "West"),
    ("2024-01-19", "Desk", "Furniture", "1", "300.00", "C005", "North"),
    ("2024-01-20", "Book", "Education", "10", "25.00", "C006", "South"),
    ("2024-01-21", "Laptop", "Electronics", "1", "1200.00", "C007", "East"),
    ("2024-01-22", "Phone", "Electronics", "2", "800.00", "C008", "West"),
    ("2024-01-23", "Monitor", "Electronics", "1", "400.00", "C009", "North"),
    ("2024-01-24", "Chair", "Furniture", "2", "150.00", "C010", "South"),
]


@pytest.fixture(scope="module")
def seed(spark):
    lines = [("sales_data.csv", 1, *HEADER)] + [
        ("sales_data.csv", i, *row) for i, row in enumerate(SEED, start=2)]
    raw = spark.createDataFrame(lines, SCHEMAS["shop_sale_file"])
    docs = spark.createDataFrame([
        ("65a000000000000000000001", *SEED[0][:3], 2, 1200.0, "C001", "North", 2400.0),
        ("65a000000000000000000002", *SEED[1][:3], 1, 800.0, "C002", "South", 800.0),
        ("65a000000000000000000003", *SEED[2][:3], 3, 500.0, "C003", "East", 1500.0)],
        SCHEMAS["sale_docs"])
    # Made-up customers of the seed data.
    customers = spark.createDataFrame([
        ("C001", "Alice Johnson", "alice@example.com", 28, "New York"),
        ("C002", "Bob Smith", "bob@example.com", 34, "Miami"),
        ("C003", "Carol Davis", "carol@example.com", 29, "Boston")],
        SCHEMAS["customer_docs"])
    return raw, docs, customers


def rows(df, digits=4):
    out = []
    for r in df.collect():
        out.append(tuple(round(float(v), digits) if isinstance(v, float) or
                         type(v).__name__ == "Decimal" else v for v in r))
    return out


def test_sales_file_reports(seed):
    raw, _, _ = seed
    assert sorted(rows(sale_file.category_summary(raw))) == sorted([
        ("Electronics", 6, 10, 816.6667), ("Furniture", 3, 7, 200.0), ("Education", 1, 10, 25.0)])
    assert rows(sale_file.top_products(raw)) == [
        ("Book", 10), ("Chair", 6), ("Laptop", 3), ("Phone", 3), ("Tablet", 3)]
    assert sorted(rows(sale_file.regional_summary(raw))) == sorted([
        ("North", 3, 3100.0), ("East", 2, 2700.0), ("West", 2, 2200.0), ("South", 3, 1350.0)])
    assert sorted(r[7] for r in rows(sale_file.high_value_sales(raw))) == [
        "C001", "C003", "C007", "C008"]
    assert rows(sale_file.monthly_summary(raw)) == [("2024-01", 10, 9350.0, 935.0)]
    summary = rows(sale_file.customer_summary(raw))
    assert len(summary) == 10 and all(r[1] == 1 for r in summary)
    assert ("C003", 1, 1500.0) in summary
    assert sorted(rows(sale_file.valuable_customers(raw))) == [
        ("C001", 1, 2400.0), ("C008", 1, 1600.0)]
    assert rows(sale_file.category_price_summary(raw)) == [
        ("Electronics", 6, 10, 816.6667, 1200.0), ("Furniture", 3, 7, 200.0, 300.0),
        ("Education", 1, 10, 25.0, 25.0)]
    assert rows(sale_file.region_revenue_sql(raw)) == [
        ("North", 3, 3100.0), ("East", 2, 2700.0), ("West", 2, 2200.0), ("South", 3, 1350.0)]


def test_document_reports(seed):
    raw, docs, customers = seed
    assert rows(sale_docs.category_revenue(docs)) == [("Electronics", 3, 6, 4700.0, 833.3333)]
    assert sorted(rows(sale_docs.regional_order_value(docs))) == sorted([
        ("North", 1, 2400.0, 2400.0), ("South", 1, 800.0, 800.0), ("East", 1, 1500.0, 1500.0)])
    joined = rows(sale_docs.sales_with_customers(docs, customers))
    assert len(joined) == 3
    assert ("2024-01-15", "Laptop", 2, 1200.0, "Alice Johnson", "alice@example.com",
            "New York") in [r[1:] for r in joined]
    assert rows(sale_docs.city_revenue(docs, customers)) == [
        ("New York", 1, 2400.0), ("Boston", 1, 1500.0), ("Miami", 1, 800.0)]
    assert rows(sale_docs.doc_category_totals(docs)) == [("Electronics", 3, 4700.0)]
    assert sorted(rows(combined.combined_revenue(docs, raw))) == sorted([
        ("Electronics", 3, 4700.0, 7900.0, 12600.0), ("Furniture", 0, 0.0, 1200.0, 1200.0),
        ("Education", 0, 0.0, 250.0, 250.0)])


def test_people_reports(spark):
    # The seed's three people as customer documents, made up for the test.
    people = spark.createDataFrame([("P1", "Alice", None, 25, None), ("P2", "Bob", None, 30, None),
                                    ("P3", "Carol", None, 35, None)], SCHEMAS["customer_docs"])
    assert sorted((r["name"], r["age"]) for r in
                  sale_docs.customers_older_than(people, 25).collect()) == [("Bob", 30), ("Carol", 35)]
    assert sale_docs.average_customer_age(people).first()["average_age"] == 30.0


def test_transaction_reports(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    txns = spark.createDataFrame([
        (i, start + dt.timedelta(days=i % 30), start + dt.timedelta(days=i % 30),
         None, f"Product_{i % 5}", i % 10 + 1, round(100 + (3.14 * i) % 500, 2))
        for i in range(100)], SCHEMAS["txn_events"])
    daily = {r[0]: r[1:] for r in rows(transactions.daily_txn_summary(txns))}
    assert len(daily) == 30
    assert daily[dt.date(2024, 1, 1)] == (4, 965.2, 241.3)
    assert daily[dt.date(2024, 1, 11)] == (3, 676.8, 225.6)
    assert daily[dt.date(2024, 1, 30)] == (3, 8557.8, 2852.6)
    assert rows(transactions.product_txn_revenue(txns), 1) == [
        ("Product_4", 150, 39649.0), ("Product_3", 130, 34006.6), ("Product_2", 110, 28489.8),
        ("Product_1", 90, 23098.6), ("Product_0", 70, 17833.0)]
