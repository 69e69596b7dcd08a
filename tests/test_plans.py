"""Physical plans keep the properties the reports are designed for."""

import pytest
from pyspark.sql import functions as F

from ledgerlens import queries as q
from ledgerlens.plans import sale_file
from ledgerlens.sources import tables
from ledgerlens.sources.tables import SCHEMAS, TXN_EVENTS
from ledgerlens.streaming import aggregates, ingest, windowed
from tests.conftest import data_root


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_sales_file_scan_is_pruned_and_filtered(spark, capsys):
    text = plan(q.category_summary(spark, f"{data_root()}/sf0.001"), capsys)
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "category" in read_schema and "file_name" not in read_schema
    assert "customer_id" not in read_schema
    assert "Not(EqualTo(date,date))" in text and "IsNotNull(date)" in text
    # partial aggregation before the shuffle, final after it
    assert text.count("HashAggregate") >= 2


def test_line_filters_do_not_shuffle(spark, capsys):
    for report in (q.high_value_sales, q.sale_file_quarantine, q.normalize_sale_docs,
                   q.stored_total_mismatch):
        assert "Exchange" not in plan(report(spark, f"{data_root()}/sf0.001"), capsys)


def test_recent_transactions_stay_in_the_jvm(spark, capsys):
    text = plan(q.recent_transactions(spark, f"{data_root()}/sf0.001"), capsys)
    assert "Pandas" not in text and "Python" not in text and "TakeOrderedAndProject" in text


def test_joins_that_are_aggregated_pre_aggregate_the_sales(spark, capsys):
    text = plan(q.city_revenue(spark, f"{data_root()}/sf0.001"), capsys)
    tree = text.split("\n\n")[0]
    join_at = tree.find("Join")
    # the sales side is aggregated per customer below the join
    assert join_at >= 0 and "HashAggregate" in tree[join_at:]


def test_cube_deals_lines_out_before_grouping(spark, capsys):
    text = plan(sale_file.sales_cube(tables.sale_file(spark, f"{data_root()}/sf0.001")), capsys)
    assert "REPARTITION_BY_NUM" in text


def test_cube_shuffles_only_totals_of_its_levels(spark, capsys):
    text = plan(sale_file.sales_cube(tables.sale_file(spark, f"{data_root()}/sf0.001")), capsys)
    levels_to_result = text.split("\n\n")[0].partition("Generate")
    assert levels_to_result[1] and levels_to_result[0].count("Exchange") == 1


def test_copies_are_dealt_out_before_grouping(spark, capsys):
    for report in (q.duplicate_sale_lines, q.duplicate_sale_docs):
        text = plan(report(spark, f"{data_root()}/sf0.001"), capsys)
        tree = text.split("\n\n")[0]
        assert "REPARTITION_BY_COL" in text
        assert tree.rfind("Exchange") > tree.rfind("HashAggregate")


@pytest.fixture
def arrived(spark, scratch):
    """Made-up transactions, one of them delivered twice."""
    (spark.range(1, 5).selectExpr(
        "id txn_id", "timestamp_seconds(id * 9000) ts", "timestamp_seconds(id * 9000) ingest_ts",
        "'c' customer_id", "if(id = 4, 'tea', 'salt') product", "2 quantity", "1.5D price")
     .union(spark.sql("SELECT 4L, timestamp_seconds(36000), timestamp_seconds(36000), 'c', 'tea', 2, 1.5D"))
     .to(spark.createDataFrame([], SCHEMAS[TXN_EVENTS]).schema).write.parquet(f"{scratch}/land"))
    return scratch


@pytest.fixture
def persisted(spark, monkeypatch):
    """The columns of every table that is persisted."""
    kind, found = type(spark.range(1)), []
    persist = kind.persist
    monkeypatch.setattr(kind, "persist", lambda df, *a: found.append(df.columns) or persist(df, *a))
    return found


def test_ingest_shuffles_the_arrived_rows_once(spark, arrived, capsys):
    rows = spark.read.parquet(f"{arrived}/land").withColumn(ingest.DAY_COL, F.to_date("ts"))
    text = plan(ingest._once_by_day(rows), capsys)
    assert text.split("\n\n")[0].count("Exchange") == 1


def test_ingest_does_not_persist_the_arrived_rows(spark, arrived, persisted):
    for checkpoint in ("c1", "c2"):  # the second run gets every row again
        ingest.run_txn_ingest(spark, f"{arrived}/land", f"{arrived}/table", f"{arrived}/{checkpoint}")
    assert sorted(r.txn_id for r in ingest.read_ingested(spark, f"{arrived}/table").collect()) == [1, 2, 3, 4]
    assert not persisted


def test_ranking_does_not_persist_the_arrived_rows(spark, arrived, persisted):
    ingest.run_txn_ingest(spark, f"{arrived}/land", f"{arrived}/table", f"{arrived}/c1")
    aggregates.run_product_revenue(spark, f"{arrived}/table", f"{arrived}/out", f"{arrived}/c2")
    got = aggregates.rank_products(spark.read.parquet(f"{arrived}/out")).collect()
    assert [tuple(r) for r in got] == [("salt", 6, 9.0), ("tea", 2, 3.0)]
    assert not persisted


def test_windows_do_not_persist_the_arrived_rows(spark, arrived, persisted):
    windowed.run_window_totals(spark, f"{arrived}/land", f"{arrived}/out", f"{arrived}/c")
    assert windowed.window_totals(spark, f"{arrived}/out").count() == 4
    assert not any("price" in columns for columns in persisted)
