"""A job stopped in the middle of a micro-batch resumes without losing or
repeating rows."""

import decimal
import os

import pytest

from ledgerlens.jobs import ingest
from ledgerlens.plans import check_sql as sql
from ledgerlens.sources import delimited
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming import ingest as txn_ingest
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_root


class Stop(RuntimeError):
    pass


def test_sale_file_ingest_resumes_after_a_failed_batch(spark, scratch, monkeypatch):
    tables_dir = f"{data_root()}/sf0.001"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    real = ingest.quarantined_lines

    def fail(lines):
        raise Stop("stopped after the clean rows were written")

    monkeypatch.setattr(ingest, "quarantined_lines", fail)
    with pytest.raises(Exception):
        ingest.incremental_sale_file_ingest(spark, tables_dir, out, ck,
                                            glob="shop_sale_file.parquet")
    monkeypatch.setattr(ingest, "quarantined_lines", real)
    table = ingest.incremental_sale_file_ingest(spark, tables_dir, out, ck,
                                                glob="shop_sale_file.parquet")
    cols, expected = duck_rows(tables_dir, sql.SALE_FILE_INGEST_SQL)
    assert_same_rows(table.collect(), table.columns, cols, expected)


def test_txn_ingest_resumes_after_a_failed_write(spark, scratch, monkeypatch):
    tables_dir = f"{data_root()}/sf0.001"
    table_dir, ck = f"{scratch}/table", f"{scratch}/ck"
    real_write = txn_ingest._append_new

    def half_then_fail(spark_, table):
        inner = real_write(spark_, table)

        def process(batch, batch_id):
            # Store part of the batch, as a write cut short would, then stop.
            inner(batch.where("txn_id % 2 = 0"), batch_id)
            raise Stop("stopped in the middle of the batch")
        return process

    monkeypatch.setattr(txn_ingest, "_append_new", half_then_fail)
    with pytest.raises(Exception):
        txn_ingest.run_txn_ingest(spark, tables_dir, table_dir, ck,
                                  glob="txn_events.parquet")
    monkeypatch.setattr(txn_ingest, "_append_new", real_write)
    txn_ingest.run_txn_ingest(spark, tables_dir, table_dir, ck, glob="txn_events.parquet")
    got = txn_ingest.read_ingested(spark, table_dir)
    cols, expected = duck_rows(tables_dir, sql.TXN_DEDUP_SQL)
    assert_same_rows(got.collect(), got.columns, cols, expected)


def test_upload_files_load_once_as_they_arrive(spark, scratch):
    # Made-up upload files for the test.
    land = f"{scratch}/landing"
    os.makedirs(land)
    header = "date,product,category,quantity,price,customer_id,region"
    files = {
        "a.csv": [header, "2024-01-15,Laptop,Electronics,2,1200.00,C001,North",
                  '2024-01-16,Phone,Electronics,1,"1,299.00",C002,South'],
        "b.csv": [header, "2024-01-17,Tablet,Electronics,x,500.00,C003, East ", "",
                  header, ",Chair,Furniture,1,150,C004,West"],
    }
    out, ck = f"{scratch}/out", f"{scratch}/ck"

    def land_file(name):
        with open(f"{land}/{name}", "w") as fh:
            fh.write("\n".join(files[name]) + "\n")

    land_file("a.csv")
    ingest.incremental_upload_ingest(spark, land, out, ck)
    land_file("b.csv")
    table = ingest.incremental_upload_ingest(spark, land, out, ck)
    table = ingest.incremental_upload_ingest(spark, land, out, ck)   # nothing new
    got = sorted((r["file_name"], r["line_no"], r["quantity"], r["price"], r["region"])
                 for r in table.collect())
    assert got == [("a.csv", 2, 2, decimal.Decimal("1200.00"), "North"),
                   ("a.csv", 3, 1, None, "South"),
                   ("b.csv", 2, None, decimal.Decimal("500.00"), " East ")]
    reasons = sorted((r["file_name"], r["line_no"], r["reason"])
                     for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == [("a.csv", 1, "header"), ("a.csv", 3, "bad_price"),
                       ("b.csv", 1, "header"), ("b.csv", 2, "bad_quantity"),
                       ("b.csv", 3, "missing_date"), ("b.csv", 4, "header"),
                       ("b.csv", 5, "missing_date")]


def test_uploads_of_one_name_in_two_folders(spark, scratch):
    for folder in ("north", "south"):
        os.makedirs(f"{scratch}/land/{folder}")
        with open(f"{scratch}/land/{folder}/a.csv", "w") as f:
            f.write(f"2024-01-01,{folder},c,1,2.00,k,r\n")
    for path in (f"{scratch}/land/*", f"file://{scratch}/land/*"):
        lines = delimited.read_sale_lines(spark, path).collect()
        assert sorted((r.line_no, r.product) for r in lines) == [(1, "north"), (1, "south")]
    table = ingest.incremental_upload_ingest(spark, f"{scratch}/land/*", f"{scratch}/out",
                                             f"{scratch}/ck", max_files_per_batch=1)
    assert sorted(r.product for r in table.collect()) == ["north", "south"]
    assert table.select("file_name").distinct().count() == 2


def test_document_loads_never_share_ids(spark, scratch):
    raw = spark.createDataFrame([("f", i, "2024-01-01", "p", "c", "1", "2.00", "k", "r")
                                 for i in range(9)], SCHEMAS["shop_sale_file"])
    for _ in range(2):
        assert ingest.sale_docs_load(spark, raw, f"{scratch}/docs").count() == 9
    ids = [r._id for r in spark.read.parquet(f"{scratch}/docs").collect()]
    assert len(set(ids)) == 18 and {len(i) for i in ids} == {24}
