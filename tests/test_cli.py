"""The command line stores a report where it is told."""

from ledgerlens.__main__ import main
from tests.conftest import data_root


def test_report_to_csv(spark, scratch):
    out = f"{scratch}/category"
    assert main(["report", "category_summary", f"{data_root()}/sf0.001", out,
                 "--format", "csv"]) == 0
    stored = spark.read.option("header", "true").csv(out)
    assert stored.columns == ["category", "total_orders", "total_quantity", "avg_price"]
    assert stored.count() > 0
