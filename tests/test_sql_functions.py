"""Reports called from SQL equal those called from Python."""

import pytest

from ledgerlens.plans import sale_file, sql_functions
from ledgerlens.sources import tables as t
from tests.compare import assert_same_rows
from tests.conftest import data_root

CALLS = [(r.__name__ + "()", r) for r in sql_functions.PLAIN] + [
    ("top_products()", sale_file.top_products),
    ("top_products(k => 3)", lambda raw: sale_file.top_products(raw, 3)),
    ("high_value_sales()", sale_file.high_value_sales),
    ("high_value_sales(threshold => 99.5)", lambda raw: sale_file.high_value_sales(raw, 99.5)),
    ("valuable_customers()", sale_file.valuable_customers),
    ("valuable_customers(threshold => 10)", lambda raw: sale_file.valuable_customers(raw, 10)),
    ("revenue_trend()", sale_file.revenue_trend),
    ("revenue_trend(grain => 'month')", lambda raw: sale_file.revenue_trend(raw, "month")),
]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_calls_equal_python_reports(spark, table_set):
    raw = t.sale_file(spark, f"{data_root()}/{table_set}")
    sql_functions.register_reports(spark, raw)
    for call, report in CALLS:
        found, expected = spark.sql(f"SELECT * FROM {call}"), report(raw)
        assert found.schema.simpleString() == expected.schema.simpleString(), call
        assert_same_rows([tuple(r) for r in found.collect()], found.columns, expected.columns,
                         [tuple(r) for r in expected.collect()])


def test_one_statement_may_call_a_report_twice(spark):
    raw = t.sale_file(spark, f"{data_root()}/sf0.001")
    row = sql_functions.run_statement(spark, raw, """
        SELECT (SELECT count(*) FROM top_products(k => 2)) AS a, (SELECT count(*) FROM top_products(k => 4)) AS b
    """).first()
    assert tuple(row) == (2, 4)
    with pytest.raises(Exception, match="grain must be"):
        spark.sql("SELECT * FROM revenue_trend(grain => 'year')").collect()
