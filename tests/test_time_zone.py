"""Days and hours are UTC whatever the session time zone."""

from ledgerlens import queries as q
from tests.compare import assert_same_rows
from tests.conftest import data_root


def test_reports_do_not_depend_on_the_session_time_zone(spark):
    d = f"{data_root()}/sf0.001"
    reports = (q.daily_txn_summary, q.hourly_sales, q.kpi_snapshot,
               q.daily_unique_customers_approx, q.stream_hourly_sales)
    in_utc = {r.__name__: r(spark, d).collect() for r in reports}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for report in reports:
            df = report(spark, d)
            assert_same_rows(df.collect(), df.columns, df.columns, in_utc[report.__name__])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
