"""Reports that look at the same data from different sides agree."""

from pyspark.sql import functions as F

from ledgerlens import queries as q
from tests.compare import assert_same_rows
from tests.conftest import data_root


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_revenue_totals_agree(spark):
    d = f"{data_root()}/odd"
    expected = total(q.regional_summary(spark, d), "total_revenue")
    assert total(q.monthly_summary(spark, d), "monthly_revenue") == expected
    assert total(q.customer_summary(spark, d), "customer_lifetime_value") == expected
    assert total(q.region_revenue_sql(spark, d), "total_revenue") == expected
    assert total(q.category_share(spark, d), "revenue") == expected
    shares = total(q.region_share(spark, d), "revenue_share")
    assert abs(shares - 1.0) < 1e-9


def test_stream_hours_plus_late_rows_equal_batch_hours(spark):
    d = f"{data_root()}/odd"
    batch = {r["hour"]: r["transactions_count"] for r in q.hourly_sales(spark, d).collect()}
    stream = {r["window_start"]: r["transactions_count"]
              for r in q.stream_hourly_sales(spark, d).collect()}
    late = {}
    for r in (q.stream_late_rows(spark, d)
              .groupBy(F.window("ts", "1 hour").start.alias("h")).count().collect()):
        late[r["h"]] = r["count"]
    assert set(stream) | set(late) == set(batch)
    for hour, n in batch.items():
        assert stream.get(hour, 0) + late.get(hour, 0) == n, hour
    streamed = q.stream_product_revenue(spark, d)
    batch_ranking = q.product_txn_revenue(spark, d)
    assert_same_rows(streamed.collect(), streamed.columns, batch_ranking.columns,
                     batch_ranking.collect(), ordered=True)
