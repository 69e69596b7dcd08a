"""Estimates from daily summaries against exact counts."""

import datetime as dt
import random

import pytest

from ledgerlens import queries as q
from ledgerlens.plans import check_sql as sql
from ledgerlens.sources.tables import SCHEMAS, TXN_EVENTS
from ledgerlens.streaming import active_customers
from tests.compare import duck_rows
from tests.conftest import data_root


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_rolling_weeks_are_near_exact_counts(spark, table_set):
    tables_dir = f"{data_root()}/{table_set}"
    _, exact = duck_rows(tables_dir, sql.ACTIVE_CUSTOMERS_SQL)
    found = {r.day: r for r in q.active_customers_rolling(spark, tables_dir).collect()}
    assert found.keys() == {r[0] for r in exact}
    for day, active, returning, either in exact:
        assert abs(found[day].active_customers - active) <= 0.05 * active
        assert abs(found[day].returning_customers - returning) <= 0.05 * either


def test_any_periods_over_many_batches(spark, scratch):
    # Made up: 40,000 customers, more than a summary can list, on ten days that arrive out of order.
    rng, seen, first = random.Random(5), {}, dt.date(2024, 1, 27)
    for part in range(3):
        rows = []
        for i in range(30_000):
            day, customer = rng.randrange(10), f"C{rng.randrange(40_000)}"
            seen.setdefault(day, set()).add(customer)
            ts = dt.datetime(2024, 1, 27, 23, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
            rows.append((i, ts, ts, customer, "Lamp", 1, 1.0))
        rows.append((-1, ts + dt.timedelta(days=30), ts, None, "Lamp", 1, 1.0))
        spark.createDataFrame(rows, SCHEMAS[TXN_EVENTS]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        active_customers.run_daily_customers(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/check")
    days = active_customers.daily_customers(spark, f"{scratch}/out")
    assert days.count() == len({r.day for r in days.collect()})

    def period(a, b):
        return first + dt.timedelta(days=a), first + dt.timedelta(days=b)

    found = active_customers.compare_periods(days, period(3, 9), period(0, 2)).first()
    now, before = (set().union(*(seen[d] for d in r)) for r in (range(3, 10), range(3)))
    assert found.active_customers == pytest.approx(len(now), rel=0.05)
    assert abs(found.returning_customers - len(now & before)) <= 0.05 * len(now | before)
    nothing = active_customers.compare_periods(days, period(20, 30), period(0, 2)).first()
    assert tuple(nothing) == (0, 0)
