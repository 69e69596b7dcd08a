"""Strict typing in Spark agrees with a plain-Python statement of the rules."""

import datetime as dt
import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.functions.parse import iso_date, strict_int, strict_price

PIECES = ["0", "1", "7", "9", "12", "2024", "-", "+", ".", ",", " ", "$", "e", "N/A",
          "2147483647", "2147483648", "-2147483648", "99999999999999999", "00"]


def expected_int(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    value = int(text)
    return value if -2**31 <= value < 2**31 else None


def expected_price(text):
    if text is None or not re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", text):
        return None
    value = decimal.Decimal(text)
    return value if value < decimal.Decimal(10) ** 16 else None


def expected_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


numbers = st.lists(st.sampled_from(PIECES), min_size=1, max_size=4).map("".join)
dates = st.tuples(st.integers(1000, 2999), st.integers(0, 13), st.integers(0, 32),
                  st.sampled_from(["-", "/", "-", " -"])).map(
    lambda t: f"{t[0]:04d}{t[3]}{t[1]:02d}-{t[2]:02d}")
texts = st.one_of(st.none(), numbers, dates)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(texts, min_size=1, max_size=60))
def test_typing_matches_the_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, t STRING")
    rows = (df.select("i", strict_int("t").alias("q"), strict_price("t").alias("p"),
                      iso_date("t").alias("d"))
            .orderBy("i").collect())
    for row, text in zip(rows, values):
        assert row["q"] == expected_int(text), text
        assert row["p"] == expected_price(text), text
        assert row["d"] == expected_date(text), text
