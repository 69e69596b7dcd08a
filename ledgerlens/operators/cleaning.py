"""Cleaning and typing of raw sales-file lines.

All of it is a narrow projection over the scan: no shuffle, fused into the
scan's whole-stage codegen, with the header test pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import line_total
from ledgerlens.functions.parse import iso_date, strict_int, strict_price

HEADER_DATE_TEXT = "date"   # a header line carries the column name in its date field


def is_header(date_text: Column | str = "date") -> Column:
    c = F.col(date_text) if isinstance(date_text, str) else date_text
    return c.eqNullSafe(HEADER_DATE_TEXT)


def data_lines(raw: DataFrame) -> DataFrame:
    """Every line that is not a header line (lines without a date stay)."""
    return raw.where(~is_header("date"))


def clean_lines(raw: DataFrame) -> DataFrame:
    """Lines that are not headers and carry a date text."""
    return raw.where(F.col("date").isNotNull() & (F.col("date") != HEADER_DATE_TEXT))


def typed_sales(raw: DataFrame) -> DataFrame:
    """The clean sales table: clean lines with every field typed.

    ``date`` is the DATE of a real ``yyyy-MM-dd`` text (``date_text`` keeps
    the text), ``quantity`` an INT, ``price`` a DECIMAL(18,2); values that do
    not type become null, and the line stays. Text fields are kept exactly.
    """
    return clean_lines(raw).select(
        "file_name", "line_no",
        iso_date("date").alias("date"),
        F.col("date").alias("date_text"),
        "product", "category",
        strict_int("quantity").alias("quantity"),
        strict_price("price").alias("price"),
        "customer_id", "region")


def with_revenue(sales: DataFrame) -> DataFrame:
    """Adds ``rev`` = quantity x price (exact decimal, null if either is null)."""
    return sales.withColumn("rev", line_total("quantity", "price"))


def sales_with_rev(raw: DataFrame, *text_cols: str) -> DataFrame:
    """Typed quantity, price and revenue of clean lines, plus chosen text columns.

    A narrower projection than ``typed_sales`` for reports that need only a
    few columns, so the Parquet scan reads only those.
    """
    q = strict_int("quantity")
    p = strict_price("price")
    return clean_lines(raw).select(
        *text_cols, q.alias("quantity"), p.alias("price"),
        line_total(q, p).alias("rev"))


def quarantine_reason() -> Column:
    """The first reason a raw line cannot be used, or null for a usable line."""
    d, q, p = F.col("date"), F.col("quantity"), F.col("price")
    return (F.when(is_header(d), F.lit("header"))
             .when(d.isNull(), F.lit("missing_date"))
             .when(iso_date(d).isNull(), F.lit("bad_date"))
             .when(q.isNotNull() & strict_int(q).isNull(), F.lit("bad_quantity"))
             .when(p.isNotNull() & strict_price(p).isNull(), F.lit("bad_price")))


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Lines that are headers, lack a date, or carry a value that cannot be typed."""
    return (raw.select("file_name", "line_no", quarantine_reason().alias("reason"),
                       "date", "quantity", "price")
               .where(F.col("reason").isNotNull()))
