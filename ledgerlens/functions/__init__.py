"""Column expressions shared by batch and streaming plans."""

from ledgerlens.functions.money import line_total, mean_of, money
from ledgerlens.functions.parse import (
    iso_date,
    is_iso_date,
    strict_bigint,
    strict_int,
    strict_price,
)

__all__ = [
    "iso_date", "is_iso_date", "line_total", "mean_of", "money",
    "strict_bigint", "strict_int", "strict_price",
]
