"""Money arithmetic.

Money from the sales file is exact ``DECIMAL(18,2)``, so sums and strict
threshold comparisons do not depend on partition order. Means are computed as
``double(sum) / count`` over the non-null values, which keeps the exact sum and
avoids the six-place rounding of ``avg`` on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "DECIMAL(18,2)"


def money(c: Column | str) -> Column:
    """A stored floating-point amount as exact cents, half away from zero."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(MONEY_TYPE)


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price; null when either side is null."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def mean_of(c: Column | str) -> Column:
    """Mean of the non-null values as DOUBLE; null when there are none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col))
