"""Text normalisation helpers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")


def nfc(text: Column | str) -> Column:
    """Unicode NFC form of a text (Spark has no built-in normaliser).

    Vectorised over Arrow batches; used only on low-cardinality columns after
    they have been reduced to their distinct values.
    """
    return _nfc(F.col(text) if isinstance(text, str) else text)


def canonical_text(text: Column | str) -> Column:
    """Trimmed, lower-case NFC form: spellings that differ only in case,
    surrounding spaces or Unicode form share it."""
    return F.lower(F.trim(nfc(text)))
