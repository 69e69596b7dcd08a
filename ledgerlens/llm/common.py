"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import shared_dir

#: A word: a run of characters other than ASCII white space. ``bytes.split()``
#: cuts UTF-8 text at exactly the same characters.
WORD = r"[^\x20\x09-\x0D]+"


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path below the shared folder."""
    return f"{shared_dir(spark)}/ledgerlens-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage, computes the rows once for several readers, and lets
    Spark see the true size before it plans a join with them.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Members:
    """A set of 64-bit hashes as a bit table of at most 16 MB, for use inside tasks.

    A lookup never misses a member, but finds some others too: few of them, unless
    the set has tens of millions of members.
    """

    def __init__(self, keys: DataFrame):
        """``keys`` has one column ``key`` and is read twice."""
        self.bits = min(1 << 27, 1 << (16 * keys.count() + 64).bit_length())
        places = F.array(*(k.bitwiseAND(F.lit(self.bits - 1))
                           for k in (F.col("key"), F.shiftrightunsigned("key", 32))))
        table = keys.select(F.explode(places).alias("p")).groupBy(F.shiftright("p", 6).alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(p & 63 as int))")).alias("bits")).toArrow()
        self.table = np.zeros(self.bits >> 6, np.int64)
        self.table[table["at"].to_numpy()] = table["bits"].to_numpy()

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Which of these 64-bit integers are in the set."""
        found = True
        for place in (keys, keys.view(np.uint64) >> np.uint64(32)):
            place = place.astype(np.int64) & (self.bits - 1)
            found = found & ((self.table[place >> 6] >> (place & 63)) & 1).astype(bool)
        return found


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def replace_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` without its own columns of these names (in any case), then the new ones."""
    new = {c.lower() for c in columns}
    return df.select(*(F.col(f"`{c}`") for c in df.columns if c.lower() not in new),
                     *(v.alias(k) for k, v in columns.items()))


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column as UTF-8, null as empty; few are held at a time."""
    for i in range(0, len(texts), 64):
        for text in texts.slice(i, 64).cast(pa.binary()).to_pylist():
            yield text or b""


def fold(id_col: Column, parts: int) -> Column:
    """A stable fold number of an id: CRC-32 of its decimal text (null: of no text)."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))) % parts


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
