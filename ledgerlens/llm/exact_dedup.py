"""Exact de-duplication with a heavy-hitter split.

A few texts (boilerplate, error pages) can make up a large part of a corpus.
Their digests are found with Spark's ``freqItems``, a Misra-Gries summary: it
lists every digest above the support, at most ``1 / support`` of them. Their
copies are then counted exactly and the winners, a bounded table, are
broadcast, so that the many copies are settled where they lie. Only the other
digests are shuffled.

Rows are told apart by a number of their own, not by their id: an id may be
null, repeat, or stand for several texts.

Defined results: a null text equals the empty text. Exactly one row of a group
stays, one with its largest id; a null id is smaller than any other. Which of
the rows repeated under that id stays is not defined. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import fresh, stored


def _digest(text_col: str):
    return F.sha2(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), 256)


def _groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(
        F.max("id").alias("keep_id"),
        F.coalesce(F.max_by("row", "id"), F.max("row")).alias("keep_row"),
        F.count(F.lit(1)).alias("group_size"))


def _frequent(rows: DataFrame, support: float) -> DataFrame:
    """The verified groups of the frequent digests of ``rows`` (id, row, digest)."""
    frequent = rows.stat.freqItems(["digest"], support).select(
        F.explode("digest_freqItems").alias("digest"))
    return stored(_groups(rows.join(F.broadcast(frequent), "digest")).where("group_size > 1"),
                  "frequent-digests")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                support: float = 0.001) -> DataFrame:
    """Per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    rows = stored(docs.select(F.col(f"`{id_col}`").alias("id"), _digest(text_col).alias("digest"),
                              F.monotonically_increasing_id().alias("row")), "digests")
    winners = _frequent(rows, support)
    heavy = rows.join(F.broadcast(winners), "digest")
    light = rows.join(F.broadcast(winners), "digest", "left_anti")
    return heavy.unionByName(light.join(_groups(light), "digest")).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                support: float = 0.001) -> DataFrame:
    """``docs`` with one document of each text, all columns unchanged."""
    digest, row, keep, lost = (fresh(docs, c) for c in ("_digest", "_row", "_keep_row", "_lost_row"))
    # Stored, since a row has to keep its number from the search to the removal.
    numbered = stored(docs.withColumns({digest: _digest(text_col),
                                        row: F.monotonically_increasing_id()}), "numbered-documents")
    rows = numbered.select(F.col(f"`{id_col}`").alias("id"), F.col(digest).alias("digest"),
                           F.col(row).alias("row"))
    winners = _frequent(rows, support)
    light = rows.join(F.broadcast(winners), "digest", "left_anti")
    losers = stored(light.join(_groups(light).where("group_size > 1"), "digest")
                    .where("row != keep_row").select(F.col("row").alias(lost)), "copies")
    first = winners.select(F.col("digest").alias(digest), F.col("keep_row").alias(keep))
    return (numbered.join(F.broadcast(first), digest, "left")
                    .where(F.col(keep).isNull() | (F.col(row) == F.col(keep)))
                    .join(losers, F.col(row) == F.col(lost), "left_anti")
                    .select(*(F.col(f"`{c}`") for c in docs.columns)))
