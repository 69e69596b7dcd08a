"""Near-duplicates by SimHash, searched through segment bit counts.

A document's 64-bit fingerprint is cut into 32 segments of two bits, and each
segment is replaced by its number of set bits. Flipping one bit of the
fingerprint moves one count by one, so the Manhattan distance between two such
vectors never exceeds the number of differing bits. The vectors are kept in
unary form, where that distance is again a count of differing bits.

The join works on a grid: the vector is cut into groups of segments, of which
at most ``distance`` can differ between near-duplicates, so at least the others
agree. Every choice of that many groups is a cell key. Inside a cell the
Manhattan distance is tested first and the fingerprints decide. Each pair
counts only in the first cell it shares.

Equal fingerprints are one node of the link graph, so copies never form pairs.

Defined results: a null text counts as empty; documents without a word have
fingerprint zero and link like any other; a null id counts for its group but
names none, unless the group has no other. Exactly one row of each group stays
when near copies are dropped, one with the smallest id; which of the rows
repeated under that id is not defined. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import fresh, stored, utf8
from ledgerlens.llm.components import components

GROUPS = 8


def fingerprint(text: bytes, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(joined, 42)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        hashes = [digest(joined[a:b], 42) for a, b in
                  zip(starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist())]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i:i + (1 << 16)], ">u8").view(np.uint8)
        counts += np.unpackbits(part).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(text: F.Column, shingle: int = 4) -> F.Column:
    """The fingerprint column of a text column."""
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in utf8(texts)], pa.int64())

    return simhash(text)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints ``fp`` that differ in 1 to ``distance`` bits."""
    if not 1 <= distance < GROUPS:
        raise ValueError(f"distance must lie between 1 and {GROUPS - 1}")
    fp, low = F.col("fp"), F.lit(0x5555555555555555)

    def counts(x: F.Column) -> F.Column:  # of each two bits, as 00, 01 or 11
        half = F.shiftrightunsigned(x, 1)
        return x.bitwiseOR(half).bitwiseAND(low).bitwiseOR(
            F.shiftleft(x.bitwiseAND(half).bitwiseAND(low), 1))

    cells, skipped = [], []
    for chosen in combinations(range(GROUPS), GROUPS - distance):
        cells.append(_signed(sum(0xFF << 8 * g for g in chosen)))
        skipped.append(_signed(sum(1 << 8 * g for g in range(max(chosen)) if g not in chosen)))
    grid = prints.select(fp, counts(fp).alias("counts")).select(
        "fp", F.posexplode(F.array(*(F.col("counts").bitwiseAND(F.lit(c)) for c in cells)))
        .alias("choice", "cell"))

    a, b = F.col("x.fp"), F.col("y.fp")
    apart = counts(a).bitwiseXOR(counts(b))
    any_bit = apart
    for step in (4, 2, 1):  # the lowest bit of each byte: does this group differ?
        any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(any_bit, step))
    gaps = F.element_at(F.array(*(F.lit(s) for s in skipped)), F.col("x.choice") + 1)
    # Merged: Spark takes the grid for no larger than the fingerprints it comes from, and
    # would broadcast its many cells.
    return grid.alias("x").join(
        grid.alias("y").hint("merge"),
        (F.col("x.cell") == F.col("y.cell")) & (F.col("x.choice") == F.col("y.choice"))
        & (a < b) & (F.bit_count(apart) <= distance)
        & (F.bit_count(a.bitwiseXOR(b)) <= distance)
        & (any_bit.bitwiseAND(gaps) == gaps)).select(a.alias("a"), b.alias("b"))


def _groups(prints: DataFrame, distance: int) -> DataFrame:
    """Per fingerprint of ``prints`` (id, row, fp): its group's ``component_id`` and ``keep_row``.

    The result has a hint to merge it: these tables hold every fingerprint, and stored ones
    are several times larger in the driver's memory than the files by which Spark judges them.
    """
    nodes = stored(prints.groupBy("fp").agg(
        F.min("id").alias("first"),
        F.coalesce(F.min_by("row", "id"), F.min("row")).alias("first_row")), "distinct-fingerprints")
    roots = components(near_links(nodes, distance))
    rooted = nodes.join(roots.hint("merge"), F.col("fp") == F.col("node"), "left").select(
        "fp", "first", "first_row", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(
        F.min("first").alias("component_id"),
        F.coalesce(F.min_by("first_row", "first"), F.min("first_row")).alias("keep_row"))
    return stored(rooted.join(named.hint("merge"), "root").select("fp", "component_id", "keep_row"),
                  "components").hint("merge")


def near_groups(docs: DataFrame, shingle: int = 4, distance: int = 4,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``fp`` and ``component_id``, the smallest id it reaches."""
    prints = stored(docs.select(F.col(f"`{id_col}`").alias("id"),
                                F.monotonically_increasing_id().alias("row"),
                                fingerprints(F.col(f"`{text_col}`"), shingle).alias("fp")),
                    "fingerprints")
    return prints.join(_groups(prints, distance), "fp").select(
        F.col("id").alias(id_col), "fp", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group, that of the smallest id, columns unchanged."""
    fp, row, lost = (fresh(docs, c) for c in ("_fp", "_row", "_lost_row"))
    # Stored, since a row has to keep its number from the search to the removal.
    numbered = stored(docs.withColumns({fp: fingerprints(F.col(f"`{text_col}`"), shingle),
                                        row: F.monotonically_increasing_id()}), "numbered-documents")
    prints = numbered.select(F.col(f"`{id_col}`").alias("id"), F.col(row).alias("row"),
                             F.col(fp).alias("fp"))
    losers = stored(prints.join(_groups(prints, distance), "fp").where("row != keep_row")
                    .select(F.col("row").alias(lost)), "near-copies")
    return numbered.join(losers, F.col(row) == F.col(lost), "left_anti").select(
        *(F.col(f"`{c}`") for c in docs.columns))
