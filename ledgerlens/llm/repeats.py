"""Long passages that occur more than once, removed wherever they occur.

Every byte covered by a string of ``length`` bytes that also starts elsewhere is
repeated. Each such string has an anchor: the place inside it where the hash of MARK
bytes is smallest. Equal strings have it at the same distance from their start, so
the strings of a text fall into blocks: those with one anchor, at distances in the same
span of 64. Two blocks can share a string only if what all their strings have in common
is equal, and share all of them if what they cover is equal.

Spark compares the blocks of all documents, by hash of the common part and by 128-bit digest of
what is covered. Most blocks have a common part of their own and are dropped at once, and most others
lie inside a repeated passage and are repeated as a whole. What remains are the blocks at
the edges of passages: they are compared again in spans of 8, then string by string, with one of
each group of equal blocks that may hold their strings. Blocks that a text holds
many times, as where one word is repeated, are found within the text and leave it once.

Defined results: a null text is empty; texts shorter than ``length`` stay; rows
repeated in the table are repeats of each other. A passage is bytes, so what is
kept may begin or end within a character. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import Members, stored, utf8

MARK = 8  # bytes that decide on an anchor
SPANS = (64, 8, 1)  # distances from the anchor in a block, each a multiple of the next
TEXTS = 64  # whose results a task holds at a time: they can be many times larger than the texts
BLOCKS = "row bigint, at bigint, until bigint, times bigint, common bigint, a bigint, b bigint"


class Blocks(NamedTuple):
    """Strings that start in [at, until) and have one anchor."""
    at: np.ndarray
    until: np.ndarray
    anchor: np.ndarray

    def where(self, chosen: np.ndarray) -> Blocks:
        return Blocks(*(x[chosen] for x in self))

    def split(self, span: int) -> Blocks:
        """Smaller blocks, of ``span`` distances from the anchor."""
        at, until, anchor = self
        first = (anchor - until + 1) // span
        times = (anchor - at) // span - first + 1
        at, until, anchor = (np.repeat(x, times) for x in self)
        nearest = anchor - span * (np.arange(len(at)) - np.repeat(times.cumsum() - times - first, times))
        return Blocks(np.maximum(at, nearest - span + 1), np.minimum(until, nearest + 1), anchor)


def anchored(text: bytes, length: int) -> Blocks:
    """All strings of ``length`` bytes of a text, by anchor."""
    if len(text) < length:
        return Blocks(*[np.zeros(0, np.int64)] * 3)
    places = len(text) - MARK + 1
    least = np.ndarray((places,), "<u8", text, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    # The place in the lower half makes the first of equal hashes the smallest.
    least = least & np.uint64(0xFFFFFFFF00000000) | np.arange(places, dtype=np.uint64)
    size, inside = 1, length - MARK + 1
    while size < inside:  # the minimum of ever more places
        step = min(size, inside - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    at = np.flatnonzero(np.diff(anchors, prepend=-1))
    return Blocks(at, np.append(at[1:], len(anchors)), anchors[at])


def common_parts(text: bytes, found: Blocks, length: int, span: int) -> np.ndarray:
    """Per block the 64-bit hash of what strings of ``length`` bytes at any of its ``span`` distances contain."""
    low, size = found.anchor - (found.anchor - found.at) // span * span, length - span + 1
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(text[a:a + size]) for a in low.tolist()], np.uint64).view(np.int64)


def digests(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 128-bit digests of parts of a text, as two integers each."""
    found = b"".join([xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())])
    return np.frombuffer(found, "<i8").reshape(-1, 2)


def _per_text(work: Callable[..., Iterable[pa.RecordBatch]]):
    """``work`` on each text and its other columns; the small results of TEXTS texts are put together."""
    def over(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, len(whole), TEXTS):
                batch = whole.slice(i, TEXTS)
                others = [batch.column(c).to_pylist() for c in batch.schema.names if c != "text"]
                parts = [p for row in zip(utf8(batch.column("text")), *others) for p in work(*row)]
                if parts:
                    yield from pa.Table.from_batches(parts).combine_chunks().to_batches()
    return over


def _batch(row: int, at: np.ndarray, until: np.ndarray, *others: np.ndarray) -> pa.RecordBatch:
    columns = [np.full(len(at), row), at, until, *others]
    return pa.RecordBatch.from_arrays(
        [pa.array(c) for c in columns] + [pa.nulls(len(at), pa.int64())] * (7 - len(columns)),
        ["row", "at", "until", "times", "common", "a", "b"])


def unsure_blocks(text: bytes, mixed: int, length: int, unsure: list[tuple[int, Members]]) -> Blocks:
    """The blocks of a text that all comparisons so far left unsure.

    ``unsure`` has the span and the unsure blocks of each comparison. Members finds some blocks too many;
    looking only inside those found before keeps these from adding up over all the small blocks of a text.
    """
    if unsure and not unsure[-1][1].holds(_key(mixed, np.array([-1])))[0]:
        return anchored(b"", length)
    found = anchored(text, length)
    for span, members in unsure:
        found = found.split(span)
        found = found.where(members.holds(_key(mixed, found.at)))
    return found


def _key(mixed: int, at: np.ndarray) -> np.ndarray:
    """The key of a block by its text and start; -1 stands for any block of the text."""
    return mixed ^ at ^ at << 32


def _compared(length: int, span: int, shared: Members | None, unsure: list[tuple[int, Members]]):
    """The blocks of a text that may share strings with others, each different one once.

    ``times`` is 2 if the text holds a block more often; then all starts of its strings are returned too,
    as ranges without digests.
    """
    def work(text, row, mixed):
        found = unsure_blocks(text, mixed, length, unsure).split(span)
        if not len(found.at):
            return
        common = common_parts(text, found, length, span)
        if shared is not None:
            may = shared.holds(common)
            found, common = found.where(may), common[may]
        at, until, _ = found
        if not len(at):
            return
        names = digests(text, at, until + length - 1)
        order = np.lexsort(names.T)
        new = np.diff(names[order], axis=0, prepend=~names[order[:1]]).any(axis=1)
        times = np.bincount(np.cumsum(new) - 1)
        one = order[new]
        yield _batch(row, at[one], until[one], np.minimum(times, 2), common[one], *names[one].T)
        if len(one) < len(at):
            again = np.sort(order[np.repeat(times > 1, times)])
            again = again[np.argsort(at[again])]
            gap = np.flatnonzero(at[again][1:] > until[again][:-1]) + 1
            yield _batch(row, at[again][np.append(0, gap)], until[again][np.append(gap, len(again)) - 1])

    return _per_text(work)


def _block_key(row: Column, at: Column) -> Column:
    return F.xxhash64(row).bitwiseXOR(at).bitwiseXOR(F.shiftleft(at, 32))


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Per row of ``docs`` (row, text) with repeated passages: their ``ranges`` (at, until), which may overlap."""
    docs = docs.select("text", "row", F.xxhash64("row").alias("mixed"))
    spans = [s for s in SPANS if 2 * s <= length]

    def commons(text, row, mixed):
        found = anchored(text, length).split(spans[0])
        if len(found.at):
            yield pa.RecordBatch.from_arrays([pa.array(common_parts(text, found, length, spans[0]))], ["key"])

    counted = docs.mapInArrow(_per_text(commons), "key bigint").groupBy("key").count()
    shared, unsure, ranges = Members(stored(counted.where("count > 1").select("key"), "shared-parts")), [], []
    for span in spans:
        found = stored(docs.mapInArrow(_compared(length, span, shared, list(unsure)), BLOCKS), "blocks")
        named = found.where("times IS NOT NULL")
        covers = named.groupBy("a", "b").agg(
            F.sum("times").alias("times"), F.min("common").alias("common"), F.min(F.struct("row", "at")).alias("first"))
        if span > 1:
            covers = stored(covers, "different-blocks")
        ranges += [found.where("times IS NULL").select("row", "at", "until"),
                   named.join(covers.where("times > 1").select("a", "b"), ["a", "b"]).select("row", "at", "until")]
        if span > 1:
            parts = covers.groupBy("common").agg(F.count(F.lit(1)).alias("n"), F.min("times").alias("least")).where(
                "n > 1 AND least = 1").select("common")
            shared = None
            unsure.append((span, Members(stored(covers.join(parts, "common").select(F.explode(F.array(*(
                _block_key(F.col("first.row"), at) for at in (F.col("first.at"), F.lit(-1).cast("long"))))).alias("key")),
                "unsure-blocks"))))
    return stored(reduce(DataFrame.union, ranges).groupBy("row").agg(F.collect_list(
        F.struct("at", (F.col("until") + (length - 1)).alias("until"))).alias("ranges")), "ranges")


def _among(docs: DataFrame, rows: DataFrame, inside: bool = True) -> DataFrame:
    """The part of ``docs`` that may be in ``rows``, or the rest; spares most texts a shuffle."""
    members = Members(rows.select(F.xxhash64("row").alias("key")))
    maybe = F.arrow_udf(lambda keys: pa.array(members.holds(keys.to_numpy())), "boolean")(F.xxhash64("row"))
    return docs.where(maybe if inside else ~maybe)


def _removed(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(utf8(texts), ranges.to_pylist()):
        spans = []
        for r in sorted((r["at"], r["until"]) for r in found or ()):
            if spans and r[0] <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(spans[-1][1], r[1])
            else:
                spans.append(r)
        ends = [0, *(x for s in spans for x in s), len(text)]
        rows.append({"n_bytes": len(text), "n_removed": sum(b - a for a, b in spans),
                     "spans": [{"start": a, "end": b} for a, b in spans],
                     "kept": b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))})
    return pa.array(rows, pa.struct([
        ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes``, ``n_removed``, the removed ``spans`` (start and end in
    bytes) and the ``kept`` bytes."""
    if length <= 2 * MARK:
        raise ValueError(f"length must be above {2 * MARK}")
    # Stored, since a row has to keep its number from the search to the removal.
    numbered = stored(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
                                  F.monotonically_increasing_id().alias("row")), "numbered-texts", "zstd")
    ranges = repeated_ranges(numbered.select("text", "row"), length)
    removed = F.arrow_udf(_removed, "n_bytes bigint, n_removed bigint, "
                                    "spans array<struct<start: bigint, end: bigint>>, kept binary")
    hit = _among(numbered, ranges).join(ranges, "row", "left")
    rest = _among(numbered, ranges, inside=False).withColumn("ranges", F.lit(None).cast(ranges.schema["ranges"].dataType))
    return hit.unionByName(rest).select(F.col("id").alias(id_col), removed("text", "ranges").alias("r")).select(
        F.col(f"`{id_col}`"), "r.*")
