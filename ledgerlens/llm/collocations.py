"""Phrases of two or three words that occur together more often than their parts explain.

A phrase is scored by how much of its parts it takes up: a * a / (l * r), where a
counts the phrase and l and r its two parts, at the cut that scores lowest. A
phrase that mostly occurs inside a longer one is dropped for it. Each language
keeps its best phrases.

The search is best-first branch and bound. Words and pairs are counted first.
A phrase "x y z" scores at most f(x y) / f(x), so the pairs, as prefixes, have a
bound on all that grows from them. The frontier takes the prefixes whose bound
reaches a floor, which starts at the score of a pair well below the last place;
only what grows from them, and what could replace a pair above the floor, is
counted in the texts. If fewer phrases survive above the floor than a language
keeps, the floor is lowered for that language. Otherwise nothing below the floor
can enter the list, ties included.

Tasks know the frontier as a bit table of bounded size. A false hit makes them
count a phrase for nothing; all counts are exact. Until it is named, a word is
the 64-bit hash of its language and itself, so that phrases are counted as short
rows of numbers. (In a language of a hundred million words, two share a hash
with a chance below one in a thousand.)

Defined results: a null text has no words, a null language is ``und``, repeated
rows count as often as they occur, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import Members, stored, utf8

ENDS = b".,;:!?\n\x0b\x0c\r"
CUT = b"\xff"  # never part of UTF-8
TO_CUT = bytes.maketrans(ENDS, CUT * len(ENDS))
BLOCK = 1 << 22  # bytes of text counted together


def number_words(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of a text, and its words as places among them; CUT is a word."""
    text = b" %b " % text.replace(CUT, b" \xff ")
    chars = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff((chars == 32) | (chars == 9)))
    ends = np.concatenate(([0], np.cumsum(edges[1::2] - edges[::2]))).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer(ends), pa.py_buffer(text.translate(None, b" \t"))]).dictionary_encode()
    return words.dictionary, words.indices.to_numpy().astype(np.int64)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Blocks of texts (lang, text) of one language: it, the distinct words, their ids, and all
    words as places among them. The id of a cut is 0."""
    def finished():
        for lang, parts in texts.items():
            words, places = number_words(CUT.join(parts))
            prefix = lang.encode() + b" "
            ids = np.array([w != CUT and xxhash.xxh64_intdigest(prefix + w) for w in words.to_pylist()], np.uint64)
            yield lang, words, ids.view(np.int64), places

    texts, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), utf8(batch.column("text"))):
            texts[lang].append(text.lower().translate(TO_CUT))
            size += len(text)
            if size > BLOCK:
                yield from finished()
                texts, size = defaultdict(list), 0
    yield from finished()


def _rows(n: np.ndarray, **columns) -> pa.RecordBatch:
    """Rows of a count and the given columns of texts (lang, word) and ids (x, y, z)."""
    kinds = {"lang": pa.string(), "word": pa.string(), "x": pa.int64(), "y": pa.int64(), "z": pa.int64()}
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[c], kind) if c in columns else pa.nulls(len(n), kind) for c, kind in kinds.items()]
        + [pa.array(n, pa.int64())], [*kinds, "n"])


def count_short(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of pairs, and a row without a word for all words of a language."""
    for lang, words, ids, w in _blocks(batches):
        n = np.bincount(w, minlength=len(ids))[ids != 0]
        yield _rows(n.sum(keepdims=True), lang=[lang])
        names = words.filter(pa.array(ids != 0)).cast(pa.string())
        yield _rows(n, lang=[lang] * len(n), word=names, x=ids[ids != 0])
        whole = ids[w] != 0
        pairs, n = np.unique((w[:-1] * len(ids) + w[1:])[whole[:-1] & whole[1:]], return_counts=True)
        yield _rows(n, x=ids[pairs // len(ids)], y=ids[pairs % len(ids)])


def grow(docs: DataFrame, prefixes: Members, endings: Members) -> DataFrame:
    """Counts of the phrases of three words that begin with one of ``prefixes`` or end with one of ``endings``."""
    def count_grown(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, ids, w in _blocks(batches):
            h = ids[w]
            whole = h != 0
            at = np.flatnonzero(whole[:-2] & whole[1:-1] & whole[2:])
            pairs = h[:-1] ^ (h[1:].view(np.uint64) >> np.uint64(1)).view(np.int64)
            at = at[prefixes.holds(pairs[at]) | endings.holds(pairs[at + 1])]
            pairs, pair = np.unique(w[at] * len(ids) + w[at + 1], return_inverse=True)
            phrases, n = np.unique(pair * len(ids) + w[at + 2], return_counts=True)
            pair = pairs[phrases // len(ids)]
            yield _rows(n, x=ids[pair // len(ids)], y=ids[pair % len(ids)], z=ids[phrases % len(ids)])

    return _summed(docs, count_grown, "x", "y", "z")


def _members(pairs: DataFrame) -> Members:
    return Members(pairs.select(F.col("x").bitwiseXOR(F.shiftrightunsigned("y", 1)).alias("key")))


def _summed(docs: DataFrame, counter: Callable, *keys: str) -> DataFrame:
    return docs.mapInArrow(counter, "lang string, word string, x bigint, y bigint, z bigint, n bigint").groupBy(
        *keys).agg(F.sum("n").alias("n"))


def _millionths(a: Column, b: Column, left: Column, right: Column) -> Column:
    """a * b / (left * right) in millionths, rounded down; exact beyond 64 bits."""
    a, b, left, right = (c.cast("decimal(15,0)") for c in (a, b, left, right))
    return F.call_function("div", a * b * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def _pairs(short: DataFrame) -> DataFrame:
    """The pairs of ``short`` with their words, the words' counts and the score."""
    words = short.where("word is not null")
    first = words.select("lang", "x", F.col("word").alias("first"), F.col("n").alias("l"))
    second = words.select(F.col("x").alias("y"), F.col("word").alias("second"), F.col("n").alias("r"))
    return short.where("y is not null").select("x", "y", F.col("n").alias("a")).join(first, "x").join(
        second, "y").withColumn("score", _millionths(F.col("a"), F.col("a"), F.col("l"), F.col("r")))


def _triples(grown: DataFrame, pairs: DataFrame) -> DataFrame:
    """The phrases of ``grown`` with their parts at the cut that scores lowest."""
    head = pairs.select("lang", "x", "y", F.col("l").alias("fx"), F.col("a").alias("fxy"), "first", "second")
    tail = pairs.select(F.col("x").alias("y"), F.col("y").alias("z"), F.col("a").alias("fyz"),
                        F.col("r").alias("fz"), F.col("second").alias("third"))
    a = F.col("n")
    cuts = [F.struct(_millionths(a, a, left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"),
                     right.alias("r"))
            for k, left, right in ((1, F.col("fx"), F.col("fyz")), (2, F.col("fxy"), F.col("fz")))]
    return grown.join(head, ["x", "y"]).join(tail, ["y", "z"]).select(
        "lang", "x", "y", "z", F.concat_ws(" ", "first", "second", "third").alias("phrase"), a.alias("a"),
        F.least(*cuts).alias("cut")).select("lang", "x", "y", "z", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _floors(pairs: DataFrame, place: int) -> DataFrame:
    """Per language the score of the pair at ``place``, or 0 if there are fewer."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"))
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= place).groupBy("lang").agg(
        F.when(F.count(F.lit(1)) == place, F.min("score")).otherwise(0).alias("floor"))


def collocations(docs: DataFrame, limit: int = 2000, least: int = 10, inside: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``limit`` best phrases of each language that occur at least ``least`` times.

    Columns: lang, rank, phrase, a, l, r, n (words of the language) and score in
    millionths. A pair is dropped if a longer phrase makes up ``inside`` percent
    of its occurrences.
    """
    docs = docs.select(F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"),
                       F.col(f"`{text_col}`").alias("text"))
    short = stored(_summed(docs, count_short, "lang", "word", "x", "y").where(
        (F.col("n") >= least) | F.col("x").isNull()), "short-phrases")
    pairs = stored(_pairs(short), "pairs")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    settled, place = [], 2 * limit
    while True:
        floors = stored(_floors(pairs, place), "floors")
        above = pairs.join(floors, "lang")
        prefixes = above.where(_millionths(F.col("a"), F.lit(1), F.col("l"), F.lit(1)) >= F.col("floor"))
        running = stored(above.where("score >= floor"), "running")
        grown = grow(docs, _members(prefixes), _members(running)).where(F.col("n") >= least)
        longer = stored(_triples(grown, pairs), "longer-phrases")
        parts = longer.select("x", "y", "a").union(longer.select("y", "z", "a")).groupBy(
            "x", "y").agg(F.max("a").alias("longest"))
        alone = running.join(parts, ["x", "y"], "left").where(
            F.col("longest").isNull() | (100 * F.col("longest") < inside * F.col("a")))
        columns = ["phrase", "lang", "a", "l", "r", "score"]
        found = alone.withColumn("phrase", F.concat_ws(" ", "first", "second")).select(*columns).union(
            longer.join(floors, "lang").where("score >= floor").select(*columns))
        ranked = stored(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit), "ranked")
        full = stored(ranked.groupBy("lang").agg(F.max("rank").alias("rank")).join(floors, "lang", "right").where(
            (F.col("rank") == limit) | (F.col("floor") == 0)).select("lang"), "settled")
        settled.append(ranked.join(full, "lang"))
        pairs = stored(pairs.join(full, "lang", "left_anti"), "open-pairs")
        if pairs.isEmpty():
            break
        docs, place = docs.join(full, "lang", "left_anti"), 8 * place
    totals = short.where("x is null").select("lang", "n")
    return reduce(DataFrame.union, settled).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
