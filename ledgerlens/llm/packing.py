"""Packing tokenized documents into sequences of fixed length.

Documents longer than a sequence are cut; all pieces are then packed from the
histogram of their lengths alone, which has one number per length however
large the corpus is. Patterns of two or three pieces that fill a sequence are
enumerated over coarse lengths, non-negative least squares finds how often to
repeat each so that together they match the histogram, and the rounded counts
are filled with exact lengths. What is left goes, longest first, to the
sequence with the least room for it.

The result is a list of runs (this combination of lengths, so many times). A
piece finds its place from its rank among the pieces of its length; ranks are
counted in many slices per length, so that no length meets in one task.

Defined results: a null text counts as empty and is one piece, its end token.
Rows repeated under one id are packed as often as they occur. An empty table
gives an empty result.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable
from functools import lru_cache
from itertools import islice
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.common import stored, utf8
from ledgerlens.llm.prefix_tokens import byte_letters

SLICES = 64
STEPS = 256  # coarse lengths per sequence
CACHED_WORDS = 150_000
PUNCTUATION = string.punctuation.encode()
LETTERS = {b: c for c, b in byte_letters().items()}  # as the vocabulary writes the bytes of a word


class Known(dict):
    """What ``learn`` found out about each key; asked for when a key is missing."""

    def __init__(self, learn: Callable[[bytes], bytes]):
        self.learn = learn

    def __missing__(self, key: bytes) -> bytes:
        return self.learn(key)


class WordIds:
    """Token ids of words as little-endian 32-bit numbers, encoded when first asked for.

    The vocabulary is byte-level. Its tokens never cross white space, nor pass from a letter or
    digit to a punctuation mark, and it ignores case. So a text's ids are those
    of its lower-case words one after another, and "word" serves "Word," too.

    Most different words of a corpus are rare. When many are known, a new one has to be met
    again soon to stay, so that the rare ones do not displace the others.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer
        from tokenizers.models import BPE
        self.encoder = Tokenizer.from_file(path)
        self.encoder.no_truncation()
        self.encoder.no_padding()
        with open(path, encoding="utf-8") as file:
            model = {k: v for k, v in json.load(file)["model"].items() if k != "type" and v is not None}
        model["merges"] = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        # The library's own cache costs more than it saves when each word is asked for about once.
        self.encoder.model = self.model = BPE(**model, cache_capacity=0)
        self.special = [t.content.encode() for t in self.encoder.get_added_tokens_decoder().values()]
        self.known = Known(self.learn)
        self.recent: dict[bytes, bytes] = {}  # met once

    def has_special(self, text: bytes) -> bool:
        return any(s in text for s in self.special)

    def encode(self, text: bytes) -> bytes:
        lower = text.lower()
        # Lower case first could make a special token, or let a combining mark
        # (U+0300 to U+033F) join its letter, which the vocabulary would not do.
        words = (text if b"\xcc" in text or self.has_special(lower) else lower).split()
        if len(self.known) > CACHED_WORDS:  # the words learned first are the frequent ones
            frequent = list(islice(self.known.items(), CACHED_WORDS // 2))
            self.known.clear()
            self.known.update(frequent)
        return b"".join(map(self.known.__getitem__, words))

    def learn(self, word: bytes) -> bytes:
        ids = self.recent.pop(word, None)
        if ids is not None or len(self.known) < CACHED_WORDS // 2:
            ids = self.known[word] = ids or self.word(word)
            return ids
        if len(self.recent) >= CACHED_WORDS // 2:
            self.recent.clear()
        ids = self.recent[word] = self.word(word)
        return ids

    def word(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():  # nothing to normalize or to split
            return self.letters(word.decode())
        stem = word.rstrip(PUNCTUATION)
        end = stem.decode().lower()[-1:]
        if len(stem) < len(word) and end.isalnum() and end < "\u0250" and not self.has_special(word):
            return self.known[stem] + self.known[word[len(stem):]]
        latin = word.decode().lower()
        if latin.isalpha() and max(latin) < "\u0250":  # accents included, each letter one character
            return self.letters(latin.encode().decode("latin-1").translate(LETTERS))
        found = self.encoder.encode(word.decode(), add_special_tokens=False).ids
        return pack(f"<{len(found)}I", *found)

    def letters(self, word: str) -> bytes:
        """The ids of a word of lower-case letters, written as in the vocabulary."""
        found = self.model.tokenize(word)
        return pack(f"<{len(found)}I", *[t.id for t in found])


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One encoder per vocabulary and Python worker, so that its words stay known."""
    return WordIds(path)


def cut_documents(text: Column, tokenizer: str, capacity: int, end_id: int) -> Column:
    """Per text, an array of its pieces: start, length and CRC-32 of the ids."""
    def cut(texts: pa.Array) -> pa.Array:
        ids, end, step = word_ids(tokenizer), np.array([end_id], "<u4").tobytes(), 4 * capacity
        starts, lengths, sums, first = [], [], [], [0]
        for t in utf8(texts):
            row = ids.encode(t) + end
            for i in range(0, len(row), step):
                part = row[i:i + step]
                starts.append(i // 4)
                lengths.append(len(part) // 4)
                sums.append(zlib.crc32(part))
            first.append(len(starts))
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(x, pa.int64()) for x in (starts, lengths, sums)],
            ["start", "length", "ids_crc32"]))

    return F.arrow_udf(cut, T.ArrayType(T.StructType(
        [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")])))(text)


def fit_counts(patterns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How often to repeat each pattern: non-negative least squares (Lawson and Hanson).

    ``patterns`` has one row of coarse lengths each (0: none), ``wanted`` the
    number of pieces per coarse length.
    """
    usage = np.zeros((len(patterns), len(wanted)))
    for column in patterns.T:
        usage[np.arange(len(patterns)), column] += column > 0
    fitted, active = np.zeros(len(patterns)), np.zeros(len(patterns), bool)
    for _ in range(3 * len(wanted)):
        gain = usage @ (wanted - fitted @ usage)
        gain[active] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= 1e-6 * max(1.0, wanted.max()):
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            solved = np.linalg.lstsq(usage[chosen].T, wanted, rcond=None)[0]
            if (solved > 0).all():
                fitted[:] = 0
                fitted[chosen] = solved
                break
            old, bad = fitted[chosen], solved <= 0
            share = (old[bad] / np.maximum(old[bad] - solved[bad], 1e-12)).min()
            fitted[chosen] = old + share * (solved - old)
            active[chosen[fitted[chosen] <= 1e-9]] = False
            fitted[~active] = 0
            if not active.any():
                break
    return fitted


def pack_lengths(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """Runs (times, lengths) that pack ``counts[n]`` pieces of every length ``n``."""
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    runs = [(int(left[capacity]), (capacity,))] if left[capacity] else []
    left[capacity] = 0
    unit = -(-capacity // STEPS)
    steps = -(-capacity // unit)

    a = np.arange(1, steps)
    pairs = [(x, steps - x, 0) for x in a if x >= steps - x]
    triples = [(x, y, steps - x - y) for x in a for y in range(max(1, (steps - x + 1) // 2),
                                                               min(x, steps - x - 1) + 1)]
    patterns = np.array(pairs + triples or [(0, 0, 0)])
    wanted = np.bincount(-(-np.arange(capacity + 1) // unit), left, steps + 1)
    times = np.floor(fit_counts(patterns, wanted.astype(float))).astype(int)

    def largest(at_most: int, above: int) -> int:
        """The largest length in (above, at_most] that has pieces left, or 0."""
        there = np.flatnonzero(left[above + 1:at_most + 1])
        return int(there[-1]) + above + 1 if len(there) else 0

    open_runs: dict[int, list[list]] = {}  # by free room

    def keep(n: int, lengths: tuple[int, ...]) -> None:
        room = capacity - sum(lengths)
        if room not in open_runs:
            insort(rooms, room)
            open_runs[room] = []
        open_runs[room].append([n, lengths])

    rooms: list[int] = []
    for i in np.flatnonzero(times):
        due, coarse = int(times[i]), [int(x) for x in patterns[i] if x]
        while due:
            lengths: list[int] = []
            for k, step in enumerate(coarse):
                room = capacity - sum(lengths)
                last = k == len(coarse) - 1  # takes what fits best, a little off if need be
                top = room if last else min(room, step * unit)
                found = largest(top, max(0, (step - (2 if last else 1)) * unit))
                if not found:
                    break
                left[found] -= 1
                lengths.append(found)
            for x in lengths:
                left[x] += 1
            if len(lengths) < len(coarse):
                break
            n = min(due, *(int(left[x]) // lengths.count(x) for x in lengths))
            for x in lengths:
                left[x] -= n
            keep(n, tuple(lengths))
            due -= n

    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                keep(n if length * 2 > capacity else -(-n // (capacity // length)), ())
                continue
            room = rooms[at]
            run = open_runs[room].pop()
            if not open_runs[room]:
                del open_runs[room], rooms[at]
            fits = min(n, run[0])
            if run[0] > fits:
                keep(run[0] - fits, run[1])
            keep(fits, (*run[1], length))
            n -= fits
    return runs + [(n, lengths) for room in rooms for n, lengths in open_runs[room] if lengths]


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. ``tokenizer`` is the path of a vocabulary
    file of the tokenizers library that every executor can read."""
    cut = docs.select(F.col(f"`{id_col}`").alias("id"), cut_documents(
        F.col(f"`{text_col}`"), tokenizer, capacity, end_id).alias("pieces"))
    # The outer form: for the plain one, Spark would filter on the pieces and so cut every
    # document again to see whether it has any.
    pieces = stored(cut.select("id", F.posexplode_outer("pieces").alias("piece", "p"))
                       .select("id", "piece", "p.*")
                       .withColumn("slice", F.pmod(F.xxhash64("id", "piece", "ids_crc32"),
                                                   F.lit(SLICES)).cast("int")), "pieces")

    sizes = np.zeros((capacity + 1, SLICES), np.int64)
    table = pieces.groupBy("length", "slice").count().toArrow()  # capacity x SLICES at most
    sizes[table["length"].to_numpy(), table["slice"].to_numpy()] = table["count"].to_numpy()
    before = sizes.cumsum(1) - sizes

    keys, firsts, offsets, ranked, sequence = [], [], [], [0] * (capacity + 1), 0
    for n, lengths in pack_lengths(sizes.sum(1)):
        offset = 0
        for length in lengths:
            keys.append((length << 44) + ranked[length])
            firsts.append(sequence)
            offsets.append(offset)
            ranked[length] += n
            offset += length
        sequence += n
    order = np.argsort(np.array(keys, np.int64))
    keys, firsts, offsets = (np.array(x, np.int64)[order] for x in (keys, firsts, offsets))

    def place(length: pa.Array, part: pa.Array, rank: pa.Array) -> pa.Array:
        n = length.to_numpy()
        key = (n << 44) + before[n, part.to_numpy()] + rank.to_numpy() - 1
        at = np.searchsorted(keys, key, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(firsts[at] + key - keys[at]), pa.array(offsets[at])],
            ["sequence_id", "offset"])

    rank = F.row_number().over(Window.partitionBy("length", "slice")
                               .orderBy("id", "piece", "ids_crc32")).cast("long")
    placed = F.arrow_udf(place, "sequence_id bigint, offset bigint")
    return pieces.withColumn("rank", rank).withColumn(
        "at", placed("length", "slice", "rank")).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "at.*")
