"""Exact token counts of every prefix of a text, for byte-level BPE vocabularies.

One pass answers how many tokens a text has, how many any truncation of it
has, and how much of it fits a budget, without encoding anything again.

In byte pair encoding the last token of a prefix decides how the rest of it is
encoded. So the count of a prefix is the count of the shorter prefix before
its last token, plus one; the last token is the one that may follow the last
token of that shorter prefix. This dynamic programme runs once per distinct
word; a text's counts are put together from those of its words.

Defined results: a null text counts as empty and has no tokens. Special tokens
written out in a text are one token each, as the tokenizers library has it by
default. At a byte inside a character the count is that of the bytes so far.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.llm.common import utf8

#: How byte-level BPE splits text into words: contractions, letters, numbers,
#: other signs (each with one space before it), white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
SPACES = regex.compile(r"\p{White_Space}{2,}(?=\P{White_Space})")
CACHED_WORDS = 800_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: a visible Latin-1
    character for itself, and the characters from 256 on for the other bytes in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixCounter:
    """Prefix token counts for one vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        special = {t["content"] for t in spec["added_tokens"]}
        self.tokens = {t: t for t in map(raw, spec["model"]["vocab"].keys() - special)}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
        self.longest = max(map(len, self.tokens))
        self.special = regex.compile("|".join(map(regex.escape, sorted(
            special, key=len, reverse=True)))) if special else None
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.lasts: dict[bytes, bytes] = {}  # last token by beginning of a word
        self.words: dict[str, bytes] = {}

    def merge(self, text: bytes) -> list[bytes]:
        """Plain byte pair encoding of a few bytes."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(p, 1 << 60), i)
                          for i, p in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, last: bytes, token: bytes) -> bool:
        """Whether encoding ``last + token`` gives these two tokens."""
        known = self.pairs.get((last, token))
        if known is None:
            if len(self.pairs) > CACHED_WORDS:
                self.pairs.clear()
            known = self.merge(last + token) == ([last, token] if last else [token])
            self.pairs[last, token] = known
        return known

    def last_token(self, text: bytes, end: int, lasts: list[bytes]) -> bytes:
        """The last token of ``text[:end]``, given those of all shorter prefixes."""
        for start in range(max(0, end - self.longest), end):
            token = self.tokens.get(text[start:end])
            if token and self.follows(lasts[start], token):
                return token
        raise ValueError(f"the vocabulary has no token for byte {text[end - 1]}")

    def word(self, word: str) -> bytes:
        """The counts of all byte prefixes of a word, as 32-bit numbers."""
        text, known = word.encode(), self.lasts
        counts, lasts = [0], [b""]
        if len(known) > CACHED_WORDS:
            known.clear()
        for end in range(1, len(text) + 1):
            last = known.get(text[:end]) if end < 64 else None
            if last is None:
                last = self.last_token(text, end, lasts)
                if end < 64:
                    known[text[:end]] = last
            counts.append(counts[end - len(last)] + 1)
            lasts.append(last)
        if word[0] == "'" and word in ("'re", "'ve", "'ll"):
            counts[2] = 2  # cut short, the sign and the letter are words of their own
        return np.array(counts[1:], "<u4").tobytes()

    def plain(self, text: str) -> np.ndarray:
        """The counts of all byte prefixes of a text without special tokens."""
        known, parts = self.words, []
        for w in WORDS.findall(text):
            part = known.get(w)
            if part is None:
                part = self.word(w)
                if len(known) > CACHED_WORDS:
                    known.clear()
                if len(w) < 64:
                    known[w] = part
            parts.append(part)
        if not parts:
            return np.zeros(0, np.int64)
        counts = np.frombuffer(b"".join(parts), "<u4").astype(np.int64)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        totals = counts[lengths.cumsum() - 1]
        counts += np.repeat(totals.cumsum() - totals, lengths)
        for run in SPACES.finditer(text):
            # The last space of a run belongs to the next word, but not before that begins.
            start = len(text[:run.start()].encode())
            own = np.frombuffer(self.word(run[0]), "<u4")
            counts[start + len(own) - 1] = own[-1] + (counts[start - 1] if start else 0)
        return counts

    def __call__(self, text: str) -> np.ndarray:
        """The token count of every prefix of ``text``, by its length in UTF-8 bytes less one."""
        parts, base, at = [], 0, 0
        for found in self.special.finditer(text) if self.special else ():
            before = self.plain(text[at:found.start()])
            parts.append(base + self.plain(text[at:found.end() - 1]))  # not yet special
            base += 1 + (int(before[-1]) if len(before) else 0)
            parts.append(np.full(len(found[0][-1].encode()), base))
            at = found.end()
        parts.append(base + self.plain(text[at:] if at else text))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]


def fitting_bytes(text: bytes, counts: np.ndarray, budget: int) -> int:
    """The length of the longest prefix of whole characters with at most ``budget`` tokens."""
    if not len(counts) or counts[-1] <= budget:
        return len(text)
    following = np.frombuffer(text, np.uint8)[1:]
    ends = np.flatnonzero((counts[:-1] <= budget) & (following & 0xC0 != 0x80))
    return int(ends[-1]) + 1 if len(ends) else 0


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """One counter per vocabulary and Python worker, so that its words stay known."""
    return PrefixCounter(path)


def prefix_tokens(text: Column, tokenizer: str, budget: int, keep_prefixes: bool = False) -> Column:
    """Per text a struct: n_bytes, n_tokens, fit_bytes (what of it fits ``budget`` tokens)
    and, if asked for, ``prefixes``: the token count by prefix length in bytes.

    ``tokenizer`` is the path of a byte-level vocabulary file of the tokenizers
    library that every executor can read.
    """
    names = ["n_bytes", "n_tokens", "fit_bytes"]

    def count(texts: pa.Array) -> pa.Array:
        counter, rows, prefixes = prefix_counter(tokenizer), [], []
        for t in utf8(texts):
            counts = counter(t.decode())
            rows.append((len(t), int(counts[-1]) if len(counts) else 0,
                         fitting_bytes(t, counts, budget)))
            if keep_prefixes:
                prefixes.append(counts.astype(np.int32))
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))]
        if keep_prefixes:
            columns.append(pa.array(prefixes, pa.list_(pa.int32())))
        return pa.StructArray.from_arrays(columns, names + ["prefixes"] * keep_prefixes)

    kind = ", ".join(f"{n} bigint" for n in names) + ", prefixes array<int>" * keep_prefixes
    return F.arrow_udf(count, kind)(text)
