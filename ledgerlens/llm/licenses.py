"""License scans: notices in files, inherited along their folders.

A file is compared with full license texts, the headers and sentences that
usually stand for them, and exactly with license titles and SPDX lines. The
comparison takes every passage of a file as long as the template, across line
breaks and comment signs, by the cosine of TF-IDF vectors; how many files hold
a word is counted in all files. A file without a notice of its own takes the
license of the nearest folder above it that has a licence file.

Defined results: a null text counts as empty and has no notice. A file without
a path has no folder and inherits nothing. Of several notices in a file the
closest counts, then the first by name; of several licence files in a folder
likewise. Rows that repeat are judged alike.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import fresh, stored, utf8

GPL_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms "
              "of the GNU {} Public License as published by the Free Software Foundation, {}")
#: Usual wordings of license notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                   "this file except in compliance with the License. You may obtain a copy of the License"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0",
                  "Licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2",
                GPL_HEADER.format("General", "either version 2 of the License")],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3",
                GPL_HEADER.format("General", "either version 3 of the License")],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1",
                 GPL_HEADER.format("Lesser General", "either version 2.1 of the License")],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3",
                 GPL_HEADER.format("Lesser General", "either version 3 of the License")],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License"],
    "MPL-2.0": ["Subject to the terms of the Mozilla Public License, v. 2.0"],
}
#: Titles, which are too short for a likeness and have to stand there word for word.
TITLES = {"Apache-2.0": b"apache license 2.0", "BSD-2-Clause": b"bsd 2 clause license",
          "BSD-3-Clause": b"bsd 3 clause license", "ISC": b"isc license", "MIT": b"mit license"}
SPDX = re.compile(rb"spdx-license-identifier:[ \t]*\(?([a-z0-9.+-]+)", re.I)
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"
WORDS = re.compile(rb"[a-z0-9]+(?:\.[0-9]+)?")


def templates() -> dict[str, list[str]]:
    """The notices and full texts of each license."""
    found = {name: list(texts) for name, texts in NOTICES.items()}
    for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        found.setdefault(file.stem, []).append(file.read_text("utf-8"))
    return found


def template_words(notices: dict[str, list[str]]) -> list[bytes]:
    return sorted({w for texts in notices.values() for t in texts for w in WORDS.findall(t.lower().encode())})


def count_files(texts: DataFrame, words: list[bytes]) -> tuple[int, dict[bytes, int]]:
    """The number of files, and of those that hold each of ``words``."""
    known = frozenset(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                found[b""] += 1
                found.update(known.intersection(WORDS.findall(text.lower())))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()),
                                          pa.array(found.values(), pa.int64())], ["word", "n"])

    rows = texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    seen = {bytes(r.word): r.n for r in rows.collect()}  # at most the words of the templates
    return seen.pop(b"", 0), seen


class Notices:
    """TF-IDF vectors of the templates."""

    def __init__(self, notices: dict[str, list[str]], files: int, seen: dict[bytes, int]):
        words = template_words(notices)
        self.word = {w: i for i, w in enumerate(words)}
        idf = 1 + np.log((1 + files) / (1 + np.array([seen.get(w, 0) for w in words])))
        self.squares = np.append(idf, idf.mean()) ** 2  # the last is for words in no template
        self.templates, shares = [], []
        for name in sorted(notices):
            for text in notices[name]:
                ids = [self.word[w] for w in WORDS.findall(text.lower().encode())]
                counts = np.bincount(ids, minlength=len(self.squares))
                self.templates.append((name, len(ids), counts * self.squares
                                       / np.sqrt(counts ** 2 @ self.squares)))
                shares.append(counts ** 2 * self.squares / (counts ** 2 @ self.squares))
        self.shares = np.array(shares)

    def closest(self, text: bytes, least: float) -> tuple[str | None, float]:
        """The license closest to any passage, and the cosine, if it is at least ``least``."""
        named = SPDX.search(text)
        if named:
            name = named[1].decode()
            return {n.lower(): n for n, *_ in self.templates}.get(name.lower(), name), 1.0
        words = WORDS.findall(text.lower())
        if not words:
            return None, 0.0
        ids = np.fromiter(map(self.word.get, words, repeat(len(self.word))), np.int64, len(words))
        # No passage comes closer than the part of the template whose words the file has.
        there = np.zeros(len(self.squares))
        there[ids] = 1
        possible = np.flatnonzero(self.shares @ there >= least ** 2 - 1e-9)
        sizes = np.concatenate(([0], np.cumsum(self.squares[ids]))) if len(possible) else None
        best: tuple[str | None, float] = (None, 0.0)
        for name, length, weights in (self.templates[i] for i in possible):
            n = min(length, len(ids))
            dots = np.concatenate(([0], np.cumsum(weights[ids])))
            dots = dots[n:] - dots[:-n]
            # A repeated word makes a passage's vector longer than this, never shorter.
            bound = dots / np.sqrt(sizes[n:] - sizes[:-n])
            while True:
                at = int(bound.argmax())
                if bound[at] < least or bound[at] <= best[1] + 1e-9:
                    break
                counts = np.bincount(ids[at:at + n], minlength=len(self.squares))
                cosine = float(dots[at] / np.sqrt(counts ** 2 @ self.squares))
                if cosine >= least and cosine > best[1] + 1e-9:
                    best = name, cosine
                bound[at] = 0
        if best[0] is None:
            joined = b" " + b" ".join(words) + b" "
            for name, title in TITLES.items():
                if b" " + title + b" " in joined:
                    return name, 1.0
        return best


def scan(files: DataFrame, path_col: str = "path", text_col: str = "text",
         least_cosine: float = 0.7, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """``files`` plus a struct column ``license``: name, cosine and inherited_from."""
    notices = notices or templates()
    known = Notices(notices, *count_files(files.select(F.col(f"`{text_col}`")), template_words(notices)))

    def find(texts: pa.Array) -> pa.Array:
        found = [known.closest(t, least_cosine) for t in utf8(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in found], pa.string()), pa.array([c for _, c in found], pa.float64())],
            ["name", "cosine"])

    own, above = fresh(files, "_own"), fresh(files, "_above")
    path = F.col(f"`{path_col}`")
    parts = F.split(path, "/")
    folders = F.when(path.isNull(), F.array().cast("array<string>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    found = files.withColumn(own, F.arrow_udf(find, "name string, cosine double")(
        F.col(f"`{text_col}`")))

    # One license per folder that has a licence file, then one answer per folder of files.
    licensed = found.where(F.element_at(parts, -1).rlike(LICENCE_FILE)
                           & F.col(f"{own}.name").isNotNull()).select(
        F.try_element_at(folders, F.lit(-1)).alias("at"), F.col(own)).groupBy("at").agg(
        F.min(F.struct((-F.col(f"{own}.cosine")).alias("far"), F.col(f"{own}.name").alias("name")))
        .alias("l")).select("at", F.col("l.name").alias("name"))
    licensed = stored(licensed, "licensed-folders")
    wanted = files.where(path.isNotNull()).select(F.try_element_at(folders, F.lit(-1)).alias("folder"),
                                                  folders.alias("folders")).distinct()
    inherited = stored(wanted.select("folder", F.explode("folders").alias("at")).join(licensed, "at")
                       .groupBy("folder").agg(F.max_by(F.struct("name", "at"), F.length("at"))
                                              .alias(above)), "inherited-licenses")
    return found.alias("f").join(
        inherited.alias("i"), F.try_element_at(folders, F.lit(-1)) == F.col("i.folder"), "left").select(
        *(F.col(f"f.`{c}`") for c in files.columns if c.lower() != "license"),
        F.struct(F.coalesce(F.col(f"{own}.name"), F.col(f"{above}.name")).alias("name"),
                 F.col(f"{own}.cosine").alias("cosine"),
                 F.when(F.col(f"{own}.name").isNull(), F.col(f"{above}.at"))
                 .alias("inherited_from")).alias("license"))
