"""The training-data operators against plain versions of what they compute.

All texts here are made up for the tests.
"""

import gzip
import hashlib
import itertools
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import (exact_dedup, host_rules, licenses, mixing, packing,
                            prefix_tokens, quality_model, simhash, warc)
from ledgerlens.llm.components import components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id int, digest int"
WORDS = "the of and in house river stone light water small green seven about never".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture
def docs(spark):
    texts = [None, "", "", prose(1, 90), prose(1, 90), prose(1, 90) + " end", prose(2, 6000), "é " * 60,
             *(prose(i, 80) for i in range(3, 20))]
    rows = [(i, t, "en", [None, "a", "b"][i % 3], 0, 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[9]] + [(None, "lost", None, None, None, 1, 2)], SCHEMA)


def test_exact_copies(docs):
    rows = {r.doc_id: r for r in exact_dedup.copy_groups(docs).collect()}
    assert [rows[i].keep_id for i in range(5)] == [2, 2, 2, 4, 4]
    assert rows[0].group_size == 3 and rows[4].kept and not rows[3].kept
    kept = exact_dedup.drop_copies(docs)
    texts = [r.text or "" for r in docs.collect()]
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(set(texts))


@pytest.mark.parametrize("support", [0.001, 1.0])
def test_copies_are_dropped_by_row(spark, support):
    rows = [(1, "x"), (2, "x"), (1, "only here"), (None, "x"), (None, "y"), (None, "y"), (None, "z"),
            (3, "z"), (4, "v"), (4, "v")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    stay = {(2, "x"), (1, "only here"), (None, "y"), (3, "z"), (4, "v")}
    found = [tuple(r) for r in exact_dedup.drop_copies(docs, support=support).collect()]
    assert len(found) == len(stay) and set(found) == stay
    groups = exact_dedup.copy_groups(docs, support=support).where("kept").collect()
    assert len(groups) == len({r.text_sha256 for r in groups}) == len(stay)


def test_the_cells_of_fingerprints_are_not_broadcast(spark, capsys):
    prints = spark.createDataFrame([(0,), (1,), (1 << 40,)], "fp bigint")
    links = simhash.near_links(prints)
    capsys.readouterr()
    links.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(r) for r in links.collect()} == {(0, 1), (0, 1 << 40), (1, 1 << 40)}


def test_the_groups_of_fingerprints_are_not_broadcast(docs, capsys):
    groups = simhash.near_groups(docs)
    capsys.readouterr()
    groups.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert groups.count() == docs.count()


def test_near_copies_are_dropped_by_row(spark):
    one, two, three = (prose(i, 400) for i in (31, 32, 33))
    rows = [(5, one), (7, one.upper()), (7, two), (None, one), (None, three), (None, three.upper()),
            (5, one)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = [tuple(r) for r in simhash.drop_near_copies(docs).collect()]
    assert len(found) == 3 and {(i, t.lower()) for i, t in found} == {(5, one), (7, two), (None, three)}


def test_near_links_equal_brute_force(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) - (1 << 63) for _ in range(40)] + [0]
    for p in prints[:30]:
        for flips in (1, 3, 4, 5):
            mask = sum(1 << b for b in rng.sample(range(63), flips))
            prints.append(p ^ mask)
    prints = sorted(set(prints))
    found = [tuple(r) for r in simhash.near_links(
        spark.createDataFrame([(p,) for p in prints], "fp bigint")).collect()]
    near = {(a, b) for a in prints for b in prints
            if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert len(found) == len(set(found)) and set(found) == near


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(9)] + [(20, 21)], "a bigint, b bigint")
    assert {r.node: r.root for r in components(links).collect()} == {
        **{i: 0 for i in range(10)}, 20: 20, 21: 20}


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).select("source", "mix.*").collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= max(
            r["size"] for r in own)
        assert own[0].source_size == sum(r["size"] for r in own) and max(r.copies for r in own) <= 2
    assert mixing.take_mix(docs).columns == docs.columns


def test_rule_measures():
    assert host_rules.repeated_words(b"a b c x a b c".split()) == 6
    assert host_rules.repeated_words(b"a a a a".split()) == 4
    assert host_rules.repeated_words(b"a b".split()) == 0


def test_hosts_decide_borderline_documents(spark):
    clean, borderline = " ".join(f"word{i}" for i in range(60)), " ".join(f"word{i}#" for i in range(60))
    rows = ([("good", clean)] * 200 + [("good", borderline)] * 2 + [("good", "short")] * 300
            + [("bad", clean)] * 100 + [("bad", borderline)] * 100 + [("new", clean), ("new", borderline)]
            + [("empty", None)])
    judged = host_rules.judge(spark.createDataFrame(rows, "source string, text string"))
    kept = {(r.source, r.text): r.kept for r in judged.select("source", "text", "quality.kept").collect()}
    assert kept == {("good", clean): True, ("good", borderline): True, ("good", "short"): False,
                    ("bad", clean): True, ("bad", borderline): False, ("new", clean): True,
                    ("new", borderline): False, ("empty", None): False}


def test_packing_loses_nothing(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, capacity=256).collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(places) <= 1.03 * sum(r.length for r in rows) / 256 + 1
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}


def test_word_ids_are_those_of_the_library():
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(1)
    ids = packing.WordIds(path)
    parts = ["A", "The", "river", " ", " ", ". ", "\n", ", ", "'S ", "'re", "É", "H\u0331 ", "日本", "12",
             "?!", "<|endoftext|>", "<|ENDOFTEXT|>", "|> ", "İ", "ΑΣ.", "…,", "x—,", "½. ", "ß"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=8))
        expected = ids.encoder.encode(text, add_special_tokens=False).ids
        assert memoryview(ids.encode(text.encode())).cast("I").tolist() == expected, text


def test_frequent_words_stay_known(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 20)
    ids = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids.encode(b"river stone")
    for text in ("a b c d e f g h i j k l m n o p q r s t", "\u00e9t\u00e9 \u017e\u00eft\u00f8 \u00b5 \u01c6", "light"):
        expected = ids.encoder.encode(text, add_special_tokens=False).ids
        assert memoryview(ids.encode(text.encode())).cast("I").tolist() == expected
    assert {b"river", b"stone"} <= ids.known.keys() and len(ids.known) <= 20


def test_rare_words_do_not_displace_others(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 20)
    ids, encoded = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []

    class Counted:
        def tokenize(self, word, model=ids.model):
            encoded.append(word)
            return model.tokenize(word)

    ids.model = Counted()
    rare = ["".join(w) for w in itertools.product("abcdef", repeat=3)]
    ids.encode(" ".join(rare[:15]).encode())
    for word in rare[15:]:
        ids.encode(f"often {word}".encode())
    assert encoded.count("often") <= 2 and len(encoded) <= len(rare) + 2


def test_every_prefix_has_the_library_count():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    count, library, rng = prefix_tokens.PrefixCounter(path), Tokenizer.from_file(path), random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "'", "'re", "é", "日本", "12", "?!", "<|endoftext|>", "tion"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=7))
        counts = count(text)
        for i in range(1, len(text) + 1):
            assert counts[len(text[:i].encode()) - 1] == len(library.encode(text[:i]).ids), text[:i]


def test_archives_are_salvaged(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "<p>" + "y" * 1500 if i < 3 else str(i))
                                   for i in range(6)] + [(9, None, None)],
                                  "page_id bigint, url string, html string")
    warc.write_pages(pages.coalesce(1), f"{scratch}/w")
    rows = warc.read_archives(spark, f"{scratch}/w").collect()
    assert Counter(r.type for r in rows) == {"response": 5, "revisit": 2}
    assert {r.refers_to for r in rows if r.type == "revisit"} == {"<urn:page:2>"}

    file = next(f for f in os.listdir(f"{scratch}/w") if f.endswith(".txt"))
    data = open(f"{scratch}/w/{file}", "rb").read()
    sound = list(warc.salvage(data))
    at = sound[2][1] - 9
    broken = list(warc.salvage(data[:at] + b"#damage#" + data[at:]))
    assert [r[2] is None for r in broken].count(True) == 6 and sum(r[2] is not None for r in broken) == 1
    members = [gzip.compress(data[r[0]:r[1]]) for r in sound]
    members[1] = members[1][:20] + b"\0\0\0\0" + members[1][24:]
    assert [r[2] is None for r in warc.salvage(b"".join(members))].count(True) == 6


def test_archives_are_bounded_and_long_members_are_read(spark, scratch):
    def html(i):  # hardly compressible
        return hashlib.shake_256(bytes([i])).hexdigest(9_000 if i else 60_000)

    pages = spark.createDataFrame([(i, None, html(i)[:999 + i % 2] if i > 30 else html(i)) for i in range(40)],
                                  "page_id bigint, url string, html string")
    warc.write_pages(pages, f"{scratch}/w", archive_bytes=100_000)
    rows = warc.read_archives(spark, f"{scratch}/w").collect()
    assert len({r.path for r in rows}) > 4
    text = {r.page_id: r.html.encode() for r in pages.collect()}
    revisits = 0
    for r in rows:
        page = int(r.record_id[10:-1])
        assert r.digest == hashlib.sha1(text[page]).hexdigest() and r.payload_bytes == len(text[page])
        revisits += r.type == "revisit"
    assert revisits == 0

    files = [open(f"{scratch}/w/{f}", "rb").read() for f in os.listdir(f"{scratch}/w") if f.endswith(".txt")]
    records = [data[r[0]:r[1]] for data in files for r in warc.salvage(data)]
    packed = b"".join(map(gzip.compress, records))
    found = list(warc.salvage(packed + gzip.compress(records[0])[:-20]))
    assert [r[2] for r in found] == [None] * len(records) + ["member cut short"]
    assert found[-1][0] == len(packed)


def test_only_payloads_of_some_size_are_revisited(spark, scratch):
    pages = spark.createDataFrame([(i, None, "x" * (999 + i // 3)) for i in range(6)],
                                  "page_id bigint, url string, html string")
    warc.write_pages(pages, f"{scratch}/w")
    rows = {int(r.record_id[10:-1]): r.refers_to for r in warc.read_archives(spark, f"{scratch}/w").collect()}
    assert rows == {0: None, 1: None, 2: None, 3: "<urn:page:5>", 4: "<urn:page:5>", 5: None}


def test_trees_learn_symbols():
    clean = [prose(i, 60) for i in range(200)]
    rows = [quality_model.statistics(t.encode()) for t in clean + [t.replace(" ", "### ") for t in clean]]
    import numpy as np
    rows, labels = np.array(rows), np.repeat([1.0, 0.0], 200)
    found = quality_model.grow(rows[::2], labels[::2]).predict(rows[1::2])
    assert ((found > 0.5) == (labels[1::2] > 0.5)).mean() > 0.98


def test_licenses_are_inherited(spark):
    files = spark.createDataFrame(
        [("r/LICENSE", "Released under the MIT License."), ("r/a/b.py", "x"), ("s/c.py", None),
         ("r/a/d.py", "# Licensed under the Apache License, Version 2.0."), (None, "y")],
        "path string, text string")
    found = {r.path: r.license.name for r in licenses.scan(files).collect()}
    assert found == {"r/LICENSE": "MIT", "r/a/b.py": "MIT", "s/c.py": None,
                     "r/a/d.py": "Apache-2.0", None: None}


def test_licenses_in_usual_forms(spark):
    texts = {name: texts[-1] for name, texts in licenses.templates().items()}
    cases = [
        ("MIT", "# SPDX-License-Identifier: MIT"), ("MIT", "MIT License"),
        ("BSD-3-Clause", "BSD 3-Clause License"),
        ("MIT", "A small tool for tables and lists. It is released under the MIT license. Have fun."),
        ("MIT", "Copyright (c) 2020 A. Person\n\n" + texts["MIT"]), ("BSD-3-Clause", texts["BSD-3-Clause"]),
        ("GPL-3.0", texts["GPL-3.0"]), ("Apache-2.0", texts["Apache-2.0"]),
        ("GPL-3.0", """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version. */"""),
        (None, "The terms of the house are light."), (None, prose(3, 2000))]
    files = spark.createDataFrame([(str(i), t) for i, (_, t) in enumerate(cases)], "path string, text string")
    found = {int(r.path): r.license.name for r in licenses.scan(files).collect()}
    assert [found[i] for i in range(len(cases))] == [name for name, _ in cases]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, docs, name, stage):
    assert stage(spark, docs, "").count() > 0
    assert stage(spark, docs.limit(0), "").count() == 0


def test_the_closest_passage_is_found():
    import numpy as np
    rng, notices = random.Random(8), {k: v for k, v in licenses.NOTICES.items() if k != "CC-BY-4.0"}
    known = licenses.Notices(notices, 100, {b"the": 90, b"license": 40, b"under": 30, b"of": 80})
    vocabulary = [w.decode() for w in known.word]
    found = 0
    for _ in range(150):
        words = rng.choices(vocabulary, k=rng.randint(0, 25))
        for text in rng.sample([t for v in notices.values() for t in v], 2):
            words += [w for w in text.split() if rng.random() < 0.85] + rng.choices(vocabulary, k=rng.randint(0, 9))
        ids = [known.word.get(w, len(known.word)) for w in licenses.WORDS.findall(" ".join(words).lower().encode())]
        best = 0.0
        for _, length, weights in known.templates:
            for at in range(max(1, len(ids) - length + 1)):
                counts = np.bincount(ids[at:at + length], minlength=len(known.squares))
                best = max(best, float(counts @ weights / np.sqrt(counts ** 2 @ known.squares)))
        cosine = known.closest(" ".join(words).encode(), 0.7)[1]
        assert math.isclose(cosine, best if best >= 0.7 else 0.0, abs_tol=1e-6)
        found += cosine > 0
    assert found > 50


def test_hosts_that_differ_by_chance_excuse_nothing(spark):
    clean, borderline = " ".join(f"word{i}" for i in range(60)), " ".join(f"word{i}#" for i in range(60))
    rng = random.Random(2)
    rows = [(f"h{rng.randrange(12)}", borderline if rng.random() < 0.2 else clean) for _ in range(3000)]
    judged = host_rules.judge(spark.createDataFrame(rows, "source string, text string"))
    assert judged.where("quality.kept and quality.failures > 0").count() == 0


def test_stages_keep_columns_named_like_their_results(docs):
    own = docs.withColumn("quality", F.lit(7)).withColumn("mix", F.lit("mine"))
    for kept in (host_rules.keep_good(own), mixing.take_mix(own)):
        assert kept.columns == own.columns
        assert {(r.quality, r.mix) for r in kept.collect()} == {(7, "mine")}
