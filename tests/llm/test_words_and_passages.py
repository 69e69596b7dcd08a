"""Spelling variants, phrases and repeated passages against plain versions of what they compute.

All texts here are made up for the tests.
"""

import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ledgerlens.llm import collocations, repeats, spelling
from ledgerlens.llm.common import stored

LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    stems = ["".join(rng.choices("aeioulnrst", k=rng.randint(4, 9))) for _ in range(60)] + ["élève", "Straße", "x"]
    passage = " ".join(rng.choices(stems, k=200))
    found = [None, "", "a" * 900, "b" + "a" * 450, "ab" * 500, "...,;\n\t  ", "é" * 300]
    for i in range(60):
        words = [w[:-1] if rng.random() < 0.1 else w.upper() if rng.random() < 0.1 else w
                 for w in rng.choices(stems, k=rng.randint(1, 150))]
        at, size = rng.randrange(600), rng.choice([0, 399, 400, 401, 430, 600])
        found.append(rng.choice([" ", ", ", "  ", "\n"]).join(words) + f"<{i}" + passage[at:at + size] + f"{i}>")
    return found + found[10:14]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if i == 9 else i % 70, t, [None, "en", "de"][i % 3], "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, word string")


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) == len(a) + 1


def test_spelling_forms_equal_brute_force(docs):
    n = Counter()
    for r in docs.collect():
        for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            w = w.translate(LOWER)
            h = zlib.crc32(f"{'' if r.doc_id is None else r.doc_id}:{w}".encode())
            n[w if h % 7 else w[:h % len(w)] + w[h % len(w) + 1:]] += 1
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x.encode()), default=None) for w, v in near.items()}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    rows = spelling.spelling_forms(spelling.count_words(docs, drop_letter=7)).collect()
    assert len(rows) == len(n) and any(form.values())
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == {
        w: (n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


@pytest.mark.parametrize("limit, least", [(5, 2), (40, 3), (2000, 2)])
def test_collocations_equal_brute_force(docs, limit, least):
    f = defaultdict(Counter)
    for r in docs.collect():
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (r.text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                f[r.lang or "und"].update(zip(*(words[i:] for i in range(k))))
    expected = set()
    for lang, count in f.items():
        found = []
        for p, a in count.items():
            longest = max((c for q, c in count.items() if len(q) == 3 and p in (q[:2], q[1:])), default=0)
            if len(p) > 1 and a >= least and not (longest >= least and 100 * longest >= 50 * a):
                score, k = min((10 ** 6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        total = sum(c for p, c in count.items() if len(p) == 1)
        expected |= {(lang, i + 1, p.decode(), -a, left, right, total, -score)
                     for i, (score, a, p, left, right) in enumerate(sorted(found)[:limit])}
    rows = [tuple(r) for r in collocations.collocations(docs, limit, least).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


@pytest.mark.parametrize("length", [60, 400])
def test_repeats_equal_brute_force(docs, length):
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    times = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    expected = Counter()
    for doc_id, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if times[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        expected[doc_id, len(t), sum(gone), len(re.findall(b"\1+", gone)),
                 bytes(c for c, g in zip(t, gone) if not g)] += 1
    rows = repeats.remove_repeats(docs, length).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in rows) == expected


def test_empty_tables(docs):
    none = docs.limit(0)
    assert spelling.spelling_forms(spelling.count_words(none)).count() == 0
    assert collocations.collocations(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0


def test_results_of_few_texts_are_held_at_a_time():
    texts = pa.RecordBatch.from_pydict({"text": ["abc"] * 1000, "row": list(range(1000))})
    work = repeats._per_text(lambda text, row: [pa.RecordBatch.from_pydict({"row": [row] * 50})])
    batches = list(work(iter([texts])))
    assert max(map(len, batches)) <= 64 * 50
    assert [r for b in batches for r in b["row"].to_pylist()[::50]] == list(range(1000))


def test_strings_are_compared_in_few_blocks(texts):
    for text in (max((t or "" for t in texts[7:]), key=len).encode(), b"a" * 900, b"short"):
        every = repeats.anchored(text, 400)
        for span in repeats.SPANS:
            found = every.split(span)
            starts = [i for a, b in zip(found.at, found.until) for i in range(a, b)]
            assert sorted(starts) == list(range(max(0, len(text) - 399)))
    random_text = random.Random(1).randbytes(100_000)
    assert len(repeats.anchored(random_text, 400).split(64).at) < len(random_text) / 40
    passage, span = random_text[:1200], 8
    parts = [repeats.common_parts(t, repeats.anchored(t, 400).split(span), 400, span).tolist()
             for t in (b"x" + passage, random_text[-500:] + passage)]
    assert len(set(parts[0]) - set(parts[1])) <= 1


def test_strings_are_compared_only_at_the_edges_of_passages(spark, monkeypatch):
    # Random texts made up for the test; two in three share a passage with others.
    rng = random.Random(2)
    passages = ["".join(rng.choices("abcdefgh ", k=700)) for _ in range(20)]
    texts = ["".join(rng.choices("abcdefgh ", k=4000)) + (passages[i % 20] if i % 3 else "") + f"<{i}>" * 9
             for i in range(240)]
    compared = []

    def counting(df, name, *options):
        table = stored(df, name, *options)
        if name == "blocks":
            compared.append(table.count())
        return table

    monkeypatch.setattr(repeats, "stored", counting)
    docs = spark.createDataFrame(list(enumerate(texts)), "row bigint, text string")
    assert repeats.repeated_ranges(docs, 400).count() == 160
    assert compared[-1] < 160 * 2 * 8 * 2  # two edges each, in blocks of 8 strings, and as many by chance
