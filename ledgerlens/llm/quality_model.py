"""A quality classifier: gradient-boosted trees over document statistics.

Each text is reduced to a few shares and averages. The trees are grown level by
level from histograms of the binned statistics. Every tree is a complete binary
tree kept in flat arrays, so numpy takes a whole batch of documents down one
level of all trees in a single step.

The trees learn from at most ``max_rows`` labelled documents, chosen by a hash
of their id; only their statistics reach the driver. Scoring covers every
document.

Defined results: a null text counts as empty and gets the score of its
statistics like any other. Labels that repeat count with their average; rows
without a label or whose document is missing are not learned from. With nothing
to learn from, every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import utf8

BINS = 64
CLASSES = {  # bytes counted per text
    "letters": bytes([*range(65, 91), *range(97, 123)]),
    "capitals": bytes(range(65, 91)),
    "digits": b"0123456789",
    "stops": b".,;:?",
    "marks": b"!",
    "symbols": b"#*$%&|<>{}[]\\^~_=+/@",
    "beyond_ascii": bytes(range(128, 256)),
}


def statistics(text: bytes) -> list[float]:
    """What the classifier sees of a text."""
    words, n = text.split(), max(1, len(text))
    lines = [x for x in text.split(b"\n") if x.strip()]
    w, distinct = max(1, len(words)), len(set(words))
    pairs = len(set(zip(words, words[1:])))
    return [np.log1p(len(words)), n / w, distinct / w, pairs / max(1, len(words) - 1),
            len(lines) / w, len(set(lines)) / max(1, len(lines)),
            max(map(len, words), default=0),
            *((len(text) - len(text.translate(None, c))) / n for c in CLASSES.values())]


@dataclass
class Trees:
    """Boosted trees of one depth. Node ``i`` of a tree has the children ``2i + 1`` and
    ``2i + 2``; rows above the threshold go to the second."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    value: np.ndarray  # trees x leaves
    start: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        trees, inner = self.feature.shape
        at = np.zeros((len(rows), trees), np.int64)
        tree, row = np.arange(trees), np.arange(len(rows))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            above = rows[row, self.feature[tree, at]] > self.threshold[tree, at]
            at = 2 * at + 1 + above
        return 1 / (1 + np.exp(-self.start - self.value[tree, at - inner].sum(1)))


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4,
         rate: float = 0.2, ridge: float = 1.0) -> Trees:
    """Fit ``trees`` to labels between 0 and 1 by their logistic loss."""
    n, width = rows.shape if len(rows) else (0, len(statistics(b"")))
    inner = 2 ** depth - 1
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)), 0.0)
    if not n:
        return model
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(cuts[:, f], rows[:, f]) for f in range(width)], 1)
    cells = bins + BINS * np.arange(width)
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model.start = float(np.log(mean / (1 - mean)))
    margin = np.full(n, model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve, at = labels - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            spot = ((at - first)[:, None] * (width * BINS) + cells).ravel()
            g, h = (np.bincount(spot, np.repeat(x, width), nodes * width * BINS)
                    .reshape(nodes, width, BINS).cumsum(2) for x in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge)
                    - all_g ** 2 / (all_h + ridge))[:, :, :-1]
            best = gain.reshape(nodes, -1).argmax(1)
            feature, cut = np.divmod(best, BINS - 1)
            useful = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-9
            model.feature[t, first:first + nodes] = feature
            model.threshold[t, first:first + nodes] = np.where(useful, cuts[cut, feature], np.inf)
            node = at - first
            at = 2 * at + 1 + (useful[node] & (bins[np.arange(n), feature[node]] > cut[node]))
        leaf = at - inner
        model.value[t] = rate * (np.bincount(leaf, slope, inner + 1)
                                 / (np.bincount(leaf, curve, inner + 1) + ridge))
        margin += model.value[t, leaf]
    return model


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> Trees:
    """Trees fitted to at most ``max_rows`` of the labelled documents."""
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.avg(label_col).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    seen = F.arrow_udf(lambda texts: pa.array([statistics(t) for t in utf8(texts)],
                                              pa.list_(pa.float64())), "array<double>")
    rows = (docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
            .join(F.broadcast(chosen), "id")  # max_rows at most
            .select("id", "label", seen("text").alias("x")).toPandas().sort_values("id"))
    return grow(np.array(rows["x"].tolist(), float), rows["label"].to_numpy(float))


def score(text: Column, model: Trees) -> Column:
    """The probability that each text would be labelled 1."""
    def predict(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(t) for t in utf8(texts)])
        return pa.array(model.predict(rows) if len(rows) else [], pa.float64())

    return F.arrow_udf(predict, "double")(text)
