"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a word budget. As many complete epochs of the source as fit
come first; the rest is filled with documents in the order of Efraimidis and
Spirakis (2006): each document draws an exponential key, divided by its
quality weight, and the smallest keys win until their prefix sum meets the
budget. Keys are hashes of the document id, so reruns agree.

The prefix sum needs no sort of a whole source: words are first summed by
narrow key ranges (256 to each doubling of the key, so a range holds well
under 1 % of a source whatever its weights are), and only the range in which
the budget ends is sorted.

Defined results: a null text has no words; documents of the null source form
one source, which comes last; a source without words has target 0; rows
repeated under one id share their key and are taken or left together. An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import WORD, fresh, stored

RANGES_PER_DOUBLING = 256


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def symbol_quality(text: Column, words: Column) -> Column:
    """A quality weight between 0 and 1 that falls with the symbols per word."""
    symbols = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[#*$%&|<>]"))
    return words / (words + 10 * symbols + 1) + F.lit(0.01)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float,
                   max_epochs: int) -> DataFrame:
    """Per source of ``sizes`` (source, source_size): its target in words.

    The share of all words is dealt out by weight; no source gets more than
    ``max_epochs`` times its size, and what is above that goes to the others
    by weight. One row per source is all that meets in one task here.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.withColumn("weight", F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)),
        ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    rows = rows.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    # If the sources are capped in the order of cap / weight, the words left per
    # weight rise while capping is due and fall afterwards: the peak is the level.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = (F.sum("source_size").over(everything) * share
            - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
    rows = rows.withColumn("level", left / F.sum("weight").over(onward))
    return rows.select("source", "source_size", F.least(
        "cap", F.max("level").over(everything) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                max_epochs: int = 2, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", quality: Column | None = None,
                seed: int = 17, result: str = "mix") -> DataFrame:
    """``docs`` plus a struct column, named by ``result``: size, source_size, target, copies.

    ``copies`` is how often the mix takes the document. ``quality`` is a
    positive weight per document, by default :func:`symbol_quality`.
    ``weights`` repeat over the sources in code point order.
    """
    text, own = F.col(f"`{text_col}`"), F.col(f"`{id_col}`")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), own), 11) + F.lit(0.5)
    size = word_count(text)
    key = -F.log(draw / F.lit(2.0 ** 53)) / (symbol_quality(text, size)
                                             if quality is None else quality)
    drawn = fresh(docs, "_drawn")
    keyed = docs.withColumn(drawn, F.struct(
        size.alias("size"), key.alias("key"),
        F.floor(F.log2(key) * RANGES_PER_DOUBLING).alias("range")))
    rows = stored(keyed.select(F.col(f"`{source_col}`").alias("source"), own.alias("id"),
                               F.col(f"{drawn}.*")), "mix-keys")

    ranges = stored(rows.groupBy("source", "range").agg(F.sum("size").alias("words")),
                    "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, max_epochs)
    plan = stored(targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                   .otherwise(F.lit(0))).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")

    same = F.col("r.source").eqNullSafe(F.col("p.source"))
    running = Window.partitionBy("source").orderBy("range")
    last = (ranges.withColumn("up_to", F.sum("words").over(running)).alias("r")
            .join(plan.alias("p"), same).where("up_to > rest")
            .groupBy("p.source")
            .agg(F.min(F.struct("range", F.col("up_to") - F.col("words"), "rest")).alias("at"))
            .select("source", F.col("at.range").alias("last_range"),
                    F.col("at.col2").alias("before"), F.col("at.rest").alias("rest")))
    in_order = Window.partitionBy("source").orderBy("key", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cut = (rows.alias("r").join(last.alias("p"), same & (F.col("range") == F.col("last_range")))
           .select("r.source", "id", "key", "size", "before", "rest")
           .withColumn("middle", F.col("before") + F.sum("size").over(in_order)
                       - F.col("size") / 2)
           .where("middle < rest").groupBy("source")
           .agg(F.max(F.struct("key", "id")).alias("last")))
    found = stored(plan.alias("r").join(last.select("source", "last_range").alias("p"), same, "left")
                   .select("r.*", "last_range").alias("r").join(cut.alias("p"), same, "left")
                   .select("r.*", "last"), "mix-cuts")

    mine = F.struct(F.col(f"{drawn}.key").alias("key"), own.alias("id"))
    within = ((F.col("m.rest") > 0)
              & (F.col("m.last_range").isNull()
                 | (F.col(f"{drawn}.range") < F.col("m.last_range"))
                 | ((F.col(f"{drawn}.range") == F.col("m.last_range"))
                    & F.coalesce(mine <= F.col("m.last"), F.lit(False)))))
    return keyed.alias("d").join(
        found.alias("m"), F.col(f"d.`{source_col}`").eqNullSafe(F.col("m.source")), "left").select(
        *(F.col(f"d.`{c}`") for c in docs.columns if c.lower() != result.lower()),
        F.struct(F.col(f"{drawn}.size").alias("size"), F.col("m.source_size").alias("source_size"),
                 F.col("m.target").alias("target"),
                 (F.col("m.epochs") + F.coalesce(within, F.lit(False)).cast("int"))
                 .cast("int").alias("copies")).alias(result))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, columns unchanged."""
    result = fresh(docs, "_mix")
    mixed, copies = mix_sources(docs, result=result, **options), F.col(f"{result}.copies")
    kept = [F.col(f"`{c}`") for c in docs.columns]
    return mixed.where(copies > 0).select(
        *kept, F.explode(F.sequence(F.lit(1), copies)).alias(fresh(docs, "_copy"))).select(*kept)
