"""Spelling variants: words one edit apart, each led to its more frequent form.

Words are joined by asymmetric q-chunks. One word contributes its two halves as
disjoint chunks, the other its positional grams, and a single edit leaves one
half whole. A common half alone is shared by too many words, so the same rule is
applied once more: the edit lies in the other half, which has two chunks of its
own. What is left of a word without one quarter is thus the join key. What
follows an edit moves by at most one place, and by exactly the difference in
length, so only grams at such places are made. Candidates are then verified.

Defined results: a null text has no words, a null id counts as empty text, and
repeated rows count as often as they occur. Words without a more frequent form
are returned with a null form and themselves as root. An empty table gives an
empty result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def blurred(word: Column, owner: Column, rate: int) -> Column:
    """``word`` without one letter where the CRC-32 of owner and word is divisible by ``rate``."""
    draw = F.crc32(F.concat(F.coalesce(owner.cast("string"), F.lit("")), F.lit(":"), word))
    at = (draw % F.char_length(word)).cast("int")
    return F.when(draw % rate == 0, F.concat(F.substring(word, F.lit(1), at),
                                             F.substring(word, at + 2, F.char_length(word)))
                  ).otherwise(word)


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 5,
                rarest: int = 3, drop_letter: int | None = 97) -> DataFrame:
    """Words of at least ``shortest`` letters that occur ``rarest`` times: ``word`` and ``n``.

    ``drop_letter`` deletes a letter from about one in so many of the distinct
    words of a document, always the same ones. It makes misspellings whose
    right form is known; None leaves the words alone.
    """
    runs = docs.select(F.col(f"`{id_col}`").alias("owner"), F.explode(F.regexp_extract_all(
        lower_ascii(F.col(f"`{text_col}`")), F.lit(LETTERS), F.lit(0))).alias("run"))
    word = F.col("run") if drop_letter is None else blurred(F.col("run"), F.col("owner"), drop_letter)
    return (runs.where(F.char_length("run") >= shortest).groupBy(word.alias("word"))
                .agg(F.count(F.lit(1)).alias("n"))
                .where((F.char_length("word") >= shortest) & (F.col("n") >= rarest)))


def _without_quarter(word: Column, length: Column, quarter: int, longer: int) -> Column:
    """``word`` without one quarter, cut as a word of ``length`` letters that is ``longer`` letters
    shorter than ``word`` would be."""
    half = F.floor(length / 2)
    ends = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    start, end = ends[quarter].cast("int"), ends[quarter + 1].cast("int")
    return F.concat(F.substring(word, F.lit(1), start),
                    F.substring(word, end + longer + 1, F.char_length(word)))


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of ``words`` (word, n) one edit apart: ``word``, ``near`` and ``near_n``."""
    size = F.char_length("word")
    chunks = words.select("word", F.explode(F.array(*(
        F.struct(F.lit(q).alias("quarter"), size.alias("length"),
                 _without_quarter(F.col("word"), size, q, 0).alias("rest"))
        for q in range(4)))).alias("key"))
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.array(*(
        F.struct(F.lit(q).alias("quarter"), (size - longer).alias("length"),
                 _without_quarter(F.col("word"), size - longer, q, longer).alias("rest"))
        for q in range(4) for longer in (-1, 0, 1)))).alias("key"))
    return chunks.join(grams, "key").where(
        F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n").distinct()


def spelling_forms(words: DataFrame, times: int = 2) -> DataFrame:
    """``words`` (word, n) plus ``n_near``, ``form``, ``form_n`` and ``root``.

    The form of a word is the most frequent word one edit away, if it occurs at
    least ``times`` as often. The root is reached by following forms.
    """
    words = stored(words, "words")
    best = near_words(words).groupBy(F.col("word").alias("at")).agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = F.col("best.less") * -1 >= F.col("n") * times
    formed = stored(words.join(best, F.col("word") == F.col("at"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(found, F.col("best.near")).alias("form"),
        F.when(found, -F.col("best.less")).alias("form_n")), "forms")

    # Every step doubles the way that is known. Counts grow along it, so few steps do.
    ways = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "roots")
        if ways.where("moved").isEmpty():
            return formed.join(ways.select("word", "root"), "word", "left").withColumn(
                "root", F.coalesce("root", "word"))
