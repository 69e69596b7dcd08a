"""Quality rules with host-level verdicts.

Each document is measured against simple text rules. Two of them are absolute:
too short and repetitive texts are rejected on any host. How often the other
documents of a host fail one of the remaining rules is shrunk towards the rate
of all hosts with a beta prior, whose strength is fitted to how much the hosts
differ (method of moments); a host with three documents is thus not judged by
those three alone. The host decides about its borderline documents, which fail
one rule: they stay if the host is clearly better than all hosts together, and
are rejected elsewhere. A document that fails none stays on any host.

Defined results: a null text counts as empty, which fails the length rule.
Documents without a host share one verdict. A host
all of whose documents fail the absolute rules has the rate of all hosts. Rows that repeat are judged alike.
An empty table gives an empty result.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.common import fresh, stored, utf8

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_capitals")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, twice = set(), set()
    for w in windows:
        (twice if w in seen else seen).add(w)
    total = end = 0
    for i, w in enumerate(windows):
        if w in twice:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def measure(texts: pa.Array) -> pa.Array:
    """The rule measures of each whole text."""
    rows = []
    for text, chars in zip(utf8(texts), pc.utf8_length(texts).to_pylist()):
        words, n = text.split(), len(text)
        lines = [x for x in text.split(b"\n") if x.strip()]
        rows.append((len(words), (chars or 0) - (n - len(text.translate(None, SPACE))),
                     n - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
                     repeated_words(words), len(lines),
                     n - len(text.translate(None, CAPITALS))))
    columns = list(zip(*rows)) or [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def rules(m: str) -> dict[str, F.Column]:
    """The rules over a column of measures; each is true where a document fails it.

    The first two are absolute; a trusted host excuses one of the others.
    """
    words, chars = F.col(f"{m}.n_words"), F.col(f"{m}.word_chars")
    return {
        "too_short": words < 50,
        "repetitive": 100 * F.col(f"{m}.n_repeat_words") > 50 * words,
        "symbols": F.col(f"{m}.n_symbols") > 0.1 * words,
        "repeated_lines": (F.col(f"{m}.n_dup_lines") > 2)
                          & (F.col(f"{m}.n_dup_lines") > 0.3 * F.col(f"{m}.n_lines")),
        "word_length": (chars < 2 * words) | (chars > 14 * words),
        "capitals": F.col(f"{m}.n_capitals") > 0.3 * chars,
    }


def host_rates(judged: DataFrame) -> DataFrame:
    """Per host of ``judged`` (host, failed): documents, failures, the shrunk failure rate
    and the rate of all hosts. Rows whose ``failed`` is null do not count.
    """
    hosts = judged.groupBy("host").agg(F.count("failed").alias("documents"),
                                       F.count_if("failed").alias("failures"))
    hosts = stored(hosts, "hosts")
    # Beta prior by the method of moments over hosts: mean m, and strength s from
    # how far the variance of the rates exceeds what chance alone would give. If a
    # chi-square test finds no more than chance, all hosts have the common rate.
    some = F.nullif(F.col("documents"), F.lit(0))
    rate = F.col("failures") / some
    moments = hosts.agg(F.sum("failures").alias("f"), F.sum("documents").alias("n"),
                        F.var_pop(rate).alias("v"), F.avg(1 / some).alias("chance"),
                        F.sum(F.col("failures") * rate).alias("squares"), (F.count(some) - 1).alias("free"))
    mean = F.col("f") / F.nullif(F.col("n"), F.lit(0))
    noise = mean * (1 - mean)
    spread = F.col("v") - noise * F.col("chance")
    differ = (F.col("squares") - F.col("f") * mean
              > noise * (F.col("free") + 3 * F.sqrt(2 * F.col("free")))) & (spread > 0)
    prior = moments.select(mean.alias("m"), F.when(differ, F.greatest(
        noise / spread - 1, F.lit(1.0))).alias("s"))
    return hosts.join(F.broadcast(prior)).select(  # one row
        "host", "documents", "failures",
        F.coalesce((F.col("failures") + F.col("m") * F.col("s"))
                   / (F.col("documents") + F.col("s")), "m").alias("failure_rate"),
        F.col("m").alias("overall_rate"))


def judge(docs: DataFrame, text_col: str = "text", host_col: str = "source",
          trusted_below: float = 0.95, result: str = "quality") -> DataFrame:
    """``docs`` plus a struct column, named by ``result``.

    It holds the measures, ``base_failed`` (one of the absolute rules), the
    number of other ``failures``, the host's ``host_failure_rate`` and ``kept``.
    A host is trusted if its rate is below ``trusted_below`` times that of all hosts.
    """
    m = fresh(docs, "_measures")
    kind = T.StructType([T.StructField(c, T.LongType()) for c in MEASURES])
    measured = docs.withColumn(m, F.arrow_udf(measure, kind)(F.col(f"`{text_col}`")))
    failed = rules(m)
    base = failed["too_short"] | failed["repetitive"]
    others = sum((v.cast("int") for k, v in failed.items()
                  if k not in ("too_short", "repetitive")), F.lit(0))
    host = F.col(f"`{host_col}`")
    hosts = stored(host_rates(measured.select(host.alias("host"),
                                              F.when(~base, others > 0).alias("failed"))),
                   "host-verdicts")
    allowed = F.when(F.col("h.failure_rate") < trusted_below * F.col("h.overall_rate"), 1).otherwise(0)
    return measured.alias("d").join(
        hosts.alias("h"), F.col(f"d.`{host_col}`").eqNullSafe(F.col("h.host")), "left").select(
        *(F.col(f"d.`{c}`") for c in docs.columns if c.lower() != result.lower()),
        F.struct(F.col(f"{m}.*"), base.alias("base_failed"), others.alias("failures"),
                 F.col("h.failure_rate").alias("host_failure_rate"),
                 (~base & (others <= allowed)).alias("kept")).alias(result))


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without those the rules reject, columns unchanged."""
    result = fresh(docs, "_quality")
    return judge(docs, result=result, **options).where(F.col(result).kept).select(
        *(F.col(f"`{c}`") for c in docs.columns))
