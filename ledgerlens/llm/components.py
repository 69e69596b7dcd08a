"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b): ``node`` and ``root``, the smallest node it reaches.

    Alternating large-star and small-star steps (Kiveris et al., 2014): every
    step hangs neighbours on the smallest node around, until each component is
    a star. The table of links never grows, and no node's neighbours are
    gathered in one place. Joins are merged, so that no table passes through the driver.
    """
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"),
                                                            F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(least.hint("merge"), "a")
        stars = stored(hung.select("a", F.col("m").alias("b")).union(
            hung.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(),
            "stars")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct())
        before = now
