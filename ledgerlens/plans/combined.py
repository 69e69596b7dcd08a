"""Reports that combine the sales file and the sales documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import sales_with_rev
from ledgerlens.plans.sale_docs import doc_category_totals


def combined_revenue(docs: DataFrame, raw: DataFrame) -> DataFrame:
    """Per category: document revenue, file revenue and their sum.

    Each side is aggregated before the full outer join, so the join has one
    row per category and side. Null categories never pair, so each side can
    contribute its own null-category row. A missing side counts as zero; a
    sale present in both sources is counted twice, by design.
    """
    doc_side = doc_category_totals(docs).withColumn("_side", F.lit(1))
    file_side = (sales_with_rev(raw, "category").groupBy("category")
                 .agg(F.sum("rev").cast("double").alias("hdfs_revenue")))
    joined = doc_side.join(file_side, doc_side["category"] == file_side["category"],
                           "full_outer")
    zero = F.lit(0.0)
    return joined.select(
        F.coalesce(doc_side["category"], file_side["category"]).alias("category"),
        F.coalesce(F.col("mongo_orders"), F.lit(0).cast("bigint")).alias("mongo_orders"),
        F.coalesce(F.col("mongo_revenue"), zero).alias("mongo_revenue"),
        F.coalesce(F.col("hdfs_revenue"), zero).alias("hdfs_revenue"),
        (F.coalesce(F.col("mongo_revenue"), zero)
         + F.coalesce(F.col("hdfs_revenue"), zero)).alias("total_combined_revenue"))


MATCH_TEXT = ("date", "product", "category", "customer_id", "region")


def file_doc_overlap(docs: DataFrame, raw: DataFrame) -> DataFrame:
    """Per category: file revenue that also appears as a sales document.

    A clean file line matches a document when the date text, product,
    category, customer and region are equal and non-null and quantity and
    price are equal as numbers. Documents are reduced to their distinct match
    keys and semi-joined, so a line counts once however many documents match.
    """
    lines = sales_with_rev(raw, *MATCH_TEXT)
    keys = (docs.select(*MATCH_TEXT,
                        F.col("quantity").cast("double").alias("_q"),
                        F.col("price").alias("_p"))
            .dropna(subset=[*MATCH_TEXT, "_q", "_p"]).distinct())
    cond = [lines[c] == keys[c] for c in MATCH_TEXT]
    cond += [lines["quantity"].cast("double") == keys["_q"],
             lines["price"].cast("double") == keys["_p"]]
    matched = lines.join(keys, cond, "left_semi")
    return (matched.groupBy("category")
            .agg(F.count("*").alias("matched_lines"),
                 F.sum("rev").alias("matched_revenue")))
