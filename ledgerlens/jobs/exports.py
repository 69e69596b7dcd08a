"""Loading JSON exports of the sales document collection.

In an export the type of a field changes from document to document: a number is written
plainly, as text, or wrapped in an object that names its type. Each line is therefore read
as a VARIANT, which keeps every value as it is, and typed afterwards. One pass stores the
documents together with what could not be used:

* ``untyped``: the values of a document that are present but have no valid type,
* ``other_line``: a line that is no JSON document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.parse import SIGNED_INTEGER_TEXT, is_decimal_number_text
from ledgerlens.plans.sale_docs import DOC_FIELDS, normalize_sale_docs

# How document stores wrap a value to state its type.
WRAPPERS = ("$oid", "$numberInt", "$numberLong", "$numberDouble", "$numberDecimal")
TYPED_FIELDS = ("date", "quantity", "price", "total_value")


def field_text(doc: str, field: str) -> Column:
    """A top-level field of a VARIANT column as text, wrapped or not; null if absent."""
    return F.coalesce(*(F.try_variant_get(doc, f"$.{field}{path}", "string")
                        for path in (*(f"['{w}']" for w in WRAPPERS), "")))


def _number(text: Column) -> Column:
    return F.when(is_decimal_number_text(text), text.try_cast("double"))


def _whole_number(text: Column) -> Column:
    number = _number(text)
    return F.when(text.rlike(SIGNED_INTEGER_TEXT), text.try_cast("bigint")).when(
        number == F.rint(number), number.try_cast("bigint"))


def load_sale_export(spark: SparkSession, export_path: str, out_dir: str) -> DataFrame:
    """Store an export (one JSON document a line) with typed columns; returns its documents."""
    lines = spark.read.text(export_path).select("value", F.try_parse_json("value").alias("doc"))
    is_document = F.coalesce(F.schema_of_variant("doc").startswith("OBJECT"), F.lit(False))
    texts = lines.select(F.when(~is_document, F.col("value")).alias("other_line"),
                         *(field_text("doc", c).alias(c) for c in ("_id", *DOC_FIELDS)))
    read = {"quantity": _whole_number(F.col("quantity")), "price": _number(F.col("price")),
            "total_value": _number(F.col("total_value"))}
    # The texts stay beside the typed values, to tell a missing value from an unusable one.
    kept = F.struct(*TYPED_FIELDS).alias("texts")
    typed = normalize_sale_docs(texts.select(
        "_id", *(read.get(c, F.col(c)).alias(c) for c in DOC_FIELDS), "other_line", kept),
        "other_line", "texts")
    untyped = F.filter(F.array(*(
        F.when(F.col(f"texts.{c}").isNotNull() & F.col(c).isNull(),
               F.struct(F.lit(c).alias("field"), F.col(f"texts.{c}").alias("value")))
        for c in TYPED_FIELDS)), lambda found: found.isNotNull())
    typed.withColumn("untyped", untyped).drop("texts").write.mode("overwrite").parquet(out_dir)
    return exported_sales(spark, out_dir)


def exported_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The documents of the loaded export, one row each."""
    return spark.read.parquet(out_dir).where("other_line IS NULL").drop("other_line", "untyped")


def untyped_values(spark: SparkSession, out_dir: str) -> DataFrame:
    """Values that are null in the documents although the export has them: sale_id, field, value."""
    return spark.read.parquet(out_dir).select("sale_id", F.inline("untyped"))


def other_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines of the export that are no JSON document."""
    return spark.read.parquet(out_dir).where("other_line IS NOT NULL").select(F.col("other_line").alias("line"))
