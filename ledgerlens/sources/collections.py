"""Document collections.

A collection is stored either as Parquet (the raw table form) or as JSON Lines
exported from a document store, where an object id appears as
``{"$oid": "..."}``. Numbers in exports are read wide (DOUBLE, BIGINT) and
cast afterwards, because a JSON ``2.0`` read as INT would silently turn null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string


def _as_struct(schema: str | StructType) -> StructType:
    return schema if isinstance(schema, StructType) else _parse_datatype_string(schema)


def read_collection(spark: SparkSession, path: str | None, schema: str | StructType,
                    fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Full scan of a collection with a declared schema.

    ``fmt="json"`` reads a JSON Lines export: ``_id`` may be a plain string or
    an extended-JSON object id; other fields are cast to the declared types.
    ``fmt`` may be any other format of the session, a database connector
    included, with its ``options``; a format without paths takes None.
    """
    struct = _as_struct(schema)
    reader = spark.read.options(**(options or {}))
    if fmt != "json":
        return reader.format(fmt).schema(struct).load(path)
    raw = reader.option("mode", "PERMISSIVE").json(path)
    cols = []
    for field in struct.fields:
        if field.name not in raw.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = raw.schema[field.name].dataType
        c = F.col(field.name)
        if isinstance(src, StructType) and "$oid" in src.fieldNames():
            c = F.col(f"`{field.name}`.`$oid`")
        elif isinstance(src, StructType) and "$date" in src.fieldNames():
            c = F.col(f"`{field.name}`.`$date`")
        cols.append(c.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def write_collection(df: DataFrame, path: str | None, fmt: str = "parquet",
                     options: dict[str, str] | None = None, mode: str = "append") -> None:
    """Add documents in bulk; those already stored stay unchanged unless ``mode`` is "overwrite"."""
    df.write.format(fmt).options(**(options or {})).mode(mode).save(path)
