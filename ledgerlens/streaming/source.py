"""The transaction stream source and shared helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources.paths import path_exists
from ledgerlens.sources.tables import SCHEMAS, TXN_EVENTS

__all__ = ["path_exists", "run_available", "start", "txn_stream"]


def txn_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
               max_files_per_batch: int | None = None) -> DataFrame:
    """Transactions arriving as Parquet files in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[TXN_EVENTS])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(source_dir)


def start(writer, every: str | None = None) -> StreamingQuery:
    """Start a stream writer.

    Without ``every`` the query processes everything that has arrived
    (available-now trigger), stops, and failures are raised. With ``every``
    (for example ``"1 hour"``) it keeps running on that processing-time
    trigger and the running query is returned.
    """
    if every:
        return writer.trigger(processingTime=every).start()
    return run_available(writer.trigger(availableNow=True).start())


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query

