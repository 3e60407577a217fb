"""Streaming sources and restart-safe sinks.

Append sinks use Spark's file sink, whose commit log makes every micro-batch land exactly
once. Sinks that reduce rows write each micro-batch's own result to ``batch=<id>``. A batch
replayed after a stop rewrites its own folder from the same inputs, so nothing is lost or
counted twice. At the end of a run all batches are reduced into a table with one row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def table_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream: files that match ``file_glob``, and part
    files in folders that do."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # A plain name is written as a pattern too, so that it may be a file or a folder.
    pattern = file_glob if any(c in file_glob for c in "*?[{") else f"{file_glob[:-1]}[{file_glob[-1]}]"
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, empty if there is none yet. Any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present, then re-raise any
    failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_files(stream: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every row of ``stream`` to a Parquet file sink, exactly once."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_reduced(path: str, reduce_rows: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes ``reduce_rows`` of each batch to its own folder."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        reduce_rows(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return handle


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``rows``, which don't come from it, and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def write_each_batch(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                     output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
