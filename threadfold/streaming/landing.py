"""Stream sources and progress folders shared by the streaming jobs.

Batches arrive as Parquet files in a landing location. A file stream source
remembers in its checkpoint which files it has consumed, so after a stop the
next run starts where the last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from threadfold.session import work_root
from threadfold.sources.files import is_directory, path_exists


def watch_pattern(spark: SparkSession, path: str) -> str:
    """What a file stream source should watch for ``path``.

    A folder is watched as is. A single file is watched through a glob that
    matches only that file name, since the file source lists folders or globs.
    """
    if is_directory(spark, path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def batch_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet batches landing at ``path``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(watch_pattern(spark, path))


def stream_location(spark: SparkSession, job: str, key: str) -> str:
    """Folder for one streaming job's checkpoint and outputs, under the shared folder."""
    return f"{work_root(spark)}/streams/{job}/{key}"


def run_until_caught_up(writer) -> None:
    """Start a configured ``DataStreamWriter``, process everything available, and stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def collected(
    spark: SparkSession, landing: str, schema: T.StructType, location: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Every row that has arrived at ``landing`` so far, kept at ``location``.

    New files are appended by Spark's file sink, whose log makes each
    micro-batch land exactly once, also across restarts.
    """
    folder = f"{location}/arrived"
    stream = batch_stream(spark, landing, schema, files_per_trigger)
    run_until_caught_up(
        stream.writeStream.format("parquet").option("checkpointLocation", f"{location}/checkpoint").option("path", folder)
    )
    return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)
