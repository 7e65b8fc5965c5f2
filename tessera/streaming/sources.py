"""Streaming sources over files and a runner that drains them.

A file stream source needs a folder or a glob; a table stored as one file
is read through a glob that matches exactly that file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.sources.files import FORMAT_OPTIONS, FORMATS
from tessera.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` (one Parquet file) with its declared schema."""
    pattern = f"{folder.rstrip('/')}/{name}.parq[u]et"
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(pattern)


def watch_folder(
    spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream new files as they appear in ``path``, read with a declared schema."""
    r = spark.readStream.schema(schema).format(FORMATS.get(fmt, fmt)).options(**FORMAT_OPTIONS.get(fmt, {}))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(path)


def drain_to_parquet(
    stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Run ``stream`` until all available input is processed (file sink, exactly once), however long it takes, then read the result."""
    w = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    q = w.start(path)
    q.awaitTermination()
    return stream.sparkSession.read.parquet(path)
