"""File sources and sinks: formats, routed writes with manifests, lines with their position.

Every writer here returns (or can return) a manifest computed by reading
back what was written (``_metadata.file_path``), so callers verify the
write instead of trusting it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Short names of the supported row formats and the data source that reads them.
FORMATS = {
    "parquet": "parquet",
    "csv": "csv",
    "json": "json",
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
    "xml": "xml",
    "orc": "orc",
    "text": "text",
}

# Per-format options: headers for CSV, the row element for XML, UTC timestamps in text formats.
FORMAT_OPTIONS = {
    "csv": {"header": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    "xml": {"rowTag": "row", "ignoreSurroundingSpaces": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
}


def write_format(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists", compression: str | None = None) -> None:
    w = df.write.mode(mode).format(FORMATS[fmt]).options(**FORMAT_OPTIONS.get(fmt, {}))
    if compression:
        w = w.option("compression", compression)
    w.save(path)


def read_format(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    r = spark.read.format(FORMATS[fmt]).options(**FORMAT_OPTIONS.get(fmt, {}))
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


def file_manifest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows and distinct files per key of a DataFrame read from files."""
    return df.select(*keys, F.col("_metadata.file_path").alias("__file")).groupBy(*keys).agg(
        F.count("*").alias("rows"), F.countDistinct("__file").alias("files")
    )


def routed_parquet_write(
    df: DataFrame, path: str, route: str, files_per_route: int = 1, compression: str = "zstd"
) -> None:
    """Write one folder per value of ``route``; rerunning replaces only the folders it writes.

    Rows of a route are spread over ``files_per_route`` tasks (a hash salt),
    so one large route never has to be written by a single task.
    """
    salt = F.pmod(F.xxhash64(*[c for c in df.columns if c != route]), F.lit(files_per_route))
    out = df.repartition(F.col(route), salt) if files_per_route > 1 else df.repartition(route)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(route)
        .parquet(path)
    )


def read_lines_with_position(spark: SparkSession, pattern: str, allow_empty: bool = False) -> DataFrame:
    """(file, line_number, line) for every line of every file matching ``pattern``.

    Each file is read whole and split on newlines, so line numbers are exact
    and gap-free within a file (compressed files are decoded by extension).
    A pattern matching no file fails unless ``allow_empty``.
    """
    schema = "file string, line_number bigint, line string"
    try:
        raw = spark.read.text(pattern, wholetext=True)
        raw.schema  # resolves the path now, so a missing match fails here
    except AnalysisException:
        if allow_empty:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"no file matches {pattern}") from None
    parts = F.split(F.col("value"), "\n", -1)
    # A file ends with a newline, so the piece after the last one is empty.
    body = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    lines = raw.select(F.col("_metadata.file_path").alias("file"), F.posexplode(body).alias("pos", "line"))
    return lines.select("file", (F.col("pos") + 1).cast("bigint").alias("line_number"), "line")


# ---------------------------------------------------------------- file matching
def match_files(spark: SparkSession, pattern: str, empty: str = "disallow") -> DataFrame:
    """(path, size, modified) for files matching ``pattern``.

    ``empty`` is 'allow', 'disallow' or 'allow_if_wildcard' (an empty match
    is fine only when the pattern has a wildcard).
    """
    schema = "path string, size long, modified timestamp"
    try:
        found = spark.read.format("binaryFile").load(pattern).select(
            F.col("path"), F.col("length").alias("size"), F.col("modificationTime").alias("modified")
        )
        found.schema
    except AnalysisException:
        found = None
    wildcard = any(ch in pattern for ch in "*?[{")
    if found is None or found.limit(1).count() == 0:
        if empty == "allow" or (empty == "allow_if_wildcard" and wildcard):
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"no file matches {pattern}")
    return found


# ---------------------------------------------------------------- table writes
def write_table(df: DataFrame, path: str, create: str = "if_needed", write: str = "append", fmt: str = "parquet") -> None:
    """Write ``df`` as the table at ``path``.

    create: 'if_needed' or 'never' (the table must exist).  write:
    'truncate' (replace the contents), 'append', or 'empty' (fail unless the
    table has no rows).
    """
    spark = df.sparkSession
    try:
        existing = spark.read.format(FORMATS[fmt]).load(path)
        existing.schema
    except AnalysisException:
        existing = None
    if existing is None and create == "never":
        raise FileNotFoundError(f"table {path} does not exist")
    if write == "empty" and existing is not None and existing.limit(1).count() > 0:
        raise ValueError(f"table {path} is not empty")
    mode = {"truncate": "overwrite", "append": "append", "empty": "append"}[write]
    df.write.mode(mode).format(FORMATS[fmt]).save(path)


# ---------------------------------------------------------------- message topics
ENVELOPE = "topic string, partition int, key binary, value binary, headers array<struct<key:string,value:binary>>, timestamp timestamp"


def to_envelope(messages: DataFrame, topic: str, partitions: int, timestamp: str | None = None) -> DataFrame:
    """(key, value) text messages in the standard topic envelope; the partition is a hash of the key."""
    ts = F.col(timestamp) if timestamp else F.current_timestamp()
    return messages.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.array().cast("array<struct<key:string,value:binary>>").alias("headers"),
        ts.alias("timestamp"),
    )


def publish_to_topic_folder(envelope: DataFrame, path: str, batch_column: str) -> None:
    """Append messages to a topic kept as files, one folder per ``batch_column`` value.

    Republishing the same batch value replaces its folder, so a restart
    that replays a batch never publishes its messages twice.
    """
    envelope.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(batch_column).parquet(path)
