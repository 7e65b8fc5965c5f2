"""Declared schemas of the input tables and a loader.

Reading with a declared schema (rather than inferring it) makes a file with
a column of the wrong type fail the read instead of silently changing the
plan, and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()
_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "people": _schema(
        ("id", _L), ("name", _S), ("emailAddress", _S), ("creditCard", _S),
        ("city", _S), ("state", _S), ("dateTime", _TS), ("extra", _S), ("arrival", _TS),
    ),
    "auctions": _schema(
        ("id", _L), ("itemName", _S), ("description", _S), ("initialBid", _L),
        ("reserve", _L), ("dateTime", _TS), ("expires", _TS), ("seller", _L),
        ("category", _L), ("extra", _S), ("arrival", _TS),
    ),
    "bids": _schema(
        ("auction", _L), ("bidder", _L), ("price", _L), ("dateTime", _TS),
        ("extra", _S), ("arrival", _TS),
    ),
    "categories": _schema(("id", _L), ("name", _S), ("description", _S)),
    "game_lines": _schema(("line", _S), ("arrival", _TS)),
    "weather_obs": _schema(
        ("station_number", _L), ("wban_number", _L), ("year", _L), ("month", _L),
        ("day", _L), ("mean_temp", _D), ("num_mean_temp_samples", _L),
        ("max_temperature", _D), ("min_temperature", _D), ("total_precipitation", _D),
        ("snow_depth", _D), ("fog", _B), ("rain", _B), ("snow", _B), ("hail", _B),
        ("thunder", _B), ("tornado", _B),
    ),
    "wiki_edits": _schema(
        ("revision_id", _L), ("title", _S), ("contributor_username", _S),
        ("contributor_ip", _S), ("rev_time", _TS), ("comment", _S),
        ("num_characters", _L), ("is_minor", _B),
    ),
    "contact_lines": _schema(("source", _S), ("line", _S)),
    "cdc_messages": _schema(
        ("topic", _S), ("partition", T.IntegerType()), ("offset", _L),
        ("key", T.BinaryType()), ("value", T.BinaryType()),
        ("headers", T.ArrayType(T.StructType([
            T.StructField("key", _S, True), T.StructField("value", T.BinaryType(), True),
        ]))),
        ("timestamp", _TS),
    ),
    "matrix_cells": _schema(("row_id", _L), ("col_id", _L), ("value", _D)),
    "vector_cells": _schema(("row_id", _L), ("value", _D)),
    "documents": _schema(
        ("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L),
    ),
    "labels": _schema(("doc_id", _L), ("quality", T.IntegerType()), ("toxic", T.IntegerType())),
    "embeddings": _schema(
        ("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", T.IntegerType()),
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name`` from ``folder`` with its declared schema when one exists."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
