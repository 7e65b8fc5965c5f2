"""General dataflow operators over DataFrames.

These are the operators a pipeline author composes: co-grouping several
inputs by key, splitting one input into several outputs, schema-checked
filters and casts, latest/top/sorted values per key, bag differences, fixed
size batches, and user-defined associative folds with map-side partials.
Each is expressed with DataFrame operations so Catalyst plans it; the fold
is the only one that runs user Python, in Arrow batches.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.scan import Prefix, running

cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ---------------------------------------------------------------- sources
def periodic_impulse(spark: SparkSession, start, stop, interval_us: int) -> DataFrame:
    """Timestamps from ``start`` (inclusive) to ``stop`` (exclusive) every ``interval_us``."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.unix_micros(F.lit(start).cast("timestamp")),
                       F.unix_micros(F.lit(stop).cast("timestamp")) - F.lit(1), F.lit(interval_us))
        ).alias("__us")
    ).select(F.timestamp_micros("__us").alias("ts"))


# ---------------------------------------------------------------- co-group
def cogroup(key: str, **inputs: DataFrame) -> DataFrame:
    """One row per key present in any input, with one array of value structs per input.

    Keys absent from an input get an empty array.  Each input is grouped on
    its own (partial aggregation) before a full outer join on the key.
    """
    grouped = []
    for tag, df in inputs.items():
        values = [c for c in df.columns if c != key]
        grouped.append(df.groupBy(key).agg(F.collect_list(F.struct(*values)).alias(tag)))
    out = grouped[0]
    for g in grouped[1:]:
        out = out.join(g, key, "full")
    return out.select(key, *[
        F.coalesce(F.col(tag), F.array().cast(df_type)).alias(tag)
        for tag, df_type in ((t, out.schema[t].dataType) for t in inputs)
    ])


# ---------------------------------------------------------------- split outputs
def partition_by(df: DataFrame, n: int, index: Column) -> list[DataFrame]:
    """Split ``df`` into ``n`` outputs by ``index``; an index outside [0, n) fails the job."""
    checked = df.withColumn(
        "__part",
        F.when((index >= 0) & (index < n), index).otherwise(
            F.raise_error(F.concat(F.lit("partition index out of range: "), index.cast("string")))
        ),
    )
    return [checked.where(F.col("__part") == i).drop("__part") for i in range(n)]


def tagged_outputs(df: DataFrame, tags: dict[str, Column]) -> dict[str, DataFrame]:
    """Several named outputs from one pass: the input is persisted once and filtered per tag."""
    base = df.persist()
    return {name: base.where(pred) for name, pred in tags.items()}


# ---------------------------------------------------------------- schema-checked steps
def _has_path(schema: T.StructType, path: str) -> bool:
    t: T.DataType = schema
    for part in path.split("."):
        if not isinstance(t, T.StructType) or part not in t.fieldNames():
            return False
        t = t[part].dataType
    return True


def filter_fields(df: DataFrame, predicates: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """AND of per-field predicates on (nested) field paths; an unknown path fails before running."""
    missing = [p for p in predicates if not _has_path(df.schema, p)]
    if missing:
        raise ValueError(f"unknown fields: {missing}")
    cond = F.lit(True)
    for path, pred in predicates.items():
        cond = cond & pred(F.col(path))
    return df.where(cond)


_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4, T.FloatType: 5, T.DoubleType: 6}


def cast_widening(df: DataFrame, target: T.StructType) -> DataFrame:
    """Cast to ``target`` only where no value can be lost: wider numbers, nullable to nullable."""
    problems = []
    for f in target.fields:
        if f.name not in df.columns:
            problems.append(f"{f.name}: missing")
            continue
        src = df.schema[f.name]
        ws, wt = _WIDTH.get(type(src.dataType)), _WIDTH.get(type(f.dataType))
        if ws is not None and wt is not None and wt < ws:
            problems.append(f"{f.name}: {src.dataType.simpleString()} -> {f.dataType.simpleString()} narrows")
        if src.nullable and not f.nullable:
            problems.append(f"{f.name}: nullable -> not null")
    if problems:
        raise ValueError("not a widening cast: " + "; ".join(problems))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


# ---------------------------------------------------------------- per-key values
def latest_per_key(df: DataFrame, keys: list[str], ts: str, values: list[str]) -> DataFrame:
    """The values of the row with the greatest event time per key (a partial aggregate)."""
    g = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(ts)).alias("__v"))
    return g.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def top_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The best ``n`` rows per key by ``order``; Spark limits each map partition to n rows per key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def sort_values(df: DataFrame, key: str, secondary: str, value: str) -> DataFrame:
    """Per key, the values sorted by the secondary key."""
    g = df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(secondary, value))).alias("__s"))
    return g.select(key, F.transform("__s", lambda s: s[value]).alias("values"))


def array_agg_keep_nulls(df: DataFrame, keys: list[str], col: str, order: Column | None = None) -> DataFrame:
    """All values per key, nulls included (wrapped in structs so collect keeps them); null for no rows at all."""
    item = F.struct(order.alias("o"), F.col(col).alias("x")) if order is not None else F.struct(F.col(col).alias("x"))
    g = df.groupBy(*keys).agg(F.collect_list(item).alias("__a"))
    arr = F.array_sort("__a") if order is not None else F.col("__a")
    return g.select(*keys, F.when(F.size("__a") > 0, F.transform(arr, lambda s: s["x"])).alias(col))


def diff(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(left only, both, right only) as bags: duplicates count."""
    return left.exceptAll(right), left.intersectAll(right), right.exceptAll(left)


# ---------------------------------------------------------------- batches
def group_into_batches(df: DataFrame, keys: list[str], n: int, order: list[str], salt: int = 64) -> DataFrame:
    """Add ``batch`` so each key's rows form batches of at most n, only the last one short.

    Positions come from a running count over (salt, order), spread over
    ``salt`` buckets per key so a hot key is not numbered in one task.
    """
    cols = [c for c in order]
    d = df.withColumn("__salt", F.pmod(F.xxhash64(*cols), F.lit(salt)))
    r = running(d, keys, [F.col("__salt"), *[F.col(c) for c in cols]], F.col("__salt"), [Prefix("__pos", "sum", F.lit(1))])
    return r.withColumn("batch", F.floor((F.col("__pos") - 1) / F.lit(n))).drop("__salt", "__pos")


# ---------------------------------------------------------------- user-defined folds
def fold_per_key(
    df: DataFrame,
    keys: list[str],
    value: str,
    partial: Callable[[pd.Series], float],
    merge: Callable[[pd.Series], float],
    result_type: str = "double",
) -> DataFrame:
    """An associative, commutative user fold per key, lifted into map-side partials.

    ``partial`` folds a batch of one key's values; ``merge`` folds partials
    (it must accept its own outputs).  Each Arrow batch is reduced per key
    before the shuffle, so a hot key ships one partial per batch, not its rows.
    """
    key_schema = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    part_schema = f"{key_schema}, __p {result_type}"

    def partials(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            g = pdf.groupby(keys, sort=False, dropna=False)[value].agg(partial).reset_index()
            yield g.rename(columns={value: "__p"})

    def merged(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf[keys].iloc[:1].copy()
        out[value] = merge(pdf["__p"])
        return out

    p = df.select(*keys, value).mapInPandas(partials, part_schema)
    return p.groupBy(*keys).applyInPandas(merged, f"{key_schema}, {value} {result_type}")


# ---------------------------------------------------------------- float tests
def is_nan(x: Column) -> Column:
    """True for NaN, null for null."""
    return F.when(x.isNotNull(), F.isnan(x))


def is_inf(x: Column) -> Column:
    """True for positive or negative infinity, null for null."""
    return F.when(x.isNotNull(), F.abs(x) == F.lit(float("inf")))
