"""Mix sources to target weights by repeating or thinning out their documents.

A source's rate is its target over its size in words.  Each document is taken
floor(rate) times, and once more with a probability of the rest: a seeded hash
of the document is compared with a cut.  For long documents the cut is that
probability.  For the others it is set where their extra words make up what is
still missing, so a small source with a few long documents also comes within
about half a usual document of its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BIN = 1 << 47  # width of a part of the hash range, to find a source's cut without sorting the source
LONG = 2  # documents over so many times their source's mean count as long


def size_in_words(text: str = "text") -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(seed: int) -> Column:
    """A document's place in [0, 2**63), from its key and text; equal rows share it."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def _key() -> Column:
    """A join key in which null is a source like any other."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Add ``target`` to (source, source_size): shares of the total by weight, capped at ``max_repeats`` sizes, the excess reshared.

    Sources take the weights in turn, in order of their names, null last.  With
    sources in order of cap over weight, those up to some point are capped and
    the others share what is left by weight, so one pass finds the level.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("__w", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    cap, everyone = F.col("source_size") * float(max_repeats), Window.partitionBy()
    order = Window.orderBy(cap / F.col("__w"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = left / (F.sum("__w").over(everyone) - F.coalesce(F.sum("__w").over(before), F.lit(0.0)))
    levels = weighed.withColumns({"__level": level, "__turn": F.row_number().over(order)})
    shared = F.min(F.when(F.col("__level") * F.col("__w") <= cap, F.struct("__turn", "__level"))).over(everyone)["__level"]
    return levels.withColumn("target", F.least(cap, F.coalesce(shared * F.col("__w"), cap))).drop("__w", "__level", "__turn")


def mixing_plan(measured: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(key, source_size, target, whole, long_size, long_cut, cut) per source, from (key, source, size, draw) per document.

    A document is taken ``whole`` times, and once more if its draw is at most
    ``long_cut`` for those over ``long_size`` words, or ``cut`` for the others.
    The plan is stored, so that Spark knows its size: a small one goes to the
    documents, which else would be gathered by source in as many tasks.
    """
    sizes = measured.groupBy("key", "source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("__mean"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = source_targets(sizes, weights, max_repeats).withColumn("whole", F.floor(rate + 1e-9))
    plan = cut_lineage(plan.select(
        "key", "source_size", "target", "whole", (F.col("__mean") * LONG).alias("long_size"),
        F.floor(F.greatest(rate - F.col("whole"), F.lit(0.0)) * float(1 << 62) * 2).alias("long_cut"),
    ))

    seen = measured.drop("source").join(plan.select("key", "long_size", "long_cut"), "key")
    long = F.col("size") > F.col("long_size")
    given = seen.where(long & (F.col("draw") <= F.col("long_cut"))).groupBy("key").agg(F.sum("size").alias("__given"))
    missing = F.col("target") - F.col("whole") * F.col("source_size") - F.coalesce("__given", F.lit(0))
    wanted = plan.join(given, "key", "left").withColumn("__want", F.greatest(F.lit(0.0), missing))

    bins = seen.where(~long).withColumn("__bin", F.floor(F.col("draw") / BIN))
    filled = bins.groupBy("key", "__bin").agg(F.sum("size").alias("__in"))
    upto = F.sum("__in").over(Window.partitionBy("key").orderBy("__bin"))
    crossed = filled.withColumn("__before", upto - F.col("__in")).join(wanted.select("key", "__want"), "key")
    crossed = crossed.where((F.col("__before") <= F.col("__want")) & (F.col("__want") < F.col("__before") + F.col("__in")))
    inner = bins.join(crossed.drop("__in"), ["key", "__bin"])
    reached = F.col("__before") + F.sum("size").over(Window.partitionBy("key").orderBy("draw"))
    taken = F.when(reached - F.col("size") / 2 <= F.col("__want"), F.col("draw"))
    none_of_it = F.min("__bin") * BIN - 1
    cuts = inner.withColumn("__taken", taken).groupBy("key").agg(F.coalesce(F.max("__taken"), none_of_it).alias("cut"))
    everything = F.when(F.col("__want") > 0, F.lit((1 << 63) - 1)).otherwise(F.lit(-1))
    return stored(wanted.join(cuts, "key", "left").select(*plan.columns, F.coalesce("cut", everything).alias("cut")), "mixing-plan")


def copies() -> Column:
    """How many times the plan takes a document with ``size`` and ``draw``."""
    cut = F.when(F.col("size") > F.col("long_size"), F.col("long_cut")).otherwise(F.col("cut"))
    return F.col("whole") + (F.col("draw") <= cut).cast("long")


def measure(documents: DataFrame, seed: int = 17) -> DataFrame:
    """(doc_id, key, source, size, draw), stored so that the texts are read once."""
    return cut_lineage(documents.select("doc_id", _key().alias("key"), "source", size_in_words().alias("size"), draw(seed).alias("draw")))


def mix_sources(documents: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """``documents``, each as often as the mix takes it, with the same columns."""
    plan = mixing_plan(measure(documents, seed), weights, max_repeats)
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")  # keeps its names apart from the plan's
    mixed = documents.select(row, _key().alias("key"), size_in_words().alias("size"), draw(seed).alias("draw")).join(plan, "key")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), copies().cast("int")))).select("row.*")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of ``folder``: its size, its source's size and target, and the words that the mix takes."""
    measured = measure(spark.read.parquet(f"{folder}/documents.parquet"))
    return measured.join(mixing_plan(measured), "key").select(
        "doc_id", "size", "source_size", "target", (copies() * F.col("size")).alias("taken"), "source", copies().alias("copies")
    )
