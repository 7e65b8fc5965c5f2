"""A Merkle tree over a dataset, and the check of a copy against it.

Every document is a leaf.  The leaves of a source, in order of their ids, are
hashed three at a time until one digest is left, the source's; the sources'
digests are hashed likewise into the root.  The manifest keeps every node with
its parent and its siblings, so that a document can be checked on its own: a
recursive query climbs from each leaf to the root, collects the siblings on the
way (the document's proof) and folds the copy's digest with them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path

RUN = 3  # nodes that are hashed together
LEVELS = 5  # levels that are built from one block of neighbours, and that one step of the climb passes
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = 128  # ids between two leaves: a node's id is that of its first leaf plus the blocks between them

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT leaf_id, doc_id, leaf, subroot, coalesce(parent, leaf_id) AS node, {fold} AS digest, {siblings} AS proof
  FROM (SELECT *, X'' AS proof FROM {{starts}})
  UNION ALL
  SELECT leaf_id, doc_id, leaf, subroot, nodes.parent, {fold}, {siblings}
  FROM climb JOIN {{nodes}} AS nodes ON climb.node = nodes.id
)
SELECT doc_id, leaf, subroot, digest AS folded, proof FROM climb WHERE node = :top LIMIT ALL
""".format(
    fold="aggregate(way, digest, (d, s) -> unhex(sha2(CAST(lower(hex(concat(s.before, d, s.after))) AS BINARY), 256)))",
    siblings="aggregate(way, proof, (p, s) -> concat(p, s.before, s.after))",
)


class Manifest(NamedTuple):
    """The tree of a dataset; digests are binary.

    leaves: (leaf_id, doc_id, nth, leaf, subroot, parent, way), one row per document; ``nth`` tells the rows of one id apart.
    nodes: (id, parent, way), the tops of blocks between leaves and root.
    way: for each level up to the parent, the digests of the siblings ``before`` and ``after``.
    top: the root's id.
    root: the root's digest in hexadecimal; both are null for an empty dataset.
    """

    leaves: DataFrame
    nodes: DataFrame
    top: int | None
    root: str | None


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hash(digests: Column) -> Column:
    """SHA-256 over the hexadecimal text of binary digests."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)).cast("binary"), 256))


def document_digest() -> Column:
    """SHA-256 over the fields: '-' for null, else length in bytes, ':' and value."""
    text = [F.col(c).cast("string") for c in FIELDS]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)).cast("binary"), 256))


def _ranked(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``rank``, counted from 0 in the given order over all rows, nulls first; no task sees more than its range."""
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = _stored(ranges.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "manifest-order")
    sizes = placed.groupBy("part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows") - F.col("first")
    return placed.join(F.broadcast(sizes.select("part", before.alias("shift"))), "part").withColumn("rank", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _nth(digests: DataFrame) -> DataFrame:
    """``digests`` with ``nth``, which counts the rows of one id by source and digest."""
    return digests.withColumn("nth", F.row_number().over(Window.partitionBy("doc_id").orderBy("source", "digest")))


def _node(level: str, place: Column) -> Column:
    """The digest at ``place`` of a block's level, empty beyond its end."""
    return F.coalesce(F.get(level, place), F.lit(b""))


def _siblings(level: str, place: Column) -> Column:
    """The digests that are hashed together with the one at ``place``, as (before, after)."""
    nth = place % RUN
    side = lambda steps, inside: F.concat(*(F.when(inside(k), _node(level, place + k)).otherwise(F.lit(b"")) for k in steps))
    return F.struct(side(range(1 - RUN, 0), lambda k: nth >= -k).alias("before"), side(range(1, RUN), lambda k: nth < RUN - k).alias("after"))


def _grow(level: DataFrame, size: int, nodes: DataFrame | None = None) -> tuple[DataFrame | None, DataFrame]:
    """Hash trees upwards: (``nodes`` and those below the tops, the tops as (tree, id, digest)).

    ``level`` has tree, size (the tree's nodes on this level, ``size`` at most), place (in the tree, from 0), id and digest.
    Each pass gathers blocks of RUN ** LEVELS neighbours and builds all levels above them, up to the block's top.
    """
    tops, block = level.where("size = 1"), RUN**LEVELS
    while size > 1:
        blocks = level.where("size > 1").groupBy("tree", "size", F.floor(F.col("place") / block).alias("place"))
        built = blocks.agg(F.sort_array(F.collect_list(F.struct("place", "id", "digest"))).alias("members")).withColumn("level0", F.col("members.digest"))
        for k in range(LEVELS):
            hashed = F.transform(
                F.sequence(F.lit(0), F.size(f"level{k}") - 1, F.lit(RUN)), lambda first: _hash(F.concat(*(_node(f"level{k}", first + j) for j in range(RUN))))
            )
            built = built.withColumn(f"level{k + 1}", F.when(F.col("size") > RUN**k, hashed).otherwise(F.col(f"level{k}")))

        def way(member: Column, place: Column) -> Column:
            steps = [F.when(F.col("size") > RUN**k, _siblings(f"level{k}", F.floor(place / RUN**k).cast("int"))) for k in range(LEVELS)]
            return F.struct(member["id"].alias("id"), F.array_compact(F.array(*steps)).alias("way"))

        above = [F.ceil(F.col("size") / block).alias("size"), (F.col("members")[0]["id"] + 1).alias("id"), F.col(f"level{LEVELS}")[0].alias("digest")]
        level = _stored(built.withColumn("ways", F.transform("members", way)).select("tree", "place", "ways", *above), "manifest-level")
        below = level.select(F.explode("ways").alias("node"), F.col("id").alias("parent")).select("node.id", "parent", "node.way")
        nodes = below if nodes is None else nodes.unionByName(below)
        level, size = level.drop("ways"), -(-size // block)
        tops = tops.unionByName(level.where("size = 1"))
    return nodes, tops.select("tree", "id", "digest")


def build_manifest(documents: DataFrame) -> Manifest:
    """The tree over all ``documents`` (the columns of ``FIELDS``; others are ignored).

    Rows of one source are ordered by id, then by digest, nulls first, so that
    the tree does not depend on the order of the table.  An empty table has no root.
    """
    spark = documents.sparkSession
    digests = _stored(_nth(documents.select("doc_id", "source", document_digest().alias("digest"))), "manifest-digests")
    ranked = _ranked(digests, "source", "doc_id", "digest")
    sources = _ranked(ranked.groupBy("source").agg(F.min("rank").alias("first"), F.count("*").alias("size")), "first")
    sources = _stored(sources.withColumnRenamed("rank", "tree"), "manifest-sources")
    leaves = ranked.join(sources, ranked["source"].eqNullSafe(sources["source"])).select(
        "tree", "size", (F.col("rank") - F.col("first")).alias("place"), (F.col("rank") * STEPS).alias("id"), "digest", "doc_id", "nth"
    )
    leaves = _stored(leaves, "manifest-leaves")
    largest, count = sources.agg(F.max("size"), F.count("*")).first()
    nodes, subroots = _grow(leaves.drop("doc_id", "nth"), largest or 0)
    subroots = _stored(subroots, "manifest-subroots")
    nodes, top = _grow(subroots.select(F.lit(0).alias("tree"), F.lit(count).alias("size"), F.col("tree").alias("place"), "id", "digest"), count, nodes)
    if nodes is None:  # one document or none
        nodes = spark.createDataFrame([], "id long, parent long, way array<struct<before: binary, after: binary>>")
    top, root = top.select("id", F.lower(F.hex("digest"))).first() or (None, None)
    is_leaf = F.col("id") % STEPS == 0
    named = leaves.select("tree", "id", "doc_id", "nth", F.col("digest").alias("leaf")).join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    named = named.join(nodes.where(is_leaf), "id", "left").drop("tree").withColumnRenamed("id", "leaf_id")
    return Manifest(named, _stored(nodes.where(~is_leaf), "manifest-nodes"), top, root)


def check_copy(manifest: Manifest, copy: DataFrame) -> DataFrame:
    """Fold every document of ``copy`` up to the root.

    Returns doc_id, leaf, subroot, root and proof_sha256 (over the siblings from
    the leaf up), all as the manifest has them, folded_root (from the copy's
    document) and verified.  Documents are matched by id, rows of one id in the
    order of source and digest; one that the manifest lacks has nulls and is not verified.
    """
    digests = _nth(copy.select("doc_id", "source", document_digest().alias("digest"))).alias("copy")
    leaves = manifest.leaves.alias("leaves")
    same = F.col("copy.doc_id").eqNullSafe(F.col("leaves.doc_id")) & (F.col("copy.nth") == F.col("leaves.nth"))
    way = F.coalesce("way", F.array().cast(manifest.nodes.schema["way"].dataType)).alias("way")
    matched = _stored(digests.join(leaves, same, "left").select("copy.doc_id", "digest", "leaf_id", "leaf", "subroot", "parent", way), "manifest-copy")
    climbed = copy.sparkSession.sql(CLIMB, {"top": manifest.top}, starts=matched.where("leaf_id IS NOT NULL"), nodes=manifest.nodes)
    unknown = matched.where("leaf_id IS NULL").select("doc_id", "leaf", "subroot", F.lit(None).cast("binary").alias("folded"), F.lit(None).cast("binary").alias("proof"))
    text = lambda digest: F.lower(F.hex(digest))
    root, folded_root = F.lit(manifest.root).cast("string"), text("folded")
    return climbed.unionByName(unknown).select(
        "doc_id", text("leaf").alias("leaf"), text("subroot").alias("subroot"), F.when(F.col("leaf").isNotNull(), root).alias("root"),
        F.sha2(text("proof").cast("binary"), 256).alias("proof_sha256"), folded_root.alias("folded_root"), F.coalesce(folded_root == root, F.lit(False)).alias("verified"),
    )
