"""Approximate nearest neighbours by beam search in pruned graphs, one per shard.

Equal vectors are one node.  Nodes are dealt to shards by length and hash, and
each shard gets a directed graph: every node searches the graph for neighbours,
and of those found it keeps the diverse ones, dropping a candidate that is much
closer to a neighbour already kept than to the node.  Graphs are files in the
checkpoint folder.  Blocks of queries search them with a beam, a few graphs in
each task; the scores of what they find are computed anew in double precision.

Vectors get one more component that makes all lengths of a shard equal, so that
the largest inner product is the smallest distance.  The longest vector of a
shard is at most about twice as long as the shortest, so that single precision
tells them apart.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shared_arrays import read_arrays, write_arrays
from tessera.session import cut_lineage, scratch_path


class Search(NamedTuple):
    """Sizes of the graphs and beams."""

    shard: int = 4096  # nodes a graph holds, about
    degree: int = 32  # neighbours a node keeps
    beam: int = 64  # candidates a search holds
    slack: float = 1.2  # how much closer to a kept neighbour a dropped one must be
    block: int = 512  # searches that run side by side
    asked: int = 2048  # queries a task holds, about
    graphs: int = 16  # graphs a task searches


class Graph:
    """Directed graph over the rows of ``points``; -1 fills short neighbour lists."""

    def __init__(self, points: np.ndarray, search: Search, links: np.ndarray | None = None):
        self.points, self.search = points, search
        self.links = np.full((len(points), search.degree), -1, np.int64)
        self.start = int(((points - points.mean(0)) ** 2).sum(1).argmin())
        if links is not None:
            self.links = links
            return
        rng = np.random.default_rng(len(points))
        first = rng.integers(0, len(points), self.links.shape)
        self.links[:] = np.where(first == np.arange(len(points))[:, None], self.start, first)
        for slack in (1.0, search.slack):
            order = rng.permutation(len(points))
            for k in range(0, len(order), search.block):
                self._connect(order[k : k + search.block], slack)

    def find(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes and squared distances of each query's beam, nearest first; -1 and inf where it has fewer."""
        n, rows = len(queries), np.arange(len(queries))
        nodes = np.full((n, beam), -1)
        far = np.full((n, beam), np.inf, np.float32)
        done = np.ones((n, beam), bool)
        seen = np.zeros((n, len(self.points)), bool)
        nodes[:, 0], done[:, 0], seen[:, self.start] = self.start, False, True
        far[:, 0] = ((queries - self.points[self.start]) ** 2).sum(1)
        while len(rows):
            at = (~done[rows]).argmax(1)
            going = ~done[rows, at]
            rows, at = rows[going], at[going]
            if not len(rows):
                break
            done[rows, at] = True
            near = self.links[nodes[rows, at]]
            new = (near >= 0) & ~seen[rows[:, None], near]
            ordered = np.sort(np.where(new, near, -1), axis=1)  # a list may name a node twice
            ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
            seen[rows[:, None], np.where(ordered >= 0, ordered, self.start)] = True
            gap = 2 * np.einsum("ij,ikj->ik", queries[rows], self.points[ordered])
            gap = np.where(ordered >= 0, self.lengths[ordered] + (queries[rows] ** 2).sum(1)[:, None] - gap, np.inf)
            all_far = np.concatenate([far[rows], gap], axis=1)
            best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
            far[rows] = np.take_along_axis(all_far, best, 1)
            nodes[rows] = np.take_along_axis(np.concatenate([nodes[rows], ordered], axis=1), best, 1)
            done[rows] = np.take_along_axis(np.concatenate([done[rows], ordered < 0], axis=1), best, 1)
        return nodes, far

    @property
    def lengths(self) -> np.ndarray:
        if not hasattr(self, "_lengths"):
            self._lengths = (self.points**2).sum(1)
        return self._lengths

    def _connect(self, block: np.ndarray, slack: float) -> None:
        """Give each node of the block diverse neighbours, and those a link back."""
        found, _ = self.find(self.points[block], self.search.beam)
        self.links[block] = self._prune(block, np.concatenate([found, self.links[block]], axis=1), slack)
        to, of = self.links[block].ravel(), np.repeat(block, self.search.degree)
        to, of = to[to >= 0], of[to >= 0]
        order = np.argsort(to, kind="stable")
        to, of = to[order], of[order]
        ends, first, counts = np.unique(to, return_index=True, return_counts=True)
        width = int(counts.max(initial=0))
        back = np.full((len(ends), width), -1)
        back[np.repeat(np.arange(len(ends)), counts), np.arange(len(to)) - np.repeat(first, counts)] = of
        for k in range(0, len(ends), self.search.block):
            part = slice(k, k + self.search.block)
            self.links[ends[part]] = self._prune(ends[part], np.concatenate([self.links[ends[part]], back[part]], axis=1), slack)

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray, slack: float) -> np.ndarray:
        """Of each node's candidates, nearest first, those not much closer to one kept before."""
        candidates = np.sort(np.where(candidates == nodes[:, None], -1, candidates), axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        gap = self.lengths[candidates] + self.lengths[nodes][:, None] - 2 * np.einsum("ij,ikj->ik", self.points[nodes], self.points[candidates])
        gap = np.where(candidates >= 0, gap, np.inf)
        order = np.argsort(gap, axis=1)[:, : 2 * self.search.beam]
        candidates, gap = np.take_along_axis(candidates, order, 1), np.take_along_axis(gap, order, 1)
        vectors, kept, rows = self.points[candidates], np.full((len(nodes), self.search.degree), -1), np.arange(len(nodes))
        for k in range(self.search.degree):
            pick = gap.argmin(1)
            open_ = np.isfinite(gap[rows, pick])
            if not open_.any():
                break
            chosen = candidates[rows, pick]
            kept[open_, k] = chosen[open_]
            between = self.lengths[candidates] + self.lengths[chosen][:, None] - 2 * np.einsum("ij,ikj->ik", vectors[rows, pick], vectors)
            gap[slack * slack * between <= gap] = np.inf
            gap[rows, pick] = np.inf
        return kept


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null, not all zero, no null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _exponent(vector: Column) -> Column:
    """Whole part of the binary logarithm of the length, also where its square leaves the range of doubles."""
    largest = F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double"))))
    squares = F.aggregate(vector, F.lit(0.0), lambda s, x: s + (x / largest) * (x / largest))
    return F.floor(F.log2(largest) + F.log2(squares) / 2).cast("int")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack(column.to_pandas().to_numpy())


def _scaled(vectors: np.ndarray, each: bool) -> np.ndarray:
    """In double precision, divided by the length of each one, or of the longest."""
    x = vectors / np.abs(vectors).max(1 if each else None, keepdims=True).astype(float)
    return x / np.sqrt((x**2).sum(1, keepdims=True).max(1 if each else None, keepdims=True))


def _points(vectors: np.ndarray) -> np.ndarray:
    """The vectors of a shard, with the component that makes their lengths equal."""
    x = _scaled(vectors, False)
    return np.column_stack([x, np.sqrt(np.maximum(1 - (x**2).sum(1), 0))]).astype(np.float32)


def _best(asked: np.ndarray, ids: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` highest scores of each query, smaller ids first where they are equal."""
    order = np.lexsort((ids, -scores, asked))
    asked = asked[order]
    top = np.arange(len(asked)) - np.searchsorted(asked, asked) < n
    return asked[top], ids[order][top], scores[order][top]


def _search_file(path: str, queries: np.ndarray, k: int, search: Search) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of ``queries``, id, score) of what the queries find in one graph."""
    held = read_arrays(path)
    width, ends = queries.shape[1], held["ends"]
    vectors = held["vectors"].reshape(-1, width)
    graph = Graph(_points(vectors), search, held["links"].reshape(len(vectors), -1))
    wanted = np.column_stack([_scaled(queries, True), np.zeros(len(queries))]).astype(np.float32)
    nodes, _ = graph.find(wanted, max(search.beam, 2 * k))
    row, at = np.nonzero(nodes[:, : 2 * k] >= 0)
    node, scores = nodes[row, at], np.zeros(len(row))
    for c in range(width):
        scores += queries[row, c].astype(float) * vectors[node, c]
    sizes = np.diff(ends)[node]
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return _best(np.repeat(row, sizes), held["ids"][np.repeat(ends[node], sizes) + within], np.repeat(scores, sizes), k + 1)


def nearest(vectors: DataFrame, queries: Column, k: int = 20, search: Search = Search()) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of (vec_id, embedding) where ``queries`` holds, its ``k`` nearest other rows.

    Of equal vectors only the k + 1 smallest ids can be in a result, so a node
    lists no more.  Vectors without a direction take no part.  The number of
    shards follows the number of distinct vectors.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    order = Window.partitionBy("embedding").orderBy("vec_id")
    ranked = rows.select("vec_id", "embedding", F.row_number().over(order).alias("n")).where(F.col("n") <= k + 1)
    grouped = ranked.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    nodes = cut_lineage(grouped.withColumn("size", _exponent(F.col("embedding"))))
    parts = [(r["size"], max(1, round(r["count"] / search.shard))) for r in nodes.groupBy("size").count().collect()]
    dealt = nodes.join(F.broadcast(spark.createDataFrame(parts, "size int, parts int")), "size")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("embedding"), "parts").cast("int"))
    folder = scratch_path(spark, "vector-graphs")

    def build(key: tuple[pa.Scalar, ...], mine: pa.Table) -> pa.Table:
        held, ids = _matrix(mine["embedding"]), mine["ids"].to_pylist()
        path = f"{folder}/{key[0].as_py()}_{key[1].as_py()}"
        write_arrays(
            path, vectors=held.ravel(), links=Graph(_points(held), search).links.astype(np.int32).ravel(),
            ids=np.array([i for x in ids for i in x], np.int64), ends=np.cumsum([0, *map(len, ids)]),
        )
        return pa.table({"path": [path]})

    built = dealt.select("size", "part", "embedding", "ids").groupBy("size", "part").applyInArrow(build, "path string")
    paths = sorted(r.path for r in built.collect())

    asking = rows.where(queries)
    asked = cut_lineage(asking.select("embedding").distinct().withColumn("asked", F.monotonically_increasing_id()))
    blocks, groups = -(-asked.count() // search.asked) or 1, -(-len(paths) // search.graphs) or 1

    def find(key: tuple[pa.Scalar, ...], mine: pa.Table) -> pa.Table:
        wanted, names, found = _matrix(mine["embedding"]), mine["asked"].to_numpy(), []
        for a in range(0, len(wanted), search.block):
            best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            for path in paths[key[1].as_py() :: groups]:
                new = _search_file(path, wanted[a : a + search.block], k, search)
                best = _best(*(np.concatenate(x) for x in zip(best, new)), k + 1)
            found.append((names[a + best[0]], *best[1:]))
        return pa.table(dict(zip(("asked", "vec_id", "score"), (np.concatenate(x) for x in zip(*found)))))

    block = F.pmod(F.xxhash64("embedding"), F.lit(blocks)).alias("block")
    tasks = asked.select("asked", "embedding", block, F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    each = tasks.groupBy("block", "group").applyInArrow(find, "asked long, vec_id long, score double")
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    ranks = each.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    lists = ranks.groupBy("asked").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found"))
    mine = asking.select(F.col("vec_id").alias("query_id"), "embedding").join(asked.join(lists, "asked"), "embedding")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return mine.select("query_id", F.posexplode(others).alias("at", "x")).select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score")


def nearest_vectors_job(spark: SparkSession, folder: str, every: int = 20) -> DataFrame:
    """The 20 nearest vectors of each one in ``folder`` whose id is a multiple of ``every``."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % every == 0)
