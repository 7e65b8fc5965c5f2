"""Join texts whose sets of word n-grams are similar, by groups with equal prefixes.

Two sets with a Jaccard similarity of at least t share one of the first
n - ceil(t n) + 1 members of each, in any common order.  Members are ordered from
rare to frequent and those of a single text match nothing, so most texts have an
empty prefix.  The join works on ever fewer rows:

1. equal sets become one class;
2. classes with the same size and prefix become one group;
3. groups that share a member of their prefixes are paired, if size and position
   allow enough overlap;
4. paired groups are expanded into classes, and each pair of classes is verified.

Where only connected texts are asked for, pairs within a component say nothing
new.  So the first pass pairs each group with one pivot per shared member, the
least edited text, and expands it; the second verifies every candidate pair that
is still between components.  A thousand near copies cost a few thousand pairs,
and no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.elias_fano import EliasFano, encode
from tessera.llm.language_model import PER_FILE, counted, merged
from tessera.llm.shared_arrays import read_arrays, write_arrays
from tessera.llm.words import BLANKS, ByteHasher, U, as_text, byte_table, mix, text_chunks, windows, word_bounds
from tessera.session import cut_lineage, scratch_path

WORDS = 5
PERCENT = 80  # least similarity


def shingle_sets(texts: pa.Array, hasher: ByteHasher, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its word n-grams: lower-cased words; one short sequence as a whole."""
    blank = byte_table(BLANKS)
    for _, data, rows in text_chunks(texts):
        starts, ends, at = word_bounds(data, rows, blank)
        words = hasher(data, starts, ends)
        for a, b in zip(at, at[1:]):
            yield np.unique(windows(words[a:b], min(size, b - a))) if b > a else words[:0]


def shared_shingles(documents: DataFrame, size: int) -> list[str]:
    """Files with the n-grams that occur in two texts or more, and how often; dealt by hash."""
    folder = scratch_path(documents.sparkSession, "shared-shingles")
    length = documents.agg(F.sum(F.length("text"))).first()[0] or 0

    def keys() -> Callable[[pa.Array], Iterator[np.ndarray]]:
        hasher = ByteHasher(fold_case=True)
        return lambda column: shingle_sets(column, hasher, size)

    def write(table: pa.Table) -> pa.Table:
        file = table["file"][0].as_py()
        found, times = merged(table)
        write_arrays(f"{folder}/{file}.arrow", **encode(found[times > 1], 1 << 63), times=times[times > 1].astype(np.uint32))
        return pa.table({"file": [file]})

    files = max(1, -(-length // (6 * PER_FILE)))
    done = counted(documents, keys, files, PER_FILE // 8).groupBy("file").applyInArrow(write, "file long").collect()
    present = {r.file for r in done}
    return [f"{folder}/{k}.arrow" if k in present else "" for k in range(files)]


class Frequencies:
    """How many texts hold each n-gram, for those that two or more hold."""

    def __init__(self, files: list[str]):
        self.parts = [read_arrays(f) if f else None for f in files]
        self.search = [EliasFano(p) if p else None for p in self.parts]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Counts of the keys; 1 for all others."""
        out, file = np.ones(len(keys), np.int64), mix(keys) % U(len(self.parts))
        order = np.argsort(file, kind="stable")
        cuts = np.searchsorted(file[order], np.arange(len(self.parts) + 1, dtype=U))
        for k, search in enumerate(self.search):
            if search and cuts[k] < cuts[k + 1]:
                mine = order[cuts[k] : cuts[k + 1]]
                rank = search.find(keys[mine])
                out[mine[rank >= 0]] = self.parts[k]["times"][rank[rank >= 0]]
        return out


def _digest(members: np.ndarray) -> bytes:
    """A 128-bit name for a set."""
    return b"".join(int(x).to_bytes(8, "little") for x in (members.sum(dtype=U), mix(members).sum(dtype=U)))


def signatures(documents: DataFrame, files: list[str], size: int, percent: int) -> DataFrame:
    """(doc_id, n, id, at, prefix) per row: the set's size and name, and its prefix's shared members with their positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, times = ByteHasher(fold_case=True), Frequencies(files)
        for batch in batches:
            rows = []
            for group in _runs(shingle_sets(as_text(batch), hasher, size)):
                counts = times(np.concatenate(group))
                for members, own in zip(group, np.split(counts, np.cumsum([len(g) for g in group])[:-1])):
                    n = len(members)
                    order = np.lexsort((members, own))[: n - -(-percent * n // 100) + 1]
                    shared = np.flatnonzero(own[order] > 1)
                    rows.append((n, _digest(members), shared, members[order[shared]].view(np.int64)))
            if rows:
                n, names, at, prefix = zip(*rows)
                yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(names, pa.binary()), pa.array(at, pa.list_(pa.int32())), pa.array(prefix, pa.list_(pa.int64()))], ["doc_id", "n", "id", "at", "prefix"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, id binary, at array<int>, prefix array<long>")


def _runs(sets: Iterator[np.ndarray], limit: int = 200_000) -> Iterator[list[np.ndarray]]:
    """Sets in runs of about ``limit`` members, to be looked up together."""
    waiting, n = [], 0
    for members in sets:
        waiting.append(members)
        n += len(members)
        if n >= limit:
            yield waiting
            waiting, n = [], 0
    if waiting:
        yield waiting


def listed(ids: DataFrame, per_file: int = PER_FILE) -> list[str]:
    """Files with the sorted values of the column ``doc_id``, dealt by remainder."""
    folder, ids = scratch_path(ids.sparkSession, "listed"), cut_lineage(ids.select("doc_id").distinct())
    files = max(1, -(-ids.count() // per_file))

    def write(table: pa.Table) -> pa.Table:
        write_arrays(f"{folder}/{table['file'][0].as_py()}.arrow", ids=np.sort(table["doc_id"].to_numpy()))
        return table.select(["file"]).slice(0, 1)

    done = {r.file for r in ids.withColumn("file", F.pmod("doc_id", F.lit(files)).cast("long")).groupBy("file").applyInArrow(write, "file long").collect()}
    return [f"{folder}/{k}.arrow" if k in done else "" for k in range(files)]


def shared_sets(documents: DataFrame, files: list[str], wanted: list[str], size: int) -> DataFrame:
    """(id, members): the n-grams that another text holds too, for the texts whose doc_id is ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, times, done = ByteHasher(fold_case=True), Frequencies(files), set()
        lists = [read_arrays(f)["ids"] if f else np.zeros(0, np.int64) for f in wanted]
        for batch in batches:
            keys = batch.column(0).fill_null(0).to_numpy()
            held = np.zeros(len(keys), bool)
            for k, ids in enumerate(lists):
                mine = np.flatnonzero(keys % len(lists) == k)
                held[mine] = np.isin(keys[mine], ids[np.minimum(np.searchsorted(ids, keys[mine]), len(ids) - 1)]) if len(ids) else False
            sets = []
            for group in _runs(shingle_sets(as_text(batch).filter(pa.array(held)), hasher, size)):
                shared = times(np.concatenate(group)) > 1
                sets += [(_digest(m), m[s].view(np.int64)) for m, s in zip(group, np.split(shared, np.cumsum([len(g) for g in group])[:-1]))]
            sets = [x for x in dict(sets).items() if x[0] not in done]  # repeated rows
            done.update(name for name, _ in sets)
            if sets:
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*sets), (pa.binary(), pa.list_(pa.int64())))], ["id", "members"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "id binary, members array<long>")


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each of ``nodes`` (id) reaches over ``links`` (a, b).

    Each round every node takes the smallest label among its neighbours and then
    its label's own label, so paths halve; stops when no label changes.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("l")).select("id", F.least("id", "l").alias("component")))
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        next_ = labels.join(near, F.col("id") == F.col("a"), "left").select("id", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = next_.select(F.col("id").alias("new"), F.col("new").alias("further"))
        moved = cut_lineage(next_.join(jump, "new", "left").select("id", "old", F.least("new", "further").alias("component")))
        labels = moved.drop("old")
        if moved.where("old <> component").isEmpty():
            break
    return nodes.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def _may_link(a: str, b: str, percent: int) -> Column:
    """False if sizes or positions rule out enough overlap between rows ``a`` and ``b``, were this member the first they share.

    Similar sets pass at the first member they share, so pairs may be dropped at all others.
    """
    n, m, i, j = (F.col(f"{x}.{c}") for c in ("n", "at") for x in (a, b))
    most = F.least(n - i, m - j)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * most >= percent * (n + m))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, n, b, m) of classes whose sets are similar enough."""
    a, b = (sets.select(F.col("id").alias(x), F.col("members").alias(f"{x}s")) for x in "ab")
    both = F.size(F.array_intersect("as", "bs"))
    return pairs.join(a, "a").join(b, "b").where(100 * both >= percent * (F.col("n") + F.col("m") - both)).select("a", "b")


def similar_documents(documents: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row: the component is the smallest doc_id reachable over similar texts.

    Null or blank texts have an empty set and link with nothing.  Rows without a
    doc_id have no component and link nothing; repeated ids count as one text
    each and share a component.
    """
    files = shared_shingles(documents, size)
    rows = cut_lineage(signatures(documents, files, size, percent))
    full = rows.where("n > 0 and doc_id is not null")
    every = cut_lineage(full.groupBy("id").agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n", "at", "prefix"))))
    classes = cut_lineage(every.where(F.size("prefix") > 0).withColumn("group", F.xxhash64("n", "prefix")))

    own = F.col("at")[0] / F.col("n")  # share of members that no other text holds: least for an unedited text
    leaders = classes.groupBy("group").agg(F.min_by(F.struct("id", "n", "at", "prefix", own.alias("own")), F.struct(own, "id")).alias("x")).select("group", "x.*")
    member = F.explode(F.arrays_zip("prefix", "at")).alias("x")
    posts = leaders.select("group", "id", "n", "own", member).select("group", "id", "n", "own", F.col("x.prefix").alias("member"), F.col("x.at").alias("at"))
    pivots = posts.groupBy("member").agg(F.min_by(F.struct("id", "n", "at"), F.struct("own", "id")).alias("p"), F.count("*").alias("k")).where("k > 1").select("member", "p.*")
    met = posts.alias("b").join(pivots.alias("a"), "member").where((F.col("a.id") != F.col("b.id")) & _may_link("a", "b", percent))
    met = met.select("b.group", "a.id", "a.n").union(leaders.select("group", "id", "n")).distinct()
    pair = [F.col(c).alias(name) for c, name in (("a.id", "a"), ("a.n", "n"), ("b.id", "b"), ("b.n", "m"))]
    first = cut_lineage(classes.alias("b").join(met.alias("a"), "group").where("a.id <> b.id").select(pair))

    def link(pairs: DataFrame) -> DataFrame:
        named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        return cut_lineage(verified(pairs, shared_sets(documents, files, listed(every.join(named, "id")), size), percent).distinct())

    links = link(first)
    joined = components(classes.select("id"), links)

    posts = classes.join(joined, "id").select("id", "n", "component", member).select("id", "n", "component", F.col("x.prefix").alias("member"), F.col("x.at").alias("at"))
    posts = cut_lineage(posts)
    counts = posts.groupBy("member", "component").agg(F.count("*").alias("k"))
    split = counts.groupBy("member").agg(F.max_by("component", F.struct("k", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1").drop("parts")
    left = posts.join(split, "member")
    apart = (F.col("a.component") != F.col("b.component")) & ((F.col("b.component") == F.col("b.main")) | (F.col("a.id") < F.col("b.id")))
    between = left.where("component <> main").alias("a").join(left.alias("b"), "member").where(apart & _may_link("a", "b", percent))
    tried = first.select("a", "b").union(first.select("b", "a"))
    second = cut_lineage(between.select(pair).distinct().join(tried, ["a", "b"], "left_anti").select("a", "n", "b", "m"))

    twice = full.groupBy("doc_id").agg(F.min("id").alias("a"), F.max("id").alias("z")).where("a <> z")  # one id with several texts
    links = links.union(link(second)).union(full.join(twice, "doc_id").select("a", F.col("id").alias("b")))
    found = every.select("id", "doc_id").join(components(every.select("id"), links), "id")
    lowest = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of = found.join(lowest, "component").select("id", "component_id")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.select("doc_id", "n", "id").join(of, "id", "left").select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each group of similar texts: the one with the smallest doc_id, rows without one last.

    Texts are told apart by id and content, so different texts under one id each
    stay, unless they resemble another that does.  Of a repeated row, one stays.
    Blank texts resemble none.
    """
    key = F.xxhash64("doc_id", "text")
    rows = cut_lineage(documents.select(key.alias("__row"), F.col("doc_id").alias("named")).distinct())
    groups = similar_documents(documents.select(key.alias("doc_id"), "text")).distinct().join(rows, F.col("doc_id") == F.col("__row"))
    first = F.min(F.struct(F.col("named").isNull(), "named", "__row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.__row")
    return documents.withColumn("__row", key).join(kept, "__row", "left_semi").dropDuplicates(["__row", "doc_id"]).drop("__row")


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents in ``folder``."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
