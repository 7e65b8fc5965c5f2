"""An n-gram language model in an Elias-Fano trie, trained and applied by Spark.

The trie has one level per n-gram length.  Level 1 holds the words, with exact
counts; a node of a longer level is the pair (node of its context, word), one
increasing integer ``context * vocabulary + word``, so a word is searched
relative to its context.  Each level is dealt by hash over many files in the
shared checkpoint folder, and tasks map them into memory: no process holds the
model, and a frequent context spreads over all files.

Probabilities are smoothed towards the shorter context with a Dirichlet prior,
P(w | h) = (c(hw) + m P(w | h')) / (c(h) + m), which needs counts alone.  The
two factors c(hw)/(c(h)+m) and m/(c(h)+m) are kept as 16-bit logarithms, off by
at most 0.035 %.  Below words lies (c + 0.1) / (N + 0.1 (V + 1)).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.elias_fano import EliasFano, encode
from tessera.llm.shared_arrays import read_arrays, write_arrays
from tessera.llm.words import BLANKS, END, ByteHasher, U, as_text, byte_table, extended, held_out, mix, text_chunks, word_bounds
from tessera.session import scratch_path

GRAIN = 1024  # steps of a stored logarithm to base 2, per unit
PER_FILE = 4_000_000  # n-grams that one task merges and writes


def _code(p: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-np.log2(np.maximum(p, 2.0**-63)) * GRAIN), 65535).astype(np.uint16)


def token_chunks(texts: pa.Array, hasher: ByteHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, token hashes, token bounds of the rows): the lower-cased words of each text, then one end."""
    blank = byte_table(BLANKS)
    for first, data, rows in text_chunks(texts):
        starts, ends, at = word_bounds(data, rows, blank)
        bounds = at + np.arange(len(at))
        tokens = np.full(bounds[-1], END, U)
        tokens[np.arange(len(starts)) + np.repeat(np.arange(len(at) - 1), np.diff(at))] = hasher(data, starts, ends)
        yield first, tokens, bounds


def _value(code: np.ndarray) -> np.ndarray:
    return np.exp2(code / -float(GRAIN))


class Level:
    """One level of the trie, over all its files."""

    def __init__(self, files: list[tuple[str, int]]):
        self.parts = [read_arrays(path) for path, _ in files]
        self.search = [EliasFano(part) for part in self.parts]
        self.first = np.cumsum([0, *(n for _, n in files)])

    def __len__(self) -> int:
        return int(self.first[-1])

    def find(self, keys: np.ndarray, *payloads: str) -> tuple[np.ndarray, ...]:
        """Node of each key (-1: absent), and the payloads of the nodes (0 where absent)."""
        keys, back = np.unique(keys, return_inverse=True)
        node = np.full(len(keys), -1, np.int64)
        values = [np.zeros(len(keys), self.parts[0][p].dtype if self.parts else np.int64) for p in payloads]
        file = mix(keys) % U(max(len(self.parts), 1))
        order = np.argsort(file, kind="stable")
        cuts = np.searchsorted(file[order], np.arange(len(self.parts) + 1, dtype=U))
        for k, search in enumerate(self.search):
            mine = order[cuts[k] : cuts[k + 1]]
            rank = search.find(keys[mine])
            mine, rank = mine[rank >= 0], rank[rank >= 0]
            node[mine] = rank + self.first[k]
            for value, p in zip(values, payloads):
                value[mine] = self.parts[k][p][rank]
        return (node[back], *(v[back] for v in values))


class Trie:
    """The open levels; ``files`` lists (path, nodes) for each."""

    def __init__(self, files: list[list[tuple[str, int]]], prior: float):
        self.levels, self.prior = [Level(f) for f in files], prior

    def keys(self, tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and keys for the next level: each token after the longest context that all levels hold."""
        word, = self.levels[0].find(tokens)
        depth, node = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds)), word
        for k, level in enumerate(self.levels[1:], 1):
            at = np.flatnonzero((depth >= k) & (np.roll(node, 1) >= 0) & (word >= 0))
            longer = np.full(len(tokens), -1, np.int64)
            longer[at], = level.find(self._key(node[at - 1], word[at]))
            node = longer
        at = np.flatnonzero((depth >= len(self.levels)) & (np.roll(node, 1) >= 0) & (word >= 0))
        return at, self._key(node[at - 1], word[at])

    def _key(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        return context.astype(U) * U(len(self.levels[0])) + word.astype(U)

    def score(self, tokens: np.ndarray, bounds: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: its count, its base probability, and its probability after its context."""
        word, count = self.levels[0].find(tokens, "count")
        base = (count + 0.1) / (total + 0.1 * (len(self.levels[0]) + 1))
        p, node = base.copy(), word
        rest = self.prior / (count + self.prior)
        depth = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
        for k, level in enumerate(self.levels[1:], 1):
            at = np.flatnonzero((depth >= k) & (np.roll(node, 1) >= 0))
            longer, after = np.full(len(tokens), -1, np.int64), np.ones(len(tokens))
            known = at[word[at] >= 0]
            found, share, left = level.find(self._key(node[known - 1], word[known]), "share", "rest")
            p[at] *= rest[at - 1]
            hit = found >= 0
            p[known[hit]] += _value(share[hit])
            longer[known], after[known[hit]] = found, _value(left[hit])
            node, rest = longer, after
        return count, base, p


def _packed(values: np.ndarray) -> bytes:
    """Increasing integers as differences, one plane per byte, which compresses well."""
    return np.diff(values, prepend=U(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(U).reshape(-1), dtype=U)


def counted(texts: DataFrame, keys: Callable[[], Callable[[pa.Array], Iterator[np.ndarray]]], files: int, held: int = PER_FILE) -> DataFrame:
    """(file, keys, counts): what each task counted, dealt by the keys' hash; ``held`` keys at most wait in a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, waiting, n = keys(), [], 0

        def emptied() -> pa.RecordBatch:
            key, times = np.unique(np.concatenate(waiting), return_counts=True)
            file = mix(key) % U(files)
            order = np.argsort(file, kind="stable")
            cuts = np.searchsorted(file[order], np.arange(files + 1, dtype=U))
            parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
            rows = [(k, _packed(key[p]), times[p].astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()) for k, p in enumerate(parts) if len(p)]
            return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))], ["file", "keys", "counts"])

        for batch in batches:
            for part in of(as_text(batch)):
                waiting.append(part)
                n += len(part)
                if n >= held:
                    yield emptied()
                    waiting, n = [], 0
        if n:
            yield emptied()

    return texts.select("text").mapInArrow(count, "file long, keys binary, counts binary")


def merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a file's rows in order, and their summed counts."""
    keys = np.concatenate([_unpacked(x.as_buffer()) for x in table["keys"]])
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8).reshape(4, -1).T.copy().view(np.uint32).reshape(-1) for x in table["counts"]])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    return keys[first], np.add.reduceat(counts[order].astype(np.int64), first) if len(first) else counts.astype(np.int64)


def _write_level(counts: DataFrame, folder: str, below: list[list[tuple[str, int]]], prior: float) -> tuple[list[tuple[str, int]], int]:
    """Merge the counts of each file, write it and list (path, nodes), with the sum of all counts."""

    def write(table: pa.Table) -> pa.Table:
        file = table["file"][0].as_py()
        keys, count = merged(table)
        path = f"{folder}/{len(below)}-{file}.arrow"
        if not below:
            write_arrays(path, **encode(keys, 1 << 63), count=count)
        else:
            levels = [Level(f) for f in (below[0], below[-1])]
            context = _counts_of(levels[1], keys // U(len(levels[0])), prior)
            write_arrays(path, **encode(keys, len(levels[0]) * len(levels[1])), share=_code(count / (context + prior)), rest=_code(prior / (count + prior)))
        return pa.table({"file": [file], "path": [path], "nodes": [len(keys)], "total": [int(count.sum())]})

    written = counts.groupBy("file").applyInArrow(write, "file long, path string, nodes long, total long").orderBy("file").collect()
    return [(r.path, r.nodes) for r in written], sum(r.total for r in written)


def _counts_of(level: Level, nodes: np.ndarray, prior: float) -> np.ndarray:
    """Counts of nodes, given in order."""
    out = np.zeros(len(nodes))
    cuts = np.searchsorted(nodes, level.first.astype(U))
    for k, part in enumerate(level.parts):
        mine = (nodes[cuts[k] : cuts[k + 1]] - U(level.first[k])).astype(np.int64)
        out[cuts[k] : cuts[k + 1]] = part["count"][mine] if "count" in part else prior / _value(part["rest"][mine]) - prior
    return out


class LanguageModel:
    """A trained model: the trie's files, its prior, and the number of training tokens."""

    def __init__(self, files: list[list[tuple[str, int]]], prior: float, total: int):
        self.files, self.prior, self.total = files, prior, total

    def score(self, documents: DataFrame) -> DataFrame:
        """``documents`` (with ``text``; null counts as '') plus n_tokens, n_known, base_score and score (log10 probabilities of the text)."""
        files, prior, total = self.files, self.prior, self.total
        names = [c for c in documents.columns if c != "text"]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trie, hasher = Trie(files, prior), ByteHasher(fold_case=True)
            for batch in batches:
                parts = []
                for _, tokens, bounds in token_chunks(as_text(batch), hasher):
                    count, base, p = trie.score(tokens, bounds, total)
                    parts.append([np.diff(bounds), *(np.add.reduceat(x, bounds[:-1]) for x in ((count > 0).astype(np.int64), np.log10(base), np.log10(p)))])
                if parts:
                    yield pa.record_batch([*(batch.column(names.index(c)) for c in names), *map(np.concatenate, zip(*parts))], [*names, "n_tokens", "n_known", "base_score", "score"])

        kept = documents.select(*names, "text")
        return kept.mapInArrow(run, extended(kept.schema, "n_tokens long, n_known long, base_score double, score double"))


def train(texts: DataFrame, order: int = 3, prior: float = 8.0, per_file: int = PER_FILE) -> LanguageModel:
    """Count all ``texts`` (column ``text``) and write the trie, level by level.

    The number of files follows the number of tokens, so each task's share
    stays near ``per_file`` n-grams.  An empty table gives a model that knows no
    word.
    """
    folder = scratch_path(texts.sparkSession, "language-model")

    def words() -> Callable[[pa.Array], Iterator[np.ndarray]]:
        hasher = ByteHasher(fold_case=True)
        return lambda column: (tokens for _, tokens, _ in token_chunks(column, hasher))

    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    spread = max(1, -(-size // (6 * per_file)))
    files, total = [], 0
    for k in range(order):
        below = list(files)

        def longer() -> Callable[[pa.Array], Iterator[np.ndarray]]:
            trie, hasher = Trie(below, prior), ByteHasher(fold_case=True)
            return lambda column: (trie.keys(tokens, bounds)[1] for _, tokens, bounds in token_chunks(column, hasher))

        level, sum_ = _write_level(counted(texts, longer if k else words, spread, per_file), folder, below, prior)
        total = total or sum_
        if not level:
            break
        files.append(level)
    return LanguageModel(files or [[]], prior, total)


def held_out_scores(documents: DataFrame, folds: int = 10) -> DataFrame:
    """Score every document with a model trained on those outside the held-out fold.

    Repeated rows are scored each; a null key counts as the text ''.
    """
    model = train(documents.where(~held_out(F.col("doc_id"), folds)))
    scored = model.score(documents.select("doc_id", "text"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), folds).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score",
    )


def language_model_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Model scores of all documents of ``folder``."""
    return held_out_scores(spark.read.parquet(f"{folder}/documents.parquet"))
