"""Toxicity scores from two class-conditional models of how words are spelled.

Each class, toxic and ordinary, has a Kneser-Ney model that spells a word letter
by letter after its own beginning.  What a class has rarely seen falls back to
counts that both share, and these to how many different words go on that way, so
a rare word says little, while a stem of many forms counts in forms never seen.

Toxic texts consist mostly of ordinary words.  Their likelihood of a word is
therefore a mixture: ``TOXIC_WORDS`` of it by the toxic model, the rest by the
ordinary one.  A text's score compares the log-likelihoods of all its words as a
toxic and as an ordinary text, divided by its length, and is calibrated on
labelled texts that the spelling models did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.word_memo import WordMemo
from tessera.llm.words import ByteHasher, U, as_text, byte_table, extended, held_out, text_chunks, word_bounds
from tessera.session import scratch_path

TRAINING_TEXTS = 20_000  # labelled texts that a fit uses at most
LEAST_COUNT = 3  # rarer beginnings carry no weight
DISCOUNT = 0.75
UNKNOWN = 1 / 100  # chance of a letter after nothing known
TOXIC_WORDS = 0.01  # share of a toxic text's words that the toxic model spells
EXTRA_WORDS = 20  # added to a text's length, so that one word does not decide a short text
STEPS = 1000.0  # parts of a log-likelihood ratio that are kept
NOT_WORD = bytes(range(0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))


def _beginnings(hasher: ByteHasher, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each beginning of each word, of the beginning one letter shorter, bounds of the words); the whole word with its end comes last."""
    data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
    last = np.flatnonzero(data == 0)
    first = np.concatenate([[0], last[:-1] + 1])
    ends = np.flatnonzero((np.append(data[1:], 0) & 0xC0) != 0x80) + 1  # after each character, the closing zero included
    bounds = np.searchsorted(ends, first, side="right")
    starts = np.repeat(first, np.diff(np.append(bounds, len(ends))))
    shorter = np.concatenate([[0], ends[:-1]])
    return hasher(data, starts, ends), hasher(data, starts, np.maximum(shorter, starts)), np.append(bounds, len(ends))


class Spelling(NamedTuple):
    """Beginnings (sorted hashes) with the log ratio up to there, and the step where no known letter follows."""

    keys: np.ndarray
    ratio: np.ndarray
    leave: np.ndarray

    def score(self, hasher: ByteHasher, words: list[bytes]) -> list[list[int]]:
        """Log-likelihood ratio of each word, in steps."""
        keys, _, bounds = _beginnings(hasher, words)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        unknown = np.concatenate([[0], np.cumsum(~known)])
        depth = np.arange(len(keys)) - np.repeat(bounds[:-1], np.diff(bounds))
        inside = known & (unknown[1:] == np.repeat(unknown[bounds[:-1]], np.diff(bounds)))  # no gap before
        reached = np.maximum.reduceat(np.where(inside, depth + 1, 0), bounds[:-1])
        deepest = at[np.maximum(bounds[:-1] + reached - 1, 0)]
        total = np.where(reached > 0, self.ratio[deepest] + np.where(reached < np.diff(bounds), self.leave[deepest], 0), 0)
        return np.round(total * STEPS).astype(int)[:, None].tolist()


def spelling_model(labelled: DataFrame) -> Spelling | None:
    """Fit both classes on (text, toxic); null if either has no word."""
    words = F.explode(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")).alias("word")
    toxic = F.col("toxic") == 1
    counts = labelled.select("toxic", words).where("word <> ''").groupBy("word").agg(F.count_if(toxic).alias("a"), F.count_if(~toxic).alias("b"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        for batch in batches:
            if len(batch):
                keys, shorter, bounds = _beginnings(hasher, [w.encode() for w in batch.column(0).to_pylist()])
                a, b = (np.repeat(batch.column(k).to_numpy(), np.diff(bounds)) for k in (1, 2))
                yield pa.record_batch([keys.view(np.int64), shorter.view(np.int64), a, b], ["key", "shorter", "a", "b"])

    spelled = counts.mapInArrow(spell, "key long, shorter long, a long, b long").groupBy("key", "shorter").agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.count("*").alias("words"))
    kept = spelled.where(F.col("a") + F.col("b") >= LEAST_COUNT).toArrow()  # no more than the sample's words have
    keys, shorter = (kept[c].to_numpy().astype(np.int64).view(U) for c in ("key", "shorter"))
    return fitted(keys, shorter, np.stack([kept["b"].to_numpy(), kept["a"].to_numpy()]), kept["words"].to_numpy())


def fitted(keys: np.ndarray, shorter: np.ndarray, seen: np.ndarray, words: np.ndarray) -> Spelling | None:
    """Both classes' models from their counts ``seen`` (ordinary, toxic) of each beginning, and the number of different ``words`` that have it.

    A letter's chance after a beginning is interpolated over three levels: the
    class's own discounted counts, those of both classes together, and how many
    different words go on that way.
    """
    order = np.argsort(keys)
    keys, shorter, seen, words = keys[order], shorter[order], seen[:, order].astype(float), words[order].astype(float)
    if not len(keys) or not seen.sum(1).all():
        return None
    parent = np.searchsorted(keys, shorter)
    top = (parent >= len(keys)) | (keys[np.minimum(parent, len(keys) - 1)] != shorter)
    parent = np.where(top, len(keys), parent)  # one more node: the empty beginning

    def level(counts: np.ndarray, below: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
        """(chance of each beginning's last letter, weight of the level below after each beginning)."""
        kinds, total = np.bincount(parent[counts > 0], minlength=len(keys) + 1), np.append(counts, counts[top].sum())
        back = np.where(total > 0, DISCOUNT * np.maximum(kinds, 1) / np.maximum(total, 1), 1.0)
        return np.maximum(counts - DISCOUNT, 0) / np.maximum(total[parent], 1) + back[parent] * below, back

    varied, _ = level(words, UNKNOWN)
    both, _ = level(seen.sum(0), varied)
    (ordinary, leave), (toxic, leave_toxic) = (level(counts, both) for counts in seen)
    step = np.log(toxic / ordinary)
    ratio, at = step.copy(), parent.copy()
    while (inner := at < len(keys)).any():  # as often as the longest beginning has letters
        ratio[inner] += step[at[inner]]
        at[inner] = parent[at[inner]]
    return Spelling(keys, ratio, np.log(leave_toxic / leave)[:-1])


def margins(documents: DataFrame, model: Spelling) -> DataFrame:
    """All columns but ``text``, plus ``margin``: by how much a word is likelier in a toxic text, in logarithms and on average (null: 0)."""
    names = [c for c in documents.columns if c != "text"]
    shared = documents.sparkSession.sparkContext.broadcast(model)  # as large as the words of the labelled sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling, plain = shared.value, ByteHasher()
        memo = WordMemo(lambda words: spelling.score(plain, [w.decode("utf-8", "replace").lower().encode() for w in words]))
        hasher, other = ByteHasher(fold_case=True), byte_table(NOT_WORD)
        for batch in batches:
            parts = []
            for _, data, rows in text_chunks(as_text(batch)):
                starts, ends, at = word_bounds(data, rows, other)
                ratio, _ = memo.spread(memo(hasher(data, starts, ends), data, starts, ends))
                gain = np.logaddexp(np.log(1 - TOXIC_WORDS), np.log(TOXIC_WORDS) + ratio / STEPS)
                gains = np.concatenate([[0.0], np.cumsum(gain)])
                parts.append(np.diff(gains[at]) / (np.diff(at) + EXTRA_WORDS))
            if parts:
                yield pa.record_batch([*(batch.column(names.index(c)) for c in names), pa.array(np.concatenate(parts))], [*names, "margin"])

    kept = documents.select(*names, "text")
    return kept.mapInArrow(run, extended(kept.schema, "margin double"))


def _feature(margin: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(margin, 0) + 0.002)


def calibrate(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve over the log margin, by Newton steps with a weak prior; steps that overshoot are halved."""
    x, w = np.stack([_feature(margin), np.ones(len(margin))]), np.array([1.0, 0.0])

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, w @ x).sum() - toxic @ (w @ x) + 0.005 * w @ w)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.01 * np.eye(2), x @ (toxic - p) - 0.01 * w)
        while loss(w + step) > loss(w) and abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
    return float(w[0]), float(w[1])


def training_texts(documents: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """(text, toxic) of ``texts`` labelled documents at most, those whose ids have the smallest hashes.

    Only ids are ranked; the documents are then read once to fetch the chosen texts.
    """
    chosen = labels.where("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(texts)
    path = scratch_path(documents.sparkSession, "toxicity-texts")
    documents.join(F.broadcast(chosen), "doc_id").select("text", "toxic").write.parquet(path)
    return documents.sparkSession.read.schema("text string, toxic int").parquet(path)


def score_toxicity(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` to ``documents`` (without ``text``), learning from ``labelled`` (text, toxic).

    ``labelled`` is a sample of bounded size, as ``training_texts`` takes it: four
    fifths are for the spelling models, the rest for the calibration.  With one
    class missing, every score is 0.
    """
    sample = labelled.where("toxic in (0, 1) and text is not null").select("text", "toxic")
    later = F.pmod(F.xxhash64(F.lit(5), "text"), F.lit(5)) == 0
    model = spelling_model(sample.where(~later))
    if model is None:
        return documents.drop("text").withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    known = margins(sample.where(later), model).select("margin", "toxic").toArrow()
    slope, offset = calibrate(known["margin"].to_numpy(), known["toxic"].to_numpy().astype(float))
    score = 1 / (1 + F.exp(-(F.log(F.greatest("margin", F.lit(0.0)) + 0.002) * slope + offset)))
    return margins(documents, model).withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("margin")


def toxicity_scores_job(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Score all documents of ``folder``, learning from the labels of those outside the held-out fold."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    scored = score_toxicity(documents, training_texts(documents, labels.where(~held_out(F.col("doc_id"), folds))))
    return scored.select("doc_id", held_out(F.col("doc_id"), folds).alias("held_out"), "score", "predicted")
