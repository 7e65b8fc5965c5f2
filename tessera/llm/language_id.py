"""Language identification by interpolated Kneser-Ney models of the letters in words.

Every language has a model of its characters after up to four others of the same
word.  The models share sorted arrays of n-gram hashes with one column per
language.  A text gets the language with the lowest cross-entropy per letter,
and counts as rejected if that is higher than for nearly all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.word_memo import WordMemo
from tessera.llm.words import BLANKS, ByteHasher, U, as_text, byte_table, extended, held_out, text_chunks, word_bounds
from tessera.session import scratch_path

TEXTS_PER_LANGUAGE = 2_000  # that a fit uses at most
SHARES = 64  # parts in which a language's ids are ranked first
ORDER = 5
DISCOUNT = 0.75
NOT_LETTERS = r"[^\p{L}\p{M}]+"
STEPS = 1000.0  # parts of a natural logarithm that are kept
UNKNOWN = "und"
KEPT_SHARE = 0.999  # of a language's training texts that its bound accepts


def _sorted(hasher: ByteHasher, grams: pd.Index, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of the grams in order, and the values in that order."""
    keys = np.concatenate([np.zeros(0, U), *(hasher(data, rows[:-1], rows[1:]) for _, data, rows in text_chunks(pa.array(grams, pa.string())))])
    order = np.argsort(keys)
    return keys[order], *(v[order].astype(np.float32) for v in values)


class LetterModels:
    """Models of all languages, from a table of n-gram counts with one column per language."""

    def __init__(self, counts: pd.DataFrame):
        self.languages, hasher = list(counts.columns), ByteHasher()
        sizes = counts.index.str.len()
        below, self.orders = None, []
        for k in range(1, ORDER + 1):
            table = counts[sizes == k].astype(float)
            if k < ORDER:  # in how many words' contexts a gram follows; a word's first grams have no context
                longer = (counts[sizes == k + 1] > 0).astype(float)
                follows = longer.groupby(longer.index.str[1:]).sum().reindex(table.index, fill_value=0.0)
                if k > 1:
                    first = table.index.str.startswith(" ")
                    follows[first] = table[first]
                table = follows
            context = table.index.str[:-1]
            total, kinds = table.groupby(context).sum(), (table > 0).groupby(context).sum()
            back = (DISCOUNT * kinds / total.where(total > 0, 1)).where(total > 0, 1.0)
            shorter = 1 / 1000 if below is None else below.reindex(table.index.str[1:]).fillna(1e-6).to_numpy()
            seen = (table - DISCOUNT).clip(lower=0).to_numpy() / total.where(total > 0, 1).loc[context].to_numpy()
            below = pd.DataFrame(seen + back.loc[context].to_numpy() * shorter, table.index, table.columns)
            self.orders.append((*_sorted(hasher, below.index, np.log(below.to_numpy())), *_sorted(hasher, back.index, np.log(back.to_numpy()))))

    def score(self, hasher: ByteHasher, words: list[bytes]) -> list[list[int]]:
        """For each word: letters, then its log-likelihood in each language, in steps; zeros for words without letters."""
        import regex

        text = regex.sub(r"[^\p{L}\p{M}\n]+", "", b"\n".join(words).decode("utf-8", "replace").lower())
        text = regex.sub(r"(?m)^\p{M}+$", "", text)  # marks alone are no letters
        data = np.frombuffer((" " + text.replace("\n", " \n ") + " ").encode(), np.uint8)
        begins = np.flatnonzero((data & 0xC0) != 0x80)
        ends = np.append(begins[1:], len(data))
        breaks = data[begins] == 10
        word = np.cumsum(breaks)
        depth = np.arange(len(begins)) - np.concatenate([[0], np.flatnonzero(breaks) + 1])[word]
        total = np.zeros((len(begins), len(self.languages)), np.float32)
        for k, (keys, p, contexts, back) in enumerate(self.orders, 1):
            at = np.flatnonzero((depth >= max(k - 1, 1)) & ~breaks)
            found, hit = self._find(keys, hasher(data, begins[at - k + 1], ends[at]))
            if k == 1:
                total[at] = np.log(1e-6)
            else:
                held, known = self._find(contexts, hasher(data, begins[at - k + 1], begins[at]))
                total[at[known & ~hit]] += back[held[known & ~hit]]
            total[at[hit]] = p[found[hit]]
        letters = np.bincount(word[(data[begins] != 32) & ~breaks], minlength=len(words))
        sums = np.stack([np.bincount(word, c, minlength=len(words)) for c in total.T], axis=1) * STEPS
        return np.column_stack([letters, np.where(letters[:, None] > 0, sums, 0)]).round().astype(int).tolist()

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted


def training_texts(documents: DataFrame, texts: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """(text, lang) of ``texts`` documents of each language at most, those whose ids have the smallest hashes.

    Only ids are ranked, in shares before all together, so that no task ranks a
    whole language; the documents are then read once to fetch the chosen texts.
    """
    order = F.xxhash64("doc_id")
    ids = documents.where("lang is not null").select("doc_id", "lang", order.alias("order"), F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(SHARES)).alias("share"))
    for group in (["lang", "share"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("order", "doc_id"))
        ids = ids.withColumn("rank", rank).where(F.col("rank") <= texts).drop("rank")
    path = scratch_path(documents.sparkSession, "language-texts")
    documents.select("doc_id", "text", "lang").join(F.broadcast(ids.select("doc_id", "lang")), ["doc_id", "lang"]).select("text", "lang").write.parquet(path)
    return documents.sparkSession.read.schema("text string, lang string").parquet(path)


def train(labelled: DataFrame) -> LetterModels | None:
    """Models of the languages of (text, lang), a sample of bounded size as ``training_texts`` takes it; none without a word."""
    sample = labelled.where("lang is not null and text is not null")
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word"))
    spelled = words.select("lang", F.regexp_replace("word", NOT_LETTERS, "").alias("word")).where("word <> ''").groupBy("lang", "word").count()
    padded = spelled.select("lang", "count", F.concat(F.lit(" "), "word", F.lit(" ")).alias("w"))
    ends = F.sequence(F.lit(2), F.length("w"))
    grams = F.flatten(F.transform(ends, lambda e: F.transform(F.sequence(F.lit(1), F.least(e, F.lit(ORDER))), lambda k: F.substring(F.col("w"), e - k + 1, k))))
    counted = padded.select("lang", "count", F.explode(grams).alias("gram")).groupBy("lang", "gram").agg(F.sum("count").alias("n")).toArrow().to_pandas()
    if counted.empty:
        return None
    return LetterModels(counted.pivot(index="gram", columns="lang", values="n").fillna(0))


def cross_entropies(documents: DataFrame, models: LetterModels) -> DataFrame:
    """All columns but ``text``, plus n_letters, best (language or null), bits (of the best, per letter) and lead (over the next best)."""
    names = [c for c in documents.columns if c != "text"]
    shared = documents.sparkSession.sparkContext.broadcast(models)  # bounded by the sample of ``train``

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, plain = shared.value, ByteHasher()
        memo, width = WordMemo(lambda words: models.score(plain, words), 200_000), len(models.languages) + 1
        hasher, blank, known = ByteHasher(), byte_table(BLANKS), np.array([*models.languages, None], object)
        for batch in batches:
            parts = []
            for _, data, rows in text_chunks(as_text(batch)):
                starts, ends, at = word_bounds(data, rows, blank)
                values, _ = memo.spread(memo(hasher(data, starts, ends), data, starts, ends))
                sums = np.diff(np.concatenate([np.zeros((1, width), np.int64), np.cumsum(values.reshape(-1, width), axis=0, dtype=np.int64)])[at], axis=0)
                letters = sums[:, 0]
                cost = -sums[:, 1:] / (STEPS * np.log(2) * np.maximum(letters, 1)[:, None])
                best = cost.argmin(1)
                ranked = np.sort(np.column_stack([cost, np.full(len(cost), 99.0)]), axis=1)
                parts.append([letters, np.where(letters > 0, best, len(known) - 1), ranked[:, 0], ranked[:, 1] - ranked[:, 0]])
            if parts:
                n, best, bits, lead = map(np.concatenate, zip(*parts))
                yield pa.record_batch([*(batch.column(names.index(c)) for c in names), n, pa.array(known[best], pa.string()), bits, lead], [*names, "n_letters", "best", "bits", "lead"])

    kept = documents.select(*names, "text")
    return kept.mapInArrow(run, extended(kept.schema, "n_letters long, best string, bits double, lead double"))


def identify(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add lang_pred, score and rejected to ``documents`` (without ``text``), learning from ``labelled`` (text, lang).

    ``und`` with score 0 goes to texts that are null or have no letter, and to
    all if there is nothing to learn from.  The score is the chance of the best
    language against the next, from their difference over up to 50 letters;
    rejected texts get half of it.
    """
    models = train(labelled)
    if models is None:
        return documents.drop("text").withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "rejected": F.lit(True)})
    own = cross_entropies(labelled.where("lang is not null and text is not null"), models).where("best = lang")
    bounds = {r.lang: r.bound for r in own.groupBy("lang").agg(F.percentile("bits", F.lit(KEPT_SHARE)).alias("bound")).collect()}
    bound = F.create_map(*(F.lit(x) for pair in bounds.items() for x in pair)) if bounds else F.lit(None).cast("map<string,double>")
    few = F.least(F.col("n_letters"), F.lit(50))
    rejected = F.coalesce(F.col("bits") > bound[F.col("best")] + 3 / F.sqrt(F.greatest("n_letters", F.lit(1))), F.lit(True))
    sure = 1 / (1 + F.exp(-F.least(F.col("lead") * few * float(np.log(2)), F.lit(50.0))))
    return cross_entropies(documents, models).withColumns({
        "lang_pred": F.coalesce("best", F.lit(UNKNOWN)), "rejected": rejected,
        "score": F.when(F.col("best").isNull(), 0.0).when(rejected, sure / 2).otherwise(sure),
    }).drop("n_letters", "best", "bits", "lead")


def language_predictions_job(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Languages of all documents of ``folder``, learned from those outside the held-out fold."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(documents.select("doc_id", "text"), training_texts(documents.where(~held_out(F.col("doc_id"), folds))))
    return found.select("doc_id", held_out(F.col("doc_id"), folds).alias("held_out"), "lang_pred", "score", "rejected")
