"""Quality rules over text statistics and tokeniser fertility.

A public subword vocabulary splits ordinary prose of a script into pieces of a
typical length, with few bytes it cannot spell and many different pieces.
Shouting, symbol noise, machine output and loops leave those ranges.  A text is
kept if it passes the plain rules (length, repeated passages) and its measures
lie within the bands of its script.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.word_memo import WordMemo
from tessera.llm.words import BLANKS, ByteHasher, as_text, byte_table, extended, text_chunks, windows, word_bounds

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20


class Band(NamedTuple):
    """Accepted range of each measure for one script."""

    min_letters_per_token: float  # letters alone, so that signs and digits lower it
    max_letters_per_token: float
    max_byte_share: float  # tokens that spell a single byte
    min_entropy_share: float  # entropy of the tokens, of the most that so many tokens can have
    min_with_symbols: float = 0.0  # lower fertility bound, if higher, of texts full of symbols


#: Scripts by the first byte of their characters in UTF-8; two bytes where one leads several scripts or signs.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCC), (0xE1B8, 0xE1BB)],
    "greek": [(0xCD, 0xCF), (0xE1BC, 0xE1BF)],
    "cyrillic": [(0xD0, 0xD4)],
    "semitic": [(0xD5, 0xDB)],
    "thaana": [(0xDC, 0xDF)],
    "indic": [(0xE0, 0xE1), (0xE2B0, 0xE2B7)],
    "east_asian": [(0xE3, 0xED), (0xEF, 0xEF), (0xF090, 0xF09E), (0xF0A0, 0xF0AF)],
}
#: Latin texts with this share of letters outside ASCII have a band of their own: the vocabulary splits them finely.
ACCENTED = 0.15
#: Each lower fertility bound lies below that of clean prose in the languages of the script that split most finely.
BANDS = {
    "latin": Band(1.4, 8.0, 0.10, 0.40, 1.75),
    "accented_latin": Band(0.8, 8.0, 0.30, 0.40, 1.75),
    "greek": Band(0.6, 8.0, 0.30, 0.40),
    "cyrillic": Band(1.0, 8.0, 0.30, 0.45),
    "semitic": Band(0.6, 8.0, 0.70, 0.35),
    "thaana": Band(0.4, 8.0, 1.0, 0.25),
    "indic": Band(0.25, 8.0, 1.0, 0.25),
    "east_asian": Band(0.3, 4.0, 0.95, 0.25),
    "none": Band(0.3, 8.0, 1.0, 0.0),
}
#: Symbols a word that make a text full of them.
MANY_SYMBOLS = 0.25
#: A text of n tokens may miss the lower fertility bound by this over sqrt(n), if it has letters: short texts scatter.
SLACK = 2.0
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
    "n_tokens long, letters_per_token double, byte_share double, entropy_share double"
)


def piece_vocabulary() -> str:
    """Path of the default vocabulary: a 32,000-piece model with byte fallback in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _script_table() -> np.ndarray:
    """Number of the script, or ``len(SCRIPTS)``, of a character by its first two bytes."""
    table = np.full((256, 256), len(SCRIPTS), np.int8)
    for k, ranges in enumerate(SCRIPTS.values()):
        for a, b in ranges:
            if b < 256:
                table[a : b + 1] = k
    for k, ranges in enumerate(SCRIPTS.values()):
        for a, b in ranges:
            if b >= 256:
                table.ravel()[a : b + 1] = k
    return table.ravel()


def _repeats(words: np.ndarray, size: int) -> int:
    """Words inside windows of ``size`` words that occur twice or more."""
    if len(words) <= size:
        return 0
    _, back, times = np.unique(windows(words, size), return_inverse=True, return_counts=True)
    edge = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(times[back] > 1)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + size, -1)
    return int((np.cumsum(edge) > 0).sum())


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def measure(documents: DataFrame, vocabulary: str) -> DataFrame:
    """All columns of ``documents`` but ``text``, plus the measures of each whole text (null counts as '')."""
    names = [c for c in documents.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        memo = WordMemo(lambda words: model.encode([w.decode("utf-8", "replace") for w in words], num_threads=1))
        spells = np.array([model.is_byte(k) for k in range(len(model))])
        hasher, blank, symbol = ByteHasher(), byte_table(BLANKS), byte_table(SYMBOLS)
        begins = ~byte_table(bytes(range(0x80, 0xC0)))  # bytes that begin a code point
        scripts, script_of = [*SCRIPTS, "none", "accented_latin"], _script_table()
        for batch in batches:
            parts = []
            for _, data, rows in text_chunks(as_text(batch)):
                starts, ends, at = word_bounds(data, rows, blank)
                words, raw = hasher(data, starts, ends), data.tobytes()
                tokens, sizes = memo.spread(memo(words, data, starts, ends))
                bounds = np.concatenate([[0], np.cumsum(sizes)])[at]
                n_tokens, chars = np.diff(bounds), _sums(begins[data] & ~blank[data], rows)
                kind = script_of[data.astype(np.uint16) << 8 | np.append(data[1:], np.uint8(0))]
                letters = np.stack([_sums(kind == k, rows) for k in range(len(SCRIPTS))])
                n_letters, accented = letters.sum(0), _sums((kind == 0) & (data >= 0x80), rows)
                script = np.where(n_letters > 0, letters.argmax(0), len(SCRIPTS))
                script[(script == 0) & (accented >= ACCENTED * letters[0])] = len(SCRIPTS) + 1
                owner = np.repeat(np.arange(len(rows) - 1), n_tokens)
                pairs, times = np.unique(owner * len(spells) + tokens, return_counts=True)
                spread = np.searchsorted(pairs // len(spells), np.arange(len(rows)))
                inner = np.concatenate([[0.0], np.cumsum(times * np.log2(times))])[spread]
                n = np.maximum(n_tokens, 2)
                entropy = np.where(n_tokens > 1, 1 - np.diff(inner) / (n * np.log2(n)), 0.0)
                parts.append([
                    np.diff(at), chars, _sums(symbol[data], rows),
                    np.array([_repeated_lines(raw[a:b]) for a, b in zip(rows, rows[1:])], np.int64),
                    np.array([_repeats(words[a:b], REPEAT_WINDOW) for a, b in zip(at, at[1:])], np.int64),
                    np.array(scripts, object)[script], n_tokens, n_letters / np.maximum(n_tokens, 1), _sums(spells[tokens], bounds) / np.maximum(n_tokens, 1), entropy,
                ])
            if parts:
                made = [pa.array(np.concatenate(x)) for x in zip(*parts)]
                yield pa.record_batch([*(batch.column(names.index(c)) for c in names), *made], [*names, *(m.split()[0] for m in MEASURES.split(", "))])

    kept = documents.select(*names, "text")
    return kept.mapInArrow(run, extended(kept.schema, MEASURES))


def judge(measured: DataFrame, bands: dict[str, Band] = BANDS) -> DataFrame:
    """Add ``base_failed`` (too short or repetitive) and ``kept`` (neither that nor outside its script's bands)."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    slack = F.when(F.col("script") == "none", 0.0).otherwise(SLACK / F.sqrt(F.greatest("n_tokens", F.lit(1))))
    full = F.col("n_symbols") > MANY_SYMBOLS * F.col("n_words")
    inside = F.lit(False)
    for script, band in bands.items():
        inside |= (
            (F.col("script") == script)
            & (F.col("letters_per_token") + slack >= F.when(full, max(band.min_letters_per_token, band.min_with_symbols)).otherwise(band.min_letters_per_token))
            & (F.col("letters_per_token") <= band.max_letters_per_token)
            & (F.col("byte_share") <= band.max_byte_share)
            & (F.col("entropy_share") >= band.min_entropy_share)
        )
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & inside)


def keep_good(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The documents that pass, unchanged."""
    rows = documents.select("text", F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"))
    return judge(measure(rows, vocabulary or piece_vocabulary())).where("kept").select("row.*")


def quality_rules_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Measures and verdict for every document of ``folder``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    out = judge(measure(documents, vocabulary or piece_vocabulary()))
    return out.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "script", "n_tokens", "letters_per_token", "byte_share", "entropy_share",
    )
