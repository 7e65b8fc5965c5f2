"""Pack tokenised documents into sequences of equal attention cost with almost no padding.

Each task tokenises its documents and packs them block by block.  Whole
sequences are cut off long documents first.  The rest is assigned in descending
order of length to the cheapest sequence with room for it, where a piece of n
tokens costs n + n^2 / capacity: the linear layers and the attention within the
piece.  A piece that fits nowhere is cut to fill the sequence with most room, so
a block wastes less than one sequence.  Nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.word_memo import WordMemo
from tessera.llm.words import BLANKS, ByteHasher, as_text, byte_table, text_chunks

CAPACITY = 1024
BLOCK_TOKENS = 2_000_000
CHUNK = 1 << 18  # bytes of text tokenised together; the arrays for it take some fifty times as much
#: White space beyond ASCII: the tokeniser joins it with blanks beside it, so such texts are encoded whole.
WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def byte_vocabulary() -> str:
    """Path of the default tokeniser: 50,257 byte-level pieces, in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def assign(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of a block of documents, by their lengths."""
    pieces, n = [], 0
    for d in np.flatnonzero(lengths >= capacity):
        for k in range(lengths[d] // capacity):
            pieces.append((int(d), k * capacity, capacity, n, 0))
            n += 1
    rest = lengths % capacity
    room = np.full(-(-int(rest.sum()) // capacity), capacity)
    cost = np.zeros(len(room))
    for d in np.argsort(-rest, kind="stable")[: np.count_nonzero(rest)]:
        start, left = int(lengths[d] - rest[d]), int(rest[d])
        while left:
            fits = room >= left
            to = int(np.where(fits, cost, np.inf).argmin() if fits.any() else room.argmax())
            size = min(left, int(room[to]))
            pieces.append((int(d), start, size, n + to, capacity - int(room[to])))
            room[to] -= size
            cost[to] += size + size * size / capacity
            start, left = start + size, left - size
    return pieces


class Tokens:
    """Token ids of text columns; each run of blanks with the word after it is encoded once and remembered.

    The tokeniser never joins a word with the blanks, or a letter or digit with
    the stop or comma, that follow it, so the ids of a text are those of its parts.
    """

    def __init__(self, vocabulary: str, end: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model, self.end = Tokenizer.from_file(vocabulary), end
        self.memo = WordMemo(lambda parts: self._encode([p.decode("utf-8", "replace") for p in parts]))
        self.hasher, self.blank = ByteHasher(), byte_table(BLANKS)
        self.stop, self.plain = byte_table(b".,"), byte_table(bytes([*range(48, 58), *range(65, 91), *range(97, 123)]))

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, bounds of the rows' ids): each text's ids and one end."""
        wide = pc.match_substring_regex(texts.fill_null(""), WIDE_SPACE).to_numpy(zero_copy_only=False)
        for first, data, rows in text_chunks(texts, CHUNK):
            blank = self.blank[data]
            begins = np.zeros(len(data) + 1, bool)
            begins[1:-1] = (blank[1:] & ~blank[:-1]) | (self.stop[data[1:]] & self.plain[data[:-1]])
            begins[rows] = True
            starts = np.flatnonzero(begins[:-1])
            ends = np.append(starts[1:], len(data))[: len(starts)]
            ids, sizes = self.memo.spread(self.memo(self.hasher(data, starts, ends), data, starts, ends))
            at = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, rows)]
            odd = np.flatnonzero(wide[first : first + len(rows) - 1])
            if len(odd):
                parts = [ids[a:b] for a, b in zip(at, at[1:])]
                for k, own in zip(odd, self._encode([texts[first + int(k)].as_py() for k in odd])):
                    parts[k] = np.array(own, np.int32)
                ids, at = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            bounds = at + np.arange(len(at))
            out = np.full(bounds[-1], self.end, np.uint32)
            out[np.arange(len(ids)) + np.repeat(np.arange(len(at) - 1), np.diff(at))] = ids
            yield first, out, bounds


def pack(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY, end: int = 0, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece: doc_id, start, length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset.

    Null texts count as ''; every document ends with the id ``end``, so each has
    a piece.  Repeated rows are packed each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, first_sequence = Tokens(vocabulary, end), TaskContext.get().partitionId() << 33
        keys, waiting, n = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal first_sequence
            owners = [k for part in keys for k in part]
            ids = np.concatenate([x for x, _ in waiting])
            lengths = np.concatenate([np.diff(b) for _, b in waiting])
            begin = np.concatenate([[0], np.cumsum(lengths)])
            doc, start, size, sequence, offset = np.array(assign(lengths, capacity), np.int64).T
            at = begin[doc] + start
            columns = [
                pa.array([owners[d] for d in doc], pa.int64()), start, size, pa.array([ids[a : a + s].tobytes() for a, s in zip(at, size)], pa.binary()),
                lengths[doc], sequence + first_sequence, offset,
            ]
            first_sequence += int(sequence.max()) + 1
            return pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            owner = batch.column(0).to_pylist()
            for first, ids, bounds in tokens(as_text(batch)):
                keys.append(owner[first : first + len(bounds) - 1])
                waiting.append((ids, bounds))
                n += len(ids)
                if n >= block_tokens:
                    yield packed()
                    keys, waiting, n = [], [], 0
        if n:
            yield packed()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packed_sequences_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Pieces of all documents of ``folder``, with a checksum of their ids."""
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary or byte_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
