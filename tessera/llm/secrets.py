"""Secrets in texts: strings of a known form, and strings that are too new to be words.

Passwords and keys have no form in common, but they are random.  Where a text
gives a value to something with a sensitive name, the value is compressed after
the surrounding text, with a dictionary of words and identifiers at hand.  What
then adds almost as many bytes as it is long was neither in the text nor is it
made of known words: it is reported.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import as_text, extended

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LEAST_VALUE = 6  # characters of an assigned value
NAMES = r"pass(?:word|wd|phrase|code)|pwd|secret|token|key|auth|bearer|credential|signature|salt|cookie"
# A sensitive name, what separates it from its value, and the value; bounded, so that long runs cost no more than their length.
SENSITIVE = rf"""(?:(?:{NAMES})[\w-]{{0,30}}["'\]]?\x20{{0,3}}(?::=|=>|==?|:)\x20{{0,3}}(?:bearer\x20|basic\x20)?|bearer\x20)["'`]?([^\s"'`<>(){{}}\[\],;$]{{10,}})"""
CONTEXT = 200  # characters on either side that a value is compared with
NOVELTY = 0.88  # bytes added per byte of the value from which it is reported
LEVEL = 19
SPANS = "array<struct<kind string, start long, end long, novelty double>>"


def identifier_dictionary(vocabulary: str | None = None) -> bytes:
    """The words of a public byte-level vocabulary, the most frequent last (where references are shortest)."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    return "\n".join(sorted((w for w in ids if len(w) > 3), key=ids.get, reverse=True)).replace("Ġ", " ").encode()


class Novelty:
    """Bytes that a value adds to its compressed surroundings, per byte of its own."""

    def __init__(self, dictionary: bytes):
        import zstandard

        words = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        self.compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False).compress
        self.lead = dictionary[-CONTEXT:]  # zstandard leaves very short texts as they are

    def __call__(self, around: str, value: str) -> float:
        known, new = self.lead + around.encode(), value.encode()
        return (len(self.compress(known + new)) - len(self.compress(known))) / len(new)


def _known_forms(text: str, assign: re.Pattern, access: re.Pattern, hexadecimal: re.Pattern) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of the strings of a known form; each kind is searched on its own."""
    for found in assign.finditer(text):
        if found.end(1) - found.start(1) >= LEAST_VALUE:
            yield found.start(), 0, found.end()
    for kind, pattern in ((1, access), (2, hexadecimal)):
        for found in pattern.finditer(text):
            yield found.start(), kind, found.end()


def find_secrets(documents: DataFrame, vocabulary: str | None = None, novelty: float = NOVELTY) -> DataFrame:
    """All columns of ``documents`` but ``text``, plus ``secrets``: kind, start, end and novelty of each, by start.

    Positions are code points of the whole text, ends exclusive.  Strings of a
    known form may overlap and have no novelty; novel values that overlap one are
    left out.  Null texts count as ''; repeated rows are each searched.  A column
    of the input that is called ``secrets`` is replaced.
    """
    names = [c for c in documents.columns if c not in ("text", "secrets")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        either = re.ASCII | re.IGNORECASE
        forms = re.compile(ASSIGN, either), re.compile(ACCESS), re.compile(HEX)
        sensitive, measure = re.compile(SENSITIVE, either), Novelty(identifier_dictionary(vocabulary))
        for batch in batches:
            rows = []
            for text in as_text(batch).to_pylist():
                text = text or ""
                found = sorted(_known_forms(text, *forms))
                spans = [(start, kind, end, None) for start, kind, end in found]
                after = 0  # of the known forms, the first that may reach beyond the value
                for value in sensitive.finditer(text):
                    start, end = value.span(1)
                    while after < len(found) and found[after][2] <= start:
                        after += 1
                    if any(a < end and b > start for a, _, b in found[after : after + len(KINDS)]):
                        continue
                    new = measure(text[max(0, value.start() - CONTEXT) : start] + text[end : end + CONTEXT], value[1])
                    if new >= novelty:
                        spans.append((start, 3, end, new))
                rows.append([{"kind": KINDS[kind], "start": a, "end": b, "novelty": new} for a, kind, b, new in sorted(spans, key=lambda s: s[:2])])
            yield pa.record_batch([*(batch.column(names.index(c)) for c in names), pa.array(rows, kind_type)], [*names, "secrets"])

    kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("novelty", pa.float64())]))
    kept = documents.select(*(F.col(f"`{c}`") for c in names), "text")
    return kept.mapInArrow(run, extended(kept.schema, f"secrets {SPANS}"))


def document_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the positions of known forms, for every document of ``folder``."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long"), "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), count("novel"),
    )
