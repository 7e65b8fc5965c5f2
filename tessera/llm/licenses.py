"""Find short license notices in texts, exactly and with a few wrong letters.

A notice of which at most k letters differ, cut into k + 1 parts, has at least
one part unharmed.  So the parts are searched as they are, and only around a
hit does the regex library match the whole notice with bounded errors.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import as_text

#: Phrases that name a license by themselves, matched word for word.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
#: Short notices in common use, in lower-case words, matched with errors; what follows "=" must stand as it is.
NOTICES = {
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy", "under the mit license"),
    "apache-2": ("licensed under the apache license version =2 0", "apache license version =2"),
    "gpl": ("gnu general public license",),
    "lgpl": ("gnu lesser general public license",),
    "bsd": ("redistribution and use in source and binary forms", "under the bsd license"),
    "mpl-2": ("mozilla public license",),
    "cc-by": ("licensed under a creative commons attribution",),
    "cc-by-nc": ("licensed under cc by nc 4 0", "creative commons attribution noncommercial"),
    "cc-by-sa": ("licensed under cc by sa 4 0", "creative commons attribution sharealike"),
    "public-domain": ("dedicated to the public domain",),
}
LETTERS_PER_ERROR = 12  # a notice may have one wrong letter for each so many


def word_table() -> bytes:
    """Byte translation that lower-cases words and blanks all else: words are runs of letters, digits and non-ASCII characters."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for c in b"0123456789abcdefghijklmnopqrstuvwxyz":
        table[c] = c
    for c in range(65, 91):
        table[c] = c + 32
    return bytes(table)


class Notice:
    """One notice with its exact parts and its bounded-error pattern."""

    def __init__(self, label: str, text: str):
        import regex

        loose, _, fixed = text.partition("=")
        self.label, self.text = label, (loose + fixed).encode()
        self.errors = len(self.text) // LETTERS_PER_ERROR
        cuts = [len(self.text) * k // (self.errors + 1) for k in range(self.errors + 2)]
        self.parts = [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(b"(?b)(?<![^ ])(?:%s){e<=%d}%s(?![^ ])" % (regex.escape(loose.encode(), literal_spaces=True), self.errors, fixed.encode()))

    def find(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, errors) of each place, found from the parts that stand in ``text``."""
        near = []
        for shift, part in self.parts:
            at = text.find(part)
            while at >= 0:
                near.append(at - shift)
                at = text.find(part, at + 1)
        done = -len(self.text)
        for at in sorted(near):
            if at < done:
                continue
            found = self.pattern.search(text, max(0, at - self.errors), min(len(text), at + len(self.text) + 2 * self.errors))
            if found and found.start() >= done:
                yield found.start(), found.end(), sum(found.fuzzy_counts)
                done = found.end()


def find_notices(documents: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """(doc_id, n_words, places) for each document; a place is (label, exact, start, end, errors), in words from 0, end exclusive.

    ``exact`` marks phrases matched word for word; they are all listed, also
    where they lie within a notice.  Of notices that overlap, the one with the
    fewest errors counts.  Null texts count as ''.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = word_table(), [Notice(label, text) for label, texts in notices.items() for text in texts]
        exact = [(label, b" %s " % text.encode()) for label, text in phrases.items()]
        for batch in batches:
            counts, places = [], []
            for value in as_text(batch):
                raw = value.as_buffer()
                words = bytes(raw).translate(table).split() if raw is not None else []
                text, found = b" ".join(words), []
                padded = b" %s " % text
                for label, phrase in exact:
                    at = padded.find(phrase)
                    while at >= 0:
                        first = padded.count(b" ", 0, at)
                        found.append({"label": label, "exact": True, "start": first, "end": first + phrase.count(b" ") - 1, "errors": 0})
                        at = padded.find(phrase, at + 1)
                near = sorted((errors, start - end, start, end, notice.label) for notice in known for start, end, errors in notice.find(text))
                taken = bytearray(len(text) if near else 0)
                for errors, _, start, end, label in near:
                    if 1 not in taken[start:end]:
                        taken[start:end] = b"\1" * (end - start)
                        first = text.count(b" ", 0, start)
                        found.append({"label": label, "exact": False, "start": first, "end": first + text.count(b" ", start, end) + 1, "errors": errors})
                counts.append(len(words))
                places.append(found)
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(places, kind)], ["doc_id", "n_words", "places"])

    kind = pa.list_(pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int64())]))
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, places array<struct<label string, exact boolean, start long, end long, errors long>>"
    )


def license_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document of ``folder``; score is 1 for an exact phrase, else less by the errors of the best notice."""
    found = find_notices(spark.read.parquet(f"{folder}/documents.parquet"))
    exact = F.filter("places", lambda p: p["exact"])
    labels = lambda places: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))))
    sure = F.transform("places", lambda p: 1 - p["errors"] / (p["errors"] + 4.0 * (p["end"] - p["start"])))
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda p: p["start"])).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"), "places",
    )
