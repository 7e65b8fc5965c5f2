"""Groups of spelling variants: rare words one letter away from a far more frequent one.

Words are one edit apart if they agree but for one inserted, deleted or replaced
letter.  A trie over the words gives every beginning a number, a trie over the
reversed words every ending.  A word is then listed under the pair (beginning,
ending) around each letter it could lose, and around each gap between letters.
Words that meet under a pair differ by exactly that letter, so the pairs find all
neighbours and nothing else, without comparing words.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import as_text
from tessera.session import scratch_path

LETTERS = r"A-Za-zÀ-ÿ"
SHORTEST = 7  # letters of the shortest word that is grouped
LEAST_COUNT = 2  # occurrences from which a word is grouped
FACTOR = 10  # times that a form is more frequent than its variants
HELD = 200_000  # words counted, or rows listed, before a task passes them on
RANGE_WORDS = 100_000  # words numbered by one task, about
SAMPLES = 32  # words drawn for each range's bound
BOUND_LETTERS = 64  # letters of a bound, at most
GAP, INNER, LETTER = 0, 1, 2  # a gap between letters; a letter whose successor is the same; any other letter


def word_counts(documents: DataFrame, letters: str = LETTERS, shortest: int = SHORTEST, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the whole texts: maximal runs of ``letters``, A-Z lower-cased, of at least ``shortest`` letters. Null texts have none."""
    find = re.compile(f"[{letters}]{{{shortest},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in as_text(batch).to_pylist():
                seen.update(find((text or "").encode().lower().decode()))  # bytes know only A-Z as capitals
                if len(seen) > HELD:
                    yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
                    seen = Counter()
        yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    counts = documents.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class TrieNumbers:
    """Numbers the nodes of a trie whose words lie in ranges between ``bounds``, each range on its own.

    Only the beginnings of a bound can occur on both sides of it.  They are
    numbered beforehand, below 0; all others belong to one range.
    """

    def __init__(self, bounds: Iterable[str]):
        self.bounds = sorted(set(bounds))
        self.common = {"": -1}
        for bound in self.bounds:
            for end in range(1, len(bound) + 1):
                self.common.setdefault(bound[:end], -1 - len(self.common))

    def range_of(self, word: str) -> int:
        return bisect_right(self.bounds, word)

    def paths(self, part: int, words: Iterable[str]) -> Iterator[list[int]]:
        """The nodes from the root to the end of each word of range ``part``; the words come in order."""
        last, path, new = "", [-1], part << 40
        for word in words:
            same = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                same += 1
            path = path[: same + 1]
            while path[-1] < 0 and len(path) <= len(word) and (node := self.common.get(word[: len(path)])):
                path.append(node)
            more = len(word) + 1 - len(path)
            path.extend(range(new, new + more))
            new += more
            last = word
            yield path


def _numbered(counts: DataFrame, ahead: TrieNumbers, behind: TrieNumbers) -> DataFrame:
    """(id, word, n, ahead, part): ids rise with the words, ``ahead`` holds the nodes of the beginnings, ``part`` the range of the reversed word."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [ahead.range_of(w) for w in batch.column(0).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(parts, pa.int32())], ["word", "n", "part"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, waiting, id = None, [], 0
        for batch in batches:
            waiting = batch.column(0).to_pylist()
            if not waiting:
                continue
            if paths is None:
                part = batch.column(2)[0].as_py()
                queue, id = [], part << 40
                paths = ahead.paths(part, iter(lambda: queue.pop(), None))
            queue.extend(reversed(waiting))
            made = [next(paths) for _ in waiting]
            ids, id = np.arange(id, id + len(waiting)), id + len(waiting)
            parts = [behind.range_of(w[::-1]) for w in waiting]
            yield pa.record_batch(
                [pa.array(ids), batch.column(0), batch.column(1), pa.array(made, pa.list_(pa.int64())), pa.array(parts, pa.int32())],
                ["id", "word", "n", "ahead", "part"],
            )

    placed = counts.mapInArrow(place, "word string, n long, part int")
    ordered = placed.repartitionById(len(ahead.bounds) + 1, "part").sortWithinPartitions("word")
    return ordered.mapInArrow(number, "id long, word string, n long, ahead array<long>, part int")


def _pairs(numbered: DataFrame, behind: TrieNumbers) -> DataFrame:
    """(ahead, behind, id, n, kind) for each letter and each gap of each word."""
    names = ["ahead", "behind", "id", "n", "kind"]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = None
        for batch in batches:
            words = [w[::-1] for w in batch.column(1).to_pylist()]
            if not words:
                continue
            if paths is None:
                queue = []
                paths = behind.paths(batch.column(4)[0].as_py(), iter(lambda: queue.pop(), None))
            queue.extend(reversed(words))
            before, after, kinds, sizes, first = [], [], [], [], 0
            for k, (word, begun) in enumerate(zip(words, batch.column(3).to_pylist())):
                ended = next(paths)[::-1]
                before += begun[:-1] + begun
                after += ended[1:] + ended
                kinds += [*[LETTER][: len(word)], *(INNER if a == b else LETTER for a, b in zip(word, word[1:]))][::-1]
                kinds += [GAP] * len(begun)
                sizes.append(2 * len(word) + 1)
                if len(kinds) > HELD or k == len(words) - 1:
                    ids, n = (np.repeat(batch.column(c).to_numpy()[first : k + 1], sizes) for c in (0, 2))
                    yield pa.record_batch([pa.array(before, pa.int64()), pa.array(after, pa.int64()), pa.array(ids), pa.array(n), pa.array(kinds, pa.int8())], names)
                    before, after, kinds, sizes, first = [], [], [], [], k + 1

    ordered = numbered.repartitionById(len(behind.bounds) + 1, "part").sortWithinPartitions(F.reverse("word"))
    return ordered.select("id", "word", "n", "ahead", "part").mapInArrow(pair, "ahead long, behind long, id long, n long, kind byte")


def _best_other(group: np.ndarray, n: np.ndarray, id: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, second, rows of each group): the two rows of largest ``n``, then least ``id``, -1 where there are too few."""
    order = np.lexsort((id, -n, group))
    size = np.bincount(group, minlength=groups)
    at = np.cumsum(size) - size
    ranked = np.append(order, [-1, -1])
    return np.where(size > 0, ranked[at], -1), np.where(size > 1, ranked[at + 1], -1), size


def _meet(ahead: np.ndarray, behind: np.ndarray, id: np.ndarray, n: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, ...]:
    """(id, n_near, near_n, near_id) of the rows that meet others under their pair, which are sorted by pair."""
    new = np.append(True, (ahead[1:] != ahead[:-1]) | (behind[1:] != behind[:-1]))
    group = np.cumsum(new) - 1
    shared = np.bincount(group)[group] > 1
    id, n, kind = id[shared], n[shared], kind[shared]
    group = np.cumsum(new[shared]) - 1
    groups = int(group[-1]) + 1 if len(group) else 0
    letter, last, gap = np.flatnonzero(kind != GAP), np.flatnonzero(kind == LETTER), np.flatnonzero(kind == GAP)
    first, second, letters = _best_other(group[letter], n[letter], id[letter], groups)
    longer, _, lasts = _best_other(group[last], n[last], id[last], groups)
    shorter = np.full(groups, -1)
    shorter[group[gap]] = gap
    # A word that lost a letter meets those with another letter there, and the word without it.
    own = first[group[letter]] == np.arange(len(letter))
    other = np.where(own, second[group[letter]], first[group[letter]])
    replaced = np.full(len(id), -1)
    replaced[letter] = np.where(other < 0, -1, np.append(letter, -1)[other])
    changed = np.full(len(id), -1)
    changed[last] = shorter[group[last]]
    changed[gap] = np.where(longer[group[gap]] < 0, -1, np.append(last, -1)[longer[group[gap]]])
    count = (changed >= 0).astype(np.int64)
    count[gap] = lasts[group[gap]]
    count[letter] += letters[group[letter]] - 1
    n_of, id_of = np.append(n, -1), np.append(id, np.iinfo(np.int64).max)
    better = (n_of[changed] > n_of[replaced]) | ((n_of[changed] == n_of[replaced]) & (id_of[changed] < id_of[replaced]))
    best = np.where(better, changed, replaced)
    some = count > 0
    return id[some], count[some], n_of[best][some], id_of[best][some]


def _neighbours(pairs: DataFrame) -> DataFrame:
    """(id, n_near, best): how many words are near each word that has any, and the most frequent, as (-n, id).

    The words of one pair differ in one letter, so there are no more of them than the alphabet has letters.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [c.to_numpy() for c in batch.columns]
            if held is not None:
                rows = [np.concatenate(c) for c in zip(held, rows)]
            if not len(rows[0]):
                continue
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))  # the last pair may go on
            cut = int(last[-1]) + 1 if len(last) else 0
            held = [c[cut:] for c in rows]
            if cut:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in _meet(*(c[:cut] for c in rows))], names)
        if held is not None:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in _meet(*held)], names)

    names = ["id", "n_near", "near_n", "near_id"]
    ordered = pairs.repartition("ahead", "behind").sortWithinPartitions("ahead", "behind")
    found = ordered.mapInArrow(meet, "id long, n_near long, near_n long, near_id long")
    best = F.struct((-F.col("near_n")).alias("less"), F.col("near_id").alias("id"))
    return found.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min(best).alias("best"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _roots(forms: DataFrame) -> DataFrame:
    """(id, root): where each chain of forms ends. Counts grow at least tenfold at each step, so chains are short."""
    chains = _stored(forms.select("id", F.col("form_id").alias("root")), "spelling-chains")
    while True:
        ahead = chains.select(F.col("id").alias("at"), F.col("root").alias("next"))
        longer = chains.join(ahead, chains["root"] == ahead["at"], "left")
        if longer.where("next IS NOT NULL").isEmpty():
            return chains
        chains = _stored(longer.select("id", F.coalesce("next", "root").alias("root")), "spelling-chains")


def spelling_variants(counts: DataFrame, factor: int = FACTOR) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of distinct words and their counts (word string, n long).

    A word's form is the most frequent of the words one edit away (ties: the
    first in code-point order) if it occurs at least ``factor`` times as often,
    else null.  The root is where the chain of forms ends, the word itself if it
    has no form.  ``n_near`` counts the words one edit away, 0 if there are none.
    Null words are left out; repeated words must have been counted together.
    """
    counts = _stored(counts.select("word", F.col("n").cast("long")).where("word IS NOT NULL"), "spelling-counts")
    ranges = -(-counts.count() // RANGE_WORDS)
    drawn = counts.orderBy(F.xxhash64("word"), "word").limit(SAMPLES * ranges).select(F.left("word", F.lit(BOUND_LETTERS)), F.left(F.reverse("word"), F.lit(BOUND_LETTERS)))
    ahead, behind = (TrieNumbers(sorted(words)[SAMPLES // 2 :: SAMPLES][1:]) for words in (list(zip(*drawn.collect())) or [(), ()]))
    numbered = _stored(_numbered(counts, ahead, behind), "spelling-numbered")
    found = _stored(_neighbours(_pairs(numbered, behind)).join(numbered.select("id", "n"), "id"), "spelling-neighbours")
    forms = found.where(-F.col("best.less") >= factor * F.col("n")).select("id", F.col("best.id").alias("form_id"), (-F.col("best.less")).alias("form_n"))
    roots = _roots(forms)
    name = lambda key, word: numbered.select(F.col("id").alias(key), F.col("word").alias(word))
    named = forms.join(roots, "id").join(name("form_id", "form"), "form_id").join(name("root", "root_word"), "root")
    out = numbered.select("id", "word", "n").join(found.select("id", "n_near"), "id", "left").join(named.select("id", "form", "form_n", "root_word"), "id", "left")
    return out.select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def document_spelling_variants(documents: DataFrame) -> DataFrame:
    """Spelling variants among the words of all ``documents``; other columns than ``text`` are ignored."""
    return spelling_variants(word_counts(documents))
