"""What a costly function says about words, remembered within a task.

Texts repeat their words, so tokenising each distinct word once is several
times faster than tokenising the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from tessera.llm.words import U

AT_ONCE = 5_000  # words computed together: results take far more memory before they become arrays


class WordMemo:
    """Rows of numbers by word hash; ``compute`` makes them for a list of words (bytes).

    At most about ``limit`` words stay, some 40 bytes each; beyond that the memo starts anew, which
    costs time and changes no result.
    """

    def __init__(self, compute: Callable[[list[bytes]], Sequence[Sequence[int]]], limit: int = 2_000_000):
        self.compute, self.limit = compute, limit
        self._clear()

    def _clear(self) -> None:
        self.keys, self.rows = np.zeros(0, U), np.zeros(0, np.int64)
        self.values, self.start = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Row of each word; ``start[row]:start[row + 1]`` bounds its numbers in ``values``."""
        if len(self.keys) > self.limit:
            self._clear()
        keys, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            raw = data.tobytes()
            fresh, sizes, values = first[new], [], [self.values]
            for k in range(0, len(fresh), AT_ONCE):
                made = self.compute([raw[starts[w] : ends[w]] for w in fresh[k : k + AT_ONCE]])
                sizes.append(np.fromiter(map(len, made), np.int64, len(made)))
                values.append(np.fromiter((x for row in made for x in row), np.int32, int(sizes[-1].sum())))
            self.rows = np.insert(self.rows, at[new], np.arange(len(fresh)) + len(self.keys))
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(np.concatenate(sizes))])
            self.values = np.concatenate(values)
        return self.rows[np.searchsorted(self.keys, keys)][back]

    def spread(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the given rows one after another, and how many each row has."""
        sizes = self.start[rows + 1] - self.start[rows]
        ends = np.cumsum(sizes)
        return self.values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[rows] - ends + sizes, sizes)], sizes
