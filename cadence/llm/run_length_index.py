"""A run-compressed Burrows-Wheeler index of a collection of short texts, and the long matches within it.

Suffixes that continue alike stand together in the index, and in a repetitive collection so do the bytes before them:
the transform has few runs. How far a suffix matches the one before it only has to be compared where a run begins.
Everywhere else it follows from its neighbour in the text, so match lengths are streamed along the text from there.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 0xFF  # no UTF-8 text holds this byte


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros stand behind the end."""
    words = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        words = (words[:-step] << np.uint64(8 * step)) | words[step:]
    return words[:len(data)]


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), dtype=np.uint64)
    ranks[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]), dtype=np.uint64)
    return order, ranks


class RunLengthIndex:
    """Suffix order, runs of the transform and match lengths of texts joined by separators."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(bytes([SEPARATOR]).join(texts) + bytes([SEPARATOR]), dtype=np.uint8)
        self.order, ranks = _ranked(_words(self.data))
        self.ranks, length = [ranks], 8
        while int(ranks.max()) + 1 < len(ranks):
            later = np.concatenate([ranks[length:] + np.uint64(1), np.zeros(min(length, len(ranks)), np.uint64)])
            self.order, ranks = _ranked((ranks << np.uint64(32)) | later[:len(ranks)])
            self.ranks.append(ranks)
            length *= 2
        before = self.data[self.order - 1]
        # Row 0 and the row of the whole text begin runs: neither continues the match of a row above it.
        begins = np.concatenate([[True], before[1:] != before[:-1]]) | (self.order == 0)
        begins[1:] |= self.order[:-1] == 0
        self.run_starts = np.flatnonzero(begins)

    def match_lengths(self) -> np.ndarray:
        """For each text position, how many bytes its suffix shares with the suffix before it in sorted order."""
        n, row_of = len(self.data), self.ranks[-1].astype(np.int64)
        sampled = np.append(self.order[self.run_starts] - 1, n - 1)  # where a run begins, the match in front is new
        sampled = np.unique(sampled[sampled >= 0])
        rows = row_of[sampled]
        length = np.where(rows > 0, self._common(sampled, self.order[rows - 1]), 0)
        source = np.searchsorted(sampled, np.arange(n))
        return length[source] + sampled[source] - np.arange(n)

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start of two suffixes, by the ranks of ever shorter pieces."""
        n, length = len(self.data), np.zeros(len(a), dtype=np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            ranks, x, y = self.ranks[level], a + length, b + length
            same = (x < n) & (y < n) & (ranks[np.minimum(x, n - 1)] == ranks[np.minimum(y, n - 1)])
            length += same * (8 << level)
        for _ in range(7):
            x, y = a + length, b + length
            length += (x < n) & (y < n) & (self.data[np.minimum(x, n - 1)] == self.data[np.minimum(y, n - 1)])
        return length

    def repeated(self, length: int) -> np.ndarray:
        """Text positions whose next ``length`` bytes, without a separator, also start at an earlier position."""
        matched = self.match_lengths()[self.order] >= length
        groups = np.flatnonzero(~matched)
        earliest = np.minimum.reduceat(self.order, groups)[np.cumsum(~matched) - 1]
        later = np.sort(self.order[self.order > earliest])
        ends = np.flatnonzero(self.data == SEPARATOR)
        return later[later + length <= ends[np.searchsorted(ends, later)]]
