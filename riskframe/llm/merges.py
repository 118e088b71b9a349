"""Byte-pair merges for many words at once.

The symbols of all words lie in one flat array.  In each round every word looks
up its neighbouring pairs, finds the best ranked one, and merges it wherever it
occurs, from the left; then the array is closed up.  A word is done when
none of its pairs can be merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

NONE = np.iinfo(np.int64).max


class MergeTable:
    """Which pairs of symbols merge, in which order of preference, and into what.

    ``merges`` lists (left, right, rank, result); a lower rank merges first.  Results
    in ``one_by_one`` can at once take part in a merge of the same or a lower rank,
    so only the first pair of a word that gives one is merged in a round.
    """

    def __init__(self, merges: np.ndarray, symbols: int, one_by_one: np.ndarray | None = None):
        left, right, rank, result = merges.T.astype(np.int64)
        order = np.argsort(left * symbols + right)
        self.symbols = symbols
        self.keys = (left * symbols + right)[order]
        self.ranks, self.results = rank[order], result[order]
        self.one_by_one = np.zeros(symbols, dtype=bool)
        if one_by_one is not None:
            self.one_by_one[one_by_one] = True

    def _look_up(self, symbols: np.ndarray, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of the pairs that begin at the places ``at``; a word's last symbol begins none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] * self.symbols + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        pair = (self.keys[found] == key) & (words[at] == words[after]) & (at != after)
        return np.where(pair, self.ranks[found], NONE), self.results[found]

    def merge(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged symbols and the word of each; ``words`` never decreases and stays in order."""
        symbols, words = symbols.astype(np.int64), words.astype(np.int64)
        rank, result = self._look_up(symbols, words, np.arange(len(symbols)))
        done = []
        while len(symbols):
            first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            best = np.minimum.reduceat(rank, first)
            best = np.repeat(best, np.diff(np.append(first, len(words))))
            finished = best == NONE
            done.append((symbols[finished], words[finished]))

            merging = self._leftmost(np.flatnonzero((rank == best) & ~finished), words, result)
            symbols[merging] = result[merging]
            kept = ~finished
            kept[merging + 1] = False
            place = (np.cumsum(kept) - 1)[merging]
            symbols, words, rank, result = symbols[kept], words[kept], rank[kept], result[kept]
            # Only pairs with a new symbol have changed.
            changed = np.concatenate([place, place[place > 0] - 1])
            if len(changed):
                rank[changed], result[changed] = self._look_up(symbols, words, changed)
        if not done:
            return symbols, words
        symbols, words = (np.concatenate(parts) for parts in zip(*done, strict=True))
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def _leftmost(self, merging: np.ndarray, words: np.ndarray, result: np.ndarray) -> np.ndarray:
        """Of places whose pairs overlap, every second one from the left; of those to merge singly, a word's first."""
        beside = np.diff(merging, prepend=-2) == 1
        if beside.any():
            i = np.arange(len(merging))
            run = np.maximum.accumulate(np.where(beside, 0, i))
            merging = merging[(i - run) % 2 == 0]
        singly = self.one_by_one[result[merging]]
        if singly.any():
            again = np.diff(words[merging], prepend=-1) == 0
            merging = merging[~(singly & again)]
        return merging


class Recent:
    """Encoded strings kept from batch to batch; when there are many, those not used lately go."""

    def __init__(self, most: int = 250_000, most_characters: int = 5_000_000):
        self.most, self.most_characters = most, most_characters
        self.now: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.characters = 0

    def missing(self, strings: set[str]) -> list[str]:
        """Those that aren't known; the others can be looked up in ``now`` until the next call."""
        if len(self.now) > self.most or self.characters > self.most_characters:
            self.now, self.before, self.characters = {}, self.now, 0
        unseen = strings.difference(self.now)
        known = unseen.intersection(self.before)
        self.add({s: self.before[s] for s in known})
        return list(unseen - known)

    def add(self, encoded: dict[str, bytes]) -> None:
        self.now |= encoded
        self.characters += sum(map(len, encoded))


def slices(texts: list[str], most: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in their order, in lists of at most so many characters or of one longer text."""
    ends = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield texts[start:stop]
        start = stop
