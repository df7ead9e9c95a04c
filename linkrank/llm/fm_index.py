"""A full-text index over a list of words, and a search for all words one error away.

The words are laid end to end behind delimiters.  The index (Ferragina and Manzini's)
holds, for every place in the order of all suffixes, how often each letter stands before
an earlier suffix.  With that, the range of suffixes that begin with a pattern shrinks
to the range for one more letter on the left in constant time, for all searched words
at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from linkrank.llm.suffixes import suffix_array

DELIMITER = 1


def _letters(words: list[str], around: str = "") -> np.ndarray:
    """The letters of Latin-1 words in a row, each with ``around`` before it, and after the last."""
    return np.frombuffer((around + around.join(words) + around).encode("latin-1"), np.uint8)


class WordIndex:
    """Ranges of suffixes over distinct words; words may hold any Latin-1 letters but ``#``."""

    def __init__(self, words: list[str], letters: np.ndarray):
        """``letters`` are all letters that words or searched words have, in order."""
        self.code = np.zeros(256, np.uint8)
        self.code[letters] = np.arange(2, len(letters) + 2)
        self.code[ord("#")] = DELIMITER
        text = self.code[_letters(words, "#")]
        order, _ = suffix_array(text, max(map(len, words), default=0) + 3)
        sizes = np.bincount(text, minlength=len(letters) + 2)
        self.first = np.cumsum(sizes) - sizes
        self.before = np.zeros((len(text) + 1, len(sizes)), np.int32)
        np.cumsum(text[order - 1][:, None] == np.arange(len(sizes)), axis=0, out=self.before[1:])
        self.word_at = np.searchsorted(np.flatnonzero(text == DELIMITER), order[: sizes[DELIMITER]])

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of each pattern with one more letter on its left; empty where no word has it."""
        return self.first[letter] + self.before[low, letter], self.first[letter] + self.before[high, letter]


@dataclass
class _Ranges:
    """Patterns on their way: the searched word, its letters still to match, and the range of suffixes."""

    word: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def pick(self, which: np.ndarray) -> _Ranges:
        return _Ranges(self.word[which], self.left[which], self.low[which], self.high[which])

    @staticmethod
    def joined(parts: list[_Ranges]) -> _Ranges:
        return _Ranges(*[np.concatenate([getattr(p, name) for p in parts]) for name in ("word", "left", "low", "high")])


def one_error_away(indexed: list[str], searched: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (number in ``searched``, number in ``indexed``) of words that differ by one letter.

    One letter is inserted, deleted or replaced, to the left of the last ``exact[i]`` letters
    of ``searched[i]``, which match exactly.  ``indexed`` holds distinct words.  Each pair comes
    once: an error inside a run of one letter counts at the run's left end only.
    """
    if not indexed or not searched:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = _letters(searched)
    index = WordIndex(indexed, np.unique(np.concatenate((text, _letters(indexed)))))
    text = index.code[text].astype(np.int64)
    sizes = np.array([len(w) for w in searched])
    start = np.cumsum(sizes) - sizes

    def letter(at: _Ranges, back: int = 1) -> np.ndarray:
        """The letter to match next, or the one ``back`` steps on; 0 beyond the word's beginning."""
        return np.where(at.left >= back, text[np.maximum(start[at.word] + at.left - back, 0)], 0)

    def step(at: _Ranges) -> _Ranges:
        low, high = index.extend(at.low, at.high, letter(at))
        return _Ranges(at.word, at.left - 1, low, high).pick(low < high)

    count, last = len(searched), index.first[DELIMITER + 1 : DELIMITER + 2]
    right = _Ranges(np.arange(count), sizes, np.full(count, index.first[DELIMITER]), np.full(count, last[0] if len(last) else 0))
    wrong, waiting = right.pick(np.zeros(0, np.int64)), right.pick(np.zeros(0, np.int64))
    found = []
    while len(right.word) or len(wrong.word):
        open = sizes[right.word] - right.left >= exact[right.word]
        here = right.pick(open)
        # One row of counts for each pattern holds the ranges for every letter on its left.
        more = index.before[here.high] - index.before[here.low]
        more[:, : DELIMITER + 1] = 0
        at, put = np.nonzero(more)
        due = letter(here)
        at, put = at[put != due[at]], put[put != due[at]]
        low = index.first[put] + index.before[here.low[at], put]
        inserted = _Ranges(here.word[at], here.left[at], low, low + more[at, put])
        replaced = _Ranges(inserted.word, inserted.left - 1, inserted.low, inserted.high).pick(inserted.left > 0)
        deleted = _Ranges(here.word, here.left - 1, here.low, here.high).pick(
            (here.left > 0) & (letter(here, 2) != due) & (sizes[here.word] > 1)
        )
        wrong = _Ranges.joined([wrong, inserted, replaced, deleted])
        ended = wrong.left == 0
        whole = wrong.pick(ended)
        low, high = index.extend(whole.low, whole.high, np.full(len(whole.word), DELIMITER))
        found.append((whole.word[low < high], index.word_at[low[low < high]]))
        wrong, right = step(wrong.pick(~ended)), step(right.pick(right.left > 0))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])
