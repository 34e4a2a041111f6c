"""Restores disguised words (``1d10t``, ``s t u p i d``, ``mooorooon``) as a noisy channel would be decoded.

Each character of a suspicious stretch may stand for itself, for a letter it resembles, for nothing (a
separator), or for a repetition of the letter before. These choices form a lattice, and the path that
a character model of the corpus finds likeliest, less what each change costs, is the restored word.
A stretch of single characters may hold many words; the path through it also chooses where they end.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.word_hashes import text_blocks
from flightlens.llm.worker_memory import gives_back_memory

#: Letters that a character is used for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e",
}
SEPARATORS = " .-_*~'"
#: Costs in natural-log units; a changed character must make the word that much likelier.
SUBSTITUTED, SKIPPED, REPEATED = 1.0, 0.3, 0.5
#: What a word costs that isn't in the lexicon, besides its letters, and the most characters read as one word of a stretch.
UNKNOWN, LONGEST = 5.0, 40

#: Punctuation that ends a sentence rather than a word.
_CLOSING = " .,;:!?"
_LEET = "0-9@$!|+€"
#: A letter before or after any look-alike or separator, or a letter three times.
_SUSPICIOUS = re.compile(rf"[^\W\d_].*[{_LEET}.\-_*~']|[{_LEET}.\-_*~'].*[^\W\d_]|([^\W\d_])\1\1", re.S)
#: Single characters with a space between, and the whole stretch of them.
_SPACED, _STRETCH = re.compile(r" \S \S \S "), re.compile(r"(?<=\s)(?:\S ){3,}\S(?=\s)")
#: Classes of the character model: 0 is a word's edge, 1 to 26 are a to z, 27 is any other letter.
CLASSES = 28
#: Decoding paths by their last letter: the cost, and the word so far as its last letter and what stands before it.
Paths = dict[str, tuple[float, tuple]]
_START: Paths = {"": (0.0, ())}
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = 27


def letter_pairs(documents: DataFrame, text: str = "text") -> np.ndarray:
    """How often each character class follows each other in all texts; a table of fixed size."""

    @gives_back_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                classes = _CLASS[np.frombuffer("\n".join(t or "" for t in block.column("text").to_pylist()).encode(), np.uint8)]
                total += np.bincount(classes[:-1] * CLASSES + classes[1:], minlength=CLASSES * CLASSES)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    out = np.zeros(CLASSES * CLASSES, np.int64)
    counted = documents.select(documents[text].alias("text")).mapInArrow(count, "pair long, n long")
    for row in counted.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        out[row["pair"]] = row["n"]
    return out.reshape(CLASSES, CLASSES)


class Restorer:
    """Viterbi decoding of suspicious stretches under a character model."""

    def __init__(self, pairs: np.ndarray, lexicon: dict[str, float] | None = None) -> None:
        """``lexicon`` has the cost of each known word, the negative logarithm of its share."""
        smoothed = pairs + 0.5
        self._cost = (-np.log(smoothed / smoothed.sum(axis=1, keepdims=True))).tolist()
        self._lexicon = lexicon or {}

    def restored(self, word: str) -> str:
        """The likeliest reading of a lower-cased word that looks disguised; empty for any other."""
        bare = word.rstrip(_CLOSING)
        return self._decode(bare) if _SUSPICIOUS.search(bare) else ""

    def spaced_words(self, text: str) -> list[str]:
        """The likeliest words in each stretch of single characters in a lower-cased text; a short stretch also as one word."""
        padded = f" {text} "
        found: list[str] = []
        for match in _STRETCH.finditer(padded) if _SPACED.search(padded) else ():
            seen = match[0].rstrip(_CLOSING).replace(" ", "")
            found += self._words(seen)
            if len(seen) <= LONGEST:
                found.append(self._decode(seen))
        return found

    def _words(self, seen: str) -> list[str]:
        """The words that a stretch without spaces most likely consists of."""
        best = [(0.0, 0, "")] + [(math.inf, 0, "")] * len(seen)  # by where a word ends: cost, where it starts, its reading
        for start in range(len(seen)):
            paths = _START
            for end in range(start + 1, min(start + LONGEST, len(seen)) + 1):
                paths = self._after(paths, seen[end - 1])
                cost, word = self._likeliest(paths)
                plain = seen[start:end]
                options = [(cost + UNKNOWN, word), (self._lexicon.get(word, math.inf) + SUBSTITUTED, word), (self._lexicon.get(plain, math.inf), plain)]
                cost, word = min(options)
                if best[start][0] + cost < best[end][0]:
                    best[end] = best[start][0] + cost, start, word
        words, end = [], len(seen)
        while end:
            _, end, word = best[end]
            words.append(word)
        return words[::-1]

    def _decode(self, seen: str) -> str:
        paths = _START
        for character in seen:
            paths = self._after(paths, character)
        return self._likeliest(paths)[1]

    def _likeliest(self, paths: Paths) -> tuple[float, str]:
        cost, _, word = min((cost + self._cost[_class(last)][0], last, word) for last, (cost, word) in paths.items())
        letters = []
        while word:
            word, letter = word
            letters.append(letter)
        return cost, "".join(reversed(letters))

    def _after(self, paths: Paths, character: str) -> Paths:
        """The best paths after one more character."""
        following: Paths = {}

        def offer(last: str, cost: float, word: tuple) -> None:
            if cost < following.get(last, (math.inf, ()))[0]:
                following[last] = cost, word

        letters = [(character, 0.0)] if character.isalpha() else [(x, SUBSTITUTED) for x in LOOKALIKES.get(character, "")]
        for last, (cost, word) in paths.items():
            if character in SEPARATORS:
                offer(last, cost + SKIPPED, word)
                continue
            if character == last:
                offer(last, cost + REPEATED, word)
            for letter, change in letters:
                offer(letter, cost + change + self._cost[_class(last)][_class(letter)], (word, letter))
            if not letters:
                offer(last, cost + 2 * SUBSTITUTED, word)
        return following


def _class(letter: str) -> int:
    return 0 if not letter else ord(letter) - 96 if "a" <= letter <= "z" else 27
