"""A suffix automaton over words, to find the passages a text shares with a reference."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """All runs of words of the added passages, in memory linear in their length."""

    def __init__(self) -> None:
        self._next: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._last = 0
        self._passages = 0

    def add(self, words: Iterable[Hashable]) -> None:
        """Add a passage; no run spans two passages."""
        self._passages += 1
        self._append(("end of passage", self._passages))
        for word in words:
            self._append(word)

    def _append(self, word: Hashable) -> None:
        following, link, length = self._next, self._link, self._length
        state = len(following)
        following.append({})
        length.append(length[self._last] + 1)
        link.append(0)
        at = self._last
        while at >= 0 and word not in following[at]:
            following[at][word] = state
            at = link[at]
        if at >= 0:
            onward = following[at][word]
            if length[onward] == length[at] + 1:
                link[state] = onward
            else:
                copy = len(following)
                following.append(dict(following[onward]))
                length.append(length[at] + 1)
                link.append(link[onward])
                while at >= 0 and following[at].get(word) == onward:
                    following[at][word] = copy
                    at = link[at]
                link[onward] = link[state] = copy
        self._last = state

    def shared_spans(self, words: Sequence[Hashable], least: int) -> Iterator[tuple[int, int]]:
        """The maximal spans (start, end) of ``words`` covered by shared runs of at least ``least`` words."""
        following, link, length = self._next, self._link, self._length
        at = matched = 0
        start = end = -1
        for i, word in enumerate(words, 1):
            while at and word not in following[at]:
                at = link[at]
                matched = length[at]
            onward = following[at].get(word)
            if onward is None:
                matched = 0
                continue
            at, matched = onward, matched + 1
            if matched >= least:
                if i - matched > end:
                    if end > 0:
                        yield start, end
                    start = i - matched
                else:
                    start = min(start, i - matched)
                end = i
        if end > 0:
            yield start, end
