"""T-occurrence search: which sets stand on at least T of a query's inverted lists?

Follows DivideSkip of Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches"
(2008). It runs inside tasks, on cells of bounded size.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from vitrine.llm.hashing import mark_run_starts

# The paper's coefficient, which weighs a binary probe against a step of the merge.
PROBE_COST = 0.0085

NextCandidateFn = Callable[[int], int | None]


class InvertedIndex:
    """For every element of some sets, the ascending numbers of the sets that hold it."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        """``elements`` holds the sets one after another, ``sizes`` says how many belong to each."""
        order = np.argsort(elements, kind="stable")
        places = np.arange(len(order))
        self._postings = memoryview(
            np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
        )
        self._offsets = np.concatenate([[0], np.cumsum(sizes)])
        # For each element of each set, the stretch of the postings that names the earlier sets with that element.
        self._begins = np.empty_like(order)
        self._ends = np.empty_like(order)
        self._begins[order] = np.maximum.accumulate(
            places * mark_run_starts(elements[order])
        )
        self._ends[order] = places

    def search(
        self, query: int, threshold: int, next_wanted: NextCandidateFn
    ) -> Iterator[tuple[int, int]]:
        """The sets before number ``query`` that share ``threshold`` or more elements with it, and how many.

        ``next_wanted`` gives the first set from a number onwards that still matters, or None. It is asked anew
        after every result, so the caller can have whole groups of sets skipped.
        """
        own = slice(self._offsets[query], self._offsets[query + 1])
        begins, ends = self._begins[own], self._ends[own]
        lengths = ends - begins
        filled = np.count_nonzero(lengths)
        if filled < threshold:
            return
        shortest_first = np.argsort(lengths)[-filled:]
        lists = list(
            zip(begins[shortest_first].tolist(), ends[shortest_first].tolist())
        )
        long_count = min(
            threshold - 1, int(threshold / (PROBE_COST * math.log2(lengths.max()) + 1))
        )
        short_lists = lists[: filled - long_count]
        long_lists = lists[filled - long_count :]

        postings = self._postings
        for number, count in self._merge(
            short_lists, threshold - long_count, next_wanted
        ):
            spare = count + long_count - threshold
            for begin, end in long_lists:
                at = bisect_left(postings, number, begin, end)
                if at == end or postings[at] != number:
                    spare -= 1
                    if spare < 0:
                        break
            if spare >= 0:
                yield number, threshold + spare

    def _merge(
        self, lists: list[tuple[int, int]], needed: int, next_wanted: NextCandidateFn
    ) -> Iterator[tuple[int, int]]:
        """Heap-merge ``lists``, jumping over the numbers that cannot stand on ``needed`` of them."""
        postings = self._postings
        heap = [(postings[begin], begin, end) for begin, end in lists]
        heapify(heap)
        while len(heap) >= needed:
            number, popped = heap[0][0], []
            while heap and heap[0][0] == number:
                popped.append(heappop(heap))
            if len(popped) >= needed:
                if next_wanted(number) == number:
                    yield number, len(popped)
                target = next_wanted(number + 1)
            else:
                popped += [heappop(heap) for _ in range(needed - 1 - len(popped))]
                target = next_wanted(heap[0][0])
            if target is None:
                return
            for _, at, end in popped:
                at = bisect_left(postings, target, at, end)
                if at < end:
                    heappush(heap, (postings[at], at, end))
