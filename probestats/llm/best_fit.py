"""Best-fit-decreasing packing of classes of equal items.

Items of equal size are interchangeable, so a class is one number: how many
items it has. Open bins with the same free space are interchangeable too and
are kept as ranges of bin numbers. Packing a class therefore takes a few range
operations however many items it holds, and the result is the same as placing
the items one by one, each into the tightest bin that still takes it. The plan
says, for ranks of items within their class, which bins they go to; tasks
apply it to their own rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple, Protocol


class CapacityIndex(Protocol):
    """An ordered set of the free spaces that some open bin has."""

    def add(self, free: int) -> None: ...

    def discard(self, free: int) -> None: ...

    def tightest(self, size: int) -> int | None:
        """The smallest free space of ``size`` or more."""


class Run(NamedTuple):
    """Items ``rank`` to ``rank + items - 1`` of a class: ``per_bin`` to each bin from ``first_bin`` on.

    ``offset`` is the used space, and ``slot`` the number of rows, that each of these bins had before.
    """

    item_class: int
    rank: int
    items: int
    first_bin: int
    per_bin: int
    offset: int
    slot: int


def plan_best_fit(classes: Iterable[tuple[int, int, int]], capacity: int, index: CapacityIndex) -> tuple[list[Run], int]:
    """Pack ``(size, rows per item, items)`` classes, given by falling size; returns the runs and the number of bins."""
    open_bins: dict[int, list[tuple[int, int, int]]] = {}
    runs: list[Run] = []
    bins = 0

    def put_back(free: int, first: int, count: int, rows: int) -> None:
        if count and free:
            if free not in open_bins:
                open_bins[free] = []
                index.add(free)
            open_bins[free].append((first, count, rows))

    for item_class, (size, rows_each, items) in enumerate(classes):
        if size > capacity:
            raise ValueError(f"an item of size {size} exceeds the capacity {capacity}")
        rank = 0
        while rank < items:
            left = items - rank
            free = index.tightest(size)
            if free is None:
                free, fresh = capacity, -(-left // (capacity // size))
                first, count, rows = bins, fresh, 0
                bins += fresh
            else:
                first, count, rows = open_bins[free].pop()
                if not open_bins[free]:
                    del open_bins[free]
                    index.discard(free)
            # A bin just used is the tightest for the next equal item, until that no longer fits.
            per_bin = min(free // size, left)
            used = min(count, left // per_bin)
            runs.append(Run(item_class, rank, used * per_bin, first, per_bin, capacity - free, rows))
            rank += used * per_bin
            put_back(free - per_bin * size, first, used, rows + per_bin * rows_each)
            put_back(free, first + used, count - used, rows)
    return runs, bins
