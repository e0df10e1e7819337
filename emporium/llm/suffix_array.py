"""Sort suffixes by comparing hashes instead of bytes.

Two suffixes are compared by their common extension: prefix polynomial hashes
and a binary search find it in logarithmic time, and the next byte decides.
A bottom-up mergesort uses this comparison; all merges of a level run at once.
"""

from __future__ import annotations

import numpy as np

from emporium.llm.text_arrays import PrefixHashes, byte_values


def leading_bytes(data: np.ndarray, width: int) -> np.ndarray:
    """The first ``width`` bytes from each position, eight at most, as a number that sorts like them."""
    heads = np.zeros(len(data), np.uint64)
    for i in range(min(8, width)):
        heads[: len(data) - i] |= data[i:].astype(np.uint64) << np.uint64(56 - 8 * i)
    return heads


class Suffixes:
    """Suffixes of ``data``, told apart by their first ``width`` bytes."""

    def __init__(self, data: np.ndarray, width: int, seed: int):
        self.data, self.width = data, width
        self.hashes = PrefixHashes(byte_values(seed)[data], seed)
        #: The first bytes from each position as one number, which settles most comparisons.
        self.heads = leading_bytes(data, width)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of each pair, ``width`` at most."""
        length = np.zeros(len(a), np.int64)
        step = 1 << (self.width.bit_length() - 1)
        while step:
            longer = np.flatnonzero(length + step <= self.width)
            x, y = (a + length)[longer], (b + length)[longer]
            same = self.hashes.ranges(x, x + step) == self.hashes.ranges(y, y + step)
            length[longer[same]] += step
            step >>= 1
        return length

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Negative, zero or positive as ``a`` sorts before, with or after ``b``."""
        x, y = self.heads[a], self.heads[b]
        order = (x > y).astype(np.int8) - (x < y)
        alike = np.flatnonzero(order == 0)
        a, b = a[alike], b[alike]
        length = self.common(a, b)
        at = np.minimum(length, self.width - 1)
        order[alike] = np.where(length == self.width, 0, np.sign(self.data[a + at].astype(np.int16) - self.data[b + at]))
        return order

    def sort(self, positions: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Order of ``positions`` within groups, which lie one after another from ``starts``."""
        order = np.arange(len(positions))
        start, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
        run = 1
        while (merging := np.flatnonzero(size > run)).size:
            base, within, limit = start[merging], merging - start[merging], size[merging]
            number = within // run
            is_left = number % 2 == 0
            sibling = np.minimum((number + np.where(is_left, 1, -1)) * run, limit)
            low, high = sibling.copy(), np.minimum(sibling + run, limit)
            own = positions[order[merging]]
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                sign = self.compare(positions[order[base[open_] + middle]], own[open_])
                # A left run's element goes before its equals in the right run.
                after = np.where(is_left[open_], sign < 0, sign <= 0)
                low[open_[after]] = middle[after] + 1
                high[open_[~after]] = middle[~after]
            merged = base + (number - number % 2) * run + within % run + low - sibling
            moved = order.copy()
            moved[merged] = order[merging]
            order, run = moved, run * 2
        return order

    def same_as_previous(self, ordered: np.ndarray) -> np.ndarray | None:
        """Which sorted suffixes share ``width`` bytes with the one before; None if hashes collided."""
        same = np.r_[False, self.common(ordered[:-1], ordered[1:]) == self.width]
        claimed = np.flatnonzero(same)
        for part in np.array_split(claimed, len(claimed) * self.width // (1 << 23) + 1):
            reach = np.arange(self.width)
            if (self.data[ordered[part, None] + reach] != self.data[ordered[part - 1, None] + reach]).any():
                return None
        return same


def first_owners(data: np.ndarray, width: int, positions: np.ndarray, groups: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each position, the smallest owner of a position in its group with the same next ``width`` bytes.

    Equal groups must be adjacent.  A hash collision starts the sort anew
    with other hashes, so the result is exact.
    """
    if not len(positions):
        return owners
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    seed, same = 10, None
    while same is None:
        seed += 1
        suffixes = Suffixes(data, width, seed)
        order = suffixes.sort(positions, starts, sizes)
        same = suffixes.same_as_previous(positions[order])
    same[starts] = False
    heads = np.flatnonzero(~same)
    first = np.empty(len(positions), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(owners[order], heads), np.diff(np.r_[heads, len(order)]))
    return first
