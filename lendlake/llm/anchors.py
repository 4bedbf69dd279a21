"""Content-defined anchors: the few places of a text where a long repeat must show.

A polynomial hash of every KEY bytes of a text is compared with those around it. In
each window as long as the repeats that are searched for, the place with the smallest
hash is the window's anchor. It depends on the window's bytes only, so wherever the
same string occurs, it has the same anchor.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

KEY = 50
BASE = 0x9E3779B97F4A7C15
# Bits of the place within a block; the other bits order the hashes.
PLACE_BITS = 30


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the power of each place, and its inverse, modulo 2 ** 64."""
    every = [np.full(size, number, np.uint64) for number in (BASE, pow(BASE, -1, 1 << 64))]
    for row in every:
        row[0] = 1
        np.cumprod(row, out=row)
    return every[0], every[1]


def scattered(numbers: np.ndarray) -> np.ndarray:
    """The numbers with all bits mixed, so that their order is random."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


class Block:
    """Some texts end to end, with hashes of any stretch of them. Anchors are `key` units
    long; a unit is a byte, or a number of `kind`."""

    def __init__(self, texts: list[bytes], key: int = KEY, kind: type = np.uint8):
        self.key = key
        self.raw = np.frombuffer(b"".join(texts), kind)
        sizes = np.array([len(t) for t in texts], np.int64) // self.raw.itemsize
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        n = len(self.raw)
        size = max(1 << 20, 1 << int(n).bit_length())
        self.power, self.inverse = powers(size)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((self.raw + np.uint64(1)) * self.power[:n], out=self.sums[1:])

    def hashes(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return scattered((self.sums[end] - self.sums[start]) * self.inverse[start])

    def keys(self) -> np.ndarray:
        """The hash of the `key` units at each place."""
        return self.hashes(slice(0, len(self.raw) - self.key + 1), slice(self.key, len(self.raw) + 1))

    def anchored(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of neighbouring strings of `length` units that share their anchor: the
        text's number, first and last start, and the anchor's hash."""
        n, window = len(self.raw), length - self.key + 1
        if n < length:
            none = np.zeros(0, np.int64)
            return none, none, none, none.view(np.uint64)
        keys = self.keys()
        order = (keys >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(keys), dtype=np.uint64)
        # The smallest of 1, 2, 4 ... neighbours, then of two such stretches that overlap.
        reach = 1
        while 2 * reach <= window:
            order = np.minimum(order[:-reach], order[reach:])
            reach *= 2
        if reach < window:
            order = np.minimum(order[: len(order) - (window - reach)], order[window - reach :])
        anchor = (order & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        changes = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        # A run also ends with the last string that lies wholly in its text.
        borders = np.unique(np.concatenate([[0], changes, self.starts[self.starts < len(anchor)]]))
        text = np.searchsorted(self.ends, borders, "right")
        last = np.minimum(np.append(borders[1:], len(anchor)) - 1, self.ends[text] - length)
        whole = last >= borders
        return text[whole], borders[whole], last[whole], keys[anchor[borders[whole]]]
