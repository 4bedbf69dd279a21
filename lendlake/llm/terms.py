"""Terms of many texts at once, as places in one buffer of lower-cased bytes."""

from __future__ import annotations

import numpy as np

# Only A-Z change case, so the bytes of other letters stay as they are.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BETWEEN = b"\n"


def byte_class(digits: bool) -> np.ndarray:
    """Which bytes belong to terms: ASCII letters and all other than ASCII, and digits if wanted."""
    byte = np.arange(256)
    return (byte >= 128) | (byte >= 97) & (byte <= 122) | digits & (byte >= 48) & (byte <= 57)


class TermBuffer:
    """The texts end to end in `raw`, with the place, length and text of each term."""

    def __init__(self, texts: list[bytes], digits: bool = False):
        joined = BETWEEN.join([b"", *texts, b""]).translate(LOWER)
        self.raw = np.frombuffer(joined, np.uint8)
        inside = byte_class(digits)[self.raw]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, ends = edges[::2], edges[1::2]
        self.lengths = ends - self.starts
        stops = np.cumsum([len(t) + 1 for t in texts])
        self.texts = np.searchsorted(stops, self.starts, "right")

    def keys(self, places: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The next eight bytes at each place as a number that sorts like them, with zeros
        after the `left` bytes that belong to the term."""
        padded = self.raw if len(self.raw) >= 8 else np.append(self.raw, np.zeros(8, np.uint8))
        total = np.zeros(len(places), np.uint64)
        for i in range(8):
            byte = padded[np.minimum(places + i, len(padded) - 1)]
            total = total << np.uint64(8) | np.where(left > i, byte, 0).astype(np.uint64)
        return total

    def term(self, number: int) -> bytes:
        return self.raw[self.starts[number] : self.starts[number] + self.lengths[number]].tobytes()
