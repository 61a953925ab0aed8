"""Words and word hashes of whole batches of texts, computed with numpy on UTF-8 bytes.

The texts of a batch are laid end to end and all words are found and hashed at once, so the cost per word does not
depend on Python. Texts are handled in pieces of 2 MB to keep the arrays small; a longer text is a piece of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))

#: Maps A-Z to a-z and leaves every other byte.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

#: Bytes of words cut at white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    for _ in range(2):
        # In place, as x can be large.
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + (1 << 16))
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base & _MASK, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers = (both[0], both[1])
    return _powers[0][:n], _powers[1][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running hash of bytes or other small numbers; range_hashes takes any range out of it."""
    up, _ = powers(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    out[1:] = _BYTE_VALUES[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + np.uint64(_BASE))
    out[1:] *= up[:-1]
    return np.cumsum(out, out=out)


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for each pair; equal bytes give equal hashes wherever they stand."""
    _, down = powers(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def pieces(column: pa.Array | pa.ChunkedArray, max_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a text column into lists of UTF-8 texts of max_bytes together, each with its first row; null is empty."""
    column = column.cast(pa.binary())
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(column):
        full = (ends[first - 1] if first else 0) + max_bytes
        last = max(first + 1, int(np.searchsorted(ends, full, "right")))
        yield first, [text or b"" for text in column.slice(first, last - first).to_pylist()]
        first = last
        release_memory()


def release_memory() -> None:
    """Give freed memory back to the system. Python workers are reused, so that it would else add up over many jobs."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


class Words:
    """The words of a list of texts: hashes, byte ranges in the joined data, and the words of each text."""

    def __init__(self, texts: list[bytes], word_bytes: np.ndarray):
        self.data = LOWER_ASCII[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
        self.text_starts = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=self.text_starts[1:])
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = word_bytes[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.prefix = prefix_hashes(self.data)
        self.hashes = range_hashes(self.prefix, self.starts, self.ends)
        #: Words first[i] to first[i + 1] belong to text i.
        self.first = np.searchsorted(self.starts, self.text_starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def at(self, chosen: np.ndarray) -> Words:
        """Only the chosen words, no longer tied to their texts."""
        out = copy(self)
        out.starts, out.ends, out.hashes = self.starts[chosen], self.ends[chosen], self.hashes[chosen]
        out.first = np.array([0, len(chosen)])
        return out

    def texts_of(self) -> np.ndarray:
        """Text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words[i : i + n]
    return mix(out)
