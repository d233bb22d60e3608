"""Words and fingerprints of Arrow text batches, computed with numpy inside Spark tasks.

Texts arrive as binary columns.  They are handled in blocks of a few megabytes, so the memory a
task needs depends on the block size and on the longest single document, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

# Separators: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

# Everything below 0x80 that is neither a digit nor an ASCII letter.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

PRIME = np.uint64((1 << 61) - 1)
_BASES = [0x16A09E667F3BCC9, 0x1BB67AE8584CAA7]
_STEP = np.uint64(0x9E3779B97F4A7C1B)
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SEGMENT = 1 << 15  # bytes summed at once: few enough for a processor's cache
_powers: dict[int, np.ndarray] = {}


def reduced(x: np.ndarray) -> np.ndarray:
    """Numbers below 2^64 modulo PRIME."""
    x = (x & PRIME) + (x >> np.uint64(61))
    return np.where(x >= PRIME, x - PRIME, x)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo PRIME of numbers below it, by halves of 32 and 29 bits."""
    half, low = np.uint64(32), np.uint64(0xFFFFFFFF)
    a1, a0, b1, b0 = a >> half, a & low, b >> half, b & low
    middle = a1 * b0 + a0 * b1  # below 2^62; 2^64 is 8, and 2^61 is 1, modulo PRIME
    rest = reduced(a0 * b0) + a1 * b1 * np.uint64(8) + (middle >> np.uint64(29))
    return reduced(rest + ((middle & np.uint64((1 << 29) - 1)) << half))


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo PRIME, kept for the next block."""
    have = _powers.get(base)
    if have is None:
        have = np.ones(1, np.uint64)
    while len(have) < max(n, BLOCK_BYTES + 1):
        have = np.r_[have, product(have, np.uint64(pow(base, len(have), int(PRIME))))]
    _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and the n + 1 offsets of its rows; null rows are empty."""
    if column.null_count:
        column = column.fill_null(b"")
    column = column.cast(pa.large_binary())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return values[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes each; a longer document is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


class Prefixes:
    """Fingerprints of any byte range of a block in constant time each.

    A range is a polynomial modulo a prime, so two different ranges of n bytes have the same
    fingerprint with a chance of n / 2^61 at most, however regular they are.  ``second`` takes
    another base: two fingerprints that agree in both are equal but for a chance of that squared.
    """

    def __init__(self, data: np.ndarray, second: bool = False):
        self.base = _BASES[second]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        power, half, low, fold = powers(self.base, len(data)), np.uint64(32), np.uint64(0xFFFFFFFF), np.uint64((1 << 29) - 1)
        for a in range(0, len(data), _SEGMENT):
            codes, own = data[a:a + _SEGMENT] + np.uint64(1), power[a:a + _SEGMENT]
            lower, upper = np.cumsum(codes * (own & low)), np.cumsum(codes * (own >> half))
            # 2^61 is 1 modulo PRIME, so the upper half moves up by a rotation.
            lower += ((upper & fold) << half) + (upper >> np.uint64(29)) + self.sums[a]
            self.sums[a + 1:a + 1 + len(codes)] = (lower & PRIME) + (lower >> np.uint64(61))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        apart = reduced(self.sums[ends] + np.uint64(2) * PRIME - self.sums[starts])
        return mix(product(apart, powers(pow(self.base, -1, int(PRIME)), len(self.sums))[starts]))


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the n + 1 offsets of each document's words among them."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads] = inside[heads + 1]
    last[tails] = inside[tails + 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_prints(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit fingerprint for each word, and the documents' offsets among them.

    A word's bytes are read eight at a time; each eight are mixed with their place in the word and
    added up, so no pattern of letters makes different words agree.
    """
    starts, ends, rows = word_bounds(data, offsets, separators)
    eights = np.ndarray(len(data) + 1, np.uint64, np.r_[data, np.zeros(8, np.uint8)].tobytes(), strides=(1,))
    sizes = ends - starts
    total = mix((eights[starts] & _MASKS[np.minimum(sizes, 8)]) + sizes.astype(np.uint64) * _STEP)
    long = np.flatnonzero(sizes > 8)
    if len(long):
        more = (sizes[long] - 1) // 8
        heads = np.cumsum(more) - more
        place = np.arange(more.sum()) - np.repeat(heads, more) + 1
        left = np.minimum(np.repeat(sizes[long], more) - 8 * place, 8)
        parts = eights[np.repeat(starts[long], more) + 8 * place] & _MASKS[left]
        total[long] += np.add.reduceat(mix(mix(parts) + place.astype(np.uint64) * _STEP), heads)
    return mix(total), rows


def run_prints(words: np.ndarray, length: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Fingerprints of ``length`` consecutive words at ``starts`` (everywhere that they fit, if not given)."""
    starts = np.arange(max(0, len(words) - length + 1)) if starts is None else starts
    total = np.full(len(starts), length, np.uint64)
    for k in range(length):
        total = total * _STEP + words[starts + k]
    return mix(total)

