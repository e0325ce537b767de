"""Hashes of words and word sequences, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from stratum._shipping import ship_with_tasks

ship_with_tasks(__name__)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_RANDOM = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype="u8")
#: Bytes hashed at a time (a longer text is still taken whole).
CHUNK = 1 << 19


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand; they never travel with a task."""

    def __init__(self):
        self.up = self.down = np.ones(1, "u8")

    def __reduce__(self):
        return type(self), ()

    def grow(self, size: int) -> None:
        self.up, self.down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, "u8")]) for base in (_BASE, _INVERSE))


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and near values spread evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, from the zeroth on."""
    if len(_POWERS.up) <= n:
        _POWERS.grow(max(n, CHUNK) + 1)
    return _POWERS.up, _POWERS.down


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of bytes; one value more than there are bytes."""
    return np.r_[np.uint64(0), np.cumsum(_RANDOM[data] * powers(len(data))[0][:len(data)], dtype="u8")]


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes in ``[start, end)``, the same wherever they stand."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


#: The two largest primes below 2^32.
PRIMES = (4294967291, 4294967279)
#: Bytes whose powers are kept in a table; places further on are a multiple of it.
RUN = 1 << 16


def _modulo(x: np.ndarray, prime: int) -> np.ndarray:
    return x - x // np.uint64(prime) * np.uint64(prime)  # faster than the remainder


@cache
def _powers_modulo(prime: int, step: int, inverse: bool) -> np.ndarray:
    """Powers 0, ``step``, 2 ``step``, ... of the hash base (or of its inverse), ``RUN`` of them."""
    base, out = pow(_BASE % prime, -step if inverse else step, prime), np.ones(1, "u8")
    while len(out) < RUN:
        out = np.r_[out, _modulo(out * np.uint64(pow(base, len(out), prime)), prime)]
    return out


class Fingerprints:
    """64-bit fingerprints of any stretch of some bytes (4 GB at most).

    They are polynomials modulo two primes.  Modulo a power of two, as in
    :func:`span_hash`, some long texts of two letters would collide whatever the base.
    """

    def __init__(self, data: np.ndarray):
        self.sums = []
        for prime in PRIMES:
            values, low, sums = _RANDOM % np.uint64(prime), _powers_modulo(prime, 1, False), np.zeros(len(data) + 1, "u4")
            for at in range(0, len(data), RUN):
                run = data[at:at + RUN]
                here = _modulo(np.cumsum(_modulo(values[run] * low[:len(run)], prime)), prime)
                sums[at + 1:at + 1 + len(run)] = _modulo(here * np.uint64(pow(_BASE, at, prime)) + np.uint64(sums[at]), prime)
            self.sums.append(sums)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprint of the bytes in ``[start, end)``, the same wherever they stand."""
        parts = []
        for prime, sums in zip(PRIMES, self.sums):
            shift = _modulo(_powers_modulo(prime, 1, True)[start % RUN] * _powers_modulo(prime, RUN, True)[start // RUN], prime)
            parts.append(_modulo(_modulo(sums[end].astype("u8") + np.uint64(prime) - sums[start], prime) * shift, prime))
        return mix(parts[0] << np.uint64(32) | parts[1])


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, last row + 1, bytes, row ends)`` of runs of rows with about ``CHUNK`` bytes; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], "u1") if texts.buffers()[2] else np.zeros(0, "u1")
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + CHUNK, "right")) - 1)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo + 1:hi + 1] - offsets[lo]
        lo = hi


_LOWER = np.arange(256, dtype="u1")
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


#: The same with all ASCII signs counted as white space.
SIGNS = _SPACE.copy()
SIGNS[[c for c in range(33, 128) if not chr(c).isalnum()]] = True


def words(data: np.ndarray, ends: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (A-Z lower-cased, cut at the bytes in ``gaps``) and the number of words before each row's end."""
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)  # rows end words too
    edge[ends] = True
    before = np.r_[False, inside[:-1]] if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.r_[inside[1:], False] if len(data) else inside
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return span_hash(prefix_hash(_LOWER[data]), start, end), np.searchsorted(start, ends)


def sequences(word: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` words in a row."""
    joined = np.zeros(max(0, len(word) - size + 1), "u8")
    for k in range(size):
        joined = joined * np.uint64(_BASE) + word[k:k + len(joined)]
    return mix(joined)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct hashes of its word sequences of length ``size``.

    A text with fewer words is one sequence; a text without words has none.
    """
    for lo, hi, data, ends in text_chunks(texts):
        word, upto = words(data, ends)
        joined = sequences(word, size)
        first = 0
        for row, last in zip(range(lo, hi), upto):
            if last - first >= size:
                yield row, np.unique(joined[first:last - size + 1])
            elif last > first:
                short = np.uint64(last - first)
                for h in word[first:last]:
                    short = np.uint64((int(short) * _BASE + int(h)) % 2**64)
                yield row, mix(np.array([short], "u8"))
            else:
                yield row, np.zeros(0, "u8")
            first = last
