"""Word shingles of a text as sorted 64-bit hashes, computed with numpy over the whole text at once."""

from __future__ import annotations

import numpy as np

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
STEP = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h + np.uint64((salt * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) & (2**64 - 1))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE = mix(np.arange(256, dtype=np.uint64))


def _grow(n: int) -> None:
    global _powers, _inverses
    size = max(n, 2 * len(_powers), 1 << 16)
    for name, base in (("_powers", STEP), ("_inverses", pow(STEP, -1, 2**64))):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        globals()[name] = np.multiply.accumulate(table)


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: A-Z lower-cased, split at space and the ASCII controls 9 to 13."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()


def span_hashes(words: list[bytes], n: int) -> np.ndarray:
    """One hash for each run of ``n`` words, in text order; for a shorter text, one of the whole."""
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    start, end = np.append(0, gaps + 1), np.append(gaps, len(joined))
    if len(words) >= n:
        start, end = start[: len(start) - n + 1], end[n - 1 :]
    else:
        start, end = start[:1], end[-1:]
    return hash_spans(joined, start, end)


def hash_spans(data: bytes, start: np.ndarray, end: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hashes of the byte ranges from ``start`` to ``end``; equal bytes have equal hashes.

    A prefix sum over the whole text gives the hash of any range from its two ends.
    """
    a = np.frombuffer(data, np.uint8)
    if len(a) > len(_powers):
        _grow(len(a))
    sums = np.zeros(len(a) + 1, np.uint64)
    np.cumsum(BYTE[a] * _powers[: len(a)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _inverses[start], salt)


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles of a text."""
    return np.unique(span_hashes(words_of(text), n))
