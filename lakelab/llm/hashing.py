"""Vectorised hashes of words and word windows over Arrow string columns.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Hashes are 64-bit polynomial
(Rabin-Karp) hashes over arrays, so no Python object is made for a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 19


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base, np.uint64))])


_POWERS = _powers(_BASE, _SEGMENT)
_INVERSE = _powers(pow(_BASE, -1, 2**64), _SEGMENT)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a bucket or a rank."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def string_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes of all texts, start of each text plus the end); a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in texts.chunks]) if texts.num_chunks \
            else pa.array([], pa.large_string())
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(byte start of each word, byte end of each word, first word of each text plus the end)."""
    filled = ~BLANK[data]
    first, last = filled.copy(), filled.copy()
    first[1:] &= ~filled[:-1]
    last[:-1] &= ~filled[1:]
    real = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][real], offsets[1:][real] - 1
    first[heads], last[tails] = filled[heads], filled[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal ranges have equal hashes wherever they stand."""
    return hash_parts(data, starts, ends, [(starts, ends)])[0]


def hash_parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, parts: list[tuple[np.ndarray, np.ndarray]]
               ) -> list[np.ndarray]:
    """The hashes that ``hash_spans`` gives to ``parts``, each a (start, end) inside every range, from one pass over ``data``."""
    out = [np.empty(len(starts), np.uint64) for _ in parts]
    at = 0
    while at < len(starts):
        origin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, origin + _SEGMENT, "right")))
        part = data[origin:ends[to - 1]]
        long = len(part) > _SEGMENT  # one word longer than a segment
        powers, inverse = (_powers(_BASE, len(part)), _powers(pow(_BASE, -1, 2**64), len(part))) if long else (_POWERS, _INVERSE)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[part] * powers[:len(part)], out=sums[1:])
        for hashes, (first, last) in zip(out, parts):
            s, e = first[at:to] - origin, last[at:to] - origin
            hashes[at:to] = (sums[e] - sums[s]) * inverse[s]
        at = to
    return [mix(h) for h in out]


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, first word of each text plus the end)."""
    data, offsets = string_buffers(texts)
    starts, ends, bounds = word_spans(data, offsets)
    return hash_spans(data, starts, ends), bounds


def window_hashes(words: np.ndarray, length: int, base: int = _BASE) -> np.ndarray:
    """Rabin-Karp hash of every window of ``length`` words, windows across texts included."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, length):
        out *= np.uint64(base)
        out += words[k:k + n]
    return mix(out)


def window_mask(bounds: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` window starts have their whole window inside one text."""
    inside = np.ones(n, bool)
    for k in range(1, length):
        at = bounds[1:-1] - k
        inside[at[(at >= 0) & (at < n)]] = False
    return inside
