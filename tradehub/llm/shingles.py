"""Word shingles of a text as 64-bit hashes, computed with numpy on its UTF-8 bytes.

Words are runs of anything but ASCII white space, with A-Z in lower case.  A shingle is SHINGLE_WORDS words in
a row; a text with fewer words has one shingle, its whole word sequence, and a text without words has none.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS, _INVERSES = _powers(_BASE, 4096), _powers(pow(_BASE, -1, 1 << 64), 4096)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word in UTF-8 bytes."""
    blank = np.ones(len(data) + 2, dtype=bool)
    np.take(_BLANK, data, out=blank[1:-1])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[::2], edges[1::2]


def _block_word_hashes(data: np.ndarray) -> np.ndarray:
    global _POWERS, _INVERSES
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    if len(data) > len(_POWERS):
        size = 1 << int(len(data)).bit_length()
        _POWERS, _INVERSES = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _POWERS[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSES[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in text order.  Long texts are read in blocks that end between words."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    if len(data) <= _BLOCK_BYTES:
        return _block_word_hashes(data)
    blanks = np.flatnonzero(_BLANK[data])
    parts, start = [], 0
    while start < len(data):
        at = np.searchsorted(blanks, start + _BLOCK_BYTES)
        end = int(blanks[at]) if at < len(blanks) else len(data)
        parts.append(_block_word_hashes(data[start:end]))
        start = end
    return np.concatenate(parts)


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    sums = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        sums = mix(sums * np.uint64(_BASE) + hashes[i:i + count])
    return np.unique(sums)
