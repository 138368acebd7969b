"""Vectorised word and set hashing over UTF-8 bytes, shared by the text operators.

A word's hash is a polynomial over its bytes modulo 2**64, finished with a
mixing step, so it depends on nothing but the word.  All hashes are 64 bits
wide and the same in every process.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 18
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h + _GOLDEN
    h = (h ^ (h >> np.uint64(30))) * _M1
    h = (h ^ (h >> np.uint64(27))) * _M2
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        out = np.full(max(n, _BLOCK + 1), base, np.uint64)
        out[0] = 1
        have = np.cumprod(out, dtype=np.uint64)
        if n <= 4 * _BLOCK:
            _powers[base] = have
    return have[:n]


def byte_values(word_bytes: np.ndarray) -> np.ndarray:
    """A random value per byte with A-Z folded to a-z; 0 for bytes outside words."""
    codes = np.arange(256)
    folded = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    values = mix(folded.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
    return np.where(word_bytes[folded], values, np.uint64(0))


def word_hashes(text: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words of a uint8 text.

    Long texts are hashed in blocks cut between words, so working memory is
    bounded by the block or the longest word.
    """
    parts, at, n = [], 0, len(text)
    while at < n:
        end = min(at + _BLOCK, n)
        while end < n:
            gap = np.flatnonzero(values[text[end:end + _BLOCK]] == 0)
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + _BLOCK, n)
        coded = values[text[at:end]]
        inside = np.zeros(end - at + 2, np.int8)
        inside[1:-1] = coded != 0
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(end - at + 1, np.uint64)
        np.cumsum(coded * powers(_BASE, end - at), out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * powers(_INVERSE, end - at + 1)[starts])
        parts.append((starts + at, ends + at, hashes))
        at = end
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(p) for p in zip(*parts))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of n consecutive word hashes; order matters."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = words[:len(words) - n + 1].copy()
    for k in range(1, n):
        out *= _GOLDEN
        out += words[k:len(words) - n + 1 + k]
    return mix(out)


def rolling_hashes(text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the n bytes from every position, and the prefix sums behind it."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(values[text] * powers(_BASE, len(text)), out=sums[1:])
    if len(text) < n:
        return np.zeros(0, np.uint64), sums
    return mix((sums[n:] - sums[:-n]) * powers(_INVERSE, len(text) - n + 1)), sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span [start, end), from the sums of rolling_hashes."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])
