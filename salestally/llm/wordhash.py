"""Hashes of all words of an Arrow text column, computed on its bytes with NumPy.

A word is a run of anything but ASCII white space, with A-Z lower-cased. Words
are hashed by a polynomial over random 64-bit codes of their bytes: prefix sums
over a block of text give every word's hash with two look-ups.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_CODE[ord("A") : ord("Z") + 1] = _CODE[ord("a") : ord("z") + 1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts (one more offset at the end)."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def word_spans(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each text."""
    space = _SPACE[raw]
    before, after = np.ones(len(raw), bool), np.ones(len(raw), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    inner = at[(at > 0) & (at < len(raw))]
    before[inner], after[inner - 1] = True, True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return starts, ends, np.searchsorted(starts, at)


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the ascending spans."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        first = starts[i]
        j = int(np.searchsorted(ends, first + BLOCK, side="right"))
        if j <= i:  # one word longer than a block
            word = raw[first : ends[i]].tobytes().lower()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            i += 1
            continue
        block = _CODE[raw[first : ends[j - 1]]]
        block *= _POWER[: len(block)]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block, out=sums[1:])
        s = starts[i:j] - first
        out[i:j] = (sums[ends[i:j] - first] - sums[s]) * _INVERSE[s]
        i = j
    return mix(out)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of the first word of each text."""
    raw, at = text_bytes(column)
    starts, ends, first = word_spans(raw, at)
    return hash_spans(raw, starts, ends), first


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; runs may span two texts, callers skip those."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = (out ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15 + 2 * k)
        out ^= out >> np.uint64(32)
    return mix(out)
