"""Re-Pair grammar compression of sequences of token ids."""

from __future__ import annotations

import numpy as np
import pandas as pd

#: How often a pair must occur to be replaced.
LEAST_PAIRS = 24
_BUCKETS = 17


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(sequence, rules, lengths)``: the ids with frequent pairs replaced by nonterminals, again and again.

    Rule k stands for the pair ``rules[k]`` and is written as ``base + k``, where
    ``base`` is one above the largest id (see :func:`expand`). ``lengths[k]`` is
    the number of ids it expands to. Each round replaces all frequent pairs at
    once; where two overlap, the left one wins. Rounds end when no pair occurs
    LEAST_PAIRS times.
    """
    sequence = ids.astype(np.int64)
    base = int(sequence.max()) + 1 if len(sequence) else 0
    rules, lengths = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
    while True:
        pairs = sequence[:-1] << 32 | sequence[1:]
        bucket = (pairs * -7046029254386353131 >> 64 - _BUCKETS) + (1 << _BUCKETS - 1)
        often = np.bincount(bucket, minlength=1 << _BUCKETS) >= LEAST_PAIRS
        at = np.flatnonzero(often[bucket])  # pairs in rare buckets are rare themselves
        which, found = pd.factorize(pairs[at])
        count = np.bincount(which)
        best = np.flatnonzero(count >= LEAST_PAIRS)
        if not len(best):
            break
        rule = np.full(len(found), -1)
        rule[best] = np.arange(len(best))
        hit = rule[which] >= 0
        at, rule = at[hit], rule[which[hit]]
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        free = (np.arange(len(at)) - run) % 2 == 0
        at, rule = at[free], rule[free]
        size = np.concatenate([np.ones(base, np.int64), lengths]) if len(lengths) else np.ones(base, np.int64)
        new = np.column_stack([found[best] >> 32, found[best] & 0xFFFFFFFF])
        sequence[at] = base + len(rules) + rule
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence = sequence[keep]
        rules, lengths = np.vstack([rules, new]), np.concatenate([lengths, size[new].sum(axis=1)])
    return sequence, rules, lengths


def expand(sequence: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids that a sequence of ids and nonterminals stands for."""
    sequence = sequence.astype(np.int64)
    while len(rules) and len(at := np.flatnonzero(sequence >= base)):
        out = np.repeat(sequence, np.where(sequence >= base, 2, 1))
        at = at + np.arange(len(at))
        pairs = rules[out[at] - base]
        out[at], out[at + 1] = pairs[:, 0], pairs[:, 1]
        sequence = out
    return sequence


def expand_range(sequence: np.ndarray, rules: np.ndarray, lengths: np.ndarray, base: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of the expansion, without expanding the rest."""
    size = np.ones(len(sequence), np.int64)
    nonterminal = sequence >= base
    size[nonterminal] = lengths[sequence[nonterminal] - base]
    ends = np.cumsum(size)
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    before = int(ends[first - 1]) if first else 0
    return expand(sequence[first:last], rules, base)[start - before : stop - before]
