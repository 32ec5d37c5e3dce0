"""Sorting all suffixes of a text by the difference-cover method.

Suffixes at two of every three positions are named by their first three symbols;
the string of these names is sorted the same way, which orders the sampled
suffixes.  The others follow from one symbol and the sampled suffix after it, and
both orders are merged.
"""

from __future__ import annotations

import numpy as np


def _names(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Ranks (from 1) of triples of non-negative numbers."""
    bits = int(max(a.max(), b.max(), c.max())).bit_length()
    if 3 * bits > 63:
        a, b = np.unique((a << 31) | b, return_inverse=True)[1], c
        bits = 31
        return np.unique((a << bits) | b, return_inverse=True)[1] + 1
    return np.unique((a << 2 * bits) | (b << bits) | c, return_inverse=True)[1] + 1


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first ``depth`` symbols at least.

    Suffixes with equal first ``depth`` symbols are neighbours, in any order.
    Symbols are whole numbers from 1; there may be fewer than 2 ** 31.
    """
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), dtype=np.int64)
    s = np.concatenate([symbols, np.zeros(4, dtype=np.int64)]).astype(np.int64)
    # If the length leaves 1 over, one empty suffix more keeps the names of both classes apart.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    bits = int(s.max()).bit_length()
    if depth > 3 and bits <= 7:
        # Triples of so few symbols are names as they are.
        names = (s[sample] << 2 * bits) | (s[sample + 1] << bits) | s[sample + 2]
        names += 1
    else:
        names = _names(s[sample], s[sample + 1], s[sample + 2])
    if depth > 3 and (bits <= 7 or names.max() < len(names)):
        order = suffix_order(names, -(-depth // 3))
        names = np.empty(len(sample), dtype=np.int64)
        names[order] = np.arange(1, len(sample) + 1)
    else:
        order = np.argsort(names, kind="stable")
    rank = np.zeros(n + 4, dtype=np.int64)
    rank[sample] = names
    rank[n:] = 0
    sampled = sample[order]
    sampled = sampled[sampled < n]

    others = np.arange(0, n, 3)
    after_one = (s[:n] << 31) | rank[1:n + 1]
    others = others[np.argsort(after_one[others], kind="stable")]
    one, two = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    both = np.concatenate([two, others])
    after_two = (np.unique((s[both] << 31) | s[both + 1], return_inverse=True)[1] << 31) | rank[both + 2]
    before = (np.searchsorted(after_one[one], after_one[others])
              + np.searchsorted(after_two[:len(two)], after_two[len(two):]))
    place = np.maximum.accumulate(before) + np.arange(len(others))
    merged = np.empty(n, dtype=np.int64)
    free = np.ones(n, dtype=bool)
    free[place] = False
    merged[place] = others
    merged[free] = sampled
    return merged
