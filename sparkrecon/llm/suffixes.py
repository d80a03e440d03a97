"""Suffix arrays by induced sorting, and common prefixes in text order.

The scans that place suffixes work on whole runs of a bucket at a time, so they are a few
hundred array operations for any length of text.
"""

from __future__ import annotations

import numpy as np


def _place(sa: np.ndarray, text: np.ndarray, edge: np.ndarray, before: np.ndarray, down: bool) -> None:
    """Put suffixes into their buckets in the given order, at ``edge``, and move the edges on."""
    chars = text[before]
    order = np.argsort(chars, kind="stable")
    before, chars = before[order], chars[order]
    new = np.flatnonzero(np.concatenate(([True], chars[1:] != chars[:-1])))
    sizes = np.diff(np.append(new, len(chars)))
    rank = np.arange(len(chars)) - np.repeat(new, sizes)
    if down:
        sa[edge[chars] - 1 - rank] = before
        edge[chars[new]] -= sizes
    else:
        sa[edge[chars] + rank] = before
        edge[chars[new]] += sizes


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The suffix array that follows from the order of the leftmost smaller suffixes."""
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    sa = np.full(len(text), -1, np.int32)
    head, tail = starts.copy(), ends.copy()
    bounds = np.searchsorted(text[leftmost], np.arange(len(sizes) + 1))

    def earlier(batch: np.ndarray, kind: bool) -> np.ndarray:
        before = batch[batch > 0] - 1
        return before[smaller[before] == kind]

    _place(sa, text, head, np.array([len(text) - 1]), False)
    for c in range(len(sizes)):
        done = starts[c]
        while done < head[c]:
            batch, done = sa[done : head[c]], head[c]
            if len(found := earlier(batch, False)):
                _place(sa, text, head, found, False)
        if len(found := earlier(leftmost[bounds[c] : bounds[c + 1]], False)):
            _place(sa, text, head, found, False)
    for c in range(len(sizes) - 1, -1, -1):
        done = ends[c]
        while done > tail[c]:
            batch, done = sa[tail[c] : done][::-1], tail[c]
            if len(found := earlier(batch, True)):
                _place(sa, text, tail, found, True)
        if len(found := earlier(sa[starts[c] : head[c]][::-1], True)):
            _place(sa, text, tail, found, True)
    return sa


def _by_doubling(names: np.ndarray) -> np.ndarray:
    """Suffixes of a text with a large alphabet, by the names of ever longer parts."""
    rank, length = names.astype(np.int64), 1
    while True:
        later = np.zeros(len(rank), np.int64)
        later[: len(rank) - length] = rank[length:] + 1 if length < len(rank) else 0
        key = rank * (rank.max() + 2) + later
        order = np.argsort(key, kind="stable")
        rank[order] = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        if rank[order[-1]] == len(rank) - 1 or length >= len(rank):
            return order
        length *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of each suffix of an array of small non-negative integers, in order."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    text = text.astype(np.int32)
    change = np.append(np.sign(text[1:] - text[:-1]), np.int32(-1))
    ahead = np.minimum.accumulate(np.where(change != 0, np.arange(n, dtype=np.int32), n)[::-1])[::-1]
    smaller = change[ahead] > 0
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return _induce(text, smaller, leftmost)
    # Sorting them by their first character alone induces the order of whole substrings.
    sa = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    ordered = sa[is_leftmost[sa]]
    end = np.full(n, n, np.int32)
    end[leftmost[:-1]] = leftmost[1:] + 1
    names = np.zeros(len(ordered), np.int64)
    names[1:] = np.cumsum(~_same(text, ordered[1:], ordered[:-1], end))
    if names[-1] + 1 < len(ordered):
        by_place = np.zeros(n, np.int64)
        by_place[ordered] = names
        reduced = by_place[leftmost]
        ordered = leftmost[suffix_array(reduced) if names[-1] < 1000 else _by_doubling(reduced)]
    return _induce(text, smaller, ordered)


def _same(text: np.ndarray, a: np.ndarray, b: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the substrings from ``a`` and ``b`` to their ends are equal."""
    same = (end[a] - a == end[b] - b) & (end[a] < len(text)) & (end[b] < len(text))
    open_ = np.flatnonzero(same)
    step = 0
    while len(open_):
        x, y = a[open_] + step, b[open_] + step
        equal = text[x] == text[y]
        same[open_[~equal]] = False
        step += 1
        open_ = open_[equal & (a[open_] + step < end[a[open_]])]
    return same


def common_prefixes(text: np.ndarray, sa: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, in text order: the one before it in ``sa`` (-1: none), and their common length.

    Only where the characters before both differ is a length counted anew; from there on it
    shrinks by one for each step to the right.
    """
    n = len(text)
    before = np.full(n, -1, np.int32)
    before[sa[1:]] = sa[:-1]
    anew = np.ones(n, bool)
    follows = (before > 0) & (np.arange(n, dtype=np.int32) > 0)
    at = np.flatnonzero(follows)
    anew[at] = text[at - 1] != text[before[at] - 1]
    lengths = np.zeros(n, np.int32)
    open_ = np.flatnonzero(anew & (before >= 0))
    step = 0
    while len(open_):
        x, y = open_ + step, before[open_] + step
        inside = (x < n) & (y < n)
        open_, x, y = open_[inside], x[inside], y[inside]
        open_ = open_[text[x] == text[y]]
        lengths[open_] += 1
        step += 1
    last = np.maximum.accumulate(np.where(anew, np.arange(n, dtype=np.int32), 0))
    return before, np.maximum(lengths[last] - (np.arange(n, dtype=np.int32) - last), 0)
