"""Suffix arrays by two-stage sorting.

A suffix that is smaller than the one after it is sorted directly. All others
follow from scanning the finished buckets, one first byte at a time: the suffix
before each finished one, if it is larger, goes to the next free place of its
own bucket. The scans are array operations over whole buckets.
"""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Start positions of suffixes of ``data`` (bytes) in order of their first ``depth`` bytes.

    Suffixes that agree in ``depth`` bytes stand next to one another. With a
    mask ``wanted``, only those positions and the few that place them are sorted.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64)
    following = np.append(data[1:].astype(np.int16), -1)
    rises = np.sign(following - data)
    # Within a run of one byte, every suffix compares like the run's last one.
    run_end = np.where(rises != 0, np.arange(n), n)
    small = rises[np.minimum.accumulate(run_end[::-1])[::-1]] > 0
    if wanted is None:
        wanted = np.ones(n, dtype=bool)
    # A larger suffix is placed by its successors, up to the next smaller one.
    last_small = np.maximum.accumulate(np.where(small, np.arange(1, n + 1), 0))
    count = np.concatenate([[0], np.cumsum(wanted)])
    needed = count[1:] > count[np.concatenate([[0], last_small[:-1]])]
    text = data.tobytes()
    direct = np.flatnonzero(small & needed)
    keys = [text[i:i + depth] for i in direct.tolist()]
    direct = direct[np.array(sorted(range(len(keys)), key=keys.__getitem__), dtype=np.int64)] if keys else direct
    ends = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if needed[-1]:
        waiting[data[-1]].append(np.array([n - 1]))
    out = []

    def hand_on(done: np.ndarray) -> np.ndarray:
        """Queue the larger suffixes before ``done``; return those in the same bucket."""
        before = done[done > 0] - 1
        before = before[~small[before] & needed[before]]
        first, own = data[before], data[done[0]] if len(done) else 0
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        found, at = np.unique(first, return_index=True)
        same = before[:0]
        for byte, part in zip(found, np.split(before, at[1:])):
            if byte == own:
                same = part
            else:
                waiting[byte].append(part)
        return same

    for byte in range(256):
        part = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        while len(part):
            out.append(part)
            part = hand_on(part)
        part = direct[ends[byte]:ends[byte + 1]]
        if len(part):
            out.append(part)
            hand_on(part)
    return np.concatenate(out) if out else direct


def share_prefix(data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
    """Whether the suffixes at ``left`` and ``right`` have a common prefix of ``depth`` bytes."""
    same = np.ones(len(left), dtype=bool)
    open_pairs = np.arange(len(left))
    for step in range(0, depth, 8):
        width = np.arange(step, min(step + 8, depth))
        equal = (data[left[open_pairs, None] + width] == data[right[open_pairs, None] + width]).all(axis=1)
        same[open_pairs[~equal]] = False
        open_pairs = open_pairs[equal]
    return same
