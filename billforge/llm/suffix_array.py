"""Maximal repeats of a byte string from its enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _ranks(data: np.ndarray, depth: int) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The suffixes in order of their first `depth` bytes, and ranks by 1, 2, 4 ... bytes.

    Two suffixes have the same rank by h bytes if those bytes are equal. A
    suffix that ends earlier goes on with zeros.
    """
    n = len(data)
    levels = {1: data.astype(np.int64)}
    h = 1
    while h < 4:  # up to four bytes are their own rank
        wider = levels[h] << (8 * h)
        wider[: max(0, n - h)] |= levels[h][h:]
        levels[2 * h], h = wider, 2 * h
    order = np.arange(n)
    while True:
        key = levels[h] << 32
        key[: max(0, n - h)] |= levels[h][h:]
        order = np.argsort(key, kind="stable")
        arranged = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(arranged[1:] != arranged[:-1])))
        h *= 2
        levels[h] = rank
        if h >= depth:
            return order, levels


def _common_prefix(levels: dict[int, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at a and b, up to about twice the widest level."""
    n = len(levels[1])
    length = np.zeros(len(a), np.int64)
    for h in sorted(levels, reverse=True):
        x, y = a + length, b + length
        inside = np.maximum(x, y) < n
        equal = np.zeros(len(a), bool)
        equal[inside] = levels[h][x[inside]] == levels[h][y[inside]]
        length += h * equal
    return length


def maximal_repeats(data: np.ndarray, ends: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every maximal repeat of `least` bytes or more: its length and all places where it starts.

    `data` is a row of strings; `ends[i]` says where the string of byte i ends,
    and repeats do not reach beyond. Neighbours in the suffix array with long
    common prefixes form nested intervals, which a stack finds in one scan. An
    interval is a maximal repeat if the bytes before its places differ, or if
    a place is the start of its string. Strings may have up to 256 bytes.
    """
    if len(data) < 2:
        return
    order, levels = _ranks(data, 256)
    room = ends - np.arange(len(data))
    order = order[room[order] >= least]
    if len(order) < 2:
        return
    common = np.minimum(_common_prefix(levels, order[:-1], order[1:]), np.minimum(room[order[:-1]], room[order[1:]]))
    starts = np.ones(len(data), bool)
    starts[1:] = ends[1:] != ends[:-1]
    before = np.where(starts, -1 - np.arange(len(data)), np.concatenate(([0], data[:-1])))[order]
    near = common >= least
    varied = np.concatenate(([0], np.cumsum(near & (before[:-1] != before[1:]))))
    edge = np.flatnonzero(np.diff(np.concatenate(([False], near, [False])).astype(np.int8)))
    for first, last in zip(edge[::2], edge[1::2], strict=True):  # runs of suffixes with `least` bytes in common
        if varied[last] == varied[first]:
            continue  # the same byte stands before all of them, so a longer repeat has them
        stack: list[tuple[int, int]] = []
        for i in range(first, last + 1):
            length = int(common[i]) if i < last else 0
            left = i
            while stack and stack[-1][0] > length:
                deep, left = stack.pop()
                if varied[i] > varied[left]:
                    yield deep, order[left : i + 1]
            if length and (not stack or stack[-1][0] < length):
                stack.append((length, left))
