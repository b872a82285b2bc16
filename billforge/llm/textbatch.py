"""Texts of Arrow batches as byte arrays, with hashed words and word shingles.

Words are runs of bytes other than ASCII white space, so one pass over a
batch's bytes finds and hashes the words of all its texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken together up to about this many bytes; a longer one is alone.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20250601).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running hash h, so that `span_hash(h, a, b)` identifies the bytes a to b."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=out[1:])
    return out


def span_hash(h: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of spans; equal bytes give equal hashes wherever they stand."""
    return mix((h[end] - h[start]) * _power(_INVERSE, len(h))[start] + (end - start).astype(np.uint64))


def texts(
    batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, bytes and offsets of the texts, in runs of up to `size` bytes; a longer text is alone.

    The first column holds the ids, the second the texts; a null text is empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        column = batch.column(1).fill_null("").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
            last = min(last, len(ids))
            yield ids[first:last], data[at[first] : at[last]], at[first : last + 1] - at[first]
            first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, none
    solid = ~_SPACE[data]
    cut = np.ones(n + 1, bool)
    cut[1:n] = ~solid[:-1] | ~solid[1:]
    cut[offsets] = True
    start = np.flatnonzero(solid & cut[:-1])
    end = np.flatnonzero(solid & cut[1:]) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word."""
    start, end, owner = words(data, offsets)
    return span_hash(prefix_hash(data), start, end), owner


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of `width` words of every text: hash and text number, sorted.

    A text of fewer words has one shingle of all its words; an empty text has none.
    """
    word, owner = word_hashes(data, offsets)
    count = np.bincount(owner, minlength=len(offsets) - 1)
    first = np.concatenate(([0], np.cumsum(count)))
    out, whose = [], []
    if len(word) >= width:
        n = len(word) - width + 1
        joined = np.zeros(n, np.uint64)
        for i in range(width):
            joined = mix(joined * np.uint64(_BASE) + word[i : n + i])
        whole = owner[:n] == owner[width - 1 :]
    for k in np.flatnonzero(count):
        a, b = first[k], first[k + 1]
        if count[k] >= width:
            found = joined[a : b - width + 1]
            found = np.unique(found[whole[a : b - width + 1]])
        else:
            short = np.uint64(count[k])
            for w in word[a:b]:
                short = mix(np.array([w ^ short]))[0]
            found = np.array([short], np.uint64)
        out.append(found)
        whose.append(np.full(len(found), k))
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(out), np.concatenate(whose)
