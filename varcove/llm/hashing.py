"""Rolling hashes of word windows, in NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """``h`` with its bits spread evenly."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """The Rabin-Karp hash (modulo 2**64) of each ``width`` consecutive word hashes.

    Windows of doubled widths are combined, so the cost grows with log(width).
    """
    if len(words) < width:
        return np.empty(0, np.uint64)
    part, size, whole, done = words, 1, None, 0
    while True:
        power = np.uint64(pow(BASE, size, 1 << 64))
        if width & size:
            whole = part if whole is None else whole[: len(part) - done] * power + part[done:]
            done += size
        if done == width:
            return mix(whole)
        part = part[:-size] * power + part[size:]
        size *= 2


class Powers:
    """Powers of the base and of its inverse, as far as they were needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            steps = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64).repeat(n, axis=1)
            steps[:, 0] = 1
            cls.up, cls.down = np.multiply.accumulate(steps, axis=1)
        return cls.up[:n], cls.down[:n]


WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
CHUNK_BYTES = 1 << 20


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word offsets of each text and one hash per word, from an Arrow string column.

    Words are runs of characters other than U+0020 and U+0009-U+000D. With ``lower``
    A-Z count as a-z. A word's hash is the polynomial of its bytes modulo 2**64, taken
    from running sums, so no word becomes an object of its own. A null text has none.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    edges = np.frombuffer(ends, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    counts, hashes, at = [np.zeros(1, np.int64)], [], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + CHUNK_BYTES, "right")) - 1)
        part, own = data[edges[at] : edges[to]], edges[at : to + 1] - edges[at]
        at = to
        if lower:
            part = part + (((part - 65) < 26) * np.uint8(32))
        edge = np.zeros(len(part) + 1, bool)
        edge[own] = True
        inside = ~WHITE[part]
        before = edge.copy()
        before[1:] |= ~inside
        after = edge[1:].copy()
        after[:-1] |= ~inside[1:]
        starts, stops = np.flatnonzero(inside & before[:-1]), np.flatnonzero(inside & after) + 1
        up, down = Powers.upto(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * up, out=sums[1:])
        hashes.append(mix((sums[stops] - sums[starts]) * down[starts]))
        counts.append(np.diff(np.searchsorted(starts, own)))
    return np.cumsum(np.concatenate(counts)), np.concatenate([*hashes, np.empty(0, np.uint64)])


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and values of an Arrow list column of numbers; a null is an empty list."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), values


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(s, s + n)`` for each pair of ``starts`` and ``lengths``, joined."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
