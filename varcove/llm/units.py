"""Encoding of texts by their distinct units, so that a frequent word is encoded once.

Byte-level BPE tokenizers never join a visible character to a space after it. A text
may therefore be cut before such spaces, its units encoded apart, and the ids joined.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable
from itertools import compress, islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from varcove.llm.hashing import concatenated_ranges

#: Between a character that is surely not white space and a space.
SAFE_CUT = re.compile(r"(?<=[!-~À-ɏ])(?= )")
MOST_UNITS = 1_000_000

_kept: dict[Hashable, Any] = {}


def kept_in_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returned for ``key`` in an earlier task of this Python worker, else a new one.

    Only the last key's is kept, so that a worker's memory stays bounded.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def strings(column: pa.Array) -> list[str]:
    """The strings of an Arrow column, faster than ``to_pylist`` makes them."""
    return column.to_numpy(zero_copy_only=False).tolist()


def _starts_with_more_space(units: list[str]) -> np.ndarray:
    return np.array([u[:1] == " " and (len(u) == 1 or u[1].isspace()) for u in units], bool)


class Units:
    """Numbers the distinct units of texts; a new one gets the next number."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}
        self.odd = np.empty(0, bool)

    def __len__(self) -> int:
        return len(self.known)

    def _new_after(self, before: int) -> list[str]:
        return list(islice(reversed(self.known), len(self.known) - before))[::-1]

    def keep(self, kept: np.ndarray) -> None:
        """Forget all units but those marked in ``kept``, which are numbered anew."""
        self.known = {unit: i for i, unit in enumerate(compress(self.known, kept.tolist()))}
        self.odd = self.odd[kept]

    def places(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[str]]:
        """The numbers of each text's units, and the units that are new; none for a null or empty text."""
        known, before = self.known, len(self.known)
        number = lambda unit: known.setdefault(unit, len(known))
        split = pc.split_pattern(pa.array([t or None for t in texts], pa.large_string()), " ")
        words, ends = split.flatten(), np.cumsum(np.append(0, pc.list_value_length(split).fill_null(0).to_numpy()))
        starts = ends[:-1][np.diff(ends) > 0]
        after_space = np.ones(len(words), bool)
        after_space[starts] = False
        # Each distinct word is looked up once; a text's first one has no space before it.
        later = words.filter(pa.array(after_space)).dictionary_encode()
        numbers = np.empty(len(words), np.int64)
        distinct = np.array([number(" " + w) for w in strings(later.dictionary)], np.int64)
        numbers[after_space] = distinct[later.indices.to_numpy()]
        numbers[starts] = [number(w) if w else -1 for w in strings(words.take(pa.array(starts)))]
        places = [numbers[i + (i < j and numbers[i] < 0) : j] for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]
        # A space beside other white space may belong to a longer token; such texts are cut with care.
        self.odd = np.append(self.odd, _starts_with_more_space(self._new_after(before)))
        for i, own in enumerate(places):
            if self.odd[own].any():
                places[i] = np.array([known.setdefault(u, len(known)) for u in SAFE_CUT.split(texts[i])], np.int64)
        self.odd = np.append(self.odd, _starts_with_more_space(self._new_after(len(self.odd))))
        return places, self._new_after(before)


class UnitEncoder:
    """Encodes texts with ``encode``, which returns the ids of each string in a list.

    The ids of about ``most_units`` units are remembered between calls; when there are more,
    the seldom used ones go.
    """

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], most_units: int = MOST_UNITS) -> None:
        self.encode, self.most_units = encode, most_units
        self.units = Units()
        self.flat, self.sizes, self.uses = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _forget_seldom_used(self) -> None:
        often = np.sort(self.uses)[-(self.most_units // 2)]
        kept = self.uses > max(1, often)
        starts = np.cumsum(self.sizes) - self.sizes
        self.flat = self.flat[concatenated_ranges(starts[kept], self.sizes[kept])]
        self.sizes, self.uses = self.sizes[kept], self.uses[kept] // 2
        self.units.keep(kept)

    def encode_all(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``units``, one unit after the other, and the number of each one's ids."""
        coded = self.encode(units)
        return np.concatenate(coded), np.array([len(c) for c in coded], np.int64)

    def _places(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's units, once the ids of new ones are known."""
        if len(self.units) > self.most_units:
            self._forget_seldom_used()
        places, names = self.units.places(texts)
        if names:
            ids, sizes = self.encode_all(names)
            self.sizes = np.append(self.sizes, sizes)
            self.flat = np.append(self.flat, ids.astype(np.int32, copy=False))
            self.uses = np.append(self.uses, np.zeros(len(names), np.int64))
        self.uses += np.bincount(np.concatenate([*places, np.empty(0, np.int64)]), minlength=len(self.uses))
        return places

    def count(self, texts: list[str | None]) -> pa.Array:
        """The number of ids of each text, without laying them out."""
        return pa.array([int(self.sizes[own].sum()) for own in self._places(texts)], pa.int64())

    def __call__(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text as an Arrow array of lists; none for a null or empty text."""
        places = self._places(texts)
        starts = np.cumsum(self.sizes) - self.sizes
        ids, ends = [np.empty(0, np.int32)], [0]
        for at in range(0, len(places), 100):  # small steps keep the arrays in the processor's cache
            part = places[at : at + 100]
            used = np.concatenate(part)
            sizes = self.sizes[used]
            ids.append(self.flat[concatenated_ranges(starts[used], sizes)])
            upto = np.concatenate([[0], np.cumsum(sizes)])
            ends += (ends[-1] + upto[np.cumsum([len(p) for p in part])]).tolist()
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
