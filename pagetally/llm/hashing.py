"""64-bit hashes of all words of a column of texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that are hashed together; a longer text is hashed by itself.
CHUNK_BYTES = 1 << 18
#: The base of the hash polynomial, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: The kind of each byte: 0 for the six ASCII white-space characters, 1 for all others.
SPACED = np.ones(256, np.uint8)
SPACED[[0x20, *range(0x09, 0x0E)]] = 0
#: The same, but ASCII punctuation is of kind 2, so "word!!" counts as two words.
PUNCTUATED = SPACED.copy()
PUNCTUATED[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 2
#: A-Z as a-z, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Words(NamedTuple):
    """The words of some texts, one after another."""

    hashes: np.ndarray  # of the lower-cased word
    ends: np.ndarray  # for each text, the number of words up to its end
    data: np.ndarray  # lower-cased bytes of all texts
    places: np.ndarray  # where each word starts in them


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads differences over all bits of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _multipliers(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def multipliers(places: np.ndarray) -> np.ndarray:
    """A fixed random odd number for each place, whatever the largest place is."""
    most = int(places.max(initial=0)) + 1
    return _multipliers(max(1024, 1 << most.bit_length()))[places]


#: The powers of each base so far, from 0 on.
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of an odd number, modulo 2**64."""
    known = _POWERS.get(base, np.ones(1, np.uint64))
    while len(known) < count:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _POWERS[base] = known
    return known[:count]


def hash_words(texts: pa.Array, kinds: np.ndarray = SPACED) -> Words:
    """Hashes the words of each text: the longest runs of bytes of one kind other than 0.  A null text has none.

    A word's hash is that of its bytes as a polynomial.  Running sums over the
    whole chunk give all of them at once; dividing by the power at a word's start
    makes the hash independent of where the word stands.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets if len(offsets) else np.zeros(1, np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    kind, lower = kinds[data], LOWER[data]
    starts = kind != 0
    starts[1:] &= kind[1:] != kind[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    starts[first] = kind[first] != 0
    places = np.flatnonzero(starts)
    if not len(places):
        return Words(np.empty(0, np.uint64), np.zeros(len(texts), np.int64), lower, places)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.where(kinds > 0, LOWER + np.uint64(1), np.uint64(0))[data] * powers(BASE, len(data)), out=sums[1:])
    hashes = np.diff(sums[places], append=sums[-1:]) * powers(INVERSE, len(data))[places]
    return Words(mix(hashes), np.searchsorted(places, offsets[1:]), lower, places)


def chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Stretches of whole texts, first and last plus one, of about `CHUNK_BYTES` each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    yield from ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def places_within(ends: np.ndarray) -> np.ndarray:
    """For each of the items that end at ``ends``, its place from 0 within its text."""
    lengths = np.diff(ends, prepend=0)
    return np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - lengths, lengths)
