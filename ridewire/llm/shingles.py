"""Hashed word shingles of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# lower-case A-Z, so case alone does not tell texts apart
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTES = np.random.default_rng(20240229).integers(0, 2**64, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 2**64))
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_powers: list[np.ndarray] = []


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < size:
        size = max(size, 1 << 20)
        for base in (_BASE, _UNBASE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers.append(np.cumprod(table))
        del _powers[:-2]
    return _powers[0], _powers[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that all bits depend on all others."""
    values = (values ^ (values >> np.uint64(33))) * _MIX
    return values ^ (values >> np.uint64(29))


class Shingles(NamedTuple):
    """Distinct shingles of several texts, text by text.

    ``starts`` has where each text's begin; ``ids`` are 48-bit hashes in
    ascending order within a text; ``counts`` says how often each occurs.
    """

    starts: np.ndarray
    ids: np.ndarray
    counts: np.ndarray


def shingle(texts: Sequence[bytes], words: int = 5) -> Shingles:
    """Every run of ``words`` words of up to 65,536 texts.

    Words are separated by white space.  A text with fewer words is one
    shingle, and so is a text without any.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[LOWER[data]] * power[:len(data)], out=sums[1:])
    gap = np.concatenate([[True], SPACE[data]])
    begins = np.flatnonzero(gap[:-1] & ~gap[1:])
    ends = np.flatnonzero(~gap[:-1] & gap[1:])
    if len(ends) < len(begins):
        ends = np.append(ends, len(data))
    hashes = mix((sums[ends] - sums[begins]) * inverse[begins])

    bounds = np.cumsum(lengths)
    first = np.searchsorted(begins, np.concatenate([[0], bounds]))
    per_text = np.diff(first)
    runs = hashes.copy()
    for k in range(1, words):
        runs[:-k] = runs[:-k] + hashes[k:] * power[k] if k < len(runs) else runs[:-k]
    owner = np.repeat(np.arange(len(texts)), per_text)
    left = first[1:][owner] - np.arange(len(hashes))  # words from here to the text's end
    whole = left >= words
    ids, owner = mix(runs[whole]), owner[whole]
    short = np.flatnonzero(per_text < words)
    if len(short):
        few = [mix(np.array([sum(int(h) * pow(31, k, 2**64) for k, h in enumerate(hashes[first[i]:first[i + 1]])) % 2**64],
                            np.uint64))[0] for i in short]
        ids, owner = np.append(ids, np.array(few, np.uint64)), np.append(owner, short)
    keys = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (ids >> np.uint64(16)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    keys, counts = keys[new], np.diff(np.append(new, len(keys)))
    starts = np.searchsorted(keys >> np.uint64(48), np.arange(len(texts)).astype(np.uint64))
    return Shingles(starts, keys & np.uint64(2**48 - 1), counts)


def portions(texts: Sequence[bytes], size: int = 1 << 20) -> Iterator[slice]:
    """Slices of ``texts`` of about ``size`` bytes, at least one text each."""
    start = held = 0
    for i, text in enumerate(texts):
        if i > start and (held + len(text) > size or i - start >= 60_000):
            yield slice(start, i)
            start, held = i, 0
        held += len(text) + 1
    if start < len(texts):
        yield slice(start, len(texts))
