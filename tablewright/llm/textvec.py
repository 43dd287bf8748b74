"""Vectorised word and shingle hashing of text batches.

A batch of texts is hashed as one byte array: a running polynomial modulo 2**64
gives every word's hash from two of its values, so no Python object is made for
a word.  Words are maximal runs of characters other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_POWERS = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]

#: Bytes hashed together; bounds the memory of the intermediate arrays.
CHUNK_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each output bit depends on all input bits."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``size`` of each."""
    if len(_POWERS[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS


def chunks(texts: Sequence[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of encoded texts of about ``limit`` bytes, each with its first index; null counts as empty."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        held.append(data)
        size += len(data) + 1
        if size >= limit:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


def word_hashes(held: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start (one more entry than texts)."""
    data = np.frombuffer(b"\n".join(held) + b"\n", dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    power, inverse = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * power[: len(data)], out=total[1:])
    words = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    sizes = np.fromiter((len(x) + 1 for x in held), dtype=np.int64, count=len(held))
    bounds = np.searchsorted(starts, np.concatenate(([0], np.cumsum(sizes))))
    return words, bounds


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words; a shorter text counts as one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k : k + len(out)]
    return np.unique(mix(out))
