"""Hashes of the words and word shingles of many texts at once.

Inside a task the texts of a batch are one byte array, so splitting, hashing
and combining words are a few numpy passes over it rather than a Python step
per word.  Words are runs of bytes other than ASCII white space, compared
without regard to the case of A to Z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 17  # texts are hashed in groups of about this size; a longer text is a group of its own

SLICE_ROWS = 500  # texts that a worker takes out of a batch at a time

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; equal values stay equal."""
    x = x + _GOLDEN
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of ``SLICE_ROWS`` rows: a worker holds few texts
    twice, however many a batch has."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def chunks(texts: Sequence[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``limit`` bytes each."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 64-bit hash of every word of ``texts``, where each word starts in
    the texts joined by one line end, and the first word of each text (with
    the number of words at the end)."""
    joined = np.frombuffer(b"\n".join(texts).lower() + b"\n", dtype=np.uint8)
    inside = ~_SPACE[joined]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = np.flatnonzero(begins)
    text_starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    first_word = np.searchsorted(starts, text_starts)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts, first_word
    at = np.flatnonzero(inside)
    first_byte = np.flatnonzero(begins[at])  # of each word, among the bytes of words
    lengths = np.diff(np.append(first_byte, len(at)))
    place = np.arange(len(at)) - np.repeat(first_byte, lengths)
    weights = mix(np.arange(int(lengths.max()), dtype=np.uint64))
    sums = np.add.reduceat(_BYTE_VALUES[joined[at]] * weights[place], first_byte)
    return mix(sums + lengths.astype(np.uint64)), starts, first_word


def shingle_sets(texts: Sequence[bytes], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``size`` words.
    A text with fewer words is one shingle; one without words has none."""
    for a, b in chunks(texts):
        hashes, _, first = word_hashes(texts[a:b])
        rolled = np.zeros(len(hashes), dtype=np.uint64)
        for k in range(min(size, len(hashes))):
            rolled[: len(hashes) - k] = mix(rolled[: len(hashes) - k] + hashes[k:])
        for lo, hi in zip(first[:-1], first[1:]):
            if hi - lo >= size:
                yield np.unique(rolled[lo : hi - size + 1])
            elif hi > lo:
                short = np.zeros(1, dtype=np.uint64)
                for h in hashes[lo:hi]:
                    short = mix(short + h)
                yield mix(short + np.uint64(hi - lo))
            else:
                yield np.zeros(0, dtype=np.uint64)
