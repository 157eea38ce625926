"""Vectorized tokenization of text batches into arrays of word hashes, for use inside Spark tasks.

A word is a run of letters and digits in any script. Its 32-bit hash is case-insensitive.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of about this size so that their arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# Odd multipliers: the base of the polynomial hash and its bit-mixing constant.
_HASH_BASE = 0x01000193
_HASH_MIX_MULTIPLIER = np.uint32(0x9E3779B1)


class WordBags(NamedTuple):
    """Bag-of-words term counts for each text, sorted by text index and word hash."""

    owners: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class TokenizedTexts:
    """A batch of tokenized texts, stored in ``codes`` as newline-delimited code points.

    Word ``i`` is ``codes[starts[i]:ends[i]]`` and belongs to the text ``owners[i]``, which begins
    at ``text_starts[owners[i]]``.
    """

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        lowered = _lowercase_table().take(self.codes)
        is_word_char = lowered != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.per_text = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owners = np.repeat(np.arange(len(texts)), self.per_text)
        self._sums = np.cumsum(
            lowered * _powers(_HASH_BASE, len(lowered)), dtype=np.uint32
        )
        self.hashes = self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash arbitrary character spans within words."""
        inverses = _powers(pow(_HASH_BASE, -1, 1 << 32), len(self.codes))
        return mix_hash_bits(
            (self._sums[ends - 1] - self._sums[starts - 1]) * inverses[starts]
        )

    def bags(self) -> WordBags:
        pairs, counts = np.unique(self.owners << 32 | self.hashes, return_counts=True)
        return WordBags(pairs >> 32, pairs.astype(np.uint32), counts.astype(np.uint32))


def mix_hash_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 32-bit values to distribute them uniformly."""
    values = values * _HASH_MIX_MULTIPLIER
    return (values ^ values >> 15) * _HASH_MIX_MULTIPLIER


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even chunks of up to about ``size`` bytes of ``text``."""
    for batch in filter(len, batches):
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
        split_offsets = np.linspace(0, ends[-1], -(-ends[-1] // size) + 1)
        for start, end in pairwise(
            np.unique(np.searchsorted(ends, split_offsets, "right"))
        ):
            yield batch.slice(start, end - start)


def decode_texts(batch: pa.RecordBatch | pa.Table) -> list[str]:
    """Decode the ``text`` column, which must have no nulls. Malformed bytes become U+FFFD."""
    return [
        raw.decode(errors="replace")
        for raw in batch["text"].cast(pa.binary()).to_pylist()
    ]


def to_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack ``values[bounds[i]:bounds[i + 1]]`` as binary, which Spark transfers faster than lists."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into values and bounds. The inverse of :func:`to_blobs`."""
    blobs = blobs.cast(pa.binary())
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    if not len(blobs):
        return np.zeros(0, dtype), np.zeros(1, np.int32)
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(blobs) + 1, 4 * blobs.offset)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def all_characters() -> np.ndarray:
    """Return every Unicode code point as a string, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def _lowercase_table() -> np.ndarray:
    """Map each code point to its lowercase form, or to 0 if it is not alphanumeric."""
    characters = all_characters()
    is_upper = np.char.isupper(characters)
    characters[is_upper] = np.char.lower(characters[is_upper])
    return characters.view(np.uint32) * np.char.isalnum(characters)


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``base ** 1`` to ``base ** count`` modulo 2**32, cached for typical chunk sizes."""
    return (
        _cached_powers(base)[:count]
        if count <= 2 * CHUNK_BYTES
        else _compute_powers(base, count)
    )


@cache
def _cached_powers(base: int) -> np.ndarray:
    return _compute_powers(base, 2 * CHUNK_BYTES)


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint32), dtype=np.uint32)
