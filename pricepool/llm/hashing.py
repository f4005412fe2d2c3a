"""Hashes of words and word shingles for whole Arrow columns at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.Generator(np.random.PCG64(20_240_229))
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)

#: For each byte, its lower-case form if it belongs to a word (digits, letters
#: and everything beyond ASCII), else 0.
WORD_BYTE = np.array(
    [b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8
)

#: For each byte, a code if it belongs to a stretch without ASCII white space, else 0.
SOLID_BYTE = np.array([0 if b == 32 or 9 <= b <= 13 else b or 32 for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, column: str, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``most`` text bytes, one row at least."""
    sizes = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = WORD_BYTE) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, number of words before each document and in all);
    ``letters`` says which bytes make up words, and as what they count."""
    low = letters[data]
    inside = low > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    values = _BYTE[low] * _PLACE[place % len(_PLACE)]
    values[~inside] = 0
    return mix(np.add.reduceat(values, starts)), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, document) of every run of ``size`` words; a document of fewer
    words, but not none, has one run of them all."""
    counts = np.diff(first)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    doc = np.repeat(np.arange(len(counts)), runs)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(runs) - runs, runs) + first[:-1][doc]
    end, padded = first[1:][doc], np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(doc), np.uint64)
    for i in range(size):
        total += np.where(start + i < end, padded[start + i], np.uint64(0)) * _PLACE[i]
    return mix(total), doc


def repeats_told_apart(values: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replaces a document's n-th copy of a value by a value of its own, so
    that sets of the result compare as multisets of the input; sorted by
    document."""
    order = np.lexsort((values, doc))
    values, doc = values[order], doc[order]
    if not len(values):
        return values, doc
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (doc[1:] != doc[:-1])
    starts = np.flatnonzero(new)
    copy = np.arange(len(values)) - starts[np.cumsum(new) - 1]
    return mix(values + copy.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), doc
