"""Spans of text that may repeat elsewhere, found by sampling and compared in
groups of bounded size.

A passage is a fixed number of successive units, such as bytes or words.  In
each passage the head with the smallest hash is sampled, so equal passages are
sampled alike.  Passages that agree on a head form one span.  Spans that share
a head may share passages; where very many do, a longer key tells them apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepool.llm.hashing import mix, text_bytes, text_slices
from pricepool.llm.steps import written

_BASE = 0x5851F42D4C957F2D
BYTE_HASH = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)

#: Spans with one key that are compared as they are; more get longer keys.
SPANS_PER_KEY = 1_000

SPAN_COLUMNS = "key bigint, low bigint, high bigint, doc bigint, copy bigint, place bigint, content binary"


class RangeHashes:
    """Hashes of any range of a sequence of hashed units, each in constant time."""

    _powers = np.ones((2, 1), np.uint64)

    def __init__(self, units: np.ndarray):
        cls = type(self)
        if cls._powers.shape[1] <= len(units):
            n = 1 << len(units).bit_length()
            base = np.array([_BASE, pow(_BASE, -1, 1 << 64)], np.uint64)
            cls._powers = np.ones((2, n), np.uint64)
            cls._powers[:, 1:] = base[:, None]
            np.multiply.accumulate(cls._powers, axis=1, out=cls._powers)
        self._sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * self._powers[0, : len(units)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._powers[1, start] + (end - start).astype(np.uint64))

    def of_length(self, length: int) -> np.ndarray:
        """Of every range of that length."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._powers[1, :n])


def packed(start, lead, passages):
    """One sortable number for a span's place: its first unit, how far its head
    lies behind that, and its number of passages."""
    return (start << 16) | (lead << 8) | passages


def unpacked(place):
    return place >> 16, (place >> 8) & 255, place & 255


def sample_spans(units: np.ndarray, offsets: np.ndarray, passage: int, head: int) -> tuple[np.ndarray, ...]:
    """(head hash, span hash, document, place) of the spans of texts whose hashed
    units follow each other; ``offsets`` tells where each text begins."""
    none = np.zeros(0, np.int64)
    if len(units) < passage:
        return none, none, none, none
    hashes = RangeHashes(units)
    low = hashes.of_length(head) & np.uint64(0xFFFFFFFF00000000)
    low |= np.arange(len(low), dtype=np.uint64)
    width, places = 1, passage - head + 1
    while 2 * width <= places:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    n = len(units) - passage + 1
    place = (np.minimum(low[:n], low[places - width : places - width + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(units) + 1, np.int8)
    long = np.diff(offsets) >= passage
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - passage + 1, -1)
    inside = np.cumsum(inside, dtype=np.int8)[:n].astype(bool)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (place[1:] != place[:-1])
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | (place[1:] != place[:-1])
    start, last = np.flatnonzero(begins), np.flatnonzero(ends)
    doc = np.searchsorted(offsets, start, "right") - 1
    heads = hashes.of(place[start], place[start] + head)
    return heads, hashes.of(start, last + passage), doc, packed(start - offsets[doc], place[start] - start, last - start + 1)


def keyed_texts(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """(doc, copy, text); rows without an id come first in the corpus.  ``copy``,
    a hash of the text, tells apart texts with the same id."""
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.xxhash64(data).alias("copy"),
        F.col(text).alias("text"),
    )


def spans_of(keyed: DataFrame, units: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], passage: int, head: int) -> DataFrame:
    """(head, span, doc, copy, place) of all texts; ``units`` gives their hashed
    units and where each text begins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            heads, spans, row, place = sample_spans(*units(batch["text"]), passage, head)
            row = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(heads.view(np.int64)), pa.array(spans.view(np.int64)), batch["doc"].take(row), batch["copy"].take(row), pa.array(place)],
                ["head", "span", "doc", "copy", "place"],
            )

    return keyed.mapInArrow(run, "head bigint, span bigint, doc bigint, copy bigint, place bigint")


def with_content(
    spans: DataFrame, keyed: DataFrame, units: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], unit_bytes: int, passage: int, head: int
) -> DataFrame:
    """(head, doc, copy, place) with the spans' contents, cut from their texts;
    ``units`` gives the raw bytes of the texts' units and where each begins."""
    by_text = spans.groupBy("doc", "copy").agg(F.collect_list(F.struct("head", "place")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            data, offsets = units(batch["text"])
            flat = batch["spans"].flatten()
            row = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["spans"]).to_numpy())
            start, _, passages = unpacked(flat.field("place").to_numpy())
            start = offsets[row] + start * unit_bytes
            end = start + (passages + passage - 1) * unit_bytes
            raw, none = data.tobytes(), np.zeros(len(row), np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    flat.field("head"), pa.array(none), pa.array(none + passage - head), batch["doc"].take(pa.array(row)), batch["copy"].take(pa.array(row)),
                    flat.field("place"), pa.array([raw[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary()),
                ],
                ["key", "low", "high", "doc", "copy", "place", "content"],
            )

    rows = keyed.join(by_text, ["doc", "copy"]).select("doc", "copy", "text", "spans").mapInArrow(cut, SPAN_COLUMNS)
    return written(rows, "spans")


def _halved(unit_bytes: int, passage: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Splits spans by how far their passages start before the head, from ``low`` to
    ``high``.  All passages of a half have some units beside the head in common,
    and these make a longer key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "content")):
            data, offsets = text_bytes(batch["content"])
            raw, hashes, begin = data.tobytes(), RangeHashes(BYTE_HASH[data]), offsets[:-1]
            low, high = batch["low"].to_numpy(), batch["high"].to_numpy()
            start, lead, passages = unpacked(batch["place"].to_numpy())
            middle = (low + high) // 2
            for a, b in ((low, middle), (middle + 1, high)):
                first, last = np.minimum(lead, b), np.maximum(lead - passages + 1, a)
                row = np.flatnonzero(first >= last)
                a, b, first, last = a[row], b[row], first[row], last[row]
                common = hashes.of(begin[row] + (lead[row] - a) * unit_bytes, begin[row] + (lead[row] - b + passage) * unit_bytes)
                key = mix(common + a.astype(np.uint64) * np.uint64(257) + b.astype(np.uint64))
                skipped = lead[row] - first
                left = begin[row] + skipped * unit_bytes
                right = left + (first - last + passage) * unit_bytes
                index = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key.view(np.int64)), pa.array(a), pa.array(b), batch["doc"].take(index), batch["copy"].take(index),
                        pa.array(packed(start[row] + skipped, first, first - last + 1)),
                        pa.array([raw[x:y] for x, y in zip(left.tolist(), right.tolist())], pa.binary()),
                    ],
                    ["key", "low", "high", "doc", "copy", "place", "content"],
                )

    return run


def repeated_passages(
    spans: DataFrame, compare: Callable[[pa.Table], pa.Table], unit_bytes: int, passage: int, within_texts: bool, spans_per_task: int
) -> DataFrame:
    """(doc, copy, place) of passages that occur earlier, among spans with one key.

    ``compare`` finds them in the spans of some keys.  Keys with more than
    ``SPANS_PER_KEY`` spans are lengthened step by step: equal spans are then
    settled by counting, and the rest falls apart into small groups.  A key that
    spans a whole passage has equal spans only, so this ends.  The same rule
    holds for every group, and each step at most doubles the rows of the
    groups that are still too large.  Unless ``within_texts``, only passages of
    texts with smaller ids count as earlier."""
    found = None
    while True:
        large = spans.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > SPANS_PER_KEY).select("key", F.lit(True).alias("large"))
        marked = spans.join(large, "key", "left")
        tasks = max(1, spans.count() // spans_per_task)
        few = (
            marked.where("large IS NULL")
            .drop("large")
            .groupBy(F.pmod(F.xxhash64("key"), F.lit(tasks)).alias("task"))
            .applyInArrow(compare, "doc bigint, copy bigint, place bigint")
        )
        few = written(few, "shared-passages")
        found = few if found is None else found.unionByName(few)
        halves = written(marked.where("large").drop("large").mapInArrow(_halved(unit_bytes, passage), SPAN_COLUMNS), "halved-spans")
        if halves.isEmpty():
            return found
        equal = ["key", F.xxhash64("content").alias("span")]
        order = F.struct("doc", "copy", "place") if within_texts else F.col("doc")
        halves = halves.select("*", equal[1], order.alias("order"))
        firsts = halves.groupBy("key", "span").agg(F.min("order").alias("first"))
        shared = firsts.groupBy("key").agg(F.count("*").alias("spans"))
        halves = written(halves.join(firsts.join(shared, "key"), ["key", "span"]), "told-apart-spans")
        found = found.unionByName(halves.where(F.col("order") > F.col("first")).select("doc", "copy", "place"))
        spans = halves.where((F.col("order") == F.col("first")) & (F.col("spans") > 1)).drop("span", "order", "first", "spans")
