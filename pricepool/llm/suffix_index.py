"""Passages that repeat across a corpus, removed byte by byte.

The index holds suffixes of the texts: not one for every byte, but one at
sampled places, chosen by content so that equal passages are sampled alike and
none of ``PASSAGE`` bytes goes without.  A suffix is known by two hashes, of
its first ``HEAD`` bytes and of the whole span whose passages it stands for, and
an array of suffixes is a table sorted by these.

New batches of documents get a suffix array of their own, are scanned against
the existing arrays in the order of the hashes, and are then added.  Arrays of
equal size are merged, so there are never more than the logarithm of the number
of batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepool.llm.hashing import text_bytes, text_slices
from pricepool.llm.spans import (
    BYTE_HASH,
    RangeHashes,
    keyed_texts,
    packed,
    repeated_passages,
    spans_of,
    unpacked,
    with_content,
)
from pricepool.llm.steps import written

#: Length in bytes of the passages that may occur only once.
PASSAGE = 100

#: Bytes at the start of a suffix by which suffixes are sampled and sorted.
HEAD = 36


def _hashed_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    return BYTE_HASH[data], offsets


def suffixes_of(keyed: DataFrame) -> DataFrame:
    """(head, span, doc, copy, place) of the texts' sampled suffixes."""
    return spans_of(keyed, _hashed_bytes, PASSAGE, HEAD)


class SuffixIndex:
    """Suffix arrays of all documents added so far, on a logarithmic number of
    levels.  Documents must be added in the order of their ids."""

    def __init__(self) -> None:
        #: (batches held, suffix array), the largest first. An array has the
        #: first occurrence of each span that no earlier level has.
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, keyed: DataFrame) -> DataFrame:
        """Adds a batch; returns (doc, copy, place) of its suffixes whose whole span
        occurs earlier, in the batch or in one before."""
        self._merge_equal_levels()
        suffixes = suffixes_of(keyed)
        spans = suffixes.groupBy("head", "span").agg(
            F.min(F.struct("doc", "copy", "place")).alias("first"), F.count("*").alias("n")
        )
        known = F.lit(False)
        for number, (_, array) in enumerate(self.levels):
            level = array.select("head", "span", F.lit(True).alias(f"in{number}"))
            spans = spans.join(level, ["head", "span"], "left")
            known = known | F.col(f"in{number}").isNotNull()
        spans = written(
            spans.select("head", "span", "first.doc", "first.copy", "first.place", "n", known.alias("known")).sortWithinPartitions("head", "span"),
            "suffix-array",
        )
        self.levels.append((1, spans.where("NOT known").select("head", "span", "doc", "copy", "place")))
        repeated = spans.where("known OR n > 1").select(
            "head", "span", F.when(~F.col("known"), F.struct("doc", "copy", "place")).alias("first")
        )
        found = suffixes.join(repeated, ["head", "span"])
        return written(
            found.where(~F.struct("doc", "copy", "place").eqNullSafe(F.col("first"))).select("doc", "copy", "place"), "repeated-spans"
        )

    def _merge_equal_levels(self) -> None:
        """Makes room for a new level: arrays of equal size become one."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (n, newer), (_, older) = self.levels.pop(), self.levels.pop()
            both = older.unionByName(newer).repartition("head").sortWithinPartitions("head", "span")
            self.levels.append((2 * n, written(both, "suffix-array")))

    def divided_heads(self) -> DataFrame:
        """(head, doc, copy, place) of suffixes whose head also begins other spans,
        so that part of their passages may be shared."""
        arrays = self.levels[0][1]
        for _, array in self.levels[1:]:
            arrays = arrays.unionByName(array)
        heads = arrays.groupBy("head").agg(F.count("*").alias("spans")).where("spans > 1").select("head")
        return written(arrays.join(heads, "head").select("head", "doc", "copy", "place"), "divided-heads")


def _passages_told_apart(chunk: pa.Table) -> pa.Table:
    """(doc, copy, place) of runs of passages that occur earlier in the spans."""
    chunk = chunk.combine_chunks()
    data, offsets = text_bytes(chunk["content"].combine_chunks())
    counts = np.diff(offsets) - PASSAGE + 1
    row = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[row] + nth
    value = RangeHashes(BYTE_HASH[data]).of(start, start + PASSAGE)
    key, doc, copy = (chunk[name].to_numpy()[row] for name in ("key", "doc", "copy"))
    place = packed(unpacked(chunk["place"].to_numpy())[0][row] + nth, 0, 1)
    order = np.lexsort((place, copy, doc, value, key))
    a, b = order[1:], order[:-1]
    starts = np.append(True, (value[a] != value[b]) | (key[a] != key[b]))[: len(order)]
    first = order[starts][np.cumsum(starts) - 1]
    later = np.zeros(len(order), bool)
    later[order] = (doc[order] != doc[first]) | (copy[order] != copy[first]) | (place[order] != place[first])
    # Successive passages of a span become one run.
    begins = later & ~np.append(False, later[:-1] & (row[1:] == row[:-1]))
    ends = later & ~np.append(later[1:] & (row[1:] == row[:-1]), False)
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    return pa.table({"doc": doc[first], "copy": copy[first], "place": place[first] + last - first})


def _shared_passages(keyed: DataFrame, divided: DataFrame) -> DataFrame:
    """(doc, copy, place) of runs of passages that occur earlier, among suffixes that
    share a head but not the whole span."""
    spans = with_content(divided, keyed, text_bytes, 1, PASSAGE, HEAD)
    return repeated_passages(spans, _passages_told_apart, 1, PASSAGE, within_texts=True, spans_per_task=10_000)


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text", batches: int = 4) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for every row: its text's UTF-8
    bytes less every byte in a passage of 100 bytes that also starts earlier, in
    a document of smaller id or further up in the same one.

    ``kept`` is binary, as a cut may fall inside a character; ``n_spans``
    counts the removed runs.  Whether a passage is repeated is judged on the
    input.  Null and short texts stay as they are.  Rows that repeat both id
    and text count as one document; other rows with the same id stand in the
    order of a hash of their texts."""
    keyed = keyed_texts(docs, id_column, text)
    bounds = keyed.approxQuantile("doc", [i / batches for i in range(1, batches)], 0.001) if batches > 1 else []
    edges = [None, *sorted({int(b) for b in bounds}), None]
    index = SuffixIndex()
    removed = None
    for low, high in zip(edges[:-1], edges[1:]):
        batch = keyed
        if low is not None:
            batch = batch.where(F.col("doc") > low)
        if high is not None:
            batch = batch.where(F.col("doc") <= high)
        found = index.add(batch)
        removed = found if removed is None else removed.unionByName(found)
    removed = removed.unionByName(_shared_passages(keyed, index.divided_heads()))
    runs = removed.groupBy("doc", "copy").agg(F.collect_list("place").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            rows = [_without(t.as_py(), p.as_py()) for t, p in zip(batch["text"], batch["places"])]
            sizes, gone, spans, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(x, pa.int64()) for x in (sizes, gone, spans)), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return (
        keyed.join(runs, ["doc", "copy"], "left")
        .select(F.when(F.col("doc") > -(1 << 63), F.col("doc")).alias("id"), "text", "places")
        .mapInArrow(cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
        .withColumnRenamed("id", id_column)
    )


def _without(text: str | None, places: list[int] | None) -> tuple[int, int, int, bytes]:
    """(size, bytes removed, runs removed, remaining bytes)."""
    data = (text or "").encode()
    runs: list[list[int]] = []
    for start, passages in sorted(unpacked(p)[::2] for p in places or ()):
        end = start + passages + PASSAGE - 1
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([start, end])
    edges = [0, *(x for run in runs for x in run), len(data)]
    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return len(data), len(data) - len(kept), len(runs), kept
