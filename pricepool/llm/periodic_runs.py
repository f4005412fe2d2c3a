"""Stretches of a text that repeat the same few words over and over.

A run with period q is a stretch whose suffix agrees with the suffix q words
further on.  The suffixes of a document are therefore united into classes by
falling length of their common beginning, as Kruskal's algorithm unites nodes
by falling weight.  Each class keeps its positions in order.  Whenever two
classes become one, positions that are now neighbours and lie closer together
than they agree mark a run; its first position gives its exact length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepool.llm.hashing import text_slices

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _may_repeat(words: np.ndarray, length: int) -> bool:
    """Whether some stretch of ``length`` words may occur twice."""
    width, hashes = 1, words.view(np.uint64)
    while 2 * width <= length:
        hashes = hashes[:-width] * _ODD + hashes[width:]
        width *= 2
    hashes = np.sort(hashes)
    return bool((hashes[1:] == hashes[:-1]).any())


def suffix_neighbours(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffix array, words that each suffix shares with the next in it)."""
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    while ranks[-1].max() < n - 1:
        rest = np.zeros(n, np.int64)
        width = 1 << (len(ranks) - 1)
        rest[:-width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + rest, return_inverse=True)[1].astype(np.int64))
    suffixes = np.empty(n, np.int64)
    suffixes[ranks[-1]] = np.arange(n)
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        rank = np.append(ranks[level], -1)
        same = rank[a] == rank[b]
        a[same] += 1 << level
        b[same] += 1 << level
    return suffixes, a - suffixes[:-1]


def periodic_runs(words: np.ndarray, min_words: int = 24, min_repeats: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every maximal run of at least
    ``min_words`` words and ``min_repeats`` periods, by start, then period."""
    # A run agrees with itself, one period on, over all but that period.
    least = -(-min_words * (min_repeats - 1) // min_repeats)
    if len(words) < min_words or not _may_repeat(words, least):
        return []
    suffixes, shared = suffix_neighbours(words)
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    ids = words.tolist()
    label = list(range(len(ids)))
    places: dict[int, list[int]] = {}
    found: dict[tuple[int, int], int] = {}
    for a, b, agree in zip(suffixes[edges].tolist(), suffixes[edges + 1].tolist(), shared[edges].tolist()):
        small, large = label[a], label[b]
        if len(places.setdefault(small, [small])) > len(places.setdefault(large, [large])):
            small, large = large, small
        moved, ordered = places.pop(small), places[large]
        for place in moved:
            insort(ordered, place)
        for place in moved:
            i = bisect_left(ordered, place)
            for left, right in zip(ordered[max(i - 1, 0) : i + 1], ordered[max(i, 1) : i + 2]):
                period = right - left
                if (
                    (min_repeats - 1) * period <= agree
                    and agree + period >= min_words
                    and label[left] != label[right]
                    and (left == 0 or ids[left - 1] != ids[right - 1])
                ):
                    run = (left, agree + period)
                    found[run] = min(period, found.get(run, period))
        for place in moved:
            label[place] = large
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapse(text: bytes | None, min_words: int, min_repeats: int) -> tuple[list[dict], bytes]:
    words = (text or b"").split()
    ids = np.fromiter(map(hash, words), np.int64, len(words))
    runs = periodic_runs(ids, min_words, min_repeats)
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return [dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(words)


def collapse_runs(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """(id, runs, collapsed) for every row.

    ``runs`` lists (start, length, period) of the stretches, counted in words
    from 0, that repeat their first ``period`` words ``min_repeats`` times or
    more over at least ``min_words`` words.  ``collapsed`` holds the words, one
    space apart, less each run's words after its first period.  Words are
    separated by ASCII white space.  A null or empty text has no runs and
    collapses to an empty text; repeated rows give repeated results.

    Documents are independent, so one pass without a shuffle does it all; a
    text of n words takes about n log² n steps at worst, and n where no stretch
    of the text occurs in it twice."""
    runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            rows = [_collapse(t.as_py(), min_words, min_repeats) for t in batch["text"]]
            runs, collapsed = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(runs, runs_type), pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"]
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return (
        docs.select(F.col(id_column).alias("id"), F.col(text).cast("binary").alias("text"))
        .mapInArrow(run, f"id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
        .withColumnRenamed("id", id_column)
    )
