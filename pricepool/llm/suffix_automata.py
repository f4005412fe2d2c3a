"""Stretches of words that occur in an earlier document, found by suffix automata.

An automaton of some reference texts has a state for every set of places at
which a stretch of them ends.  Streaming a document through it gives, at each
word, the longest stretch ending there that the references hold.

Documents are not all streamed past all others, which would grow with the
square of the corpus.  Only spans whose sampled heads occur in two documents can
match.  They are dealt to shards by that head, so each shard's automaton sees
exactly the spans that may repeat in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepool.llm.hashing import SOLID_BYTE, text_bytes, text_slices, word_hashes
from pricepool.llm.spans import keyed_texts, packed, repeated_passages, spans_of, unpacked, with_content
from pricepool.llm.steps import written

#: Length in words of the stretches that only the first document keeps.
WINDOW = 50

#: Words at the start of a sampled suffix.
HEAD = 16

#: Spans, of up to 84 words, that one automaton takes in.
SPANS_PER_SHARD = 2_000


class SuffixAutomaton:
    """The smallest automaton of all stretches of the texts added so far."""

    def __init__(self) -> None:
        self.steps: list[dict] = [{}]
        self.suffix = [-1]
        self.length = [0]

    def add(self, words: list) -> None:
        steps, suffix, length = self.steps, self.suffix, self.length
        last = 0
        # A mark of its own keeps the text from running on into the next.
        for word in [*words, ("end", len(steps))]:
            new = len(steps)
            steps.append({})
            length.append(length[last] + 1)
            suffix.append(0)
            state, last = last, new
            while state >= 0 and word not in steps[state]:
                steps[state][word] = new
                state = suffix[state]
            if state < 0:
                continue
            target = steps[state][word]
            if length[target] == length[state] + 1:
                suffix[new] = target
                continue
            copy = len(steps)
            steps.append(steps[target].copy())
            length.append(length[state] + 1)
            suffix.append(suffix[target])
            suffix[target] = suffix[new] = copy
            while state >= 0 and steps[state].get(word) == target:
                steps[state][word] = copy
                state = suffix[state]

    def matches(self, words: list) -> Iterator[int]:
        """At each word, the length of the longest known stretch that ends there."""
        steps, suffix, length = self.steps, self.suffix, self.length
        state = matched = 0
        for word in words:
            while state and word not in steps[state]:
                state = suffix[state]
                matched = length[state]
            if word in steps[state]:
                state = steps[state][word]
                matched += 1
            yield matched


def _spaced_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(*text_bytes(texts), SOLID_BYTE)


def _word_contents(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, first = _spaced_words(texts)
    return words.view(np.uint8), first * 8


def _matched_in_shard(chunk: pa.Table) -> pa.Table:
    """(doc, copy, place) of the windows of each span that a document with a
    smaller id holds too."""
    found: list[tuple[int, int, int]] = []
    automaton = SuffixAutomaton()
    spans = zip(*(chunk[name].to_pylist() for name in ("doc", "copy", "place", "content")))
    for _, own in groupby(sorted(spans), key=lambda span: span[0]):
        own = [(doc, copy, unpacked(place)[0], np.frombuffer(content, np.int64).tolist()) for doc, copy, place, content in own]
        for doc, copy, start, words in own:
            run = 0
            for n, matched in enumerate(automaton.matches(words), 1):
                if matched >= WINDOW:
                    run += 1
                    if n < len(words):
                        continue
                    n += 1
                if run:
                    found.append((doc, copy, packed(start + n - WINDOW - run, 0, run)))
                    run = 0
        for *_, words in own:
            automaton.add(words)
    columns = zip(*found) if found else [[]] * 3
    return pa.table({name: pa.array(list(x), pa.int64()) for name, x in zip(("doc", "copy", "place"), columns)})


def earlier_windows(keyed: DataFrame) -> DataFrame:
    """(doc, copy, place) of the windows of the texts that a document with a smaller
    id holds too."""
    spans = written(spans_of(keyed, _spaced_words, WINDOW, HEAD), "word-spans")
    distinct = spans.groupBy("head", "span").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    shared = (
        distinct.groupBy("head")
        .agg(F.count("*").alias("spans"), F.min("first").alias("a"), F.max("last").alias("b"))
        .where("a < b")
        .select("head", "spans")
    )
    known = written(distinct.join(shared, "head").select("head", "span", "first", "spans"), "shared-spans")
    shared = written(spans.join(known, ["head", "span"]), "candidate-spans")
    # A span that the first document holds whole needs no automaton.
    copies = shared.where(F.col("doc") > F.col("first")).select("doc", "copy", "place")
    firsts = shared.where((F.col("doc") == F.col("first")) & (F.col("spans") > 1)).select("head", "doc", "copy", "place")
    contents = with_content(firsts, keyed, _word_contents, 8, WINDOW, HEAD)
    return copies.unionByName(repeated_passages(contents, _matched_in_shard, 8, WINDOW, within_texts=False, spans_per_task=SPANS_PER_SHARD))


def _less(text: bytes | None, places: list[int] | None) -> tuple[int, int, bytes]:
    """(words, words removed, the words that stay)."""
    words = (text or b"").split()
    if not places:
        return len(words), 0, b" ".join(words)
    keep = np.ones(len(words), bool)
    for place in places:
        start, _, windows = unpacked(place)
        keep[start : start + windows + WINDOW - 1] = False
    kept = np.flatnonzero(keep)
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept])


def drop_earlier_windows(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept) for every row: its text's words, one space
    apart, less every word in a window of 50 words that also starts in a document
    with a smaller id.

    Words are separated by ASCII white space and compared as they are, by 64-bit
    hashes.  Windows are judged on the input.  Null and empty texts have no
    words; texts of fewer than 50 words stay whole.  Of rows with the same id
    none is earlier, and rows without an id come first."""
    keyed = keyed_texts(docs, id_column, text)
    places = earlier_windows(keyed).groupBy("doc", "copy").agg(F.collect_list("place").alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            rows = [_less(t.as_py(), p.as_py()) for t, p in zip(batch["text"].cast(pa.binary()), batch["places"])]
            counts, removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept"],
            )

    return (
        keyed.join(places, ["doc", "copy"], "left")
        .select(F.when(F.col("doc") > -(1 << 63), F.col("doc")).alias("id"), "text", "places")
        .mapInArrow(run, "id bigint, n_words bigint, n_removed bigint, kept string")
        .withColumnRenamed("id", id_column)
    )
