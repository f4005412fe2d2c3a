"""Exact token counts for every prefix of a text, by dynamic programming.

Byte-pair encoding never joins pieces of text that the pre-tokenizer keeps
apart, so a text's count at the end of a piece is the count before the piece
plus the piece's own.  Within a piece, the encoding of each prefix is the
encoding of a shorter prefix plus one token: the one that ends there and that
no merge would break up together with its left neighbour.  The tables so
gained answer how many tokens any prefix has and where a text must be cut to
fit a budget, without encoding anything again.

Works for vocabularies with an end-of-word suffix whose ids follow the order
of their merges, with NFC, lower-casing and a split by pattern before.
"""

from __future__ import annotations

import bisect
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepool.llm.hashing import text_slices

#: Distinct pieces whose counts a worker remembers before it starts afresh.
REMEMBERED_PIECES = 1_000_000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where it is printable, else the next one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class PrefixCounter:
    """Token counts of texts and of their prefixes under one vocabulary file."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        ids = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._rank = {(ids[a], ids[b]): ids[a + b] for a, b in merges}
        if any(x >= y for x, y in zip(list(self._rank.values()), list(self._rank.values())[1:])):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        self._parts = {whole: pair for pair, whole in self._rank.items()}
        self._inner = {t: i for t, i in ids.items() if not t.endswith(suffix)}
        self._final = {t.removesuffix(suffix): i for t, i in ids.items() if t.endswith(suffix)}
        self._longest = max(map(len, self._final | self._inner))
        self._symbols = _byte_symbols()
        added = [t["content"] for t in spec["added_tokens"]]
        self._added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        patterns = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self._piece = regex.compile(patterns[0].replace(r"\s", r"\p{White_Space}"))
        self._stable = lru_cache(1_000_000)(self._stay_apart)
        self._counts = _PieceCounts(self)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' joint text gives these two again.

        Undoes their merges from the latest to the earliest and looks for one
        across the border that would have come first."""
        limit = float("inf")
        while True:
            if self._rank.get((left, right), limit) < limit:
                return False
            a, b = self._parts.get(left), self._parts.get(right)
            if a is None and b is None:
                return True
            # The later merge is undone first. On the left a merge of the same
            # id comes first, on the right it comes after one across the border.
            if b is None or (a is not None and left > right):
                limit, left = left, a[1]
            else:
                limit, right = right + 1, b[0]

    def piece_prefixes(self, piece: str) -> list[int]:
        """Token count of every prefix of the piece's bytes, each encoded as a
        text of its own; entry 0 is 0."""
        symbols = "".join([self._symbols[b] for b in piece.encode()])
        table: dict[int, tuple[int, int]] = {}
        counts = [0]
        for end in range(1, len(symbols) + 1):
            counts.append(self._last_token(symbols, end, table, self._final)[1])
            table[end] = self._last_token(symbols, end, table, self._inner)
        return counts

    def piece_count(self, piece: str) -> int:
        """Token count of a whole piece; fills only the part of the prefix
        table that the answer rests on."""
        symbols = "".join([self._symbols[b] for b in piece.encode()])
        if symbols in self._final:
            return 1
        table: dict[int, tuple[int, int]] = {}
        if len(symbols) > 200:  # from the left, so that a long run doesn't nest calls
            for end in range(1, len(symbols)):
                table[end] = self._last_token(symbols, end, table, self._inner)
        return self._last_token(symbols, len(symbols), table, self._final)[1]

    def _last_token(
        self, symbols: str, end: int, table: dict[int, tuple[int, int]], vocabulary: dict[str, int]
    ) -> tuple[int, int]:
        """Last token and token count of the first ``end`` symbols. ``table``
        holds both for shorter prefixes that no end of word follows."""
        for start in range(max(0, end - self._longest), end):
            token = vocabulary.get(symbols[start:end])
            if token is None:
                continue
            if start == 0:
                return token, 1
            before = table.get(start)
            if before is None:
                before = table[start] = self._last_token(symbols, start, table, self._inner)
            if self._stable(before[0], token):
                return token, before[1] + 1
        raise ValueError(f"no encoding for {symbols[:end]!r}")

    def _segments(self, text: str) -> Iterator[tuple[str, bool]]:
        """The text between added tokens, and those tokens (True)."""
        at = 0
        for m in self._added.finditer(text) if self._added else ():
            yield text[at : m.start()], False
            yield m.group(), True
            at = m.end()
        yield text[at:], False

    def _pieces(self, segment: str) -> list[str]:
        # Lower-casing is by character: a capital sigma never becomes a final one.
        return self._piece.findall(unicodedata.normalize("NFC", segment).replace("Σ", "σ").lower())

    def count(self, text: str | None) -> int:
        """Tokens of the whole text; a null has none."""
        total = 0
        for segment, added in self._segments(text or ""):
            total += 1 if added else sum(map(self._counts.__getitem__, self._pieces(segment)))
        if len(self._counts) > REMEMBERED_PIECES:
            self._counts.clear()
        return total

    def prefix_counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """(ends, counts): ``counts[i]`` tokens stand in the first ``ends[i]``
        characters of the normalised text, one entry for each character that a
        piece holds. Added tokens count as one entry of their own."""
        ends, counts, at, total = [0], [0], 0, 0
        for segment, added in self._segments(text or ""):
            if added:
                at, total = at + len(segment), total + 1
                ends.append(at)
                counts.append(total)
                continue
            clean = unicodedata.normalize("NFC", segment).replace("Σ", "σ").lower()
            for m in self._piece.finditer(clean):
                by_byte = self.piece_prefixes(m.group())
                width = np.cumsum([len(c.encode()) for c in m.group()])
                ends.extend(range(at + m.start() + 1, at + m.end() + 1))
                counts.extend(total + by_byte[w] for w in width)
                total += by_byte[-1]
            at += len(clean)
        return np.array(ends), np.array(counts)

    def longest_prefix(self, text: str | None, budget: int) -> int:
        """Characters of the normalised text up to the last piece that ends
        within ``budget`` tokens."""
        ends, counts = self.prefix_counts(text)
        highest = np.maximum.accumulate(counts)
        return int(ends[bisect.bisect_right(highest.tolist(), budget) - 1])


class _PieceCounts(dict):
    """Counts of pieces, each worked out when first asked for."""

    def __init__(self, counter: PrefixCounter):
        super().__init__()
        self._counter = counter

    def __missing__(self, piece: str) -> int:
        n = self[piece] = self._counter.piece_count(piece)
        return n


@lru_cache(2)
def _counter(vocabulary_json: str) -> PrefixCounter:
    """One counter per worker process, kept from task to task."""
    return PrefixCounter(vocabulary_json)


def default_vocabulary() -> str:
    """The lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def count_tokens(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row's whole text.

    ``vocabulary`` is a file on the driver; its text travels with the tasks.
    Null and empty texts have no bytes and no tokens; repeated rows and rows
    without an id are counted like any other."""
    with open(vocabulary, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            tokens = pa.array([counter.count(t.as_py()) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens], ["id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return (
        docs.select(F.col(id_column).alias("id"), n_bytes.alias("n_bytes"), F.col(text).alias("text"))
        .mapInArrow(run, f"id {id_type}, n_bytes bigint, n_tokens bigint")
        .withColumnRenamed("id", id_column)
    )


def prefix_table(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ends, counts): the first ``ends[i]`` characters of each row's normalised
    text have ``counts[i]`` tokens.

    Store it to answer questions about budgets later (see ``cut_to_budget``)
    without encoding a text again.  Null and empty texts have the one entry 0, 0."""
    with open(vocabulary, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in (part for whole in batches for part in text_slices(whole, "text", 1_000_000)):
            ends, counts = zip(*(counter.prefix_counts(t.as_py()) for t in batch["text"]))
            columns = [pa.array(x, pa.list_(pa.int32())) for x in (ends, counts)]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "ends", "counts"])

    return (
        docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
        .mapInArrow(run, f"id {id_type}, ends array<int>, counts array<int>")
        .withColumnRenamed("id", id_column)
    )


def cut_to_budget(prefixes: DataFrame, budget: int) -> DataFrame:
    """A ``prefix_table`` with n_chars and n_tokens, instead of the prefixes, of each
    text's longest prefix of at most ``budget`` tokens."""
    fits = F.filter(F.arrays_zip("ends", "counts"), lambda prefix: prefix["counts"] <= budget)
    columns = [c for c in prefixes.columns if c not in ("ends", "counts")]
    return prefixes.select(*columns, F.array_max(fits).alias("best")).select(
        *columns, F.col("best.ends").alias("n_chars"), F.col("best.counts").alias("n_tokens")
    )
