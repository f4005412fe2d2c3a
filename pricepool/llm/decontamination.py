"""Search of benchmark passages in documents, many passages at a time.

The symbols searched are words.  A shift table says for two successive words
how far the search may jump, because no passage ends sooner; where it says 0,
the passages whose last two words are these form a bucket, and each is
compared word by word.  In ordinary text most steps skip almost a whole
passage length.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are runs of digits, letters a-z and everything beyond ASCII.
_WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

WINDOW = 10

#: Passages in one search table: about 200 MB of Python objects in a worker.
PASSAGES_PER_BLOCK = 200_000

#: Documents that a task takes through all blocks before it reads on.
CHUNK_BYTES = 64_000_000


def words_of(text: str | None) -> list[bytes]:
    """The text's words in UTF-8, with A-Z in lower case; none for null."""
    return (text or "").encode().lower().translate(_WORD_BYTES).split()


class PassageSearch:
    """Finds every occurrence of passages that all have ``length`` words."""

    def __init__(self, passages: dict[tuple[bytes, ...], set], length: int):
        self.length = length
        self.block = min(2, length)
        self.default = length - self.block + 1
        self.shift: dict[tuple[bytes, ...] | bytes, int] = {}
        self.buckets: dict[tuple[bytes, ...] | bytes, dict[tuple[bytes, ...], set]] = {}
        for passage, items in passages.items():
            for end in range(self.block, length + 1):
                key = passage[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.default), length - end)
            self.buckets.setdefault(passage[length - self.block :], {})[passage] = items

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """(index of the first word, items) of each occurrence."""
        shift, default, block, length = self.shift.get, self.default, self.block, self.length
        end, n = length, len(words)
        while end <= n:
            step = shift(tuple(words[end - block : end]), default)
            if step:
                end += step
                continue
            items = self.buckets[tuple(words[end - block : end])].get(tuple(words[end - length : end]))
            if items:
                yield end - length, items
            end += 1


def passage_searches(items: list[tuple[object, str | None]], window: int = WINDOW) -> list[PassageSearch]:
    """One search for each passage length in the items' texts.

    An item's passages are all its runs of ``window`` words, or its whole text
    where it has fewer words; items without words have none."""
    by_length: dict[int, dict[tuple[bytes, ...], set]] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length.setdefault(length, {}).setdefault(tuple(words[start : start + length]), set()).add(item)
    return [PassageSearch(passages, length) for length, passages in sorted(by_length.items())]


def _blocks(benchmark: DataFrame, item: str, text: str, passages: int) -> Iterator[list]:
    """The benchmark's items in lists of about so many words at most; the
    driver holds one list at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        n = len(words_of(row[1]))
        if block and size + n > passages:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += n
    yield block


class _Tables:
    """A Python worker's search tables: those of one block of items at a time.
    The tables before are let go first."""

    held: tuple[str, list[PassageSearch]] | None = None

    @classmethod
    def of(cls, name: str, items: list, window: int) -> list[PassageSearch]:
        if cls.held is None or cls.held[0] != name:
            cls.held = None
            cls.held = name, passage_searches(items, window)
        return cls.held[1]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    passages_per_block: int = PASSAGES_PER_BLOCK,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (runs of words, as start and end,
    that lie in a benchmark passage) and ``items`` (the sorted ids, as text,
    of the items with occurring passages).

    A benchmark of more than ``passages_per_block`` words is searched in
    blocks.  Executors hold its texts and the table of one block; a task goes
    through all blocks for about ``CHUNK_BYTES`` of documents at a time.  Input
    columns of the three names are replaced.  Null and empty texts have no
    words and no hits; items without an id or text are searched as far as they
    have words, under the id ``""``.  Every input row gives one row."""
    columns = [c for c in docs.columns if c not in ("n_words", "hits", "items")]
    rows = docs.select(F.struct(*columns).alias("row"), F.col(text).alias("text"))
    found = rows.select(
        "row",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<array<int>>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    broadcast, name = docs.sparkSession.sparkContext.broadcast, uuid.uuid4().hex
    blocks = [broadcast(block) for block in _blocks(benchmark, item, item_text, passages_per_block)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, CHUNK_BYTES if len(blocks) > 1 else 0):
            results = [[(0, [], set())] * len(batch) for batch in chunk]
            for number, block in enumerate(blocks):
                searches = _Tables.of(f"{name}-{number}", block.value, window)
                for batch, result in zip(chunk, results):
                    for i, value in enumerate(batch["text"]):
                        words = words_of(value.as_py())
                        result[i] = len(words), *_search(words, searches, result[i][1], set(result[i][2]))
            for batch, result in zip(chunk, results):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row"],
                        pa.array([n for n, _, _ in result], pa.int64()),
                        pa.array([hits for _, hits, _ in result], pa.list_(pa.list_(pa.int32()))),
                        pa.array([sorted(items) for _, _, items in result], pa.list_(pa.string())),
                    ],
                    names=["row", "n_words", "hits", "items"],
                )

    return rows.mapInArrow(run, found.schema).select("row.*", "n_words", "hits", "items")


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[pa.RecordBatch]]:
    """Successive batches in lists of at least so many bytes."""
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(b.nbytes for b in chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _search(words: list[bytes], searches: list[PassageSearch], hits: list, items: set) -> tuple[list, set]:
    """Adds the searches' occurrences to runs of hit words and to item ids."""
    runs = [tuple(h) for h in hits]
    for search in searches:
        for start, names in search.occurrences(words):
            items |= {n or "" for n in names}
            if runs and runs[-1][0] <= start <= runs[-1][1]:
                runs[-1] = (runs[-1][0], max(runs[-1][1], start + search.length))
            else:
                runs.append((start, start + search.length))
    merged: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged, items


def hit_words(hits: str = "hits"):
    """Number of words in the runs of a ``hits`` column."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """The documents, with their own columns, in which no benchmark passage
    occurs."""
    found = find_passages(docs.select(F.struct(*docs.columns).alias("doc"), F.col(columns.get("text", "text")).alias("text")), benchmark)
    return found.where(F.size("hits") == 0).select("doc.*")
