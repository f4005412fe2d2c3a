"""Near-duplicate documents by weighted min-hash signatures.

A document is a weighted set of five-word shingles, each weighing as often as
it occurs.  Every shingle throws darts at random times, more of them the more
it weighs; each dart lands on one coordinate of the signature, which keeps the
earliest.  Two documents agree on a coordinate with a probability equal to
their weighted Jaccard similarity.  Only darts of the first short while are
thrown, so the work follows the document's length and not length times
signature size.

Signatures that agree on a whole band of coordinates share a bucket.  Inside a
bucket the signatures are compared; documents that may reach the threshold
form families, and within families the exact similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepool.llm.components import connected_components
from pricepool.llm.hashing import mix, repeats_told_apart, shingle_hashes, text_bytes, text_slices, word_hashes
from pricepool.llm.steps import linked_groups, ties_within, with_totals, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 5
COORDINATES = BANDS * BAND_ROWS

#: Signatures of documents at the similarity threshold agree on a share of
#: coordinates that lies within four standard deviations of it.
DEVIATIONS = 4


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return repeats_told_apart(*shingle_hashes(*word_hashes(*text_bytes(texts)), SHINGLE_WORDS))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((mix(x) >> np.uint64(11)) + 0.5) / float(1 << 53)


def dart_signatures(items: np.ndarray, doc: np.ndarray, docs: int, size: int = COORDINATES) -> np.ndarray:
    """Signatures (docs x size) of the sets that ``items`` form by ``doc``.

    An item's darts arrive at random times at a rate of one per unit of time.
    The first pass covers the time in which a document's items together throw
    size * (ln(size) + 2) darts, which fills almost every signature; documents
    with empty coordinates go on for twice as long, until none is empty."""
    weight = np.bincount(doc, minlength=docs)
    until = size * (np.log(size) + 2) / np.maximum(weight, 1)
    best = np.full(docs * size, np.iinfo(np.uint64).max, np.uint64)
    step = np.uint64(0xD1342543DE82EF95)
    state = items.copy()
    time = -np.log(_uniform(state))
    open_docs = weight > 0
    while open_docs.any():
        live = np.flatnonzero(open_docs[doc] & (time < until[doc]))
        while len(live):
            dart = mix(state[live] + np.uint64(1))
            cell = doc[live] * size + (dart >> np.uint64(32)).astype(np.int64) % size
            arrival = time[live].astype(np.float32).view(np.uint32).astype(np.uint64)
            np.minimum.at(best, cell, (arrival << np.uint64(32)) | (dart & np.uint64(0xFFFFFFFF)))
            state[live] += step
            time[live] -= np.log(_uniform(state[live]))
            live = live[time[live] < until[doc[live]]]
        open_docs &= (best.reshape(docs, size) == np.iinfo(np.uint64).max).any(axis=1)
        until[open_docs] *= 2
    return (best & np.uint64(0xFFFFFFFF)).reshape(docs, size)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole, "text"):
            n = len(batch)
            items, doc = _shingles(batch["text"])
            signature = dart_signatures(items, doc, n)
            content = np.zeros(n, np.uint64)
            np.add.at(content, doc, mix(items))
            empty = np.bincount(doc, minlength=n) == 0
            bands = signature.reshape(n, BANDS, BAND_ROWS)
            keys = np.arange(BANDS, dtype=np.uint64)[None, :]
            for i in range(BAND_ROWS):
                keys = mix(keys + bands[:, :, i])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    batch["text_hash"],
                    pa.array(mix(content).view(np.int64), mask=empty),
                    pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1).view(np.int64)), BANDS).cast(pa.list_(pa.int64())),
                    pa.array([s.tobytes() for s in signature.astype(np.uint8)], pa.binary()),
                ],
                ["id", "text_hash", "content", "bands", "signature"],
            )


def _likely_links(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Ties documents of a bucket whose signatures allow the threshold."""
    both = a if b is a else pd.concat([a, b])
    codes = np.frombuffer(b"".join(both["signature"]), np.uint8).reshape(len(both), -1)
    if len(codes) <= 40:
        agree = (codes[:, None, :] == codes[None, :, :]).sum(axis=2)
    else:
        agree = np.zeros((len(codes), len(codes)), np.uint8)
        for column in np.ascontiguousarray(codes.T):
            agree += column[:, None] == column[None, :]
    spread = np.sqrt(SIMILARITY * (1 - SIMILARITY) / COORDINATES)
    return _ties(both["content"].to_numpy(), agree >= (SIMILARITY - DEVIATIONS * spread) * COORDINATES)


def _ties(nodes: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    root = linked_groups(linked)
    tied = root != np.arange(len(root))
    return pd.DataFrame({"a": nodes[tied], "b": nodes[root[tied]]})


def _exact_links(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Ties documents whose weighted Jaccard similarity reaches the threshold."""
    both = a if b is a else pd.concat([a, b])
    sets = both["shingles"].to_list()
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    shared = count[code] > 1
    row, code = row[shared], number[code[shared]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        lo, hi = np.searchsorted(code, [start, start + 4096])
        present = np.zeros((len(sets), 4096), np.float32)
        present[row[lo:hi], code[lo:hi] - start] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes[None, :] - common
    return _ties(both["content"].to_numpy(), common >= SIMILARITY * union - 1e-3)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, ``class_id`` (the smallest id in its class of
    near-duplicates), ``class_size`` (rows in the class), ``class`` (a number
    for the class) and ``text_hash``.

    Documents of weighted Jaccard similarity 0.8 or more over their five-word
    shingles are linked, and classes are what links connect.  Texts with the
    same shingles are one class from the start.  A document of fewer than five
    words is one shingle.  Null texts and texts without words are near nothing:
    each is a class of its own, with ``class`` null.  Rows without an id take
    part; a class of only such rows has a null class_id."""
    signed = written(
        docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")).mapInArrow(
            _sign, "id bigint, text_hash bigint, content bigint, bands array<bigint>, signature binary"
        ),
        "signatures",
    )
    contents = written(signed.where("content IS NOT NULL").dropDuplicates(["content"]), "contents")
    bands = contents.select("content", F.explode("bands").alias("bucket"))
    # Bands often gather the same documents; one bucket of each such set is enough.
    shared = (
        bands.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(content))").alias("members"))
        .where("n > 1")
        .groupBy("n", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    buckets = written(
        bands.join(shared.select("bucket"), "bucket").distinct().join(contents.select("content", "signature"), "content"), "buckets"
    )
    likely = connected_components(ties_within(buckets, "bucket", "content", _likely_links), "a", "b")
    links = ties_within(_with_shingles(docs, id_column, text, contents, likely), "family", "content", _exact_links, block_rows=500, task_rows=500)
    classes = connected_components(links, "a", "b")

    members = written(
        signed.where("content IS NOT NULL").groupBy("content").agg(F.min("id").alias("id"), F.count("*").alias("n"))
        .join(classes.withColumnRenamed("node", "content"), "content", "left")
        .select("content", F.coalesce("root", "content").alias("class"), "id", "n"),
        "class-members",
    )
    found = with_totals(members, "class", F.min("id").alias("class_id"), F.sum("n").alias("class_size")).drop("id", "n")
    return signed.join(found, "content", "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("content").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        "class",
        "text_hash",
    )


def _with_shingles(docs: DataFrame, id_column: str, text: str, contents: DataFrame, families: DataFrame) -> DataFrame:
    """(family, content, shingles) for each content of a family."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                items, doc = _shingles(batch["text"])
                ends = np.searchsorted(doc, np.arange(len(batch) + 1)).astype(np.int32)
                shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(items.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["family"], batch["content"], shingles], ["family", "content", "shingles"])

    wanted = contents.select("content", F.coalesce("id", F.lit(0)).alias("_id"), F.col("text_hash").alias("_hash")).join(
        families.select(F.col("node").alias("content"), F.col("root").alias("family")), "content"
    )
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(0)).alias("_id"), F.xxhash64(text).alias("_hash"), F.col(text).alias("text"))
    return written(
        texts.join(wanted, ["_id", "_hash"])
        .select("family", "content", "text")
        .mapInArrow(run, "family bigint, content bigint, shingles array<bigint>")
        .dropDuplicates(["content"]),
        "shingles",
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with their own columns, less all but one of each class
    of near-duplicates: the one with the smallest id stays.

    Texts without words all stay."""
    found = near_duplicates(docs, id_column, text).where("class IS NOT NULL")
    stay = (
        found.where(F.col(id_column).eqNullSafe(F.col("class_id")))
        .dropDuplicates(["class"])
        .select(F.coalesce(F.col(id_column).cast("long"), F.lit(0)).alias("_id"), F.col("text_hash").alias("_hash"))
    )
    rows = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(0)).alias("_id"),
        F.xxhash64(text).alias("_hash"),
        F.coalesce(F.col(text).rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"), F.lit(False)).alias("worded"),
    )
    with_words = rows.where("worded").groupBy("_id", "_hash").agg(F.first("row").alias("row")).join(stay, ["_id", "_hash"])
    return rows.where("NOT worded").select("row.*").unionByName(with_words.select("row.*"))
