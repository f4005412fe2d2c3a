"""Hard negatives: rows of another label that score nearly as high for an
anchor as its best rows of the same label.

Both searches are similarity joins with a threshold.  An inverted index keeps,
for each block of dimensions, only the rows that could still reach the
threshold by the dimensions from there on; Cauchy's bound on the norms of what
is left decides.  Scores add up along the index, and the same bound drops pairs
before their last dimensions are multiplied.  Each search starts with a high
threshold and lowers it for the anchors that have not found enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepool.llm.steps import written

#: Rows and anchors that meet in one task.
ROWS, ANCHORS = 10_000, 10_000

#: Dimensions that share a posting list.
WIDTH = 8

#: Pairs scored at once.
PAIRS = 4_000_000

#: Thresholds, as shares of the way from the lowest score wanted to the highest.
FALLING = (0.75, 0.5, 0.0)


class NormBoundIndex:
    """An inverted index of vectors that leaves out dimensions too weak to matter."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-(vectors**2).sum(0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.norms = self._norms(self.vectors)

    @staticmethod
    def _norms(vectors: np.ndarray) -> np.ndarray:
        """Norm of what is left of each vector from each block of dimensions on."""
        squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], WIDTH), axis=1)
        left = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
        return np.sqrt(np.hstack([left, np.zeros((len(vectors), 1))]))

    def join(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, vector, score) of all pairs that score the query's ``least`` or more."""
        queries = queries[:, self.order]
        norms = self._norms(queries)
        listed = (self.norms[:, :-1] * norms[:, 0].max() >= least.min() - 0.5).sum(1)
        by_lists = np.argsort(-listed, kind="stable")
        by_lists = by_lists[listed[by_lists] > 0] if least.min() > 0 else by_lists
        listed, vectors = listed[by_lists], self.vectors[by_lists]
        scores = np.zeros((len(queries), len(by_lists)))
        for block in range(norms.shape[1] - 1):
            dims = slice(block * WIDTH, (block + 1) * WIDTH)
            n = np.searchsorted(-listed, -block, "left")
            scores[:, :n] += queries[:, dims] @ vectors[:n, dims].T
        left = norms[:, listed] * self.norms[by_lists, listed]
        query, vector = np.nonzero(scores + left >= least[:, None] - 0.5)
        scores = scores[query, vector]
        for block in range(listed.min(initial=norms.shape[1] - 1), norms.shape[1] - 1):
            dims = slice(block * WIDTH, (block + 1) * WIDTH)
            rest = np.flatnonzero(listed[vector] <= block)
            scores[rest] += np.einsum("ij,ij->i", queries[query[rest], dims], vectors[vector[rest], dims])
        enough = scores >= least[query]
        return query[enough], by_lists[vector[enough]], scores[enough]


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows; a shorter one ends in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    out = np.zeros((len(sizes), max(1, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _best_in_task(chunk: pa.Table, wanted: int, same_label: bool) -> pa.Table:
    """For each window of each anchor, the ``wanted`` best rows of the task."""
    chunk = chunk.combine_chunks()
    asks = chunk["windows"].is_valid().to_numpy()
    vectors = _matrix(chunk["vector"].combine_chunks())
    ids, labels = chunk["id"].to_numpy(), chunk["label"].to_numpy()
    queries, members = np.flatnonzero(asks), np.flatnonzero(~asks)
    windows = [
        (n, w["tag"], w["low"], w["high"]) for n, own in enumerate(chunk["windows"].filter(pa.array(asks)).to_pylist()) for w in own
    ]
    out: list[tuple[int, int, int, int]] = []
    if not windows or not len(members):
        return pa.table({c: pa.array([], pa.int64()) for c in ("anchor", "tag", "id", "score")})
    owner, tag, low, high = (np.array(x) for x in zip(*windows))
    index = NormBoundIndex(vectors[members])
    reach = np.ceil(np.linalg.norm(vectors[queries], axis=1) * index.norms[:, 0].max())[owner]
    low, high = np.maximum(low, -reach), np.minimum(high, reach)
    step = max(1, PAIRS // len(members))
    for begin in range(0, len(queries), step):
        open_windows = np.flatnonzero((owner >= begin) & (owner < begin + step) & (low <= high))
        for share in FALLING:
            if not len(open_windows):
                break
            least = np.floor(low + share * (high - low))
            asking, place = np.unique(owner[open_windows], return_inverse=True)
            floor = np.full(len(asking), np.inf)
            np.minimum.at(floor, place, least[open_windows])
            query, member, score = index.join(vectors[queries[asking]], floor)
            a, b = queries[asking[query]], members[member]
            fits = ((labels[a] == labels[b]) == same_label) & (ids[a] != ids[b])
            query, member, score = query[fits], ids[b[fits]], score[fits]
            order = np.lexsort((member, -score, query))
            query, member, score = query[order], member[order], score[order]
            new = np.ones(len(query), bool)
            new[1:] = (query[1:] != query[:-1]) | (member[1:] != member[:-1]) | (score[1:] != score[:-1])
            query, member, score = query[new], member[new], score[new]
            edges = np.searchsorted(query, np.arange(len(asking) + 1))
            unfilled = []
            for window, n in zip(open_windows, place):
                own = slice(edges[n], edges[n + 1])
                start = np.searchsorted(-score[own], -high[window])
                found = slice(edges[n] + start, min(edges[n] + start + wanted, edges[n + 1]))
                good = score[found] >= least[window]
                if good.sum() < wanted and share > 0:
                    unfilled.append(window)
                    continue
                anchor = ids[queries[owner[window]]]
                out += [(anchor, tag[window], m, s) for m, s in zip(member[found][good], score[found][good])]
            open_windows = np.array(unfilled, np.int64)
    columns = zip(*out) if out else [[]] * 4
    return pa.table({c: pa.array(np.array(x, np.int64)) for c, x in zip(("anchor", "tag", "id", "score"), columns)})


def _best(rows: DataFrame, anchors: DataFrame, wanted: int, same_label: bool) -> DataFrame:
    """(anchor, tag, rank, id, score) of each window's best ``wanted`` rows.

    Rows and anchors are dealt to blocks; each pair of blocks meets in a task of
    bounded size, which passes on only its best."""
    chunks, blocks = (max(1, -(-df.count() // size)) for df, size in ((rows, ROWS), (anchors, ANCHORS)))
    own = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    members = rows.select("id", "label", "vector", F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"), own(chunks).alias("i"), every(blocks).alias("j"))
    asking = anchors.select("id", "label", "vector", "windows", every(chunks).alias("i"), own(blocks).alias("j"))
    found = members.unionByName(asking).groupBy("i", "j").applyInArrow(
        lambda chunk: _best_in_task(chunk, wanted, same_label), "anchor bigint, tag bigint, id bigint, score bigint"
    )
    ordered = F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("score"), "id")))
    return (
        found.groupBy("anchor", "tag")
        .agg(F.slice(ordered, 1, wanted).alias("best"))
        .select("anchor", "tag", F.posexplode("best").alias("rank", "row"))
        .select("anchor", "tag", (F.col("rank") + 1).alias("rank"), "row.id", (-F.col("row.score")).alias("score"))
    )


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    steps: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    For each row that ``is_anchor`` marks: its ``positives`` best other rows of the
    same label and, for each of those, the ``negatives`` best rows of another label
    that score from ``low_percent`` to ``high_percent`` of the positive's score; all,
    if there are fewer.  Equal scores stand in the order of the ids.

    Components are rounded down to multiples of 1/``steps`` and scores are inner
    products in those units, so that they are exact.  Rows with a null id, label,
    vector or component take no part, nor do those with a component that is not
    finite or with a norm of 2^26 units or more, whose scores would not be
    exact.  A shorter vector counts as ending in zeros.  Rows that repeat an id
    count once where their scores agree; such an anchor asks with the smallest of
    its rows."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    units = F.transform(vector, lambda x: F.floor(x.cast("double") * steps))
    rows = rows.where(sound & F.col(id_column).isNotNull() & F.col(label).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"), units.alias("vector"), is_anchor.alias("asks")
    )
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = written(rows.where(norm < 2.0**52), "scored-rows")
    anchors = rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    rows = rows.drop("asks")

    whole = F.array(F.struct(F.lit(0).cast("long").alias("tag"), F.lit(-(1 << 53)).alias("low"), F.lit(1 << 53).alias("high")))
    best = written(_best(rows, anchors.withColumn("windows", whole), positives, same_label=True), "positives")
    window = F.struct(
        F.col("id").alias("tag"),
        F.ceil(F.col("score") * low_percent / 100).alias("low"),
        F.floor(F.col("score") * high_percent / 100).alias("high"),
    )
    windows = best.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.collect_set(window).alias("windows"))
    found = _best(rows, anchors.join(windows, "id"), negatives, same_label=False)
    scores = best.select("anchor", F.col("id").alias("tag"), F.col("score").alias("positive_score")).distinct()
    return found.join(scores, ["anchor", "tag"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("tag").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
