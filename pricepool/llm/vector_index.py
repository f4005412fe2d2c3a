"""Near-duplicate vectors through an inverted index of quantised residuals.

Every vector belongs to the list of its nearest centre and is stored there as
short codes of its residual, one per group of dimensions.  A query visits each
list that a near-duplicate can lie in.  There it looks up its distance to
every code once and adds these up for each member; members that may be close
enough are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepool.llm.components import connected_components
from pricepool.llm.steps import compare_within, linked_groups, written

#: The centres and codes are fitted on about so many vectors at most, those with
#: the smallest hashes, and on fewer if they would take more bytes than this; every
#: vector is indexed.
FIT_ROWS, FIT_BYTES = 100_000, 128 << 20

#: Groups of dimensions with a code each, and codes per group.
GROUPS, CODES = 8, 64

#: How far into other lists a query looks, in standard deviations of a random
#: near-duplicate's distance to the border between two lists.
REACH = 3.0


@dataclass
class VectorIndex:
    """Fitted centres of the lists and of the residuals' codes."""

    centres: np.ndarray
    codes: np.ndarray  # groups x codes x dimensions of a group
    rank: float  # dimensions that the vectors really spread over

    @property
    def groups(self) -> list[np.ndarray]:
        return np.array_split(np.arange(self.centres.shape[1]), len(self.codes))

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codes, distance between each residual and what its codes stand for)."""
        chosen, rest = [], np.zeros(len(residuals))
        for dims, codes in zip(self.groups, self.codes):
            far = _distances(residuals[:, dims], codes[:, : len(dims)])
            chosen.append(far.argmin(axis=1))
            rest += far.min(axis=1)
        return np.array(chosen, np.uint8).T, np.sqrt(rest)

    def code_distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances between queries' residuals and members' codes, by table."""
        total = np.zeros((len(residuals), len(codes)))
        for g, (dims, book) in enumerate(zip(self.groups, self.codes)):
            total += _distances(residuals[:, dims], book[:, : len(dims)])[:, codes[:, g]]
        return np.sqrt(total)


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of x and y."""
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * x @ y.T, 0)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Each row's nearest centre; about a million distances are held at a time."""
    rows = max(1, 1_000_000 // len(centres))
    return np.concatenate([_distances(x[i : i + rows], centres).argmin(1) for i in range(0, len(x), rows)])


def _centres(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spaced rows; empty centres keep their place."""
    centres = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(x, centres)
        counts = np.bincount(nearest, minlength=k)
        sums = np.stack([np.bincount(nearest, column, k) for column in x.T], axis=1)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _unit(vectors: list | np.ndarray) -> np.ndarray:
    x = np.array(vectors, np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_index(sample: np.ndarray, rows: int) -> VectorIndex:
    """An index for ``rows`` vectors, with about as many lists as each list
    has members."""
    lists = max(1, min(int(np.sqrt(rows)), len(sample) // 10))
    centres = _centres(sample, lists)
    residuals = sample - centres[_nearest(sample, centres)]
    groups = np.array_split(np.arange(sample.shape[1]), min(GROUPS, sample.shape[1]))
    codes = np.zeros((len(groups), CODES, len(groups[0])))
    for g, dims in enumerate(groups):
        codes[g, :, : len(dims)] = _centres(residuals[:, dims], CODES)
    # Near-duplicates differ where vectors differ at all, so the spectrum of the
    # residuals tells how much of a difference points towards another list.
    spread = np.maximum(np.linalg.eigvalsh(np.cov(residuals.T, ddof=0).reshape(sample.shape[1], -1)), 0)
    rank = spread.sum() ** 2 / max((spread**2).sum(), 1e-300)
    return VectorIndex(centres, codes, max(1.0, rank))


def near_duplicate_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", cosine: float = 0.95, exact: bool = False
) -> DataFrame:
    """One row per input row: id, n_links (other rows of cosine similarity
    ``cosine`` or more), component_id (the smallest id that links lead to, its
    own included) and kept (whether that is the row itself).

    Vectors that are null, empty or zero or hold a null or non-finite
    component link with nothing, and so do vectors of unlike length.  Equal
    vectors are compared once and counted as often as they occur.  A row
    without an id takes part, but can't name a component.

    A query looks into the lists that a near-duplicate is likely to lie in; with
    ``exact``, into all in which it can lie, which costs more."""
    sound = F.coalesce(
        F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0), F.lit(False)
    )
    rows = written(
        vectors.select(
            F.col(id_column).cast("long").alias("id"),
            F.when(sound, F.xxhash64(F.col(vector).cast("array<double>"))).alias("content"),
            F.when(sound, F.col(vector).cast("array<double>")).alias("vector"),
        ),
        "vectors",
    )
    contents = written(
        rows.where("content IS NOT NULL")
        .groupBy("content")
        .agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("id")),
        "vector-contents",
    )
    found = [_links_of_length(contents.where(F.size("vector") == n), cosine, exact) for (n,) in contents.select(F.size("vector")).distinct().collect()]
    schema = "content bigint, links bigint, tied bigint"
    links = rows.sparkSession.createDataFrame([], schema)
    for part in found:
        links = links.unionByName(part)
    links = written(links, "vector-links")
    roots = connected_components(links, "content", "tied").withColumnRenamed("node", "content")
    members = (
        contents.select("content", "copies", "id")
        .join(links.groupBy("content").agg(F.sum("links").alias("links")), "content", "left")
        .join(roots, "content", "left")
        .withColumn("root", F.coalesce("root", "content"))
    )
    least = members.groupBy("root").agg(F.min("id").alias("component_id"))
    members = members.join(least, "root").select(
        "content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    component = F.when(F.col("content").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (
        rows.select("id", "content")
        .join(members, "content", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def _fit_sample(contents: DataFrame, n: int) -> np.ndarray:
    """The vectors with the smallest hashes, in their order.

    Hashes spread evenly, so a bound on them picks the rows without a sort, and
    Arrow brings them as one block of numbers."""
    size = contents.select(F.size("vector")).first()[0]
    share = min(FIT_ROWS, FIT_BYTES // (8 * size)) / n
    if share < 1:
        contents = contents.where(F.col("content") < int(share * 2**64) - 2**63)
    table = contents.select("content", "vector").toArrow()
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
    return vectors[np.argsort(table["content"].to_numpy())]


def _links_of_length(contents: DataFrame, cosine: float, exact: bool) -> DataFrame:
    """(content, links, tied): parts of each vector's number of links, and
    ties that connect what the links connect."""
    n = contents.count()
    index = fit_index(_unit(_fit_sample(contents, n)), n)
    shared = contents.sparkSession.sparkContext.broadcast(index)
    radius = np.sqrt(2 * (1 - cosine))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A member row in the vector's own list, and a query row for that
        and every later list within reach."""
        index = shared.value
        apart = np.sqrt(_distances(index.centres, index.centres))
        reach = radius * (1.0 if exact else min(1.0, REACH / np.sqrt(index.rank)))
        for whole in batches:
            for start in range(0, len(whole), 1_000):
                batch = whole.slice(start, 1_000)
                x = _unit(batch["vector"].to_pylist())
                far = _distances(x, index.centres)
                home = far.argmin(1)
                codes, error = index.encode(x - index.centres[home])
                border = (far - far.min(1)[:, None]) / (2 * np.maximum(apart[home], 1e-12))
                visits = (border <= reach) & (np.arange(far.shape[1]) >= home[:, None])
                visits[np.arange(len(x)), home] = True
                row, cell = np.nonzero(visits)
                row, cell = np.concatenate([np.arange(len(x)), row]), np.concatenate([home, cell])
                packed, vector = pa.array([c.tobytes() for c in codes]), pa.array([v.tobytes() for v in x])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(cell, pa.int64()),
                        pa.array(np.arange(len(row)) >= len(x)),
                        batch["content"].take(pa.array(row)),
                        batch["copies"].take(pa.array(row)),
                        pa.array(cell, pa.int64()),
                        pa.array(home[row] == cell),
                        packed.take(pa.array(row)),
                        pa.array(error[row]),
                        vector.take(pa.array(row)),
                    ],
                    ["list", "asks", "content", "copies", "cell", "home", "codes", "error", "vector"],
                )

    def compare(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        index = shared.value
        m, q = (np.frombuffer(b"".join(x["vector"]), np.float64).reshape(len(x), -1) for x in (members, queries))
        codes = np.frombuffer(b"".join(members["codes"]), np.uint8).reshape(len(m), -1)
        about = index.code_distances(q - index.centres[queries["cell"].iloc[0]], codes)
        asks, has = np.nonzero(about <= radius + members["error"].to_numpy()[None, :] + 1e-9)
        near = np.concatenate([np.einsum("ij,ij->i", q[a], m[b]) for a, b in zip(np.array_split(asks, len(asks) // 50_000 + 1), np.array_split(has, len(asks) // 50_000 + 1))])
        asks, has = asks[near >= cosine], has[near >= cosine]
        nodes = np.concatenate([queries["content"], members["content"]])
        linked = np.zeros((len(nodes), len(nodes)), bool)
        linked[asks, has + len(q)] = linked[has + len(q), asks] = True
        root = linked_groups(linked)
        other = nodes[asks] != nodes[has + len(q)]
        asks, has = asks[other], has[other]
        links = np.zeros(len(nodes), np.int64)
        np.add.at(links, asks, members["copies"].to_numpy()[has])
        guest = ~queries["home"].to_numpy()[asks]
        np.add.at(links, has[guest] + len(q), queries["copies"].to_numpy()[asks[guest]])
        told = (links > 0) | (nodes != nodes[root])
        return pd.DataFrame({"content": nodes[told], "links": links[told], "tied": nodes[root[told]]})

    placed = written(
        contents.select("content", "copies", "vector").mapInArrow(
            place,
            "list bigint, asks boolean, content bigint, copies bigint, cell bigint, home boolean, codes binary, error double, vector binary",
        ),
        "vector-lists",
    )
    return compare_within(
        placed.where("NOT asks").drop("asks"), "list", compare, "content bigint, links bigint, tied bigint", placed.where("asks").drop("asks")
    )
