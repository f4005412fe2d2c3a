"""A quality score for documents: a short list of weighted rules.

Shallow trees are grown on statistics of labelled texts.  Each path from a
root is a rule, such as "few distinct words and many symbols".  A logistic
regression with a lasso penalty keeps the rules that matter and weighs them,
and the result is compiled into one Spark column expression over the
statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepool.llm.hashing import WORD_BYTE, text_bytes, text_slices, word_hashes
from pricepool.llm.steps import written

STATISTICS = [
    "log_bytes",
    "log_words",
    "word_length",
    "distinct_words",
    "commonest_word",
    "words_per_line",
    "distinct_lines",
    "capitals",
    "digits",
    "symbols",
    "bars",
    "marks",
    "exclamations",
    "spaces",
    "beyond_ascii",
]

#: Labelled rows for each partition that the weights are fitted over.
ROWS_PER_PARTITION = 20_000

_ASCII = np.arange(256)
#: Which bytes each share counts.
_SHARES = {
    "capitals": (_ASCII >= 65) & (_ASCII <= 90),
    "digits": (_ASCII >= 48) & (_ASCII <= 57),
    "symbols": np.isin(_ASCII, list(b"#$%&*+<=>@^_~\\/{}[]")),
    "bars": _ASCII == ord("|"),
    "marks": np.isin(_ASCII, list(b".,;:'\"()-?")),
    "exclamations": _ASCII == ord("!"),
    "spaces": np.isin(_ASCII, list(b" \t\r\n")),
    "beyond_ascii": _ASCII >= 128,
}


def _distinct(values: np.ndarray, doc: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Per document: number of distinct values and the commonest one's count."""
    order = np.lexsort((values, doc))
    values, doc = values[order], doc[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (doc[1:] != doc[:-1])
    starts = np.flatnonzero(new)
    most = np.zeros(docs, np.int64)
    np.maximum.at(most, doc[starts], np.diff(np.append(starts, len(values))))
    return np.bincount(doc[starts], minlength=docs), most


def statistics_of(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; all 0 for null and empty ones."""
    data, offsets = text_bytes(texts)
    n, sizes = len(texts), np.diff(offsets)
    doc = np.repeat(np.arange(n), sizes)
    words, first = word_hashes(data, offsets)
    counts = np.diff(first)
    distinct, most = _distinct(words, np.repeat(np.arange(n), counts), n)
    # A line is known by the sum of its words; lines end at byte 10 or with the text.
    breaks = data == 10
    line = np.cumsum(breaks) - breaks + doc
    place = np.arange(len(data)) - np.searchsorted(line, line)
    line_doc = np.unique(line, return_index=True)[1]
    sums = np.bincount(line - line.min() if len(line) else line, (data.astype(np.float64) * (place % 997 + 1)) if len(line) else None)
    sums = sums[np.unique(line - line.min())] if len(line) else np.zeros(0)
    lines = np.bincount(doc[line_doc], minlength=n) if len(line) else np.zeros(n, np.int64)
    own_lines, _ = _distinct(sums, doc[line_doc] if len(line) else np.zeros(0, np.int64), n)
    inside = np.bincount(doc, WORD_BYTE[data] > 0, minlength=n)
    safe = np.maximum
    columns = {
        "log_bytes": np.log1p(sizes),
        "log_words": np.log1p(counts),
        "word_length": inside / safe(counts, 1),
        "distinct_words": distinct / safe(counts, 1),
        "commonest_word": most / safe(counts, 1),
        "words_per_line": counts / safe(lines, 1),
        "distinct_lines": own_lines / safe(lines, 1),
    }
    for name, chosen in _SHARES.items():
        columns[name] = np.bincount(doc, chosen[data], minlength=n) / safe(sizes, 1)
    return np.column_stack([columns[name] for name in STATISTICS])


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """(row, statistics): each input row as a struct and the statistics of its
    whole text."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", 2_000_000)):
            values = statistics_of(batch["text"])
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.ListArray.from_arrays(ends, pa.array(values.reshape(-1)))], ["row", "statistics"]
            )

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, statistics array<double>")


#: (statistic's number, whether it must be greater, threshold)
Condition = tuple[int, bool, float]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule holds if all of its conditions do."""

    rules: tuple[tuple[tuple[Condition, ...], float], ...]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """The probability of a good text, as one column expression."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(_holds(rule, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def describe(self) -> list[str]:
        """The rules in words, the weightiest first."""
        return [
            f"{weight:+.2f} if " + " and ".join(f"{STATISTICS[i]} {'>' if more else '<='} {x:.4g}" for i, more, x in rule)
            for rule, weight in sorted(self.rules, key=lambda r: -abs(r[1]))
        ]


def _holds(rule: tuple[Condition, ...], statistics: Column) -> Column:
    held = F.lit(True)
    for i, more, threshold in rule:
        held = held & (statistics[i] > threshold if more else statistics[i] <= threshold)
    return held


def tree_rules(trees: str) -> list[tuple[Condition, ...]]:
    """The paths from the roots to all other nodes in an MLlib ensemble's
    printed trees, each once, with at most one bound per side and statistic."""
    found: dict[tuple[Condition, ...], None] = {}
    path: list[tuple[int, Condition]] = []
    for line in trees.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(m[2]), m[3] == ">", float(m[4])))]
            tightest: dict[tuple[int, bool], float] = {}
            for _, (i, more, x) in path:
                tightest[i, more] = (max if more else min)(x, tightest.get((i, more), x))
            found[tuple(sorted((i, more, x) for (i, more), x in tightest.items()))] = None
    return list(found)


def fit_rules(
    labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001, seed: int = 7
) -> RuleModel:
    """Fits rules on rows of (statistics, label 0 or 1).

    Without both labels there is nothing to tell apart: every text then gets
    the one label's score, or 0.5 if there are no rows."""
    labelled = labelled.select("statistics", F.col("label").cast("double").alias("label")).cache()
    counts = {label: n for label, n in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        labelled.unpersist()
        return RuleModel((), {0.0: -5.0, 1.0: 5.0}.get(next(iter(counts), None), 0.0))
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", subsamplingRate=0.5, seed=seed
    ).fit(labelled.select(array_to_vector("statistics").alias("features"), "label"))
    rules = tree_rules(forest.toDebugString)
    held = F.array(*[_holds(rule, F.col("statistics")).cast("double") for rule in rules])
    # Rows that meet the same rules are summed up before the fit.
    patterns = labelled.select(held.alias("held"), "label").groupBy("held", "label").agg(F.count("*").cast("double").alias("n"))
    # The fit passes over them up to a hundred times, so few rows lie in few partitions.
    patterns = patterns.coalesce(max(1, sum(counts.values()) // ROWS_PER_PARTITION))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50, weightCol="n", standardization=False).fit(
        patterns.select(array_to_vector("held").alias("features"), "label", "n")
    )
    labelled.unpersist()
    weights = lasso.coefficients.toArray()
    return RuleModel(tuple((r, float(w)) for r, w in zip(rules, weights) if w), float(lasso.intercept))


def held_out(id_column: str) -> Column:
    """Whether a row is kept from the fit to test it: a third of all ids."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _learn(stats: DataFrame, labels: DataFrame, id_column: str) -> RuleModel:
    """The model that ``labels`` and the labelled rows' statistics give."""
    learned = labels.where(F.col("quality").isin(0, 1) & ~held_out(id_column))
    return fit_rules(stats.join(learned.select(id_column, F.col("quality").alias("label")), id_column))


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, held_out, score, predicted) for every row.

    ``labels`` has the id column and ``quality`` (0 or 1); those of held-out
    ids, and null ones, are not learned from.  Only statistics of the text
    decide the score.  Null and empty texts get the score of their all-zero
    statistics."""
    stats = with_statistics(docs.select(id_column, text), text).select(f"row.{id_column}", "statistics")
    stats = written(stats, "text-statistics")
    model = _learn(stats, labels, id_column)
    return stats.select(id_column, held_out(id_column).alias("held_out"), model.score(F.col("statistics")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with their own columns, that score 0.5 or more.

    Null and empty texts share the score of all-zero statistics, so they stay or
    go together."""
    # Written with their texts, so that the statistics are worked out once.
    rows = written(with_statistics(docs, text), "text-statistics")
    model = _learn(rows.select(f"row.{id_column}", "statistics"), labels, id_column)
    return rows.where(model.score(F.col("statistics")) >= 0.5).select("row.*")
