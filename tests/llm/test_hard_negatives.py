"""Hard negatives against scoring every row for every anchor."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricepool.llm import hard_negatives
from pricepool.llm.hard_negatives import NormBoundIndex, mine_hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, id string, vector int"


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    rows = [
        (i, label, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int))
        for i, label, v in rows
        if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)
    ]
    out = set()
    for anchor, own, a in rows:
        if anchor % every:
            continue
        scored = sorted((-int(a @ v), i, label) for i, label, v in rows if i != anchor)
        for p, positive, _ in [x for x in scored if x[2] == own][:5]:
            fits = [(n, i) for n, i, label in scored if label != own and 50 * -p <= 100 * -n <= 95 * -p]
            out |= {(anchor, positive, r, i, -p, -n) for r, (n, i) in enumerate(fits[:3], 1)}
    return out


def made_up_rows(count: int) -> list[tuple]:
    rnd = random.Random(5)
    centres = [[rnd.gauss(0, 0.3) for _ in range(20)] for _ in range(4)]
    rows = [(i, rnd.randrange(4), [c + rnd.gauss(0, 0.1) for c in rnd.choice(centres)]) for i in range(count)]
    rows += [(count + i, 1, list(rows[i][2])) for i in range(30)]  # ties
    nan = float("nan")
    return rows + [(1000, None, [0.1] * 20), (1001, 1, None), (1002, 1, [nan] * 20), (1003, 1, [None] * 20), (1005, 2, [0.0] * 20)]


@pytest.mark.parametrize("task_rows", [10_000, 150])
def test_equal_to_scoring_all_rows(spark, monkeypatch, task_rows):
    monkeypatch.setattr(hard_negatives, "ROWS", task_rows)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 40)
    rows = made_up_rows(500)
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == plain_negatives(rows, 5)


def test_repeated_rows_and_no_rows(spark):
    rows = made_up_rows(60)
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + rows], SCHEMA)
    assert {tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 5 == 0).collect()} == plain_negatives(rows, 5)
    assert mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(df, F.lit(False)).count() == 0


def test_index_finds_all_pairs_above_the_threshold():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(0, 40, (300, 30)) * np.linspace(2, 0.1, 30))
    queries = np.floor(rng.normal(0, 40, (20, 30)))
    full = queries @ vectors.T
    for least in (full.max() * 0.7, 1.0, full.min()):
        query, vector, score = NormBoundIndex(vectors).join(queries, np.full(20, least))
        assert sorted(zip(query, vector)) == sorted(zip(*np.nonzero(full >= least)))
        assert (score == full[query, vector]).all()
