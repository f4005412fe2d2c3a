"""Periodic runs against a search that tries every period at every place."""

import random

import numpy as np
import pytest

from pricepool.llm import periodic_runs
from pricepool.llm.queries import summarise_periodic_runs


def plain_runs(words: list, least: int, repeats: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, repeats * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.mark.parametrize("least, repeats", [(24, 3), (6, 3), (4, 2)])
def test_runs_equal_the_plain_search(least, repeats):
    rnd = random.Random(least)
    for _ in range(400):
        words = []
        while len(words) < rnd.choice((3, 40, 150)):
            block = [rnd.randint(0, 2) for _ in range(rnd.randint(1, 12))]
            words += block * rnd.choice((1, 1, 3, 5)) + block[: rnd.randint(0, len(block))]
        got = periodic_runs.periodic_runs(np.array(words, np.int64), least, repeats)
        assert got == plain_runs(words, least, repeats), words


def test_long_repetition_is_quick():
    words = np.tile(np.arange(7), 30_000)
    assert periodic_runs.periodic_runs(words) == [(0, len(words), 7)]


def test_collapsed_documents(spark, corpus, texts):
    made = corpus.limit(0).unionByName(
        spark.createDataFrame([(50, "start " + "a b  c\n" * 9 + "a end", None, None, None, None, None), (51, "x y " * 23, None, None, None, None, None)], corpus.schema)
    )
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(corpus.unionByName(made)).collect()}
    assert [tuple(r) for r in rows[50].runs] == [(1, 28, 3)]
    assert rows[50].collapsed == "start a b c end"
    assert rows[51].runs == []  # 23 words are too few
    assert [tuple(r) for r in rows[11].runs] == [(0, 180, 3)]
    assert rows[8].collapsed == rows[7].collapsed == ""
    assert rows[10].collapsed == texts[10]
    assert len(rows) == len(texts) + 3


def test_summary_columns(spark, no_rows):
    docs = spark.createDataFrame([(1, "p q " * 20 + "z " * 30), (2, None)], "doc_id bigint, text string")
    one, two = sorted(summarise_periodic_runs(docs).collect())
    assert one[1:6] == (2, 40, 30, 1, 30_000)
    assert two[1:6] == (0, None, None, None, None)
    assert two.runs_sha256 == two.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert summarise_periodic_runs(no_rows).count() == 0
