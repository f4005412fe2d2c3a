"""Repeated stretches of words against a search window by window."""

import random

import pytest

from pricepool.llm import spans
from pricepool.llm.suffix_automata import SuffixAutomaton, drop_earlier_windows


def plain_rest(docs: list[tuple]) -> list[tuple]:
    windows = lambda w: [tuple(w[i : i + 50]) for i in range(len(w) - 49)]
    out, seen, pending, last = [], set(), [], object()
    for i, text in sorted(docs, key=lambda d: -1 if d[0] is None else d[0]):
        if i != last:
            seen.update(x for w in pending for x in windows(w))
            pending, last = [], i
        words = (text or "").encode().split()
        gone = {k for n, w in enumerate(windows(words)) if w in seen for k in range(n, n + 50)}
        out.append((i, len(words), len(gone), " ".join(w.decode() for k, w in enumerate(words) if k not in gone)))
        pending.append(words)
    return sorted(out, key=str)


def test_automaton_equals_a_plain_search():
    rnd = random.Random(2)
    for _ in range(100):
        texts = [[rnd.randint(0, 2) for _ in range(rnd.randint(0, 30))] for _ in range(4)]
        automaton = SuffixAutomaton()
        for text in texts[:3]:
            automaton.add(text)
        known = {tuple(t[a:b]) for t in texts[:3] for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
        want = [max((n for n in range(e + 1) if tuple(texts[3][e - n : e]) in known), default=0) for e in range(1, len(texts[3]) + 1)]
        assert list(automaton.matches(texts[3])) == want


@pytest.mark.parametrize("per_key", [1_000, 3])
def test_equal_to_a_window_by_window_search(spark, corpus, monkeypatch, per_key):
    monkeypatch.setattr(spans, "SPANS_PER_KEY", per_key)
    rnd = random.Random(4)
    words = lambda n: [f"w{rnd.randrange(3000)}" for _ in range(n)]
    common, frame = words(70), words(200)
    docs = [(i, " ".join([*words(30), *common[rnd.randrange(12) :], *words(rnd.randrange(40)), *common[: rnd.randrange(45, 71)]])) for i in range(100, 140)]
    docs += [(i, "\n".join([*frame[: i % 150], "x", *frame[i % 150 :]])) for i in range(140, 160)]
    docs += [(160, "a " * 300), (161, "a " * 90 + "\0 b"), (162, " ".join(common * 3))]
    docs += [(r.doc_id, r.text) for r in corpus.collect()]
    out = drop_earlier_windows(spark.createDataFrame(docs, "doc_id bigint, text string"))
    assert sorted([tuple(r) for r in out.collect()], key=str) == plain_rest(docs)


def test_no_rows(no_rows):
    assert drop_earlier_windows(no_rows).count() == 0
