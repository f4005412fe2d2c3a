"""Jobs over documents against plain versions of the same rules."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricepool.llm import decontamination, line_templates, minhash, mixing, quality, sharding, spans, suffix_index, token_counts
from pricepool.llm.components import connected_components
from pricepool.llm.steps import linked_groups, running_total, ties_within, with_totals

from .conftest import prose


def by_id(rows, column="doc_id"):
    return {r[column]: r for r in rows if r[column] is not None}


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark, corpus, no_rows):
    tree = sharding.even_tree(7, regions=3, racks=2)
    rows = sharding.assign_shards(corpus, tree).collect()
    assert len(rows) == corpus.count()
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert sharding.assign_shards(no_rows, tree).count() == 0

    ids = spark.range(20_000)
    grown = sharding.with_new_region(tree, 7)
    heavier = {**tree, "region0": {**tree["region0"], "rack0": {s: 3.0 for s in tree["region0"]["rack0"]}}}
    moved = ids.select(*[sharding.shard_of(F.col("id"), t).alias(n) for n, t in (("old", tree), ("new", grown), ("heavy", heavier))])
    counts = Counter((r["old"], r["new"]) for r in moved.collect())
    assert {new for old, new in counts if old != new} == {7}
    assert 0.09 < sum(n for (old, new), n in counts.items() if new == 7) / 20_000 < 0.16
    inside = {s for rack in tree["region0"].values() for s in rack}
    assert all(r["old"] == r["heavy"] for r in moved.collect() if r["heavy"] not in inside)


def test_running_totals_over_many_blocks(spark):
    rows = running_total(spark.range(500).withColumn("g", F.col("id") % 2), "g", ["id"], F.lit(1), "n", rows_per_block=20)
    for g in (0, 1):
        assert sorted(r["n"] for r in rows.collect() if r["g"] == g) == list(range(250))


def test_totals_of_keys_that_hold_most_rows(spark):
    rows = spark.range(4_000).select("id", F.when(F.col("id") < 3_000, 7).when(F.col("id") > 3_000, F.col("id") % 9 + 10).alias("k"))
    found = with_totals(rows, "k", F.min("id").alias("least")).collect()
    least = {7: 0} | {i % 9 + 10: i for i in range(3_009, 3_000, -1)}
    assert sorted(r["id"] for r in found) == [i for i in range(4_000) if i != 3_000]  # the row without a key goes
    assert all(r["least"] == least[r["k"]] for r in found)


def test_large_groups_keep_every_tie(spark):
    """Numbers of a group are linked where they differ by one: some with the
    group's smallest, others only among themselves."""
    rnd = random.Random(5)
    members = {(g, 1_000 * g + n) for g in range(4) for n in rnd.sample(range(120), (3, 9, 60, 90)[g])}

    def compare(a, b):
        n = np.concatenate([a["node"], b["node"]])
        root = linked_groups(abs(n[:, None] - n[None, :]) <= 1)
        return pd.DataFrame({"a": n, "b": n[root]})

    rows = spark.createDataFrame(sorted(members), "g bigint, node bigint")
    ties = ties_within(rows, "g", "node", compare, block_rows=8, task_rows=20)
    found = {r["node"]: r["root"] for r in connected_components(ties, "a", "b").collect()}
    expected, root = {}, None
    nodes = sorted(n for _, n in members)
    for before, n in zip([None, *nodes], nodes):
        root = root if before == n - 1 else n
        expected[n] = root
    assert {n: found.get(n, n) for n in nodes} == expected


def test_benchmark_passages(spark, corpus, texts):
    items = {1: " ".join(texts[1].split()[20:50]), 2: "not in there at all " * 4, 3: texts[6], 4: None, 5: texts[10][-200:].upper()}
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    for per_block in (200_000, 40):  # one table, and several
        found = by_id(decontamination.find_passages(corpus, benchmark, passages_per_block=per_block).collect())
        for i, text in texts.items():
            w, hit, names = words(text), set(), set()
            for item, passage in items.items():
                p = words(passage)
                n = min(10, len(p))
                for a in range(len(p) - n + 1 if n else 0):
                    for b in range(len(w) - n + 1):
                        if w[b : b + n] == p[a : a + n]:
                            hit |= set(range(b, b + n))
                            names.add(str(item))
            assert (found[i]["n_words"], sum(b - a for a, b in found[i]["hits"]), found[i]["items"]) == (len(w), len(hit), sorted(names))
    clean = decontamination.drop_contaminated(corpus, benchmark)
    assert clean.columns == corpus.columns
    assert {1, 2, 5, 6, 10}.isdisjoint(r["doc_id"] for r in clean.select("doc_id").collect())


def test_near_duplicates(corpus, no_rows):
    found = by_id(minhash.near_duplicates(corpus).collect())
    assert {i: r["class_id"] for i, r in found.items()} == {i: 1 if i < 5 else i for i in range(1, 14)}
    kept = minhash.drop_near_duplicates(corpus)
    assert kept.columns == corpus.columns
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert sorted(ids, key=str) == sorted([1, *range(5, 14), None], key=str)
    assert minhash.near_duplicates(no_rows).count() == 0


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    """Copies with a growing share of changed words, around the threshold."""
    rnd = random.Random(8)
    docs = []
    for family in range(30):
        base = prose(100 + family, 200).split()
        for changes in (0, 0, 1, 2, 3, 5, 8):
            words = list(base)
            for place in rnd.sample(range(200), changes):
                words[place] = f"other{rnd.random()}".replace(".", "")
            docs.append(" ".join(words))
    shingles = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, docs)]
    pairs = [
        (i, j) for i in range(len(docs)) for j in range(i)
        if len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j])
    ]
    rows = spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["class_id"] for r in minhash.near_duplicates(rows).collect()}
    assert sum(found[i] == found[j] for i, j in pairs) >= 0.98 * len(pairs)
    linked = np.eye(len(docs), dtype=bool)
    for i, j in pairs:
        linked[i, j] = linked[j, i] = True
    root = linked_groups(linked)
    assert all(root[i] == root[c] for i, c in found.items())  # nothing below the threshold is linked


def test_repeated_passages_match_a_byte_by_byte_search(monkeypatch, corpus, texts, no_rows):
    seen, want = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                gone[a : a + 100] = b"\1" * 100
            seen.add(data[a : a + 100])
        want[i] = (len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g))
    for most in (1_000, 1):  # few spans with one head, and so many that keys grow
        monkeypatch.setattr(spans, "SPANS_PER_KEY", most)
        rows = suffix_index.drop_repeated_passages(corpus, batches=3).collect()
        assert len(rows) == corpus.count()
        assert {i: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for i, r in by_id(rows).items()} == want
    assert suffix_index.drop_repeated_passages(no_rows).count() == 0


def test_texts_without_an_id_are_cut_apart(spark, texts):
    # Made-up texts with equal CRC-32 checksums, of which only one repeats a passage.
    repeats, new = texts[1][:200] * 2, texts[10][:400]
    end = lambda i: hashlib.md5(b"%d" % i).hexdigest()[:16]
    ends = {zlib.crc32(end(i).encode(), zlib.crc32(repeats.encode())): i for i in range(300_000)}
    i, j = next((ends[c], j) for j in range(300_000) if (c := zlib.crc32(end(j).encode(), zlib.crc32(new.encode()))) in ends)
    rows = [(None, repeats + end(i)), (None, new + end(j))]
    out = suffix_index.drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), batches=1).collect()
    assert {bytes(r["kept"]).decode(): r["n_removed"] for r in out} == {texts[1][:200] + end(i): 200, rows[1][1]: 0}


def test_recurring_lines(spark):
    lines = [f"Copyright {y} by the Example Society, all rights reserved." for y in range(2001, 2011)]
    rows = [(i, f"own words number {chr(97 + i) * 5} {chr(98 + i) * 4}\n{line}\nShort line") for i, line in enumerate(lines)]
    rows += [(20, None), (21, ""), (None, "no id here")]
    out = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = by_id(out.collect())
    assert found[0]["text"] == rows[0][1] and found[0]["n_dropped"] == 0  # the first keeps it
    assert all(found[i]["text"] == rows[i][1].split("\n")[0] for i in range(1, 10))
    assert found[20]["text"] is None and found[21]["text"] == "" and out.count() == len(rows)


def test_unchanged_lines_of_any_kind_recur(spark):
    # Made-up lines: a single word, a script without spaces, a phone number.
    lines = ["Menu", "著作権所有", "Tel. 030 555 0100 or 0101", ""]
    rows = [(i, "\n".join([*lines, "own" + chr(97 + i)])) for i in range(6)]
    found = by_id(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert found[0]["n_dropped"] == 0
    assert all(found[i]["text"] == "\nown" + chr(97 + i) for i in range(1, 6))  # blank lines stay


@pytest.mark.parametrize("template", [
    "Article was written by {} of {}ville for the readers of this site",
    "{} wrote this article for the readers of this site",
])
@pytest.mark.parametrize("documents", [300, 3_000])
def test_a_template_recurs_at_any_corpus_size(spark, documents, template):
    names = [a + b for a in "BDFGHKLMNPRS" for b in ("ando", "erin", "ilo", "oma", "una", "yra")]
    rows = [(i, template.format(names[i % 72], names[i * 7 // 72 % 72])) for i in range(documents)]
    out = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert out.agg(F.sum("n_dropped")).first()[0] == documents - 1


def test_mix_meets_its_targets(spark, corpus):
    rows = mixing.mix_documents(corpus)
    for r in rows.collect():
        assert r["taken"] <= 3 * r["size"] and len(r["positions"]) * r["size"] == r["taken"]
        assert all(0 <= p <= 1 for p in r["positions"])
    sizes = spark.createDataFrame([(f"s{i:02}", n) for i, n in enumerate([900, 10, 10, 40, 0, 40])], "source_key string, size long")
    targets = {r["source_key"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # Weights 1 2 3 1 2 3: all but the first source reach three times their words.
    assert targets == pytest.approx({"s00": 700, "s01": 30, "s02": 30, "s03": 120, "s04": 0, "s05": 120})
    ordered = mixing.training_order(corpus)
    assert ordered.columns == corpus.columns
    assert ordered.count() == rows.select(F.sum(F.size("positions"))).first()[0]


def test_places_follow_the_training_order(spark, tmp_path):
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat('word ', int(id % 7)) AS text", "string(id % 4) AS source")
    rows = mixing.mix_documents(docs.unionByName(docs.where("doc_id < 40"))).collect()
    assert len(rows) == 440 and all(len(r["places"]) == len(r["positions"]) for r in rows)
    uses = sorted((place, time) for r in rows for place, time in zip(r["places"], sorted(r["positions"])))
    assert [place for place, _ in uses] == list(range(len(uses)))
    assert [time for _, time in uses] == sorted(time for _, time in uses)

    placed = sorted((place, r["doc_id"]) for r in mixing.mix_documents(docs).collect() for place in r["places"])
    assert [i for _, i in placed] == [r["doc_id"] for r in mixing.training_order(docs).collect()]


def test_few_labelled_rows_are_weighed_in_few_partitions(spark, monkeypatch):
    seen = []
    fit = quality.LogisticRegression.fit

    def counted(self, patterns):
        seen.append(patterns.rdd.getNumPartitions())
        return fit(self, patterns)

    monkeypatch.setattr(quality.LogisticRegression, "fit", counted)
    width = len(quality.STATISTICS)
    rows = spark.createDataFrame([([float(i % 7 + j) for j in range(width)], int(i % 7 > 3)) for i in range(80)], "statistics array<double>, label int")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        model = quality.fit_rules(rows)
    finally:
        spark.conf.unset(setting)
    assert seen == [1] and model.rules


def test_quality_rules_on_held_out_texts(spark):
    import random

    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("aeioulnrst") for _ in range(rnd.randint(2, 8)))
    good = [(i, " ".join(word() for _ in range(rnd.randint(20, 80)))) for i in range(300)]
    bad = [(i + 300, " ".join(word() + "$$$" for _ in range(rnd.randint(20, 80)))) for i in range(100)]
    docs = spark.createDataFrame([*good, *bad, (900, None), (901, "")], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality")).where("doc_id < 900")
    rows = quality.score_quality(docs, labels).collect()
    assert len(rows) == 402 and all(0 <= r["score"] <= 1 for r in rows)
    tested = [r for r in rows if r["held_out"] and r["doc_id"] < 900]
    assert sum(r["predicted"] == (r["doc_id"] < 300) for r in tested) / len(tested) > 0.97
    assert {r["score"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.drop_low_quality(docs, labels).columns == docs.columns


def test_token_counts_equal_the_library(corpus, texts):
    from tokenizers import Tokenizer

    path = token_counts.default_vocabulary()
    library = Tokenizer.from_file(path)
    count = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    found = by_id(token_counts.count_tokens(corpus, path).collect())
    assert {i: r["n_tokens"] for i, r in found.items()} == {i: count(t) for i, t in texts.items()}
    with open(path, encoding="utf-8") as f:
        counter = token_counts.PrefixCounter(f.read())
    text = "internationalisation isn't unbelievably über-cool 1234"
    for end, n in zip(*counter.prefix_counts(text)):
        assert n == count(text[:end])
    assert count(text[: counter.longest_prefix(text, 5)]) <= 5
    for odd in ("<|endoftext|> a<|startoftext|>", "ΣΑΣ İ ǅ", "a" * 5000, "\x1c x\x85y", "don't I'LL"):
        assert counter.count(odd) == count(odd)


def test_cuts_to_a_token_budget(spark, texts):
    from tokenizers import Tokenizer

    path = token_counts.default_vocabulary()
    library = Tokenizer.from_file(path)
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    docs = {1: texts[1][:200], 2: None, 3: "", 4: "été 日本 unbelievably <|endoftext|> 1234 "}
    prefixes = token_counts.prefix_table(spark.createDataFrame(list(docs.items()), "doc_id bigint, text string"), path).cache()
    for budget in (0, 7, 30, 1_000):
        for r in token_counts.cut_to_budget(prefixes, budget).collect():
            text = docs[r["doc_id"]] or ""
            assert r["n_tokens"] == count(text[: r["n_chars"]]) <= budget
            if "<" not in text:
                assert all(count(text[:n]) > budget for n in range(r["n_chars"] + 1, len(text) + 1) if not text[n - 1].isspace())


def test_pipeline_keeps_columns(spark, corpus, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    corpus.drop("shard").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "nothing of the kind " * 5)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 1), (5, 1), (7, 0), (9, 0)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    out = pipeline.run(spark, str(tmp_path))
    assert out.columns == [*corpus.drop("shard").columns, "shard", "slot"]


def test_slots_follow_the_stored_training_order(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    # Every document is there twice, far apart.
    mixed = spark.range(12_000).select((F.col("id") % 6_000).alias("doc_id"), F.col("id").alias("position"))
    mixed.repartitionByRange(2, "position").sortWithinPartitions("position").write.parquet(str(tmp_path / "mix"))
    rows = pipeline.deal_to_shards(spark, spark.read.parquet(str(tmp_path / "mix")), "").collect()
    assert len(rows) == 12_000
    for shard in range(pipeline.SHARDS):
        inside = sorted((r["slot"], r["position"]) for r in rows if r["shard"] == shard)
        assert [slot for slot, _ in inside] == list(range(len(inside)))
        assert [position for _, position in inside] == sorted(position for _, position in inside)
