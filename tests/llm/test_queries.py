"""The runnable jobs over a small folder of tables, column by column."""

import hashlib
import re
import zlib

import pytest

from pricepool.llm import queries
from tests.llm.test_suffix_automata import plain_rest


@pytest.fixture(scope="module")
def folder(spark, corpus, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    corpus.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).coalesce(2).write.parquet(f"{path}/documents.parquet")
    items = [(3, " ".join(texts[10].split()[50:75])), (20, " ".join(texts[10].split()[90:100])), (4, None)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(1, 1), (2, 1), (5, 1), (10, 1), (6, 0), (7, 0), (9, 0), (12, 0), (13, 0)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    page = "<p>page</p>" * 100  # made up
    pages = [(1, "u", page), (2, "u", page), (3, "u", "short"), (4, None, None)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{path}/pages.parquet")
    return str(path)


def rows(df, key="doc_id"):
    found = {r[key]: r for r in df.collect()}
    assert len(found) == df.count()
    return found


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_shards(spark, folder, texts):
    found = rows(queries.shard_documents(spark, folder))
    assert {i: (r["size"], r["text_crc32"]) for i, r in found.items()} == {
        i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    assert {r["law"] for r in found.values()} == {"key"}
    assert all(0 <= r["shard"] < 40 and r["grown_shard"] in (r["shard"], 40) for r in found.values())
    for shard in {r["shard"] for r in found.values()}:
        slots = sorted(r["slot"] for r in found.values() if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_benchmark_hits(spark, folder, texts):
    found = rows(queries.find_benchmark_passages(spark, folder))
    assert tuple(found[10])[1:] == (3000, 35, 2, sha("20,3"), True)
    for i in set(texts) - {10}:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[i] or "").lower())
        assert tuple(found[i])[1:] == (len(words), 0, 0, sha(""), False)


def test_repeated_text(spark, folder, texts):
    cut = rows(queries.remove_repeated_passages(spark, folder))
    assert (cut[2]["n_removed"], cut[2]["n_spans"], cut[2]["kept_sha256"]) == (len(texts[2]), 1, sha(""))
    assert (cut[10]["n_bytes"], cut[10]["n_removed"], cut[10]["kept_sha256"]) == (len(texts[10]), 0, sha(texts[10]))
    words = rows(queries.remove_earlier_windows(spark, folder))
    assert {i: tuple(r) for i, r in words.items()} == {i: (i, n, gone, sha(kept)) for i, n, gone, kept in plain_rest(list(texts.items()))}


def test_token_limits(spark, folder):
    found = rows(queries.count_document_tokens(spark, folder))
    assert {i for i, r in found.items() if r["over_limit"]} == {i for i, r in found.items() if r["n_tokens"] > 2048} == {10}


def test_mix(spark, folder, texts):
    found = rows(queries.mix_sources(spark, folder))
    assert {i: r["size"] for i, r in found.items()} == {i: len((t or "").encode().split()) for i, t in texts.items()}
    assert all(r["taken"] <= 3 * r["size"] for r in found.values())


def test_quality_scores(spark, folder, texts):
    found = rows(queries.score_document_quality(spark, folder))
    assert {i: r["held_out"] for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found.values())


def test_archived_pages(spark, folder):
    found = rows(queries.archive_pages(spark, folder), "page_id")
    assert {i: (r["payload_bytes"], r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: (1100, "revisit", 2), 2: (1100, "response", None), 3: (5, "response", None), 4: (0, "response", None)}
    assert found[1]["payload_digest"] == hashlib.sha1(b"<p>page</p>" * 100).hexdigest()


def test_near_duplicates_and_lines(spark, folder, texts):
    found = rows(queries.find_near_duplicates(spark, folder))
    assert {i for i, r in found.items() if not r["kept"]} == {2, 3, 4}
    lines = rows(queries.drop_boilerplate_lines(spark, folder))
    assert {i: r["text"] for i, r in lines.items()} == texts  # too few documents for a template


def test_pipeline_keeps_the_right_documents(spark, folder):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, folder)
    kept = pipeline.keep_uncontaminated(spark, kept, folder)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 5, 6, 7, 8, 9, 11, 12, 13]
    mixed = pipeline.mix_in_training_order(spark, kept, folder)
    assert {1, 5, 11} <= {r["doc_id"] for r in mixed.collect()} <= {r["doc_id"] for r in kept.collect()}
