"""Vector links against all cosines, and WARC round trips."""

import glob
import gzip
import hashlib
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from pricepool.llm import vector_index, warc
from pricepool.llm.components import connected_components


def test_links_of_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    vectors = [c + rng.normal(size=16) * 0.08 for c in centres for _ in range(12)] + [rng.normal(size=16) for _ in range(300)]
    vectors += [vectors[0], vectors[0], vectors[0] * 3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, []), (None, rows[0][1])]
    found = vector_index.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")).collect()
    assert len(found) == len(rows) + len(odd)
    got = {r["vec_id"]: r for r in found}
    x = np.array([v for _, v in rows] + [rows[0][1]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.95
    root = vector_index.linked_groups(linked)
    # Every list that a near-duplicate is likely to lie in is searched; of all links, none may be wrong and few missing.
    want, have = linked.sum() - len(x), sum(r["n_links"] for r in found)
    assert 0.99 * want <= have <= want
    same = sum(got[i]["component_id"] == root[i] for i in range(len(rows)))
    assert same >= 0.99 * len(rows)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(5000, 5005))


def test_vectors_of_low_rank_keep_their_links(spark):
    # Made-up vectors of 96 dimensions that spread over 12 of them.
    rng = np.random.default_rng(8)
    plane = rng.normal(size=(12, 96))
    x = np.repeat(rng.normal(size=(1_000, 12)), 4, axis=0)
    x = (x + rng.normal(size=x.shape) * 0.15) @ plane
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    x /= np.linalg.norm(x, axis=1)[:, None]
    want = (x @ x.T >= 0.95).sum() - len(x)
    links = lambda **how: vector_index.near_duplicate_vectors(rows, **how).agg({"n_links": "sum"}).first()[0]
    assert 0.99 * want <= links() <= want
    assert links(exact=True) == want


def test_fitting_an_index_holds_little_more_than_its_sample():
    sample = np.random.default_rng(4).normal(size=(20_000, 8))
    tracemalloc.start()
    index = vector_index.fit_index(sample, 1_000_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(index.centres) == 1_000 and peak < 60 << 20


def test_an_index_is_fitted_on_the_smallest_hashes(spark, monkeypatch):
    rows = spark.range(4_000).select(F.xxhash64("id").alias("content"), F.array(F.col("id").cast("double"), F.lit(1.0)).alias("vector"))
    ordered = [r["vector"] for r in rows.orderBy("content").collect()]
    assert vector_index._fit_sample(rows, 4_000).tolist() == ordered
    monkeypatch.setattr(vector_index, "FIT_ROWS", 1_000)
    some = vector_index._fit_sample(rows, 4_000).tolist()
    assert 800 < len(some) < 1_200 and some == ordered[: len(some)]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 60)]
    roots = connected_components(spark.createDataFrame(chain + star + [(3, 3), (None, 4)], "a bigint, b bigint"), "a", "b")
    assert {r["node"]: r["root"] for r in roots.collect()} == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 60)}


def test_archive_round_trip(spark, tmp_path):
    big = "<p>équivalent</p>" * 100
    pages = [(1, "http://a", big), (2, "http://b c\n", big), (3, None, "small"), (4, "u", "small"), (5, "u", None), (None, "u", "no id")]
    warc.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), str(tmp_path / "w"))
    found = {r["page_id"]: r for r in warc.read_archive(spark, str(tmp_path / "w")).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        data = (html or "").encode()
        r = found[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if page_id == 1 else ("response", None))
        assert r["payload"] is None if page_id == 1 else bytes(r["payload"]) == data
    # Any gzip tool reads the files.
    assert sum(gzip.open(f).read().count(b"WARC/1.1") for f in glob.glob(str(tmp_path / "w" / "part-*"))) == len(pages)


def test_magic_numbers_inside_records(spark, tmp_path):
    """Records stored without compression, full of gzip magic numbers, read in
    byte ranges smaller than a record."""
    pages = [(i, "u", ("x\x1f" * 50 + str(i)) * 20) for i in range(12)]
    (tmp_path / "w").mkdir()
    for name, part in (("a.warc", pages[:9]), ("b.warc.gz", pages[9:])):
        records = b""
        for page_id, url, html in part:
            payload = html.encode() + warc.MAGIC * 5 + b"\0" * 400 + warc.MAGIC + bytes(range(256)) * 3 + warc.MAGIC
            records += gzip.compress(warc._record(page_id, url, payload, None, False), 0, mtime=0)
        (tmp_path / "w" / name).write_bytes(records)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in ("700", "3000", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "1")
            rows = warc.read_archive(spark, str(tmp_path / "w")).collect()
            assert sorted(r["page_id"] for r in rows) == list(range(12)), size
            assert all(r["payload_digest"] == hashlib.sha1(r["payload"]).hexdigest() for r in rows)
            if size == "700":  # several tasks read each file, whatever its name
                ranges = warc.archive_pieces(spark, str(tmp_path / "w")).groupBy("file").agg(F.countDistinct("start").alias("n"))
                assert [r["n"] > 3 for r in ranges.collect()] == [True, True]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
