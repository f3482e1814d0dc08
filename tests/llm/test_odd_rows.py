"""NULLs, repeated rows, clashing columns and very long texts, in rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from affinity.llm import decontaminate, nearest, personal_data, secrets, sharding, simhash, warc

ITEM = "which of these seven rivers runs north through the old town and under nine bridges before it meets the sea"


@pytest.fixture(scope="module")
def docs(spark):
    long = "word " * 60_000
    rows = [(1, None), (2, ""), (3, " \n"), (None, "a b c d e"), (4, long), (4, long), (5, f"x {ITEM.upper()}! y"), (6, "9" * 50_000), (7, "a" * 50_000 + "@")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {c: F.lit("own") for c in ("source", "shard", "print", "component_id", "size", "item_id", "score")}
    )


def test_near_duplicates(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    assert {r.component_id for r in rows if r.doc_id in (1, 2, 3)} == {1}
    assert {r.component_id for r in rows if r.doc_id == 4} == {4}
    assert [r.component_id for r in rows if r.doc_id is None] == [None]


def test_leaks(spark, docs):
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (None, "no such text is anywhere in here")], "item_id int, text string")
    for index_bytes in (1 << 20, 40):
        rows = decontaminate.find_leaks(docs, items, index_bytes=index_bytes).collect()
        assert [(r.doc_id, r.item_id) for r in rows] == [(5, 1)]


def test_spans_of_long_runs(docs):
    field = personal_data.learn_weights([])
    found = docs.select(personal_data.find_personal_data("text", field).alias("p"), secrets.find_secrets("text").alias("s")).collect()
    assert all(not r.p for r in found)
    assert {(s.kind, s.end - s.start) for r in found for s in r.s} == {("hex", 50_000)}


def test_shards_replace_clashing_columns(docs):
    sized = docs.withColumn("size", F.lit(5).cast("long")).withColumn("item", F.xxhash64(F.coalesce("text", F.lit(""))))
    rows = sharding.assign_shards(sized, shards=3).collect()
    assert len(rows) == docs.count() and {r.shard for r in rows} == {0, 1, 2}
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)


def test_differencing_beats_dealing_by_size():
    sizes = [8, 7, 6, 5, 4]
    part = sharding.difference(sizes, 2)
    loads = [sum(s for s, p in zip(sizes, part) if p == k) for k in (0, 1)]
    assert abs(loads[0] - loads[1]) <= 2 and sharding.difference([], 4) == []


def test_repeated_ids_and_short_vectors(spark):
    rows = spark.createDataFrame([(0, [1, 2]), (0, [1, 2]), (1, [3]), (2, None), (None, [9, 9]), (3, [0, 5])], "vec_id long, vector array<int>")
    got = [tuple(r) for r in nearest.top_k(rows, F.col("vec_id") == 0, k=5).orderBy("rank").collect()]
    assert got == [(0, 1, 3, 10), (0, 2, 1, 3)]


def test_archive_with_damage_is_reported(spark, tmp_path):
    pages = spark.createDataFrame([(f"urn:p:{i}", None, f"<p>{i}</p>" * 50, None) for i in range(40)], "record_id string, target_uri string, payload string, refers_to string")
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/a")
    (file,) = (tmp_path / "a").glob("part-*")
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "cut.warc.zst").write_bytes(file.read_bytes()[:-200])
    good = warc.read_archives(spark, f"{tmp_path}/a").collect()
    assert len(good) == 40 and all(r.payload and not r.problem for r in good)
    rows = warc.read_archives(spark, f"{tmp_path}/b", strict=False).collect()
    assert 30 < len(rows) <= 40 and [r.problem for r in rows if r.problem]
    with pytest.raises(Exception, match="cut off"):
        warc.read_archives(spark, f"{tmp_path}/b").collect()


def test_stages_take_odd_rows(spark, docs, tmp_path):
    labels = spark.createDataFrame([(4, 1), (5, None), (None, 0)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} <= {None, 4, 6, 7}
