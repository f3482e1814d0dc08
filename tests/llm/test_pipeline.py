"""The pipeline's stages: what each keeps, and its columns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from affinity.llm import jobs
from tests.support import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stages_keep_what_their_operators_say(spark, scale):
    folder = data_dir(scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "test")
        rows = docs.collect()
        assert rows and {r.doc_id for r in rows} <= before
        if name != "shards":
            assert docs.columns == columns
        if name == "near duplicates":
            components = {r.doc_id: r.component_id for r in jobs.near_duplicate_documents(spark, folder).collect()}
            kept = [components[r.doc_id] for r in rows]
            assert len(set(kept)) >= 0.99 * len(kept)
        if name == "benchmark leaks":
            leaked = {r.doc_id for r in jobs.benchmark_leaks(spark, folder).collect()}
            assert {r.doc_id for r in rows} == before - leaked
        before = {r.doc_id for r in rows}
    assert {r.shard for r in rows} == set(range(8))


def test_empty_documents(spark, tmp_path):
    folder = data_dir("sf0.001")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_keep_columns_with_any_name(spark, tmp_path):
    """Extra columns have the names that stages use themselves; two folders hold files of the same name."""
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    extra = ["copies", "item", "size", "_row", "row", "doc", "component_id", "draw", "score", "_part", "_metadata"]
    marked = docs.withColumns({c: F.concat(F.lit(f"{c}:"), "doc_id") for c in extra}).coalesce(1)
    marked.where("doc_id % 2 = 0").write.parquet(f"{tmp_path}/made/a")
    marked.where("doc_id % 2 = 1").write.parquet(f"{tmp_path}/made/b")
    for side in "ab":
        (written,) = (tmp_path / "made" / side).glob("part-*")
        (tmp_path / "in" / side).mkdir(parents=True)
        (tmp_path / "in" / side / "part.parquet").write_bytes(written.read_bytes())
    both = spark.read.parquet(f"{tmp_path}/in/a", f"{tmp_path}/in/b")
    for name, stage in corpus_pipeline.STAGES:
        plain = stage(spark, docs, folder).groupBy("doc_id").count()
        found = stage(spark, both, folder)
        assert set(both.columns) <= set(found.columns), name
        rows = found.collect()
        assert all(r[c] == f"{c}:{r.doc_id}" for r in rows for c in extra), name
        assert Counter(r.doc_id for r in rows) == Counter({r.doc_id: r["count"] for r in plain.collect()}), name
