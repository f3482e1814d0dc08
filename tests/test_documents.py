"""Document parsing, serialization and the document store."""

import json

import pytest

from pyspark.sql import functions as F

from affinity import jobs
from affinity.plans import misc_sql
from affinity.sources.documents import DocumentStore, parse_documents, profile_collections, scan_collection, to_documents

from .support import assert_same_rows, data_dir

RATING = "userId BIGINT, productId BIGINT, rating DOUBLE"

# Document bodies made up for the test, in the shapes stores export.
BODIES = [
    ('{"userId": 10, "productId": 20, "rating": 1.5}', (10, 20, 1.5)),
    ('{userId: 11, productId: 21, rating: 2e-3}', (11, 21, 0.002)),
    ('{"userId": {"$numberLong": "12"}, "productId": 22, "rating": -1.0e+2}', (12, 22, -100.0)),
    ('{"userId": "13", "productId": 23, "rating": "2.0"}', (None, 23, None)),
    ('{"userId": 14, "rating": 0.5, "extra": [1, 2]}', (14, None, 0.5)),
    ('{"userId": 1.5e1, "productId": 2.5, "rating": 1}', (15, None, 1.0)),
    ('{"userId": 16, "productId": 26', (None, None, None)),
    ('{"UserId": 17, "productId": 27, "rating": 3}', (None, 27, 3.0)),
]


def test_parse_documents(spark):
    df = spark.createDataFrame([(b,) for b, _ in BODIES], "body string")
    got = [tuple(r) for r in df.select(parse_documents("body", RATING).alias("d")).select("d.*").collect()]
    assert got == [want for _, want in BODIES]


def test_scan_collection_and_profile(spark):
    docs = spark.createDataFrame(
        [("b", "test_seq", "{test: 5}"), ("a", "test_seq", '{"test": 6}'), ("c", "misc", "{cut")],
        "doc_id string, coll string, body string",
    )
    assert sorted(tuple(r) for r in scan_collection(docs, "test_seq", "test INT").collect()) == [("a", 6), ("b", 5)]
    prof = {r.coll: tuple(r) for r in profile_collections(docs).collect()}
    assert prof == {"test_seq": ("test_seq", 2, "a", '{"test": 6}'), "misc": ("misc", 1, "c", "{cut")}


def test_records_round_trip_through_json(spark):
    # Made-up recommendation rows, one with a NULL name and one non-ASCII name.
    rows = spark.createDataFrame(
        [(1, 2, 0.5, "安心保"), (3, 4, 1.0e-4, None)], "userId int, productId int, rating double, name string"
    )
    docs = [json.loads(r.doc) for r in rows.select(to_documents(rows)).collect()]
    assert docs == [
        {"userId": 1, "productId": 2, "rating": 0.5, "name": "安心保"},
        {"userId": 3, "productId": 4, "rating": 0.0001},
    ]


def test_file_store_append_and_read(spark, tmp_path):
    store = DocumentStore(spark, root=str(tmp_path / "store"))
    rows = spark.createDataFrame([(1, 2, 0.5), (3, 4, 0.25)], "userId int, productId int, rating double")
    store.append(rows, "user_product_rating")
    store.append(rows, "user_product_rating")
    back = store.read("user_product_rating", "userId INT, productId INT, rating DOUBLE")
    assert sorted(tuple(r) for r in back.collect()) == sorted([(1, 2, 0.5), (3, 4, 0.25)] * 2)


def test_collection_profile_matches_reference_sql(spark):
    assert_same_rows(jobs.collection_profile(spark, data_dir("sf0.01")), misc_sql.COLLECTION_PROFILE_SQL, data_dir("sf0.01"))


def test_document_scan_over_exported_table(spark):
    df = jobs.document_scan(spark, data_dir("sf0.01"))
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/store_docs.parquet").where(F.col("coll") == "user_product_rating")
    assert df.count() == raw.count()
    wrapped = raw.where(F.col("body").contains("$numberLong")).select("doc_id")
    assert df.join(wrapped, "doc_id").where(F.col("userId").isNull()).count() == 0


@pytest.mark.parametrize(
    "name, sql",
    [
        ("document_scan", misc_sql.DOCUMENT_SCAN_SQL),
        ("document_scan_named", misc_sql.DOCUMENT_SCAN_NAMED_SQL),
        ("json_to_records", misc_sql.JSON_TO_RECORDS_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_document_reads_match_reference_sql(spark, name, sql, scale):
    assert_same_rows(getattr(jobs, name)(spark, data_dir(scale)), sql, data_dir(scale))


def test_only_whole_documents_and_exact_numbers_count(spark):
    bodies = {
        '{a: 1, b: 2} xyz': (None, None),
        '{a: 1}{"a": 1}': (None, None),
        '{a: 1},{a: 2}': (None, None),
        '{"a": 2.0000001, "b": "NaN"}': (None, None),
        '{"a": 2.0, "b": {"$numberLong": "5"}}': (2, 5.0),
        '{"a": 1.2e3, "b": 1e-1}': (1200, 0.1),
        '{"a": "13", "b": NaN}': (None, None),
        '{"a": {"$numberLong": "9007199254740993"}, "b": 7}': (9007199254740993, 7.0),
    }
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    got = rows.select("i", parse_documents("body", "a BIGINT, b DOUBLE").alias("d")).orderBy("i").collect()
    assert [(r.d.a, r.d.b) if r.d else (None, None) for r in got] == list(bodies.values())
