"""Languages by compression: held-out accuracy, and odd texts made up for the tests."""

import numpy as np
import pytest

from affinity.llm import jobs, language
from tests.support import data_dir

TEXTS = {
    "en": "the river ran through the town and the people of the town stood on the bridge to watch the water with their children",
    "de": "der Fluss lief durch die Stadt und die Leute der Stadt standen auf der Brücke und sahen mit ihren Kindern dem Wasser zu",
}


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(t, k) for k, t in TEXTS.items()] + [("x y z", None), (None, "fr"), ("", "es"), ("123 !", "xx")]
    return language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_languages_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, folder).join(docs, "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.99
    sure = [r for r in rows if r.certain]
    assert len(sure) > 0.98 * len(rows) and np.mean([r.lang_pred == r.lang for r in sure]) > 0.995


def test_odd_texts(spark, languages):
    assert set(languages.dictionaries) == {"en", "de"}
    texts = [None, "", "42 -- 17.", "THE PEOPLE OF THE TOWN!!", "die-Leute-der-Stadt", "the people of the town " * 20_000, "\U0001f600 the water with their children"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", language.language("text", languages, spark).alias("l")).orderBy("n").collect()
    assert [r.l.lang for r in rows] == [None, None, None, "en", "de", "en", "en"]
    assert all(0 <= r.l.score <= 1 for r in rows) and [r.l.certain for r in rows][:3] == [False] * 3


def test_narrow_margins_are_not_certain(languages):
    best, score = language.classify(b"q", languages.compressors())
    assert best and score == pytest.approx(0.5)


def test_nothing_to_learn_from(spark):
    empty = language.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert language.classify(b"any text", empty.compressors()) == (None, 0.0)
