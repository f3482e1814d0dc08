"""Search of the index of benchmark items, and what counts as a copy of one."""

import random

import pytest

from affinity.llm import decontaminate
from tests.support import data_dir


@pytest.mark.parametrize("maxima", [1, 5_000, 1 << 24])
def test_search_equals_scoring_every_item(monkeypatch, maxima):
    monkeypatch.setattr(decontaminate, "MAXIMA", maxima)
    rng = random.Random(3)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 300}"
    items = [[word() for _ in range(rng.randint(1, 30))] for _ in range(150)]
    index = decontaminate.ItemIndex(list(range(150)), items, [[] for _ in items])
    for _ in range(60):
        words = {word() for _ in range(20)} | set(rng.choice(items))
        terms = sorted(index.terms[w] for w in words if w in index.terms)
        scores = [0.0] * len(items)
        for t in terms:
            for item, weight in zip(*index.postings[t]):
                scores[item] += weight
        found = dict(index.search(terms, 0.6))
        assert all(i in found for i, s in enumerate(scores) if s > 0.6 + 1e-4)
        assert all(scores[i] == pytest.approx(s) and s >= 0.6 for i, s in found.items())


def test_copies_with_one_changed_word_are_found(spark):
    item = [f"w{i}" for i in range(30)]
    copies = [item[:i] + ["changed"] + item[i + 1 :] for i in range(30)]
    apart = item[:23] + ["answer"] + item[23:]
    texts = [" ".join(["before", *words, "after"]) for words in [*copies, apart, item[:23]]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    found = {r.doc_id for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == set(range(31))  # all but the text that ends before the answer


def test_scores_do_not_depend_on_the_number_of_indexes(spark):
    folder = data_dir("sf0.01")
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    one, many = ({(r.doc_id, r.item_id): r[2:] for r in decontaminate.find_leaks(docs, items, index_bytes=b).collect()} for b in (8 << 20, 9_000))
    assert one and one.keys() == many.keys()
    assert all(many[k] == pytest.approx(one[k], abs=1e-9) for k in one)
