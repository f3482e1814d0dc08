"""Looser notations of personal data; all names and numbers are made up for the tests."""

import itertools
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from affinity.llm import personal_data
from tests.support import data_dir


@pytest.fixture(scope="module")
def weights(spark):
    return personal_data.fit_field(spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet"))


@pytest.mark.parametrize("text", ["call 974-555-3436", "call 974-555-3436 2nd floor", "974-555-3436 24h", "call 974-555-3436 7 2nd floor"])
def test_phone_before_a_word_that_starts_with_digits(weights, text):
    found = personal_data.model_spans(text, weights)
    assert [(s[0], s[4]) for s in found] == [("phone", "974-555-3436")]


@pytest.mark.parametrize("email", ["bob [AT] example [DOT] com", "BOB AT EXAMPLE DOT COM", "bob (At) example.com", "bob [at ] example [dot ] com"])
def test_written_out_email_in_any_letter_case(weights, email):
    found = personal_data.model_spans(email, weights)
    assert [(s[0], s[4]) for s in found] == [("email", email)]


@pytest.mark.parametrize("text", ["We met at home. Then we left.", "Look at example.com for more.", "she stood at Dover. No one came", "arrive at noon.We left"])
def test_prose_is_no_email(weights, text):
    assert personal_data.model_spans(text, weights) == []


def test_address_after_a_cue_is_an_email(weights):
    found = personal_data.model_spans("please email bob at example.com today", weights)
    assert [s[4] for s in found] == ["bob at example.com"]


def test_added_emails_are_written_out(spark, weights):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    found = docs.select(F.explode(personal_data.find_personal_data("text", weights)).alias("s")).select("s.*").where("kind = 'email' AND NOT base")
    assert [r.value for r in found.collect() if not re.search(r"@|[(\[] ?at|dot", r.value, re.IGNORECASE)] == []


def test_long_runs_of_numbers_take_little_time(weights):
    for run in ("7 " * 25_000, "12 345 " * 7_000):
        began = time.process_time()
        personal_data.model_spans(run, weights)
        assert time.process_time() - began < 3


def segmentations(spans):
    """All sets of spans that do not overlap."""
    for n in range(len(spans) + 1):
        for chosen in itertools.combinations(range(len(spans)), n):
            places = sorted(spans[i] for i in chosen)
            if all(a[1] <= b[0] for a, b in itertools.pairwise(places)):
                yield chosen


@pytest.mark.parametrize("seed", range(30))
def test_decoder_equals_trying_every_segmentation(seed):
    rng = np.random.default_rng(seed)
    starts = rng.integers(0, 12, 7)
    spans = sorted({(int(a), int(a + n)) for a, n in zip(starts, rng.integers(1, 6, 7))})
    scores = rng.normal(0, 2, (len(spans), len(personal_data.KINDS)))
    value = {c: sum(scores[i].max() for i in c) for c in segmentations(spans)}
    chosen = max(value, key=value.get)
    want = {(personal_data.KINDS[scores[i].argmax()], *spans[i]) for i in chosen}
    assert set(personal_data.decode(spans, scores)) == want
    weight = {c: np.prod([np.exp(scores[i]).sum() for i in c]) for c in value}
    share = [sum(w for c, w in weight.items() if i in c) / sum(weight.values()) for i in range(len(spans))]
    assert personal_data._marginals(spans, scores).sum(axis=1) == pytest.approx(share)
