"""Random keys and ordinary long strings; all of them are made up for the tests."""

import random
import re
import string

import pytest

from affinity.llm import secrets

ALLOWED = re.compile("|".join(f"(?:{p})" for p in secrets.ALLOWED))
LOWER, UPPER, DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits


@pytest.mark.parametrize("length, least", [(16, 0.96), (20, 0.98), (24, 0.995), (32, 0.999)])
@pytest.mark.parametrize(
    "alphabet", [DIGITS + "abcdef", LOWER + DIGITS, UPPER + "234567", LOWER, UPPER, LOWER + UPPER, LOWER + UPPER + DIGITS + "+/"]
)
def test_random_keys_are_found(alphabet, length, least):
    rng = random.Random(5)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(2_000)]
    found = [secrets.entropy_spans(f"use {k} here", secrets.CLASSES, ALLOWED) for k in keys]
    assert sum([s[4] for s in spans] == [k] for spans, k in zip(found, keys)) >= least * len(keys)


@pytest.mark.parametrize(
    "text",
    [
        "internationalization", "Donaudampfschifffahrtsgesellschaft", "Geschwindigkeitsbegrenzung", "anticonstitutionnellement",
        "AbstractSingletonProxyFactoryBean", "the-old-town/and-its/nine_bridges", "INTERNATIONALIZATION_SETTINGS", "4111111111111111",
        "2024-01-15-10-30-00", "IMG_20240115_123456", "order-1234567890123456", "chapter-12-introduction-to-rivers", "=" * 40, "-_" * 20,
    ],
)
def test_words_and_numbers_are_no_keys(text):
    assert secrets.entropy_spans(f"see {text} here", secrets.CLASSES, ALLOWED) == []
