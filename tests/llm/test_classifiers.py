"""Votes, chains and entropy windows against plain versions; texts and keys are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np

from affinity.llm import quality, secrets, toxicity


def test_votes_equal_a_plain_vote():
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((40, 6)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = rng.integers(0, 2, 40).astype(float)
    directions = rng.standard_normal((quality.BUCKETS + 1, 6)).astype(np.float32)
    votes = quality.QualityVotes(np.ones(quality.BUCKETS, np.float32), directions, vectors, labels, neighbours=5)
    texts = [b"", b"ab", b"the river rose", b"again again again again", "Flüsse steigen".encode(), b"x" * 5000]
    counts = np.stack([quality.term_counts(t) for t in texts])
    for own, score in zip(votes.embed(counts), votes.score(counts)):
        near = sorted(((float(sum(a * b for a, b in zip(own, v))), label) for v, label in zip(vectors, labels)), reverse=True)[:5]
        weights = [(max(cosine, 0) ** 4, label) for cosine, label in near]
        total = sum(w for w, _ in weights)
        want = sum(w * label for w, label in weights) / total if total > 1e-9 else labels.mean()
        assert math.isclose(score, want, abs_tol=1e-4)


def _sample(n=120):
    pick = random.Random(5)
    plain = ["river", "mill", "stone", "road", "field", "tower"]
    groups = [["blorf", "snark"], ["grint", "vluck"]]
    toxic = [int(i % 3 == 0) for i in range(n)]
    texts = [" ".join(pick.choices(plain, k=6) + (groups[i % 2] if bad else [])) for i, bad in enumerate(toxic)]
    return texts, toxicity._stack([toxicity.terms(t.encode()) for t in texts]), np.array(toxic, float)


def test_kinds_are_terms_that_occur_together():
    texts, x, toxic = _sample()
    kinds = toxicity.toxic_kinds(x, toxic, 2)
    assert sorted(map(tuple, kinds.T)) == sorted([tuple(float(w in t) for t in texts) for w in ("blorf", "grint")])
    assert not toxicity.toxic_kinds(x, np.zeros(len(toxic)), 2).any()


def test_chain_feeds_earlier_probabilities_to_later_models():
    texts, x, toxic = _sample()
    chain = toxicity.fit_chain(x, np.column_stack((toxicity.toxic_kinds(x, toxic, 2), toxic)), ("one", "two", "toxic"))
    for text, got in zip(texts, chain.probabilities(x)):
        earlier = []
        for model, p in zip(chain.models, got):
            z = sum(float(model.terms[t]) for t in toxicity.terms(text.encode())) + sum(w * e for w, e in zip(model.earlier, earlier)) + model.constant
            earlier.append(1 / (1 + math.exp(-z)))
            assert math.isclose(p, earlier[-1], abs_tol=1e-5)
    assert ((chain.probabilities(x)[:, -1] > 0.5) == toxic).all()


def test_later_models_learn_from_unseen_predictions(monkeypatch):
    _, x, toxic = _sample(30)
    seen, fit = [], toxicity.fit_linear
    monkeypatch.setattr(toxicity, "fit_linear", lambda x, earlier, y: seen.append((x, earlier, y)) or fit(x, earlier, y))
    toxicity.fit_chain(x, np.column_stack((toxic, toxic)), ("one", "toxic"), folds=3)
    earlier = seen[-1][1][:, 0]
    none = np.zeros((len(toxic), 0))
    for f in range(3):
        out = np.arange(len(toxic)) % 3 == f
        model = fit(x.pick(~out), none[~out], toxic[~out])
        assert np.allclose(earlier[out], model.probability(x.pick(out), none[out]))


def test_running_entropy_equals_a_fresh_count():
    pick = random.Random(11)
    alphabets = ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz0123456789", "aab1", "Zz9+/_-="]
    for n in range(300):
        text = "".join("".join(pick.choices(pick.choice(alphabets), k=pick.randint(1, 40))) for _ in range(3))
        pairs = secrets.word_pairs(text)
        for c in secrets.CLASSES:
            covered = set()
            for i in range(len(text) - c.window + 1):
                window = text[i : i + c.window]
                bits = -sum(k / c.window * math.log2(k / c.window) for k in Counter(window).values())
                wordy = pairs[i + c.window - 1] - pairs[i] >= secrets._WORD_SHARE * (c.window - 1)
                if set(window) <= set(c.characters) and bits >= c.least_bits - 1e-9 and not wordy and not window.isdigit():
                    covered.update(range(i, i + c.window))
            got = secrets.dense_stretches(text, c)
            assert {i for a, b in got for i in range(a, b)} == covered, (text, c.name)
