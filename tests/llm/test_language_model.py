"""The language model: gradients, probabilities that sum to one, exact word counts.  All texts are made up for the tests."""

from __future__ import annotations

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from quarry.llm import language_model as lm


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    network = lm.new_network(np.arange(lm.LEARNT, 0, -1.0), np.ones(lm.TAILS) * 9)
    return {k: (v + rng.normal(0, 0.1, v.shape)).astype("float64") for k, v in network.items()}


def loss(network, ids, starts, state):
    before, _ = lm.read_window(network, ids, starts, state)
    return -lm.word_logs(network, before.reshape(-1, lm.HIDDEN), ids.reshape(-1)).sum()


def test_gradient_matches_small_changes(network):
    rng = np.random.default_rng(2)
    ids = rng.integers(0, 40, (7, 3)).astype("int32")
    ids[3] = lm.LEARNT + 5
    starts = np.zeros((7, 3), bool)
    starts[0, 0] = starts[4, 1] = True
    state = rng.normal(0, 0.5, (3, lm.HIDDEN))
    grad, _ = lm.window_gradient(network, ids, starts, np.ones((7, 3), bool), state)
    for name in network:
        for i in np.argsort(-np.abs(grad[name]).ravel())[:5]:
            moved = []
            for step in (0.01, -0.01):
                changed = {**network, name: network[name].copy()}
                changed[name].flat[i] += step
                moved.append(loss(changed, ids, starts, state))
            assert (moved[0] - moved[1]) / 0.02 == pytest.approx(grad[name].flat[i], rel=0.02, abs=2e-3), name


def test_next_words_share_all_probability(network):
    every = np.arange(lm.LEARNT + lm.TAILS)
    states = np.tile(np.random.default_rng(3).normal(0, 1, lm.HIDDEN), (len(every), 1))
    assert np.exp(lm.word_logs(network, states, every)).sum() == pytest.approx(1, abs=1e-4)


def test_lanes_and_windows_change_no_score(network, monkeypatch):
    rng = np.random.default_rng(4)
    documents = [rng.integers(0, lm.LEARNT + lm.TAILS, n).astype("int32") for n in (1, 700, 3, 64, 65, 2, 130)]
    alone = [lm.document_logs(network, [d])[0] for d in documents]
    monkeypatch.setattr(lm, "LANES", 3)
    assert lm.document_logs(network, documents) == pytest.approx(alone, rel=1e-5)


def score_all(documents):
    learnt = documents.where(~lm.is_unlearnt(documents.doc_id))
    counts = lm.count_words(learnt).checkpoint()
    return lm.score_documents(documents, counts, lm.fit_language_model(learnt, counts)).collect()


def test_counts_and_base_scores(spark, monkeypatch):
    texts = [None, "", " \t\n", "The the THE É é", "a\x0bb\x0cc d", "word " * 30_000, "new", "rain falls on the green hill"] * 6
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "the cat", "x"), (None, "the dog", "x")]
    monkeypatch.setattr(lm, "COMMON_WORDS", 3)  # most words take the join
    got = score_all(spark.createDataFrame(rows, "doc_id bigint, text string, word string"))
    counts = Counter(w for i, t, _ in rows if i is not None and crc32(str(i).encode()) % 5 != 1 for w in lm.words_of((t or "").encode()))
    total = sum(counts.values())
    want = []
    for i, text, _ in rows:
        words = lm.words_of((text or "").encode())
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        want.append((str(i), len(words), sum(counts[w] > 0 for w in words), total, round(base, 4)))
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == sorted(want)
    assert all(r.score < 0 for r in got)


def test_context_helps_and_nothing_learnt_is_no_error(spark):
    # Every second word follows from the one before.
    rng = np.random.default_rng(5)
    pairs = [(f"w{a}", f"v{a}") for a in range(30)]
    rows = [(i, " ".join(w for k in rng.integers(0, 30, 60) for w in pairs[k])) for i in range(150)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [r for r in score_all(documents) if crc32(str(r.doc_id).encode()) % 5 == 1]
    assert sum(r.score for r in got) > 0.8 * sum(r.base_score for r in got)
    assert score_all(documents.where("false")) == []
    unlearnt = documents.where(lm.is_unlearnt(documents.doc_id))
    assert all(r.n_known == r.train_tokens == 0 and r.score <= 0 for r in score_all(unlearnt))


def test_network_learns_from_every_document(spark):
    # The last eighth of the documents, by the hash of their ids, holds the same words in another order.
    one, other = ("CASE WHEN xxhash64(id) > {} THEN 'b a d c b a' ELSE 'a b c d a b' END AS text".format(n) for n in (2**63 - 1, 3 * 2**61))
    found = []
    for text in (one, other):
        documents = spark.range(1500).selectExpr("id AS doc_id", text)
        found.append(lm.fit_language_model(documents, lm.count_words(documents))["network"])
    assert max(np.abs(found[0][k] - found[1][k]).max() for k in found[0]) > 0.001
