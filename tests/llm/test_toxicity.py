import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from jobtide.llm import queries, toxicity
from jobtide.llm.factorization import (
    FactorizationMachine,
    TermSets,
    fit_factorization_machine,
)
from tests.llm.corpus import documents, make_df, make_text, stored

# Synthetic placeholders for insults and group names.
INSULTS = ("blarg", "snerk")
GROUPS = ("zorbs", "quids")


def labels(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


def test_score_combines_linear_terms_and_pairwise_interactions():
    rng = np.random.default_rng(0)
    salience = rng.random(4)
    weights = rng.normal(size=4)
    factors = rng.normal(size=(3, 4))
    model = FactorizationMachine(
        np.array([5, 6, 7, 8]), salience, -1.0, weights, factors
    )
    x = salience + 1 / 2
    logit = -1 + sum(weights[i] * x[i] for i in (0, 1, 3))
    logit += sum(
        factors[:, i] @ factors[:, j] * x[i] * x[j]
        for i, j in combinations((0, 1, 3), 2)
    )
    scores = model.probabilities(TermSets(np.array([5, 6, 8, 99]), np.array([0, 4])))
    assert scores == pytest.approx(1 / (1 + np.exp([1, -logit])))


def test_learns_interactions_that_linear_model_cannot():
    rng = random.Random(0)
    # Each insult is toxic only with its matching group, so no single word predicts the label.
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(3_000)]
    texts = [f"{INSULTS[i]} {make_text(6, rng.random())} {GROUPS[g]}" for i, g in pairs]
    y_true = np.array([int(i == g) for i, g in pairs])

    def held_out_accuracy(n_factors: int) -> float:
        model = fit_factorization_machine(
            toxicity.hash_terms(texts[500:]), y_true[500:], n_factors
        )
        scores = model.probabilities(toxicity.hash_terms(texts[:500]))
        return np.mean((scores >= 0.5) == y_true[:500])

    assert held_out_accuracy(4) > 0.95
    assert held_out_accuracy(0) < 0.6


def test_handles_edge_case_documents_and_labels(spark, either_size):
    rows = [(n, f"{make_text(20, n)} {INSULTS[0] * (n % 5 == 0)}") for n in range(200)]
    label_rows = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    rows += [
        (300, None),
        (301, ""),
        (302, f"{make_text(50_000, 1)} BLARGS!"),
        *[(None, "kalo")] * 2,
    ]
    docs = documents(spark, rows)
    model = toxicity.train_toxicity_model(docs, labels(spark, [*label_rows, (300, 0)]))
    scored = toxicity.score_toxicity(docs, model).collect()
    scores = dict(scored)
    assert len(scored) == len(rows) and 0 < scores[300] == scores[301]
    assert {doc_id for doc_id, score in scored if score >= 0.3} == {
        *range(0, 200, 5),
        302,
    }


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = documents(spark, [(n, f"w{n // 2} {n}") for n in range(100)])
    doc_labels = labels(spark, [(n, n % 2) for n in range(100)])
    assert (
        len(toxicity.train_toxicity_model(docs, doc_labels, sample_rows=20).terms) <= 10
    )
    assert (
        len(toxicity.train_toxicity_model(docs, doc_labels, sample_bytes=80).terms)
        <= 10
    )


def test_scores_are_constant_without_labels(spark):
    docs = documents(spark, [(1, "kalo"), (2, None)])
    empty_docs = documents(spark, [])
    model = toxicity.train_toxicity_model(empty_docs, labels(spark, []))
    assert (
        len({row.score for row in toxicity.score_toxicity(docs, model).collect()}) == 1
    )
    assert toxicity.score_toxicity(empty_docs, model).isEmpty()


def test_held_out_toxic_documents_rank_first(spark, sample_data):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in stored(sample_data, "labels")
    }
    rows = queries.toxicity_scores(spark, sample_data).collect()
    assert len(rows) == len(stored(sample_data, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out = [row for row in rows if row.held_out]
    clean_scores, toxic_scores = (
        [r.score for r in held_out if labels_by_id.get(r.doc_id) == k] for k in (0, 1)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() > 0.9
