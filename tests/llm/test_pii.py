"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import pii, queries, tagger
from jobtide.llm.pii_examples import generate_labelled_examples
from jobtide.llm.pii_patterns import STANDARD_KINDS, find_standard_spans
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_text, stored

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FUZZ_FRAGMENTS = [*"a@.-+ (%1", "b.c", "0255.", "256", "1.2.3", "4111 1111", "1111"]
UNSUPPORTED_PII_EXAMPLES = {
    "jane.doe [at] example [dot] com": "email",
    "2001:db8:85a3::8a2e:370:7334": "ip",
    "3782 822463 10005": "card",
    "(415) 555-0132": "phone",
    "987-65-4321": "ssn",
    "DE89 3704 0044 0532 0130 00": "iban",
}


def find_expected_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark) -> tagger.SpanTagger:
    rows = [(n, make_text(200, n)) for n in range(30)] + [(None, None), (1, "")]
    return pii.train_pii_tagger(documents(spark, rows))


@settings(max_examples=1_000)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS)))
def test_standard_spans_match_reference_patterns(fragments):
    assert find_standard_spans("".join(fragments)) == find_expected_spans(
        "".join(fragments)
    )


def test_long_repetitive_input_is_scanned_in_linear_time():
    texts = [
        "a" * 500_000,
        "1" * 500_000,
        "1 " * 250_000,
        "+1" + " " * 500_000,
        "@a" * 250_000,
    ]
    assert [find_standard_spans(text) for text in texts] == [[]] * 5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = tagger.train_tagger(
        [tagger.Example("ab", [])], ["x", "y"], steps=0
    ).weights
    weights = tagger.Weights(*(param.astype(np.float64) for param in initial_weights))
    batch = (
        rng.integers(97, 100, (6, 3)),
        rng.integers(0, 3, (6, 3)),
        rng.random((2, 16, 3)),
    )
    loss, gradients, _ = tagger.compute_loss_and_gradients(weights, *batch)
    for name, gradient in gradients._asdict().items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        perturbed_weights = weights._replace(
            **{name: getattr(weights, name) + perturbation}
        )
        loss_delta = (
            tagger.compute_loss_and_gradients(perturbed_weights, *batch)[0] - loss
        )
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name


def test_inference_emissions_are_consistent_with_training_loss():
    weights = tagger.train_tagger([tagger.Example("ab", [])], ["x"], steps=0).weights
    weights.transitions[:] = 0
    symbols = np.random.default_rng(0).integers(32, 128, (9, 3))
    loss, *_ = tagger.compute_loss_and_gradients(
        weights, symbols, 0 * symbols, np.zeros((2, 16, 3))
    )
    outside, inside = tagger.compute_emissions(weights, symbols).swapaxes(0, 1)
    assert np.logaddexp(0, inside - outside).sum() / 3 == pytest.approx(loss, rel=1e-5)


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    for _ in range(60):
        emissions, transitions = rng.normal(0, 3, (3, 6)) + 2 * np.eye(
            3, 1
        ), rng.normal(size=(3, 3))
        path_scores = {
            path: emissions[path, range(6)].sum()
            + transitions[(0, *path), (*path, 0)].sum()
            for path in product(range(3), repeat=6)
        }
        assert tuple(tagger.viterbi_decode(emissions, transitions)) == max(
            path_scores, key=path_scores.get
        )


def test_exact_span_precision_and_recall_on_held_out_examples(model):
    examples = generate_labelled_examples(
        [make_text(80, n) for n in range(100, 130)], count=1_000, seed=7
    )
    predictions = model.tag([example.text for example in examples])
    true_positives = sum(
        len(set(spans) & set(example.spans))
        for spans, example in zip(predictions, examples)
    )
    assert true_positives >= 0.9 * sum(len(example.spans) for example in examples)
    assert true_positives >= 0.9 * sum(map(len, predictions))


def test_detects_spans_across_window_boundaries(model):
    filler = make_text(200, 5)
    phone = "(415) 555-0132"
    texts = [f"{filler[:n]} {phone} {filler}" for n in range(230, 300)]
    assert model.tag(texts) == [[("phone", n + 1, n + 15)] for n in range(230, 300)]


def test_detection_handles_edge_cases_and_model_only_formats(spark, model):
    long_prefix = make_text(50_000, 1) + " 😀 "
    rows = [
        (n, f"kalo mi {value} nesa") for n, value in enumerate(UNSUPPORTED_PII_EXAMPLES)
    ]
    expected = [
        (n, [(kind, 8, 8 + len(value), True)])
        for n, (value, kind) in enumerate(UNSUPPORTED_PII_EXAMPLES.items())
    ]
    rows += [
        (7, None),
        (8, ""),
        (9, "On 2024-03-15 at 10:30:15 we paid $1,234.56 for v1.2.10."),
    ]
    rows += [(None, long_prefix + "a@b.example")] * 2
    expected += [(7, []), (8, []), (9, [])]
    expected += [
        (None, [("email", len(long_prefix), len(long_prefix) + 11, False)])
    ] * 2
    assert_rows(pii.find_pii(documents(spark, rows), model), expected)
    assert pii.find_pii(documents(spark, []), model).isEmpty()


def test_masking_preserves_non_pii_text_and_other_columns(spark, model):
    rows = [
        (1, "to a@1.2.3.4 or 10.0.0.1, (415) 555-0132 é"),
        (2, None),
        (3, ""),
        (4, "clean"),
    ]
    assert_rows(
        pii.mask_pii(documents(spark, rows), model).select("doc_id", "text", "spans"),
        [
            (1, "to [EMAIL] or [IP], [PHONE] é", "mine"),
            *((*row, "mine") for row in rows[1:]),
        ],
    )


def test_detects_pii_in_sample_corpus(spark, sample_data):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(sample_data, "documents")}
    rows = queries.personal_data(spark, sample_data).collect()
    n_docs_with_extra_spans = 0
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = [
            ":".join(map(str, span)) for span in find_expected_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in STANDARD_KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))
        n_docs_with_extra_spans += spans != ",".join(expected_spans)
    assert n_docs_with_extra_spans <= 2
