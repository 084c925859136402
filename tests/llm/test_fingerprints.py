import math
import re
from collections import Counter

import pytest

from jobtide.llm import fingerprints
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import documents, make_df, make_text, words

TEXTS = {n: f"The {make_text(120, n)} slip{n}" for n in range(60)}
IDF_RANGE = {"min_idf": 1.0, "max_idf": math.log(30)}


def terms(text: str | None) -> set[str]:
    return set(re.findall(r"\w+", (text or "").lower()))


def test_lexicon_idf_range_is_inclusive(spark):
    doc_freqs = Counter(term for text in TEXTS.values() for term in terms(text))
    expected = [
        (term, math.log(60 / n))
        for term, n in doc_freqs.items()
        if 2 <= n <= 60 / math.e
    ]
    lexicon = fingerprints.build_lexicon(documents(spark, TEXTS.items()), **IDF_RANGE)
    assert_rows(lexicon.select("term", "idf"), expected)


def test_similarity_is_fraction_of_matching_lexicon_subsets(spark, either_size):
    lexicon = fingerprints.build_lexicon(documents(spark, TEXTS.items()), **IDF_RANGE)
    subset_by_term = {row.term: row.code >> 24 for row in lexicon.collect()}
    variants = [
        TEXTS[0],
        ", ".join(reversed(TEXTS[0].upper().split())).replace("SLIP0", "typo the"),
        (TEXTS[0] + " ") * 500,
        TEXTS[0][:-40],
        TEXTS[0][:500] + TEXTS[1][:200],
        TEXTS[1],
    ]
    fingerprints_df = fingerprints.fingerprint_documents(
        documents(spark, enumerate(variants)), lexicon
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(fingerprints_df))
    fingerprint_by_id = dict(fingerprints_df.collect())
    assert fingerprint_by_id[0] == fingerprint_by_id[1] == fingerprint_by_id[2]

    def compute_expected_similarity(text: str) -> float:
        base_terms = terms(variants[0]) & subset_by_term.keys()
        variant_terms = terms(text) & subset_by_term.keys()
        used, mismatched = (
            set(map(subset_by_term.get, term_set))
            for term_set in (base_terms | variant_terms, base_terms ^ variant_terms)
        )
        return (len(used - mismatched) + (base_terms == variant_terms)) / (
            len(used) + 1
        )

    pairs_df = make_df(
        spark,
        [(n, fingerprint_by_id[0], fingerprint_by_id[n]) for n in fingerprint_by_id],
        "n long, a string, b string",
    )
    expected = [compute_expected_similarity(text) for text in variants]
    assert expected[2] > expected[3] > expected[4] > expected[5]
    assert_rows(
        pairs_df.select("n", fingerprints.compute_fingerprint_similarity("a", "b")),
        enumerate(expected),
    )


def test_duplicates_do_not_change_lexicon(spark, either_size):
    duplicates = [(100 + n, TEXTS[0]) for n in range(30)] + [
        (1, TEXTS[1]),
        (None, TEXTS[1]),
    ]
    base_lexicon, lexicon_with_duplicates = (
        fingerprints.build_lexicon(
            documents(spark, [*TEXTS.items(), *extra_rows]), **IDF_RANGE
        )
        for extra_rows in ([], duplicates)
    )
    assert_rows(lexicon_with_duplicates, base_lexicon.collect())


@pytest.mark.parametrize("ending", ["", " copy{n}"], ids=["exact", "near"])
def test_heavily_duplicated_text_remains_similar_to_edited_variants(spark, ending):
    original_words = words(200, 99)
    duplicated_text = " ".join(original_words)
    duplicates = [(100 + n, duplicated_text + ending.format(n=n)) for n in range(30)]
    lexicon = fingerprints.build_lexicon(
        documents(spark, [*TEXTS.items(), *duplicates])
    )
    # These edits are synthetic.
    variants = [
        duplicated_text,
        duplicated_text.replace(" ", ", ", 1),
        " ".join(["slip1", *original_words[1:]]),
        " ".join([*original_words[:150], *words(50, 1)]),
        TEXTS[2],
    ]
    fingerprints_df = fingerprints.fingerprint_documents(
        documents(spark, enumerate(variants)), lexicon
    )
    fingerprint_by_id = dict(fingerprints_df.collect())
    pairs_df = make_df(
        spark,
        [(n, fingerprint_by_id[0], fingerprint_by_id[n]) for n in fingerprint_by_id],
        "n long, a string, b string",
    )
    similarities = dict(
        pairs_df.select(
            "n", fingerprints.compute_fingerprint_similarity("a", "b")
        ).collect()
    )
    comma_added, word_replaced, quarter_replaced, unrelated = (
        similarities[n] for n in range(1, 5)
    )
    assert (
        comma_added == 1
        and word_replaced > 0.8
        and quarter_replaced > 0.15
        and unrelated < 0.05
    )


def test_texts_without_lexicon_terms_match_only_exact_duplicates(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "!?"),
        (4, "one"),
        (4, "one"),
        (None, "one"),
        (5, "two"),
    ]
    empty_df = documents(spark, [])
    lexicon = fingerprints.build_lexicon(empty_df)
    fingerprint_rows = fingerprints.fingerprint_documents(
        documents(spark, rows), lexicon
    ).collect()
    fingerprint_by_id = dict(fingerprint_rows)
    assert len(fingerprint_rows) == 6 and len(set(fingerprint_by_id.values())) == 4
    assert (
        fingerprint_by_id[1] == fingerprint_by_id[2]
        and fingerprint_by_id[4] == fingerprint_by_id[None]
    )
    assert fingerprints.fingerprint_documents(empty_df, lexicon).isEmpty()


def test_passthrough_columns_distinguish_rows_like_key_columns(spark, either_size):
    rows = [(1, 7, None, TEXTS[0]), (1, None, 7, TEXTS[0]), (1, None, 7, TEXTS[1])]
    rows += [(None, None, None, None), (None, None, None, ""), (2, 3, 4, "!?"), *rows]
    docs = make_df(spark, rows, "doc_id long, a long, b long, text string")
    lexicon = fingerprints.build_lexicon(documents(spark, TEXTS.items()), **IDF_RANGE)
    expected = fingerprints.fingerprint_documents(
        docs, lexicon, ["doc_id", "a", "b"]
    ).collect()
    assert len(expected) == 5
    assert_rows(
        fingerprints.fingerprint_documents(docs, lexicon, keep=["a", "b"]), expected
    )


def test_aggregate_input_excludes_terms_and_passthrough_columns(spark):
    docs = documents(spark, TEXTS.items()).selectExpr("*", "sha2(text, 256) AS digest")
    lexicon = fingerprints.build_lexicon(docs, **IDF_RANGE)
    plan = get_physical_plan(
        fingerprints.fingerprint_documents(docs, lexicon, keep=["digest"])
    )
    columns = re.search(r"ObjectHashAggregate\nInput \[\d+\]: (.*)", plan)[1]
    assert re.findall(r"(\w+)#", columns) == [
        "key_0",
        "row_hash",
        "once",
        "code",
        "other_code",
    ]
