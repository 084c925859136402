import re
import tracemalloc
import zlib
from collections import Counter

import pytest

from jobtide.llm import language, queries
from jobtide.llm.words import HASH_BASE
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_text, stored

SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi ne ru sa",
    "bb": "sch ein ung ber tzü",
    "cc": "eau oi qué ment é",
}
LABELLED_DOCS = [
    (n, make_text(80, n, syllables=SYLLABLES_BY_LANGUAGE[lang]), lang)
    for n, lang in enumerate([*SYLLABLES_BY_LANGUAGE] * 3)
]


def rank_ngrams(texts: list[str], size: int) -> dict[str, int]:
    def hash_ngram(ngram: str) -> int:
        value = 1
        for character in ngram:
            value = (value + (0 if character == " " else ord(character) + 1)) * int(
                HASH_BASE
            )
        return value % 2**64 >> 16

    padded_words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    ngrams = (
        w[i : i + n]
        for w in padded_words
        for n in range(1, 5)
        for i in range(len(w) - n + 1)
    )
    counts = Counter(ngrams)
    del counts[" "]
    sorted_ngrams = sorted(
        counts, key=lambda ngram: (-counts[ngram], hash_ngram(ngram))
    )
    return {ngram: rank for rank, ngram in enumerate(sorted_ngrams[:size])}


@pytest.fixture(scope="module")
def profiles(spark) -> language.LanguageProfiles:
    invalid_rows = [(20, "no label", None), (21, None, "dd"), (22, "12 34", "ee")]
    return language.learn_profiles(
        documents(spark, LABELLED_DOCS + invalid_rows), size=120
    )


def test_scores_use_out_of_place_distance(spark, profiles):
    ranks_by_language = {
        lang: rank_ngrams(
            [text for _, text, label in LABELLED_DOCS if label == lang], 120
        )
        for lang in SYLLABLES_BY_LANGUAGE
    }
    rows = [
        (n, make_text(3 + 20 * n, 50 + n, syllables=s))
        for n, s in enumerate(SYLLABLES_BY_LANGUAGE.values())
    ]
    rows += [
        (None, "Kalo, MI-ne!"),
        (7, "scheinung"),
        (7, "scheinung"),
        (8, make_text(50_000, 1)),
    ]
    expected = []
    for doc_id, text in rows:
        doc_ranks = rank_ngrams([text], 120)
        distance, lang = min(
            (
                sum(
                    abs(rank - lang_ranks[g]) if g in lang_ranks else 120
                    for g, rank in doc_ranks.items()
                ),
                lang,
            )
            for lang, lang_ranks in ranks_by_language.items()
        )
        expected.append((doc_id, lang, 1 - distance / (120 * len(doc_ranks))))
    assert profiles.languages == ["aa", "bb", "cc"]
    assert_rows(language.identify_languages(documents(spark, rows), profiles), expected)


@pytest.mark.parametrize("piece_length", [1, 2, 7, 100])
def test_predictions_are_independent_of_chunk_size(profiles, monkeypatch, piece_length):
    texts = [
        "",
        make_text(40, 1),
        "a",
        "12",
        make_text(30, 2, syllables=SYLLABLES_BY_LANGUAGE["cc"]),
        "",
    ]
    expected = profiles.closest(texts, 120)
    monkeypatch.setattr(language, "_PIECE_LENGTH", piece_length)
    assert profiles.closest(texts, 120) == expected


def test_peak_memory_is_bounded_for_long_text(profiles):
    text = f"{make_text(1_000, 1)} " * 1_000
    tracemalloc.start()
    try:
        [(lang, _)] = profiles.closest([text], 120)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert lang == "aa" and peak_bytes < 25 * len(text)


def test_texts_without_letters_are_undetermined_and_ties_break_by_name(spark, profiles):
    rows = [(1, None), (2, ""), (3, "12 ?! ❤️"), (4, "жук")]
    assert_rows(
        language.identify_languages(documents(spark, rows), profiles),
        [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0), (4, "aa", 0.0)],
    )


def test_filter_drops_documents_matching_no_profile(spark, profiles):
    docs = documents(
        spark, [(1, None), (2, "1 2 3"), (3, "совсем другой язык"), LABELLED_DOCS[4]]
    )
    filtered_df = language.filter_known_languages(docs, profiles)
    assert filtered_df.collect() == docs.filter("doc_id = 4").collect()


@pytest.mark.parametrize("unlearned", ["en", "es"])
def test_filter_drops_unseen_latin_script_language(spark, sample_data, unlearned):
    docs = queries.table(spark, sample_data, "documents").selectExpr(
        "text",
        f"nullif(lang, '{unlearned}') AS lang",
        f"lang = '{unlearned}' AS is_foreign",
    )
    filtered_df = language.filter_known_languages(docs, language.learn_profiles(docs))
    before, after = (
        dict(df.groupBy("is_foreign").count().collect()) for df in (docs, filtered_df)
    )
    assert after.get(True, 0) <= 0.1 * before[True] and after[False] == before[False]


def test_handles_empty_training_data(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "kalo"), (2, "?")])
    profiles = language.learn_profiles(empty_df)
    assert language.identify_languages(empty_df, profiles).isEmpty()
    assert (
        collect_sorted_rows(language.identify_languages(docs, profiles), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted_rows(
        language.filter_known_languages(docs, profiles), "doc_id"
    ) == [(1,)]


def test_accuracy_on_held_out_documents(spark, sample_data):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored(sample_data, "documents")}
    rows = queries.document_languages(spark, sample_data).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
