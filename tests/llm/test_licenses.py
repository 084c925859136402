import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import licenses, queries
from jobtide.llm.license_templates import TEMPLATES, Template
from jobtide.llm.words import split_words
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_text, stored

LICENSE_INDEX = licenses.LicenseIndex()
MIT = TEMPLATES[0].text.rstrip(".")


@given(*[st.lists(st.integers(0, 2), max_size=12)] * 2)
def test_wide_band_alignment_matches_smith_waterman(template, text):
    scores = [[0] * (len(text) + 1) for _ in range(len(template) + 1)]
    for i, template_token in enumerate(template):
        for j, text_token in enumerate(text):
            diagonal_score = scores[i][j] + (2 if template_token == text_token else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal_score, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    assert licenses.compute_banded_alignment(template, text, -12, 12).score == max(
        map(max, scores)
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from("abc"), max_size=30), st.integers(1, 3), st.integers(1, 4)
)
def test_winnowing_selects_minimum_hash_per_window(letters, ngram_size, window_size):
    words = split_words([" ".join(letters)])
    hashes = words.grams(ngram_size)[0][: max(0, len(letters) - ngram_size + 1)]
    windows = (
        range(start, start + window_size)
        for start in range(len(hashes) - window_size + 1)
    )
    expected = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    assert licenses.winnow(words, ngram_size, window_size)[0].tolist() == sorted(
        expected
    )


def test_each_template_matches_only_itself():
    results = LICENSE_INDEX.matches(
        [f"{make_text(9, 1)}\n{t.text}\n{make_text(9, 2)}" for t in TEMPLATES]
    )
    assert [[match[:3] for match in matches] for matches in results] == [
        [(template.license, template.name, 1.0)] for template in TEMPLATES
    ]


def test_edited_license_in_comment_has_partial_coverage():
    edited = MIT.replace("free of charge, ", "").replace(
        "persons", "any and all people"
    )
    text = "# " + edited.upper().replace("\n", "\n# ")
    n_words = len(split_words([MIT]).hashes)
    assert LICENSE_INDEX.matches([text]) == [
        [("MIT", "text", (n_words - 4) / n_words, 2, len(text))]
    ]
    assert LICENSE_INDEX.matches(
        [MIT[:200], "GNU General Public License, version 1"]
    ) == [[], []]


@pytest.mark.parametrize(
    ("name", "last_words"),
    [
        ("MIT", "OTHER DEALINGS IN THE SOFTWARE"),
        ("ISC", "PERFORMANCE OF THIS SOFTWARE"),
        ("BSD-2-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "POSSIBILITY OF SUCH DAMAGE"),
    ],
)
def test_full_license_match_includes_disclaimer(name, last_words):
    [full_text] = [
        " ".join(t.text.split()).rstrip(".")
        for t in TEMPLATES
        if t[:2] == (name, "text")
    ]
    assert full_text.endswith(last_words)
    excerpt = full_text[
        : full_text.rindex(".", 0, full_text.index("SOFTWARE IS PROVIDED"))
    ]
    assert LICENSE_INDEX.matches([full_text, excerpt, full_text[len(excerpt) :]]) == [
        [(name, "text", 1.0, 0, len(full_text))],
        [(name, "excerpt", 1.0, 0, len(excerpt))],
        [],
    ]


def test_scan_handles_edge_cases_and_repeated_notices(spark):
    long_prefix = make_text(50_000, 1) + " 😀 "
    rows = [
        (1, None),
        (2, ""),
        (3, "All rights reserved. " * 50),
        *[(None, long_prefix + MIT)] * 2,
    ]
    notice_matches = [
        ("All-Rights-Reserved", "mention", 1.0, 21 * n, 21 * n + 19) for n in range(50)
    ]
    mit_matches = [("MIT", "text", 1.0, len(long_prefix), len(long_prefix + MIT))]
    assert_rows(
        licenses.scan_licenses(documents(spark, rows)),
        [
            (1, [], []),
            (2, [], []),
            (3, [notice_matches[0][0]], notice_matches),
            *[(None, ["MIT"], mit_matches)] * 2,
        ],
    )
    assert licenses.scan_licenses(documents(spark, [])).isEmpty()


def test_custom_templates_break_ties_by_name_and_require_min_length():
    index = licenses.LicenseIndex(
        [Template(name, "text", "do as you like") for name in "BA"]
    )
    assert index.matches(["Do as you like!"]) == [[("A", "text", 1.0, 0, 14)]]
    with pytest.raises(ValueError, match="3 words"):
        licenses.LicenseIndex([Template("X", "text", "too short")])


def test_detects_licenses_in_sample_corpus(spark, sample_data):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "the MIT License",
    }
    expected = [
        (
            doc["doc_id"],
            [name for name in notices if notices[name].lower() in doc["text"].lower()],
        )
        for doc in stored(sample_data, "documents")
    ]
    assert_rows(queries.document_licenses(spark, sample_data).drop("matches"), expected)
