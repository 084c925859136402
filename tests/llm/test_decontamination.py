import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import decontamination, queries
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_df, make_text, stored

# Synthetic benchmark item: four sentences of six words each.
SENTENCES = [" ".join(f"s{n}w{k}" for k in range(6)) for n in range(4)]
BENCHMARK_ITEM = ". ".join(SENTENCES)
# Synthetic instruction prefix shared by many benchmark items.
INSTRUCTIONS = "read the question and pick the best answer"


def benchmark(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def make_question(question_id: int, length: int) -> str:
    return " ".join(f"q{question_id}w{k}" for k in range(length))


def reference_tiles(document: list, item: list, min_match: int) -> list[tuple]:
    document = [*document, "end"]
    item = [*item, "last"]
    tiles = []
    while True:
        matches = []
        for doc_start in range(len(document)):
            for item_start in range(len(item)):
                length = 0
                while document[doc_start + length] == item[item_start + length]:
                    length += 1
                matches.append((doc_start, item_start, length))
        doc_start, item_start, length = max(matches, key=lambda match: match[2])
        if length < min_match:
            return sorted(tiles)
        tiles.append((doc_start, item_start, length))
        document[doc_start : doc_start + length] = ["marked"] * length
        item[item_start : item_start + length] = ["tiled"] * length


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(0, 1), max_size=40)] * 2, st.integers(1, 5))
def test_greedy_tiling_selects_longest_match_first(document, item, min_match):
    tiles = decontamination.find_greedy_tiles(
        dict(enumerate(document)), item, min_match
    )
    assert tiles == reference_tiles(document, item, min_match)


def test_detects_reordered_edited_and_partial_passages(spark, either_size):
    long_prefix = f"{make_text(50_000, 1)} 😀 "
    rows = [
        (1, long_prefix + BENCHMARK_ITEM.upper()),
        (2, " and then ".join(reversed(SENTENCES))),
        (3, BENCHMARK_ITEM.replace("s1w5", "other")),
        (4, f"{SENTENCES[0]} so {SENTENCES[2]}"),
        (5, f"{SENTENCES[0]}! " * 9),
        *[(6, BENCHMARK_ITEM)] * 2,
        (6, "same id, clean text"),
        (None, BENCHMARK_ITEM),
        (7, None),
        (8, ""),
        (9, "too short"),
    ]
    docs = documents(spark, rows)
    items = benchmark(
        spark,
        [
            (70, BENCHMARK_ITEM),
            (70, BENCHMARK_ITEM),
            (71, None),
            (72, ""),
            (None, "too short"),
        ],
    )
    matches = decontamination.find_contamination(docs, items).collect()
    assert sorted(
        (r.doc_id or 0, r.item_id, r.coverage, len(r.tiles)) for r in matches
    ) == [
        (0, 70, 1, 1),
        (1, 70, 1, 1),
        (2, 70, 1, 4),
        (3, 70, 23 / 24, 2),
        (4, 70, 0.5, 2),
        (6, 70, 1, 1),
    ]
    assert [row.tiles for row in matches if row.doc_id == 1] == [
        [(len(long_prefix), len(rows[0][1]), 24)]
    ]

    clean_df = decontamination.drop_contaminated(docs, items)
    assert clean_df.dtypes == docs.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "version") == [
        (n, "mine") for n in (5, 6, 7, 8, 9)
    ]


@pytest.mark.parametrize("min_coverage", [0.5, 0.8])
def test_common_phrases_count_towards_coverage(spark, min_coverage):
    items = {n: f"{INSTRUCTIONS} {make_question(n, n)}" for n in range(20)}
    items |= {
        n: f"{INSTRUCTIONS} {SENTENCES[0]} {make_question(n, n - 18)}"
        for n in range(20, 36)
    }
    texts = {n: f"{make_question(n, 6)} so {INSTRUCTIONS}" for n in range(5, 36, 3)}
    texts |= {
        None: items[19],
        1: INSTRUCTIONS,
        2: f"{SENTENCES[0]} {INSTRUCTIONS} " * 2,
    }
    expected = []
    for doc_id, text in texts.items():
        for item_id, item in items.items():
            n_covered = sum(
                n for *_, n in reference_tiles(text.split(), item.split(), 5)
            )
            expected.append((doc_id, item_id, n_covered / len(item.split())))
    matches_df = decontamination.find_contamination(
        documents(spark, [*texts.items()] * 2),
        benchmark(spark, items.items()),
        5,
        min_coverage,
    )
    assert_rows(
        matches_df.drop("tiles"), [row for row in expected if row[2] >= min_coverage]
    )


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    join_results = []
    original_shared_seeds = decontamination._shared_seeds

    def spy_shared_seeds(*tables):
        join_results.append(original_shared_seeds(*tables))
        return join_results[0]

    monkeypatch.setattr(decontamination, "_shared_seeds", spy_shared_seeds)
    items = [(n, f"{INSTRUCTIONS} {make_question(n, 12)}") for n in range(200)]
    rows = [(n, f"{make_text(10, n)} {INSTRUCTIONS}") for n in range(1, 200)] + items[
        :1
    ]
    decontamination.find_contamination(documents(spark, rows), benchmark(spark, items))
    # Only one item appears in a document, so the join returns just its 16 seeds.
    assert join_results[0].count() == 16


def test_empty_tables(spark):
    docs = documents(spark, [(1, BENCHMARK_ITEM)])
    items = benchmark(spark, [(1, BENCHMARK_ITEM)])
    assert decontamination.find_contamination(documents(spark, []), items).isEmpty()
    assert decontamination.drop_contaminated(docs, benchmark(spark, [])).count() == 1


def test_finds_complete_benchmark_items_in_sample_corpus(spark, sample_data):
    def load_normalized_texts(table_name: str, id_col: str) -> dict:
        rows = stored(sample_data, table_name)
        return {
            row[id_col]: " ".join(re.findall(r"\w+", row["text"].lower()))
            for row in rows
        }

    items = load_normalized_texts("benchmark", "item_id")
    docs = load_normalized_texts("documents", "doc_id")
    expected = [(d, i, 1.0) for d in docs for i in items if items[i] in docs[d]]
    assert len(expected) > 10
    assert_rows(
        queries.contaminated_documents(spark, sample_data).drop("tiles"), expected
    )
