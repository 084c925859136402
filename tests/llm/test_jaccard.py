import random
from fractions import Fraction
from itertools import combinations

import pytest

from jobtide.llm import jaccard, queries, shingles
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_df, make_text, stored, words


def shingle_set(text: str | None, width: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def find_similar_pairs(
    sets: set[frozenset], threshold: float
) -> dict[frozenset, float]:
    min_similarity = Fraction(str(threshold))
    sorted_sets = sorted(filter(None, sets), key=len)
    candidates = (
        (a, b)
        for a, b in combinations(sorted_sets, 2)
        if len(a) >= threshold * len(b) - 1
    )
    scored_pairs = (
        (a, b, Fraction(len(a & b), len(a | b)))
        for a, b in candidates
        if not a.isdisjoint(b)
    )
    return {
        frozenset((a, b)): float(similarity)
        for a, b, similarity in scored_pairs
        if similarity >= min_similarity
    }


def reference_groups(rows: list[tuple], width: int, threshold: float) -> list[tuple]:
    sets = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    group_ids = {
        doc_shingles: doc_id
        for doc_id, doc_shingles in sorted(sets.items(), reverse=True)
    }
    for a, b in find_similar_pairs(set(sets.values()), threshold):
        min_id, max_id = sorted((group_ids[a], group_ids[b]))
        group_ids = {
            doc_shingles: min_id if group_id == max_id else group_id
            for doc_shingles, group_id in group_ids.items()
        }
    return [
        (doc_id, len(doc_shingles), group_ids[doc_shingles] if doc_shingles else doc_id)
        for doc_id, doc_shingles in sets.items()
    ]


def make_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate exact and near-duplicate texts of varying length, many sharing a common passage."""
    rng, texts = random.Random(seed), []
    for length in (1, 2, 3, 5, 8, 12, 16, 20, 33, 60, 150):
        variants = [words(length, rng.random()) + words(rng.choice((0, 12)), 0)]
        for _ in range(14):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2)):
                pos = rng.choice((0, len(variant), rng.randint(0, len(variant))))
                variant[pos : pos + rng.randint(0, 2)] = words(
                    rng.randint(0, 2), rng.random()
                )
            variants.append(variant)
        texts += map(" ".join, variants[1:])
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def tiny_blocks(monkeypatch) -> None:
    monkeypatch.setattr(shingles, "PART_BYTES", 9_000)
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 150)


@pytest.mark.parametrize(
    "width, threshold, boundary", [(1, 0.5, 16), (3, 0.7, 0), (2, 0.8, 1024)]
)
def test_join_finds_all_similar_pairs_regardless_of_size_boundary(
    spark, tiny_blocks, width, threshold, boundary
):
    rows = make_near_duplicate_corpus(width)
    sets = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    join_result = jaccard.jaccard_join(
        documents(spark, rows), width, threshold, boundary=boundary
    )
    shingles_by_set_id = {
        member.set_id: sets[member.doc_id] for member in join_result.members.collect()
    }
    actual = {
        frozenset((shingles_by_set_id[a], shingles_by_set_id[b])): similarity
        for a, b, similarity in join_result.links.collect()
    }
    assert len(actual) > 100
    assert actual == pytest.approx(find_similar_pairs(set(sets.values()), threshold))

    def count_expected_links(doc_shingles: frozenset) -> int:
        linked = (
            other == doc_shingles or frozenset((doc_shingles, other)) in actual
            for other in sets.values()
        )
        return sum(linked) - 1 if doc_shingles else 0

    assert_rows(
        jaccard.count_links(join_result),
        [(n, count_expected_links(doc_shingles)) for n, doc_shingles in sets.items()],
    )


def test_groups_match_brute_force_reference(spark, tiny_blocks):
    rows = make_near_duplicate_corpus(9)
    groups_df = jaccard.find_near_duplicate_groups(documents(spark, rows), 3, 0.8)
    assert_rows(groups_df, reference_groups(rows, 3, 0.8))


def test_grouping_handles_edge_cases_and_similarity_at_threshold(spark):
    long_text = make_text(40_000, 1)
    twelve_words = "a b c d e f g h i j k l"
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "Hi  É"),
        (5, "hi\nÉ"),
        (6, "hi é"),
        (7, twelve_words),
    ]
    rows += [
        (8, twelve_words[:-2]),
        (9, twelve_words[4:]),
        (10, long_text),
        (11, f"{long_text} more"),
    ]
    rows += [(12, "x"), (12, "x"), (None, "HI É"), (None, "nobody's")]
    size = len(shingle_set(long_text, 3))
    assert_rows(
        jaccard.find_near_duplicate_groups(documents(spark, rows), 3, 0.9),
        [
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (7, 10, 7),
            (8, 9, 7),
        ]
        + [(9, 8, 9), (10, size, 10), (11, size + 1, 10), (12, 1, 12), (12, 1, 12)]
        + [(None, 1, 4), (None, 1, None)],
    )


def test_deduplication_keeps_one_document_per_group(spark):
    text = make_text(100, 1)
    rows = [(3, text), *[(2, f"{text} end")] * 2, (4, None), (5, None), (None, "alone")]
    docs = documents(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "row") == [
        (n, "mine") for n in (None, 2, 4, 5)
    ]


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(frequency_bits: int) -> int:
        sets = [(size, [0] * size, [frequency_bits] * size) for size in (8, 64, 4096)]
        schema = "size long, shared array<long>, frequency_bits array<byte>"
        return jaccard.choose_size_boundary(
            make_df(spark, sets, schema), Fraction(9, 10)
        )

    assert (compute_boundary(1), compute_boundary(12)) == (8, 64)


def test_sample_corpus_groups_match_reference(spark, sample_data):
    rows = [(doc["doc_id"], doc["text"]) for doc in stored(sample_data, "documents")]
    assert_rows(
        queries.near_duplicate_groups(spark, sample_data),
        reference_groups(rows, 3, 0.9),
    )
