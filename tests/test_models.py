"""Tests for the ML models, using held-out accuracy or closed-form solutions."""

import math
import random
import statistics
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from jobtide.models import archetypes, categories, pay
from jobtide.queries import dataset, learned, marts
from tests import by_hand
from tests.compare import assert_rows, collect_sorted_rows, run_sql
from tests.made_up import listing, tagged

TEST_START_DATE = date(2025, 4, 1)


def load_trusted_salaries(data_dir):
    sql = f"SELECT id, pay FROM ({marts.SALARY_FIGURES_SQL}) WHERE low >= 20000 AND high <= 400000"
    return dict(run_sql(data_dir, sql).fetchall())


def get_expected_split(row, label):
    if label is None:
        return "unlabelled"
    return (
        "test"
        if row["date_posted"] and row["date_posted"] >= TEST_START_DATE
        else "train"
    )


def test_every_listing_gets_salary_estimate_in_range(spark, data_dir):
    salaries = load_trusted_salaries(data_dir)
    estimates_df = learned.estimate_salaries(spark, data_dir)
    listings = by_hand.read(data_dir, "raw_listings")
    expected = [
        (r["id"], get_expected_split(r, salaries.get(r["id"])), salaries.get(r["id"]))
        for r in listings
    ]
    assert_rows(estimates_df.drop("estimated_pay"), expected)
    assert all(20_000 <= row.estimated_pay <= 400_000 for row in estimates_df.collect())


def test_saved_salary_model_beats_median_baseline_on_test_set(
    spark, sample_data, tmp_path
):
    model_path = str(tmp_path / "model")
    result = pay.estimate_salaries(
        dataset.tagged(spark, sample_data), model_path, TEST_START_DATE
    )
    rows = result.listings.collect()
    median = statistics.median(row.stated_pay for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    model_mae = statistics.mean(
        abs(row.estimated_pay - row.stated_pay) for row in test_rows
    )
    baseline_mae = statistics.mean(abs(median - row.stated_pay) for row in test_rows)
    assert (result.model_error, result.median_error) == pytest.approx(
        (model_mae, baseline_mae)
    )
    assert model_mae <= 0.6 * baseline_mae
    assert PipelineModel.load(model_path).stages


def test_salary_model_retains_skill_features_despite_many_frequent_tokens(
    spark, tmp_path
):
    rng = random.Random(4)
    locations = [f"p{n}" for n in range(1_100)]
    salary_by_skill = {f"s{n}": 50 + n for n in range(200)}
    listings = [
        listing(
            str(n),
            date_posted=TEST_START_DATE if n % 7 == 0 else None,
            location_restriction=" ".join(rng.sample(locations, 20)),
            salary_raw=f"${salary_by_skill[skill]}k",
            description_raw=skill,
        )
        for n, skill in enumerate([*salary_by_skill] * 40)
    ]
    result = pay.estimate_salaries(
        tagged(spark, listings, salary_by_skill), f"{tmp_path}/model", TEST_START_DATE
    )
    assert result.model_error < 0.2 * result.median_error


def solve_ridge_regression(data_dir):
    salaries = load_trusted_salaries(data_dir)
    skill_sets = by_hand.skill_sets(data_dir)
    skills = sorted({skill for key in salaries for skill in skill_sets.get(key, ())})
    if not skills:
        return []
    design = np.array(
        [[1.0, *(s in skill_sets.get(key, ()) for s in skills)] for key in salaries]
    )
    penalty = np.diag([0.0] + [10.0] * len(skills))
    coefficients = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.log([*salaries.values()])
    )
    return list(zip(skills, design.sum(0)[1:].astype(int), np.exp(coefficients[1:])))


def test_premiums_match_ridge_solution(spark, data_dir):
    assert_rows(
        learned.skill_salary_premiums(spark, data_dir), solve_ridge_regression(data_dir)
    )


def test_premiums_match_ridge_solution_for_large_dictionary(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr(pay, "_MAX_FEATURES_FOR_ONE_PASS", 0)
    factors = [
        row[2]
        for row in collect_sorted_rows(learned.skill_salary_premiums(spark, odd_data))
    ]
    assert factors == pytest.approx(
        [row[2] for row in solve_ridge_regression(odd_data)], rel=1e-6
    )


def test_every_listing_gets_category_seen_in_training(spark, data_dir):
    predictions_df = learned.predict_categories(spark, data_dir)
    listings = by_hand.read(data_dir, "raw_listings")
    expected = [
        (row["id"], get_expected_split(row, row["category"]), row["category"])
        for row in listings
    ]
    assert_rows(predictions_df.drop("predicted_category"), expected)
    train_categories = {category for _, split, category in expected if split == "train"}
    assert {
        row.predicted_category for row in predictions_df.collect()
    } <= train_categories


def test_category_model_beats_majority_baseline_on_test_set(
    spark, sample_data, tmp_path
):
    listings_df = dataset.tagged(spark, sample_data)
    result = categories.predict_categories(
        listings_df, str(tmp_path / "model"), TEST_START_DATE
    )
    rows = result.listings.collect()
    majority_class = Counter(
        row.category for row in rows if row.split == "train"
    ).most_common(1)[0][0]
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = statistics.mean(
        row.category == row.predicted_category for row in test_rows
    )
    baseline = statistics.mean(row.category == majority_class for row in test_rows)
    assert (result.model_accuracy, result.majority_accuracy) == pytest.approx(
        (accuracy, baseline)
    )
    assert accuracy >= baseline + 0.35


@pytest.mark.parametrize("count", [1, 3])
def test_models_handle_identical_listings(spark, tmp_path, count):
    fields = {
        "title": "",
        "category": "",
        "salary_raw": "$50k",
        "description_raw": "Go",
    }
    listings_df = tagged(
        spark, [listing(str(n), **fields) for n in range(count)], ["Go"]
    )
    estimates_df = pay.estimate_salaries(
        listings_df, str(tmp_path / "pay"), TEST_START_DATE
    ).listings
    assert_rows(estimates_df.select("estimated_pay"), [(50_000,)] * count)
    assert_rows(pay.skill_salary_premiums(listings_df), [("Go", count, 1.0)])
    predictions_df = categories.predict_categories(
        listings_df, str(tmp_path / "kinds"), TEST_START_DATE
    ).listings
    assert collect_sorted_rows(predictions_df, "predicted_category") == [("",)] * count
    assert collect_sorted_rows(
        archetypes.cluster_role_archetypes(listings_df).centres
    ) == [(0, count, "Go", 1.0)]


def test_predictions_are_null_without_training_data(spark, tmp_path):
    test_df = tagged(
        spark,
        [listing("a", category="web", salary_raw="$50k", date_posted=TEST_START_DATE)],
        [],
    )
    estimates = pay.estimate_salaries(test_df, str(tmp_path / "pay"), TEST_START_DATE)
    predictions = categories.predict_categories(
        test_df, str(tmp_path / "kinds"), TEST_START_DATE
    )
    assert collect_sorted_rows(estimates.listings) == [("a", "test", 50_000, None)]
    assert collect_sorted_rows(predictions.listings) == [("a", "test", "web", None)]


def test_identical_skill_sets_get_same_archetype(spark, data_dir):
    skill_sets = by_hand.skill_sets(data_dir)
    rows = learned.role_archetypes(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (k, len(s)) for k, s in skill_sets.items()
    )
    assert {row.archetype for row in rows} <= set(range(10))
    assignments = {(skill_sets[row.id], row.archetype) for row in rows}
    assert len(assignments) == len(set(skill_sets.values()))


def test_archetypes_converge_and_reduce_within_cluster_variance(spark, sample_data):
    result = archetypes.cluster_role_archetypes(dataset.tagged(spark, sample_data))
    rows = result.listings.collect()
    skill_sets = by_hand.skill_sets(sample_data)
    skills = sorted(frozenset().union(*skill_sets.values()))
    vectors = np.array(
        [
            [(s in skill_sets[r.id]) / math.sqrt(r.skill_count) for s in skills]
            for r in rows
        ]
    )
    labels = np.array([row.archetype for row in rows])
    centroids = np.array([vectors[labels == cluster].mean(0) for cluster in range(10)])
    squared_distances = ((vectors[:, None] - centroids) ** 2).sum(2)

    assert (squared_distances.argmin(1) == labels).mean() >= 0.98
    total_sum_of_squares = ((vectors - vectors.mean(0)) ** 2).sum()
    assert (
        squared_distances[range(len(rows)), labels].sum() <= 0.88 * total_sum_of_squares
    )
    assert_rows(
        result.centres,
        [
            (c, (labels == c).sum(), skills[s], centroids[c, s])
            for c, s in zip(*centroids.nonzero())
        ],
    )
