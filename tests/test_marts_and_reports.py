"""Example-based tests for marts, reports and data quality checks."""

from datetime import date
from decimal import Decimal

import pytest

from jobtide.operators import marts, quality, reports
from jobtide.schemas import MART_SCHEMAS
from jobtide.settings import DateRange
from tests.compare import collect_sorted_rows
from tests.made_up import make_df, listing, tagged

WEEK_1 = date(2024, 1, 1)
WEEK_2 = date(2024, 1, 8)
JANUARY = DateRange(WEEK_1, date(2024, 1, 31))


@pytest.fixture
def trends(spark):
    counts = [
        (WEEK_1, "Quorl", 9),
        (WEEK_1, "ZQL", 4),
        (WEEK_2, "Quorl", 6),
        (WEEK_2, "brv", 4),
    ]
    return make_df(
        spark,
        MART_SCHEMAS["weekly_trends"],
        [(week, skill, "tool", n) for week, skill, n in counts],
    )


@pytest.fixture
def pairs(spark):
    counts = [("Quorl", "ZQL", 7), ("Quorl", "brv", 1), ("ZQL", "brv", 4)]
    return make_df(spark, MART_SCHEMAS["skill_cooccurrence"], counts)


def compute_skill_salary_row(spark, *salaries):
    listings = [
        listing(str(n), description_raw="Go", salary_raw=salary)
        for n, salary in enumerate(salaries)
    ]
    return marts.skill_salary(tagged(spark, listings, ["Go"])).first()


def test_avg_salary_is_mean_of_listing_means(spark):
    row = compute_skill_salary_row(spark, "$100k - $200k", "$60k", None)
    stats = (row.min_salary, row.avg_salary, row.max_salary, row.coverage_pct)
    assert stats == (60_000, 105_000, 200_000, Decimal("66.67"))


def test_avg_salary_rounds_half_up_with_repeating_decimal_means(spark):
    assert compute_skill_salary_row(
        spark, "0 0 1", "0 0 1", "0 0 1", "0.02"
    ).avg_salary == Decimal("0.26")


def test_avg_salary_is_null_on_decimal_overflow(spark):
    row = compute_skill_salary_row(spark, "ref 123456789012345")
    assert (row.avg_salary, row.max_salary) == (None, 123456789012345)


def test_undated_listings_have_null_week_in_trends_and_are_excluded_from_hiring(spark):
    listings = [
        listing(
            "dated",
            category="web",
            date_posted=date(2024, 1, 7),
            description_raw="Go, go",
        ),
        listing("undated", category="web", description_raw="Go"),
    ]
    tagged_df = tagged(spark, listings, ["Go", "Go"])
    sorted_rows = marts.sort_for_display(
        "weekly_trends", marts.weekly_trends(tagged_df)
    ).collect()
    assert sorted_rows == [(WEEK_1, "Go", "tool", 1), (None, "Go", "tool", 1)]
    assert collect_sorted_rows(marts.category_hiring(tagged_df)) == [(WEEK_1, "web", 1)]


def test_skill_pair_requires_two_listings_and_uses_code_point_order(spark):
    texts = ["brv ZQL Go", "ZQL, brv"]
    tagged_df = tagged(
        spark, [listing(t, description_raw=t) for t in texts], ["brv", "ZQL", "Go"]
    )
    assert collect_sorted_rows(marts.skill_cooccurrence(tagged_df)) == [
        ("ZQL", "brv", 2)
    ]


def test_rankings_filter_by_last_seen_date_and_keep_all_time_counts(spark):
    frequency_rows = [
        ("Later", "tool", 9, WEEK_1, date(2024, 3, 1)),
        ("Tied", None, 5, date(2020, 1, 1), JANUARY.end),
        ("Tied", "tool", 5, date(2020, 1, 1), JANUARY.start),
        ("Undated", "tool", 9, None, None),
    ]
    ranked_df = reports.skill_rankings(
        make_df(spark, MART_SCHEMAS["skill_frequency"], frequency_rows), JANUARY
    )
    assert ranked_df.collect() == [(1, "Tied", "tool", 5), (2, "Tied", None, 5)]


def test_skill_filter_matches_exactly_and_keeps_all_rows_when_empty(trends):
    assert collect_sorted_rows(
        reports.filter_skills(trends, ["Quorl", "zql"]), "listing_count"
    ) == [(6,), (9,)]
    assert reports.filter_skills(trends, []).count() == 4


def test_top_skills_breaks_ties_by_name_and_may_return_fewer_than_limit(trends):
    assert reports.top_skills(trends, 2).collect() == [("Quorl", 15), ("ZQL", 4)]
    assert reports.top_skills(trends, 100).count() == 3


def test_trend_series_orders_selected_skills_by_week(trends):
    series_df = reports.trend_series(trends, JANUARY, ["brv", "ZQL"])
    assert series_df.select("row_no", "skill").collect() == [(1, "ZQL"), (2, "brv")]


def test_cooccurrence_threshold_defaults_to_two_and_is_inclusive(pairs):
    assert collect_sorted_rows(reports.threshold_bounds(pairs)) == [(1, 7, 2)]
    assert reports.ranked_pairs(pairs, 4).collect() == [
        (1, "Quorl", "ZQL", 7),
        (2, "ZQL", "brv", 4),
    ]


def test_cooccurrence_matrix_is_dense_and_symmetric(pairs):
    assert collect_sorted_rows(
        reports.cooccurrence_matrix(reports.filter_min_cooccurrence(pairs, 2))
    ) == [
        ("Quorl", 1, [0, 7, 0]),
        ("ZQL", 2, [7, 0, 4]),
        ("brv", 3, [0, 4, 0]),
    ]


def test_runs_all_quality_checks_and_counts_violations(spark):
    df = make_df(
        spark,
        "id string, title string",
        [("a", ""), *[("b", "t")] * 3, *[(None, "t")] * 2],
    )
    checks = {"jobs": quality.Expectations(not_null=("id", "title"), unique=("id",))}
    assert collect_sorted_rows(quality.check_unique(df, "id")) == [("b", 3)]
    assert collect_sorted_rows(quality.run_checks({"jobs": df}, checks)) == [
        ("jobs", "id", "not_null", 2, False),
        ("jobs", "id", "unique", 1, False),
        ("jobs", "title", "not_null", 0, True),
    ]


def test_declares_19_not_null_checks_and_3_uniqueness_checks():
    expectations = quality.DECLARED_CHECKS.values()
    assert sum(len(checks.not_null) for checks in expectations) == 19
    assert sum(len(checks.unique) for checks in expectations) == 3
