"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from jobtide.queries import (
    crawl,
    demand,
    feed,
    learned,
    market,
    marts,
    monitoring,
    reports,
    stacks,
)
from jobtide.runtime import ScratchTables
from tests.compare import get_physical_plan

# Queries that search descriptions for skills.
SKILL_MATCHING_QUERIES = [
    marts.match_skills,
    marts.skill_frequency,
    marts.skill_cooccurrence,
    marts.skill_salary,
    marts.build_marts,
    marts.run_data_tests,
    reports.trend_series,
    reports.compare_skills,
    reports.cooccurrence_matrix,
    demand.skill_demand_in_range,
    demand.week_over_week,
    demand.rising_skills,
    demand.forecast_skill_demand,
    demand.skill_category_rollup,
    demand.top_skills_by_category,
    demand.punctuated_skill_demand,
    demand.dictionary_change_impact,
    demand.sampled_skill_shares,
    demand.suggest_new_skills,
    market.skill_pair_salary,
    market.approx_salary_quantiles,
    market.yearly_pay_by_skill,
    market.listing_facets,
    market.salary_by_facets,
    market.employer_profiles,
    market.employer_skill_benchmark,
    stacks.companion_skills,
    stacks.frequent_skill_stacks,
    stacks.skill_learning_order,
    stacks.similar_listings,
    learned.skill_salary_premiums,
]
HTML_PARSING_QUERIES = [
    crawl.extract_legacy_cards,
    crawl.extract_listings,
    crawl.extract_details,
    crawl.enrich_listings,
    crawl.load_counts,
    monitoring.card_rejections,
]
CROSS_JOIN_PATTERN = re.compile("CartesianProduct|NestedLoopJoin")
PYTHON_UDF_PATTERN = re.compile("EvalPython|InArrow|InPandas")
# Matches the start of the expression that scans a description for dictionary terms.
SKILL_MATCH_PATTERN = re.compile(
    r"regexp_extract_all\(concat\( , coalesce\((?:CASE WHEN .*? THEN )?description_raw"
)


def get_plan_operators(plan):
    """Return the plan's operator tree, from root to scan, without operator details."""
    return "\n".join(re.findall(r"(?m)^.* \(\d+\)$", plan))


@pytest.fixture
def plan_of(spark, odd_data, monkeypatch):
    """Return a function that gets the physical plans of a query and every DataFrame it checkpoints."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    plans = []

    def spy_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    return lambda query: "\n".join(
        [get_physical_plan(query(spark, odd_data)), *reversed(plans)]
    )


@pytest.mark.parametrize("query", SKILL_MATCHING_QUERIES)
def test_skill_matching_runs_once_in_jvm(plan_of, query):
    plan = plan_of(query)
    assert len(SKILL_MATCH_PATTERN.findall(plan)) == 1
    assert not CROSS_JOIN_PATTERN.search(plan) and not PYTHON_UDF_PATTERN.search(plan)


@pytest.mark.parametrize(
    "query", [stacks.opening_demand, stacks.skill_clusters, stacks.skill_centrality]
)
def test_graph_queries_match_skills_once_and_avoid_python_udfs(
    plan_of, query, monkeypatch
):
    original_write = ScratchTables.write
    iteration_plans = []

    def spy_write(scratch, df, replacing=()):
        iteration_plans.append(get_physical_plan(df))
        return original_write(scratch, df, replacing)

    monkeypatch.setattr(ScratchTables, "write", spy_write)
    plan = "\n".join([plan_of(query), *iteration_plans])
    assert len(
        SKILL_MATCH_PATTERN.findall(plan)
    ) == 1 and not CROSS_JOIN_PATTERN.search(plan)
    # Each iteration uses only joins and aggregations, so all data, including edges, stays in the JVM.
    assert PYTHON_UDF_PATTERN.findall(plan) == []


@pytest.mark.parametrize("query", HTML_PARSING_QUERIES)
def test_html_is_parsed_once_and_never_shuffled(plan_of, query):
    plan = plan_of(query)
    assert len(
        PYTHON_UDF_PATTERN.findall(get_plan_operators(plan))
    ) == 1 and not CROSS_JOIN_PATTERN.search(plan)
    assert not re.search(r"Exchange\nInput .*\bhtml#", plan)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (marts.match_skills, 0),
        (marts.listing_salary, 0),
        (market.listing_facets, 0),
        (market.normalize_salaries, 0),
        (feed.recover_salary_lines, 0),
        (feed.backfill_queue, 0),
        (marts.skill_frequency, 1),
        (marts.weekly_trends, 1),
        (reports.skill_rankings, 1),
        (crawl.pick_captures, 1),
    ],
)
def test_number_of_shuffles(plan_of, query, shuffles):
    assert get_plan_operators(plan_of(query)).count("Exchange") == shuffles


def test_date_range_filter_is_pushed_down(plan_of):
    filters = re.findall(r"PushedFilters: .*", plan_of(demand.skill_demand_in_range))
    assert filters and all(
        "GreaterThanOrEqual(date_posted" in pushed for pushed in filters
    )


@pytest.mark.parametrize(
    "query",
    [
        marts.category_hiring,
        marts.salary_coverage,
        feed.batch_audit,
        monitoring.data_freshness,
    ],
)
def test_description_column_is_pruned_when_unused(plan_of, query):
    assert "description_raw" not in plan_of(query)
