"""Dashboard report queries, individually and as the full serving job."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import reports
from jobtide.plans import serve
from jobtide.queries import marts
from jobtide.queries.dataset import (
    REPORT_RANGE,
    union_with_labels,
    union_with_labels_sql,
)
from jobtide.queries.marts import (
    CATEGORY_HIRING_SQL,
    SKILL_COOCCURRENCE_SQL,
    SKILL_FREQUENCY_SQL,
    SKILL_SALARY_SQL,
    WEEKLY_TRENDS_SQL,
)
from jobtide.runtime import checkpoint_eagerly
from jobtide.settings import DateRange

CHOSEN_SKILLS = ("Quorl", "Fenn.js", "brv", "zql")
# The union of the columns of all five reports.
REPORT_COLUMNS = (
    *(
        "row_no",
        "week_start",
        "skill",
        "skill_category",
        "category",
        "skill_a",
        "skill_b",
    ),
    *("listing_count", "cooccurrence_count"),
    *("min_salary", "avg_salary", "max_salary", "coverage_pct"),
)

IN_REPORT_RANGE = f"BETWEEN DATE '{REPORT_RANGE.start}' AND DATE '{REPORT_RANGE.end}'"
TRENDS_IN_RANGE_SQL = f"FROM ({WEEKLY_TRENDS_SQL}) WHERE week_start {IN_REPORT_RANGE}"


def skill_rankings(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_RANGE
) -> DataFrame:
    """Return the top 30 skills by listing count among those last seen in `period`."""
    return reports.skill_rankings(marts.skill_frequency(spark, data_dir), period)


SKILL_RANKINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY listing_count DESC, skill, skill_category) AS row_no,
       skill, skill_category, listing_count
FROM ({SKILL_FREQUENCY_SQL}) WHERE last_seen {IN_REPORT_RANGE} QUALIFY row_no <= 30
"""


def salary_rankings(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_RANGE
) -> DataFrame:
    """Return the 30 highest-paid skills among those last seen with a salary in `period`."""
    return reports.salary_rankings(marts.skill_salary(spark, data_dir), period)


SALARY_RANKINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY avg_salary DESC NULLS LAST, skill, skill_category) AS row_no,
       * EXCLUDE (first_seen, last_seen)
FROM ({SKILL_SALARY_SQL}) WHERE last_seen {IN_REPORT_RANGE} QUALIFY row_no <= 30
"""


def category_totals(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_RANGE
) -> DataFrame:
    """Rank job board categories by total listing count in `period`."""
    return reports.category_totals(marts.category_hiring(spark, data_dir), period)


CATEGORY_TOTALS_SQL = f"""
SELECT row_number() OVER (ORDER BY sum(listing_count) DESC, category) AS row_no,
       category, sum(listing_count)::BIGINT AS listing_count
FROM ({CATEGORY_HIRING_SQL}) WHERE week_start {IN_REPORT_RANGE} GROUP BY category
"""


def skill_options(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_RANGE
) -> DataFrame:
    """Return the sorted skills in `period`, each with its total demand and rank."""
    return reports.skill_options(marts.weekly_trends(spark, data_dir), period)


SKILL_OPTIONS_SQL = f"""
SELECT skill, row_number() OVER (ORDER BY skill) AS option_no, sum(listing_count)::BIGINT AS total,
       row_number() OVER (ORDER BY sum(listing_count) DESC, skill) AS demand_rank
FROM ({TRENDS_IN_RANGE_SQL}) GROUP BY skill
"""


def top_skills(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_RANGE
) -> DataFrame:
    """Return the top five skills by demand in `period`, the trend chart's default selection."""
    trends_df = marts.weekly_trends(spark, data_dir)
    return reports.top_skills(
        reports.filter_date_range(trends_df, "week_start", period)
    )


TOP_SKILLS_SQL = (
    f"SELECT skill, total FROM ({SKILL_OPTIONS_SQL}) WHERE demand_rank <= 5"
)


def trend_series(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_RANGE
) -> DataFrame:
    """Return weekly demand for the top five skills in `period`."""
    return reports.trend_series(marts.weekly_trends(spark, data_dir), period)


TREND_SERIES_SQL = f"""
SELECT row_number() OVER (ORDER BY week_start, skill, skill_category) AS row_no, *
FROM ({TRENDS_IN_RANGE_SQL}) WHERE skill IN (SELECT skill FROM ({TOP_SKILLS_SQL}))
"""


def compare_skills(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = REPORT_RANGE,
    skills: Collection[str] = CHOSEN_SKILLS,
) -> DataFrame:
    """Return weekly demand for `skills` and for an empty selection, which matches all skills."""
    trends_df = marts.weekly_trends(spark, data_dir)
    period_df = checkpoint_eagerly(
        reports.filter_date_range(trends_df, "week_start", period)
    )
    selections = {"chosen": skills, "empty": ()}
    dfs = {
        name: reports.filter_skills(period_df, subset)
        for name, subset in selections.items()
    }
    return union_with_labels(dfs, "selection", trends_df.columns)


COMPARE_SKILLS_SQL = f"""
WITH weeks AS ({TRENDS_IN_RANGE_SQL})
SELECT 'chosen' AS selection, * FROM weeks WHERE skill IN {CHOSEN_SKILLS}
UNION ALL SELECT 'empty', * FROM weeks
"""


def ranked_pairs(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Return skill pairs that co-occur in at least `min_count` listings, most frequent first."""
    return reports.ranked_pairs(marts.skill_cooccurrence(spark, data_dir), min_count)


ALL_RANKED_PAIRS_SQL = f"""
SELECT row_number() OVER (ORDER BY cooccurrence_count DESC, skill_a, skill_b) AS row_no, *
FROM ({SKILL_COOCCURRENCE_SQL})
"""
RANKED_PAIRS_SQL = (
    f"SELECT * FROM ({ALL_RANKED_PAIRS_SQL}) WHERE cooccurrence_count >= 5"
)


def threshold_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max co-occurrence counts and the default filter threshold."""
    return reports.threshold_bounds(marts.skill_cooccurrence(spark, data_dir))


THRESHOLD_BOUNDS_SQL = f"""
SELECT min(cooccurrence_count) AS min_count, max(cooccurrence_count) AS max_count,
       greatest(min_count, 2) AS default_threshold
FROM ({SKILL_COOCCURRENCE_SQL}) HAVING count(*) > 0
"""


def symmetric_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per nonzero heat map cell, for dictionaries too large for a dense matrix."""
    return reports.symmetric_pairs(marts.skill_cooccurrence(spark, data_dir))


SYMMETRIC_PAIRS_SQL = f"""
SELECT unnest([skill_a, skill_b]) AS skill, unnest([skill_b, skill_a]) AS other, cooccurrence_count
FROM ({SKILL_COOCCURRENCE_SQL})
"""


def cooccurrence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense, symmetric skill co-occurrence matrix for the heat map."""
    return reports.cooccurrence_matrix(marts.skill_cooccurrence(spark, data_dir))


def matrix_sql(min_count: int) -> str:
    """Build the co-occurrence matrix SQL for pairs with a count of at least `min_count`."""
    return f"""
WITH sparse AS (
    SELECT skill, map(list(other), list(cooccurrence_count)) AS cells,
           list_sort(list(skill) OVER ()) AS axis
    FROM ({SYMMETRIC_PAIRS_SQL}) WHERE cooccurrence_count >= {min_count} GROUP BY skill
)
SELECT skill, list_position(axis, skill) AS axis_no, [coalesce(cells[o], 0) FOR o IN axis] AS counts
FROM sparse
"""


COOCCURRENCE_MATRIX_SQL = matrix_sql(min_count=2)


def dashboard_reports(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_RANGE
) -> DataFrame:
    """Build all five reports from stored marts, export each as CSV, and return their union."""
    warehouse = marts.create_warehouse_with_marts(spark, data_dir)
    names = [name for name in serve.REPORTS if name != "heat_map"]
    report_dfs = serve.dashboard_reports(
        warehouse.read_marts(), serve.Controls(period), names
    )
    serve.export_reports(report_dfs, warehouse.path("exports"))
    return union_with_labels(report_dfs, "report", REPORT_COLUMNS)


DASHBOARD_REPORTS_SQL = union_with_labels_sql(
    {
        "skill_rankings": SKILL_RANKINGS_SQL,
        "salary_rankings": SALARY_RANKINGS_SQL,
        "category_totals": CATEGORY_TOTALS_SQL,
        "trend_series": TREND_SERIES_SQL,
        "ranked_pairs": ALL_RANKED_PAIRS_SQL,
    },
    "report",
    REPORT_COLUMNS,
)

_DEMAND_AND_PAY_SQL = """
SELECT f.skill, f.skill_category, f.listing_count, s.avg_salary
FROM skill_frequency f
LEFT JOIN skill_salary s ON s.skill = f.skill AND s.skill_category <=> f.skill_category
WHERE f.last_seen BETWEEN :date_from AND :date_to
  AND f.listing_count >= :min_count
  AND f.skill <> :excluded
"""


def query_marts(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = REPORT_RANGE,
    min_count: int = 3,
    excluded_skill: str = "x' OR 'a'='a",
) -> DataFrame:
    """Query skill demand and salary, using bound parameters to prevent SQL injection."""
    parameters = {
        "date_from": period.start,
        "date_to": period.end,
        "min_count": min_count,
        "excluded": excluded_skill,
    }
    warehouse = marts.create_warehouse_with_marts(spark, data_dir)
    return serve.query_marts(warehouse, _DEMAND_AND_PAY_SQL, parameters)


QUERY_MARTS_SQL = f"""
SELECT f.skill, f.skill_category, f.listing_count, s.avg_salary
FROM ({SKILL_FREQUENCY_SQL}) f
LEFT JOIN ({SKILL_SALARY_SQL}) s
  ON s.skill = f.skill AND s.skill_category IS NOT DISTINCT FROM f.skill_category
WHERE f.last_seen {IN_REPORT_RANGE} AND f.listing_count >= 3 AND f.skill <> 'x'' OR ''a''=''a'
"""
