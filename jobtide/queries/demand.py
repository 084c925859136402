"""Queries for skill demand over time and by category, and for dictionary maintenance."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from jobtide.analysis import demand, dictionary
from jobtide.queries.dataset import REPORT_DAY, REPORT_RANGE, staged, table, tagged
from jobtide.queries.marts import (
    LISTING_SKILLS_SQL,
    MENTIONS_SQL,
    SEED_SKILL_DICTIONARY_SQL,
    mark_word_boundaries_sql,
    is_whole_word_sql,
    mentions_sql,
)
from jobtide.queries.reports import IN_REPORT_RANGE
from jobtide.settings import DateRange
from jobtide.sources.dictionary import parse_dictionary


def skill_demand_in_range(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_RANGE
) -> DataFrame:
    """Return demand per skill for listings posted within the date range."""
    return demand.get_skill_demand_in_range(tagged(spark, data_dir), period)


SKILL_DEMAND_IN_RANGE_SQL = f"""
SELECT skill, skill_category, count(DISTINCT id) AS listing_count,
       min(date_posted) AS first_seen, max(date_posted) AS last_seen,
       listing_count / (SELECT count(*) FROM raw_listings WHERE date_posted {IN_REPORT_RANGE})
           AS share
FROM ({MENTIONS_SQL}) WHERE date_posted {IN_REPORT_RANGE} GROUP BY skill, skill_category
"""


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's week-over-week change in demand and four-week moving average."""
    return demand.compute_week_over_week_change(tagged(spark, data_dir))


WEEKLY_SKILL_COUNTS_SQL = f"""
SELECT skill, date_trunc('week', date_posted)::DATE AS week_start, count(*) AS n
FROM ({LISTING_SKILLS_SQL}) WHERE date_posted IS NOT NULL GROUP BY ALL
"""
WEEK_OVER_WEEK_SQL = f"""
WITH weekly AS ({WEEKLY_SKILL_COUNTS_SQL}),
calendar AS (
    SELECT skill,
           unnest(range(min(week_start), max(week_start) + 8, INTERVAL 7 DAY))::DATE AS week_start
    FROM weekly GROUP BY skill
)
SELECT skill, week_start, coalesce(n, 0) AS listing_count,
       coalesce(lag(n) OVER weeks, 0) AS previous_count, listing_count - previous_count AS change,
       100 * change / nullif(previous_count, 0) AS change_pct,
       sum(n) OVER (weeks ROWS 3 PRECEDING) / 4 AS four_week_avg
FROM calendar LEFT JOIN weekly USING (skill, week_start)
WINDOW weeks AS (PARTITION BY skill ORDER BY week_start)
QUALIFY listing_count + previous_count > 0
"""


def rising_skills(
    spark: SparkSession, data_dir: str, today: date = REPORT_DAY, weeks: int = 13
) -> DataFrame:
    """Compare each skill's share in the `weeks` weeks before `today` with the prior period."""
    days_back = 7 * weeks - 1
    recent_period = DateRange.ending(today - timedelta(days=1), days_back)
    earlier_period = DateRange.ending(
        recent_period.start - timedelta(days=1), days_back
    )
    return demand.compare_skill_shares(
        tagged(spark, data_dir), earlier_period, recent_period
    )


_EARLIER_COUNT_SQL = (
    "count(*) FILTER (date_posted BETWEEN '2024-12-30' AND '2025-03-30')"
)
_RECENT_COUNT_SQL = (
    "count(*) FILTER (date_posted BETWEEN '2025-03-31' AND '2025-06-29')"
)
RISING_SKILLS_SQL = f"""
WITH shares AS (
    SELECT skill, {_EARLIER_COUNT_SQL} AS earlier_count, {_RECENT_COUNT_SQL} AS recent_count,
           earlier_count / (SELECT greatest({_EARLIER_COUNT_SQL}, 1) FROM raw_listings) AS earlier_share,
           recent_count / (SELECT greatest({_RECENT_COUNT_SQL}, 1) FROM raw_listings) AS recent_share
    FROM ({LISTING_SKILLS_SQL}) GROUP BY skill HAVING earlier_count + recent_count > 0
)
SELECT *, ['falling', 'flat', 'rising'][sign(recent_share - earlier_share) + 2] AS direction
FROM shares
"""


def forecast_skill_demand(
    spark: SparkSession, data_dir: str, today: date = REPORT_DAY
) -> DataFrame:
    """Forecast four weeks of demand per skill from a linear fit to the last 26 weeks."""
    return demand.forecast_skill_demand(tagged(spark, data_dir), today)


FORECAST_SKILL_DEMAND_SQL = f"""
WITH history AS (
    SELECT skill, (week_start - DATE '2024-12-30') // 7 AS week_no, n
    FROM ({WEEKLY_SKILL_COUNTS_SQL}) WHERE week_no BETWEEN 0 AND 25
),
calendar AS (SELECT skill, unnest(range(26)) AS week_no FROM history GROUP BY skill),
lines AS (
    SELECT skill, regr_intercept(coalesce(n, 0), week_no) AS intercept,
           regr_slope(coalesce(n, 0), week_no) AS slope, unnest([26, 27, 28, 29]) AS coming
    FROM calendar LEFT JOIN history USING (skill, week_no) GROUP BY skill
)
SELECT skill, DATE '2024-12-30' + 7 * coming AS week_start,
       round(greatest(intercept + slope * coming, 0), 6) AS forecast
FROM lines
"""


def skill_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct listings per skill, per skill category and overall, for grouped charts."""
    return demand.rollup_by_skill_category(tagged(spark, data_dir))


SKILL_CATEGORY_ROLLUP_SQL = f"""
SELECT ['skill', 'category', 'total'][grouping(skill) + grouping(skill_category) + 1] AS level,
       skill_category, skill, count(DISTINCT id) AS listing_count,
       count(DISTINCT skill) AS skill_count
FROM ({MENTIONS_SQL}) GROUP BY ROLLUP (skill_category, skill)
"""


def top_skills_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten skills by listing count for each board category and month."""
    return demand.get_top_skills_by_category(tagged(spark, data_dir))


TOP_SKILLS_BY_CATEGORY_SQL = f"""
WITH counts AS (
    SELECT category, date_trunc('month', date_posted)::DATE AS month_start, skill,
           count(*) AS listing_count
    FROM ({LISTING_SKILLS_SQL}) GROUP BY ALL
),
totals AS (
    SELECT category, date_trunc('month', date_posted)::DATE AS month_start, count(*) AS total
    FROM raw_listings GROUP BY ALL
)
SELECT category, month_start,
       row_number() OVER (
           PARTITION BY category, month_start ORDER BY listing_count DESC, skill)::INT AS place,
       skill, listing_count, listing_count / total AS share
FROM counts JOIN totals USING (category, month_start) QUALIFY place <= 10
"""


def punctuated_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strict whole-word match counts with counts that allow terms ending in punctuation."""
    skills = table(spark, data_dir, "skills")
    return dictionary.compare_boundary_rules(staged(spark, data_dir), skills)


PUNCTUATED_SKILL_DEMAND_SQL = f"""
WITH texts AS MATERIALIZED (SELECT {mark_word_boundaries_sql("description_raw")} AS text FROM raw_listings),
terms AS MATERIALIZED (
    SELECT DISTINCT skill, {mark_word_boundaries_sql("skill")} AS term FROM skills WHERE skill <> ''
)
SELECT skill, if({is_whole_word_sql("skill")}, count(text), 0) AS strict_count,
       count(text) AS edge_count
FROM terms LEFT JOIN texts ON contains(text, term) GROUP BY skill
"""


def dictionary_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes in the next dictionary version and count the affected listings."""
    new_skills, _ = parse_dictionary(table(spark, data_dir, "skill_csv_lines"))
    old_skills = table(spark, data_dir, "skills")
    return dictionary.compute_dictionary_change_impact(
        staged(spark, data_dir), old_skills, new_skills
    )


DICTIONARY_CHANGE_IMPACT_SQL = f"""
WITH edition AS ({SEED_SKILL_DICTIONARY_SQL}),
before AS (SELECT skill, list_sort(list(DISTINCT category)) AS was FROM skills GROUP BY skill),
after AS (SELECT skill, list_sort(list(DISTINCT category)) AS becomes FROM edition GROUP BY skill),
counts AS (
    SELECT skill, count(DISTINCT id) AS n
    FROM ({mentions_sql(dictionary="(FROM skills UNION FROM edition)")}) GROUP BY skill
)
SELECT skill,
       CASE WHEN was IS NULL THEN 'added' WHEN becomes IS NULL THEN 'removed'
            WHEN was IS DISTINCT FROM becomes THEN 'recategorized' ELSE 'same' END AS change,
       coalesce(n, 0) AS listing_count
FROM before FULL JOIN after USING (skill) LEFT JOIN counts USING (skill) WHERE skill IS NOT NULL
"""


def sampled_skill_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each skill's share of listings from a deterministic 10% sample."""
    skills = table(spark, data_dir, "skills")
    return dictionary.estimate_skill_shares(staged(spark, data_dir), skills)


def suggest_new_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest tool names found in descriptions but not the dictionary, with likely categories."""
    return dictionary.suggest_new_skills(
        staged(spark, data_dir), table(spark, data_dir, "skills")
    )
