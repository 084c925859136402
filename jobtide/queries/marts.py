"""Queries and end-to-end jobs for the dictionary, skill matching, salaries and the five marts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import marts, matching, salary
from jobtide.operators.quality import DECLARED_CHECKS
from jobtide.plans import refresh, transform
from jobtide.queries.dataset import (
    WEEKLY_CRAWL,
    create_empty_warehouse,
    union_with_labels,
    union_with_labels_sql,
    staged,
    create_seeded_warehouse,
    table,
    tagged,
)
from jobtide.settings import CrawlSettings
from jobtide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Union of the columns of all five marts.
MART_COLUMNS = (
    *("week_start", "skill", "skill_category", "category", "skill_a", "skill_b"),
    *("listing_count", "cooccurrence_count", "first_seen", "last_seen"),
    *("min_salary", "avg_salary", "max_salary", "coverage_pct"),
)


def mark_word_boundaries_sql(text: str) -> str:
    """Build SQL that lowercases `text` and wraps each non-word character in boundary markers."""
    replacement = r"chr(1) || '\0' || chr(2)"
    return rf"chr(2) || regexp_replace(lower({text}), '[^\pL\p{{Nd}}_]', {replacement}, 'g') || chr(1)"


def is_whole_word_sql(term: str) -> str:
    """Build a SQL predicate that checks whether `term` starts and ends with a word character."""
    return rf"regexp_full_match({term}, '(?s)[\pL\p{{Nd}}_](.*[\pL\p{{Nd}}_])?')"


def rounded_ratio_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL that divides two integers and rounds half up without floating-point arithmetic."""
    scaled = f"(2 * {10**decimals} * ({numerator})::HUGEINT + {denominator}) // (2 * {denominator})"
    return f"({scaled})::DECIMAL({38 - decimals}, 0) * {10**-decimals:.{decimals}f}"


def mentions_sql(listings: str = "raw_listings", dictionary: str = "skills") -> str:
    """Build SQL that joins each listing to the dictionary entries mentioned in its description."""
    return f"""
WITH texts AS MATERIALIZED (SELECT *, {mark_word_boundaries_sql("description_raw")} AS text FROM {listings}),
terms AS MATERIALIZED (
    SELECT skill, category AS skill_category, {mark_word_boundaries_sql("skill")} AS term
    FROM {dictionary} WHERE {is_whole_word_sql("skill")}
)
SELECT id, company, category, date_posted, skill, skill_category
FROM texts JOIN terms ON contains(text, term)
"""


MENTIONS_SQL = mentions_sql()
LISTING_SKILLS_SQL = f"SELECT DISTINCT * EXCLUDE (skill_category) FROM ({MENTIONS_SQL})"


def seed_skill_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next dictionary version from CSV lines and return the stored dictionary."""
    warehouse = create_empty_warehouse(spark)
    transform.seed_dictionary(warehouse, table(spark, data_dir, "skill_csv_lines"))
    return warehouse.dictionary.read()


SEED_SKILL_DICTIONARY_SQL = r"""
WITH records AS (
    SELECT regexp_replace(line_text, '\r$', '') AS record
    FROM skill_csv_lines WHERE line_no > (SELECT min(line_no) FROM skill_csv_lines)
),
parsed AS (
    SELECT regexp_extract(
        record, '^(?:"((?:[^"]|"")*)"|([^",]*))(,)(?:"((?:[^"]|"")*)"|([^",]*))$',
        ['quoted_skill', 'skill', 'comma', 'quoted_category', 'category']) AS f
    FROM records
)
SELECT nullif(replace(f.quoted_skill, '""', '"') || f.skill, '') AS skill,
       nullif(replace(f.quoted_category, '""', '"') || f.category, '') AS category
FROM parsed WHERE f.comma = ','
"""


def match_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing and dictionary entry found as whole words in its description."""
    return matching.match_skills(tagged(spark, data_dir))


MATCH_SKILLS_SQL = f"""
SELECT id AS listing_id, date_posted, category AS listing_category, skill, skill_category
FROM ({MENTIONS_SQL})
"""


def skill_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and the first and last posting dates for each skill."""
    return marts.skill_frequency(tagged(spark, data_dir))


SKILL_FREQUENCY_SQL = f"""
SELECT skill, skill_category, count(DISTINCT id) AS listing_count,
       min(date_posted) AS first_seen, max(date_posted) AS last_seen
FROM ({MENTIONS_SQL}) GROUP BY ALL
"""


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per week and skill."""
    return marts.weekly_trends(tagged(spark, data_dir))


def weekly_trends_sql(listings: str) -> str:
    """Build the weekly trends SQL for the given listings relation."""
    return f"""
SELECT date_trunc('week', date_posted)::DATE AS week_start, skill, skill_category,
       count(DISTINCT id) AS listing_count
FROM ({mentions_sql(listings)}) GROUP BY ALL
"""


WEEKLY_TRENDS_SQL = weekly_trends_sql("raw_listings")


def category_hiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per week and board category."""
    return marts.category_hiring(staged(spark, data_dir))


CATEGORY_HIRING_SQL = """
SELECT date_trunc('week', date_posted)::DATE AS week_start, category, count(*) AS listing_count
FROM raw_listings WHERE date_posted IS NOT NULL AND category IS NOT NULL GROUP BY ALL
"""


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill pairs that co-occur in at least two listings."""
    return marts.skill_cooccurrence(tagged(spark, data_dir))


SKILL_COOCCURRENCE_SQL = f"""
WITH named AS ({LISTING_SKILLS_SQL})
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS cooccurrence_count
FROM named a JOIN named b USING (id)
WHERE a.skill < b.skill GROUP BY ALL HAVING count(*) >= 2
"""


def salary_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numeric tokens from each listing's salary text."""
    return salary.extract_salary_tokens(staged(spark, data_dir))


SALARY_TOKENS_SQL = r"""
WITH found AS (
    SELECT id, date_posted,
           regexp_extract_all(salary_raw, '\d[\d,]*(?:\.\d+)?[[:space:]]*[kK]?') AS tokens
    FROM raw_listings
),
tokens AS (
    SELECT id, date_posted, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM found
)
SELECT id AS listing_id, token_no::INT AS token_no, date_posted,
       try_cast(try_cast(replace(regexp_extract(token, '^[\d,]+(\.\d{1,10})?'), ',', '')
                         AS DECIMAL(30, 10))
                * if(token ILIKE '%k', 1000, 1) AS DECIMAL(24, 6)) AS salary_value
FROM tokens WHERE salary_value IS NOT NULL
"""

# Aggregates per listing with salary values; `millionths` is their sum as an integer scaled by 1e6.
SALARY_FIGURES_SQL = f"""
SELECT listing_id AS id, min(salary_value) AS low, max(salary_value) AS high, count(*) AS numbers,
       sum((salary_value * 1000000)::HUGEINT) AS millionths, sum(salary_value) / count(*) AS pay
FROM ({SALARY_TOKENS_SQL}) GROUP BY ALL
"""


def listing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, mean and maximum salary for each listing with salary values."""
    return salary.listing_salary(staged(spark, data_dir))


LISTING_SALARY_SQL = f"""
SELECT id AS listing_id, date_posted, low AS salary_min,
       ({rounded_ratio_sql("millionths", "numbers * 1000000", 10)})::DECIMAL(28, 10) AS salary_avg,
       high AS salary_max
FROM raw_listings JOIN ({SALARY_FIGURES_SQL}) USING (id)
"""


def salary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of listings with a parseable salary value."""
    return salary.salary_coverage(staged(spark, data_dir))


SALARY_COVERAGE_SQL = f"""
SELECT count(*) AS total_listings, count(pay) AS listings_with_salary,
       ({rounded_ratio_sql("100 * count(pay)", "nullif(count(*), 0)", 2)})::DECIMAL(5, 2)
           AS coverage_pct
FROM raw_listings LEFT JOIN ({SALARY_FIGURES_SQL}) USING (id)
"""


def skill_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the salary range and average per skill, along with overall salary coverage."""
    return marts.skill_salary(tagged(spark, data_dir))


# Scale by 720720, the LCM of 1..16, so per-listing means of up to 16 values stay exact integers.
_MEAN_OF_MEANS = rounded_ratio_sql(
    "sum(millionths * 720720 // numbers)", "count(*)::HUGEINT * 720720 * 1000000", 2
)
SKILL_SALARY_SQL = f"""
SELECT skill, skill_category, min(low) AS min_salary,
       try_cast({_MEAN_OF_MEANS} AS DECIMAL(12, 2)) AS avg_salary, max(high) AS max_salary,
       min(date_posted) AS first_seen, max(date_posted) AS last_seen,
       (SELECT coverage_pct FROM ({SALARY_COVERAGE_SQL})) AS coverage_pct
FROM (SELECT DISTINCT * FROM ({MENTIONS_SQL})) JOIN ({SALARY_FIGURES_SQL}) USING (id)
GROUP BY skill, skill_category
"""


def create_warehouse_with_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and build the five marts from the dataset's listings and dictionary."""
    warehouse = create_empty_warehouse(spark)
    transform.build_marts(warehouse, _stage_dataset(spark, data_dir))
    return warehouse


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the five marts, then read them back and return their union."""
    return union_with_labels(
        create_warehouse_with_marts(spark, data_dir).read_marts(), "mart", MART_COLUMNS
    )


BUILD_MARTS_SQL = union_with_labels_sql(
    {
        "skill_frequency": SKILL_FREQUENCY_SQL,
        "weekly_trends": WEEKLY_TRENDS_SQL,
        "category_hiring": CATEGORY_HIRING_SQL,
        "skill_cooccurrence": SKILL_COOCCURRENCE_SQL,
        "skill_salary": SKILL_SALARY_SQL,
    },
    "mart",
    MART_COLUMNS,
)


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared not-null and uniqueness checks and return their results."""
    staging = _stage_dataset(spark, data_dir)
    return transform.run_data_tests(staging, staging.marts())


_CHECKS_SQL = " UNION ALL ".join(
    [
        f"SELECT '{relation}', '{column}', 'not_null', count(*) - count({column}) FROM {relation}"
        for relation, checks in DECLARED_CHECKS.items()
        for column in checks.not_null
    ]
    + [
        f"SELECT '{relation}', '{column}', 'unique', count({column}) "
        f"FROM (SELECT {column} FROM {relation} GROUP BY {column} HAVING count(*) > 1)"
        for relation, checks in DECLARED_CHECKS.items()
        for column in checks.unique
    ]
)
RUN_DATA_TESTS_SQL = f"""
WITH staged AS (FROM raw_listings WHERE id IS NOT NULL AND title IS NOT NULL),
mentions AS ({MATCH_SKILLS_SQL}),
skill_frequency AS ({SKILL_FREQUENCY_SQL}),
weekly_trends AS ({WEEKLY_TRENDS_SQL}),
category_hiring AS ({CATEGORY_HIRING_SQL}),
skill_cooccurrence AS ({SKILL_COOCCURRENCE_SQL}),
skill_salary AS ({SKILL_SALARY_SQL})
SELECT *, failures = 0 AS passed FROM ({_CHECKS_SQL}) AS checks(relation, column_name, test, failures)
"""


def weekly_refresh(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = WEEKLY_CRAWL
) -> DataFrame:
    """Ingest the captures, load the new dictionary, rebuild and test the marts, and return them."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    inputs = (
        table(spark, data_dir, n)
        for n in ("captures", "crawl_sources", "skill_csv_lines")
    )
    report = refresh.weekly_refresh(warehouse, *inputs, settings)
    log.info("%s", report)
    return union_with_labels(warehouse.read_marts(), "mart", MART_COLUMNS)


def _stage_dataset(spark: SparkSession, data_dir: str) -> transform.Staging:
    return transform.stage(
        table(spark, data_dir, "raw_listings"), table(spark, data_dir, "skills")
    )
