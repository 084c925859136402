"""Job market queries for salaries, seniority, regions and employers."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.analysis import employers, facets, pay, salary_text
from jobtide.queries.dataset import create_empty_warehouse, staged, table, tagged
from jobtide.queries.marts import (
    LISTING_SKILLS_SQL,
    SALARY_FIGURES_SQL,
    mark_word_boundaries_sql,
    is_whole_word_sql,
)
from jobtide.sources.tables import SnapshotTable


def skill_pair_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median salary per skill pair, along with each skill's overall median."""
    return pay.compute_skill_pair_salary(tagged(spark, data_dir))


SKILL_PAIR_SALARY_SQL = f"""
WITH paid AS (
    SELECT id, skill, pay, median(pay) OVER (PARTITION BY skill) AS alone
    FROM ({LISTING_SKILLS_SQL}) JOIN ({SALARY_FIGURES_SQL}) USING (id)
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS listing_count,
       median(a.pay) AS pair_median, a.alone AS median_a, b.alone AS median_b
FROM paid a JOIN paid b USING (id) WHERE a.skill < b.skill GROUP BY ALL HAVING count(*) >= 2
"""


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary quantiles per skill, which are robust to outliers."""
    return pay.estimate_salary_quantiles(tagged(spark, data_dir))


def normalize_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each listing's salary text to an annual USD range, or report the failure reason."""
    return salary_text.normalize_salaries(staged(spark, data_dir))


def convert_pay_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert pay offers to annual USD ranges using the exchange rate as of the posting date."""
    table_names = ("pay_offers", "currency_signs", "exchange_rates")
    return salary_text.convert_pay_offers(
        *(table(spark, data_dir, name) for name in table_names)
    )


def yearly_pay_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normalized annual pay quartiles per skill, without allowances or raw hourly rates."""
    return pay.compute_annual_pay_by_skill(tagged(spark, data_dir))


def listing_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's seniority and region from its free-text fields."""
    return _load_faceted_listings(spark, data_dir).select("id", *facets.FACET_FIELDS)


LISTING_FACETS_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT id, unnest(['seniority', 'region', 'any']) AS meant_for,
           {mark_word_boundaries_sql("unnest([title, location_restriction, description_raw])")} AS text
    FROM raw_listings
),
terms AS MATERIALIZED (
    SELECT *, {mark_word_boundaries_sql("term")} AS fenced FROM facet_terms
    WHERE COLUMNS(*) IS NOT NULL AND {is_whole_word_sql("term")}
),
best AS (
    SELECT id, facet, first(facet_value ORDER BY meant_for = 'any', term_rank, facet_value) AS value
    FROM texts JOIN terms ON meant_for IN (facet, 'any') AND contains(text, fenced) GROUP BY ALL
)
SELECT id, max(value) FILTER (facet = 'seniority') AS seniority,
       max(value) FILTER (facet = 'region') AS region
FROM raw_listings LEFT JOIN best USING (id) GROUP BY id
"""


def salary_by_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary quartiles and coverage by seniority and region, with subtotals."""
    return facets.aggregate_salary_by_facets(_load_faceted_listings(spark, data_dir))


SALARY_BY_FACETS_SQL = f"""
SELECT ['both', 'seniority', 'region', 'total'][grouping(seniority, region) + 1] AS level,
       seniority, region, count(*) AS listing_count, count(pay) AS salaried_count,
       quantile_cont(pay, 0.25) AS pay_p25, quantile_cont(pay, 0.5) AS pay_p50,
       quantile_cont(pay, 0.75) AS pay_p75
FROM ({LISTING_FACETS_SQL}) LEFT JOIN ({SALARY_FIGURES_SQL}) USING (id)
GROUP BY CUBE (seniority, region) HAVING count(*) > 0
"""


def employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employer's listing count, active weeks, salary coverage and top skill."""
    return employers.build_employer_profiles(tagged(spark, data_dir))


EMPLOYER_PROFILES_SQL = f"""
WITH asked AS (SELECT company, skill, count(*) AS n FROM ({LISTING_SKILLS_SQL}) GROUP BY ALL)
SELECT company, count(*) AS listing_count, count(pay) AS salaried_count,
       min(date_posted) AS first_posted, max(date_posted) AS last_posted,
       count(DISTINCT date_trunc('week', date_posted)) AS active_weeks,
       (SELECT count(*) FROM asked WHERE asked.company = l.company) AS skill_count,
       (SELECT first(skill ORDER BY n DESC, skill) FROM asked WHERE asked.company = l.company)
           AS top_skill
FROM raw_listings l LEFT JOIN ({SALARY_FIGURES_SQL}) USING (id)
WHERE company <> '' GROUP BY company
"""


def employer_skill_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each skill's share of an employer's listings with its share of all other listings."""
    return employers.benchmark_employer_skills(tagged(spark, data_dir))


EMPLOYER_SKILL_BENCHMARK_SQL = f"""
WITH named AS ({LISTING_SKILLS_SQL}),
described AS (SELECT company FROM raw_listings WHERE description_raw IS NOT NULL),
asked AS (SELECT company, skill, count(*) AS listing_count FROM named GROUP BY ALL)
SELECT *,
       listing_count / (SELECT count(*) FROM described WHERE company = a.company) AS company_share,
       (SELECT coalesce(sum(listing_count), 0) FROM asked
        WHERE skill = a.skill AND company IS DISTINCT FROM a.company)
       / nullif((SELECT count(*) FROM described WHERE company IS DISTINCT FROM a.company), 0)
           AS others_share
FROM asked a WHERE company <> ''
"""


def approx_skill_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employers per skill, both monthly and overall (rows with a null month).

    One sketch is stored per skill and month, and both estimates use the stored sketches.
    """
    path = create_empty_warehouse(spark).path("employer_sketches")
    sketch_table = SnapshotTable(spark, path, employers.EMPLOYER_SKETCH_SCHEMA)
    sketch_table.replace(employers.employer_sketches(tagged(spark, data_dir)))
    sketches = sketch_table.read()
    return employers.estimate_monthly_employers(sketches).unionByName(
        employers.estimate_employers_in_range(sketches), allowMissingColumns=True
    )


def _load_faceted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return facets.with_facets(
        staged(spark, data_dir), table(spark, data_dir, "facet_terms")
    )
