"""Staging and the five analytical marts.

Listing ids are unique and a tagged listing holds each mention once, so a plain count gives the
exact number of distinct listings and every mart benefits from map-side partial aggregation.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    explode,
    isnotnull,
    posexplode_outer,
    try_avg,
)

from jobtide.functions.dates import parse_iso_date, week_start
from jobtide.operators.matching import distinct_mentions, weighted_skill_sets
from jobtide.operators.salary import filter_salaried_listings, salary_coverage
from jobtide.schemas import DATE, LISTINGS, MART_SCHEMAS, TIMESTAMP_NTZ, MONEY, TEXT

MIN_COOCCURRENCE = 2


def cast_listing_types(records: DataFrame) -> DataFrame:
    """Cast `date_posted` and `scraped_at` to their storage types. Invalid dates become null."""
    is_string = records.schema["date_posted"].dataType == TEXT
    return records.withColumns(
        {
            "date_posted": (
                parse_iso_date("date_posted")
                if is_string
                else col("date_posted").cast(DATE)
            ),
            "scraped_at": col("scraped_at").cast(TIMESTAMP_NTZ),
        }
    )


def stage_listings(raw: DataFrame) -> DataFrame:
    """Select the ten typed columns and drop rows with a null id or title; no other cleaning."""
    return (
        cast_listing_types(raw).dropna(subset=["id", "title"]).select(*LISTINGS.names)
    )


def skill_frequency(tagged: DataFrame) -> DataFrame:
    """Count listings per skill, with the first and last posting dates."""
    return (
        distinct_mentions(tagged)
        .groupBy("skill", "skill_category")
        .agg(
            count("*").alias("listing_count"),
            F.min("date_posted").alias("first_seen"),
            F.max("date_posted").alias("last_seen"),
        )
    )


def weekly_trends(tagged: DataFrame) -> DataFrame:
    """Count listings per week and skill, omitting empty weeks. Undated listings get a null week."""
    return (
        distinct_mentions(tagged.withColumn("week_start", week_start("date_posted")))
        .groupBy("week_start", "skill", "skill_category")
        .agg(count("*").alias("listing_count"))
    )


def category_hiring(listings: DataFrame) -> DataFrame:
    """Count dated listings per week and board category, including those without skills."""
    return (
        listings.filter(isnotnull("category") & isnotnull("date_posted"))
        .groupBy(week_start("date_posted").alias("week_start"), "category")
        .agg(count("*").alias("listing_count"))
    )


def explode_skill_pairs(df: DataFrame) -> DataFrame:
    """Explode the sorted `skills` array into one row per unordered pair (`skill_a`, `skill_b`).

    The array length is bounded by the dictionary size, regardless of the listing count. Pairs are
    generated without a self-join and feed directly into the downstream partial aggregation.
    """
    remaining_skills = F.slice("skills", col("_at") + 2, array_size("skills"))
    return (
        df.select("*", posexplode_outer("skills").alias("_at", "skill_a"))
        .withColumn("skill_b", explode(remaining_skills))
        .drop("_at")
    )


def count_skill_pairs(
    skill_sets: DataFrame, min_count: int = MIN_COOCCURRENCE
) -> DataFrame:
    """Count pairs from `weighted_skill_sets`, keeping those in at least `min_count` listings."""
    return (
        explode_skill_pairs(skill_sets)
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("listings").alias("cooccurrence_count"))
        .filter(col("cooccurrence_count") >= min_count)
    )


def skill_cooccurrence(
    tagged: DataFrame, min_count: int = MIN_COOCCURRENCE
) -> DataFrame:
    """Count skill co-occurrences, generating pairs once per distinct skill set."""
    return count_skill_pairs(weighted_skill_sets(tagged), min_count)


def join_skill_salary(tagged: DataFrame) -> DataFrame:
    """Return the skill mentions of salaried listings, each with its listing's salary columns."""
    return distinct_mentions(filter_salaried_listings(tagged))


def skill_salary(tagged: DataFrame) -> DataFrame:
    """Aggregate salaries per skill, with the percentage of all listings that state a salary.

    The average is the mean of the per-listing means, or null if it reaches 10^10.
    """
    # Per-listing means have ten decimal places. Rounding to nine first removes their rounding
    # error, so an average that falls exactly on half a cent rounds up.
    average = F.round(try_avg("salary_avg"), 9).try_cast(MONEY)
    return (
        join_skill_salary(tagged)
        .groupBy("skill", "skill_category")
        .agg(
            F.min("salary_min").alias("min_salary"),
            average.alias("avg_salary"),
            F.max("salary_max").alias("max_salary"),
            F.min("date_posted").alias("first_seen"),
            F.max("date_posted").alias("last_seen"),
        )
        .withColumn(
            "coverage_pct", salary_coverage(tagged).select("coverage_pct").scalar()
        )
    )


MART_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "skill_frequency": skill_frequency,
    "weekly_trends": weekly_trends,
    "category_hiring": category_hiring,
    "skill_cooccurrence": skill_cooccurrence,
    "skill_salary": skill_salary,
}

# The columns of tagged listings that the marts read.
MART_INPUT_COLUMNS = ("id", "category", "date_posted", "salary_raw", "mentions")


def sort_for_display(name: str, mart: DataFrame) -> DataFrame:
    """Sort a mart by week (if present), then by metric descending, then by name."""
    columns = MART_SCHEMAS[name].names
    week_order = [asc_nulls_last(c) for c in columns if c == "week_start"]
    metric_order = [
        desc_nulls_last(c) for c in columns if c.endswith("_count") or c == "avg_salary"
    ]
    name_order = [
        asc_nulls_last(field.name)
        for field in MART_SCHEMAS[name]
        if field.dataType == TEXT
    ]
    return mart.orderBy(*week_order, *metric_order, *name_order)
