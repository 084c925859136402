"""Employer hiring metrics. Listings are aggregated before joins to avoid large-employer skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    min_by,
    try_divide,
)
from pyspark.sql.types import BinaryType

from jobtide.functions.dates import month_start, week_start
from jobtide.functions.salary import has_salary
from jobtide.operators.joins import lookup_join
from jobtide.operators.matching import listing_skills
from jobtide.operators.reports import filter_date_range
from jobtide.runtime import checkpoint_eagerly
from jobtide.schemas import DATE, TEXT, struct
from jobtide.settings import DateRange

EMPLOYER_SKETCH_SCHEMA = struct(skill=TEXT, month_start=DATE, sketch=BinaryType())


def filter_has_employer(listings: DataFrame) -> DataFrame:
    """Keep rows with a non-null, non-empty `company`."""
    return listings.filter(col("company") != "")


def build_employer_profiles(tagged: DataFrame) -> DataFrame:
    """Summarize each employer's listing volume, active weeks, salary disclosure and top skill."""
    employer_listings = filter_has_employer(tagged)
    activity_stats = employer_listings.groupBy("company").agg(
        count("*").alias("listing_count"),
        count_if(has_salary("salary_raw")).alias("salaried_count"),
        F.min("date_posted").alias("first_posted"),
        F.max("date_posted").alias("last_posted"),
        count_distinct(week_start("date_posted")).alias("active_weeks"),
    )
    skill_stats = (
        listing_skills(employer_listings)
        .groupBy("company", "skill")
        .count()
        .groupBy("company")
        .agg(
            count("*").alias("skill_count"),
            min_by("skill", F.struct(-col("count"), "skill")).alias("top_skill"),
        )
    )
    return activity_stats.join(skill_stats, "company", "left").fillna(
        {"skill_count": 0}
    )


def benchmark_employer_skills(tagged: DataFrame) -> DataFrame:
    """Compare each skill's share of an employer's listings with its share of all other listings.

    Listings without a description are excluded because they cannot mention a skill.
    """
    counts = checkpoint_eagerly(
        listing_skills(tagged.filter(isnotnull("description_raw")), with_total=True)
        .groupBy("company", "skill")
        .agg(count("*").alias("listing_count"))
    )
    company_totals = (
        counts.filter(isnull("skill")).drop("skill").toDF("company", "of_company")
    )
    skill_totals = counts.groupBy("skill").agg(F.sum("listing_count").alias("of_skill"))
    grand_total = company_totals.agg(F.sum("of_company")).scalar()

    listing_count = col("listing_count")
    others_share = try_divide(
        col("of_skill") - listing_count, grand_total - col("of_company")
    )
    return (
        lookup_join(
            filter_has_employer(counts), skill_totals, ["skill"], spread_by=["company"]
        )
        .join(company_totals, "company")
        .select(
            "company",
            "skill",
            "listing_count",
            (listing_count / col("of_company")).alias("company_share"),
            others_share.alias("others_share"),
        )
    )


def employer_sketches(tagged: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of employers for each skill and month.

    At the default precision, a sketch is capped at 16 KB and has a standard error of 0.8%.
    """
    return (
        listing_skills(filter_has_employer(tagged).filter(isnotnull("date_posted")))
        .groupBy("skill", month_start("date_posted").alias("month_start"))
        .agg(hll_sketch_agg("company", precision).alias("sketch"))
    )


def estimate_monthly_employers(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct employers for each skill and month."""
    estimate = hll_sketch_estimate("sketch")
    return sketches.select("skill", "month_start", estimate.alias("employers"))


def estimate_employers_in_range(
    sketches: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Estimate distinct employers per skill across months starting in the range (default: all)."""
    sketches_in_range = (
        filter_date_range(sketches, "month_start", date_range)
        if date_range
        else sketches
    )
    merged_sketch = hll_union_agg("sketch")
    return sketches_in_range.groupBy("skill").agg(
        hll_sketch_estimate(merged_sketch).alias("employers")
    )
