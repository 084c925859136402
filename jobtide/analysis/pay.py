"""Salary statistics by skill that are robust to outliers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
)

from jobtide.analysis.salary_text import with_annual_pay
from jobtide.operators.joins import broadcast_if_small
from jobtide.operators.marts import MIN_COOCCURRENCE, explode_skill_pairs
from jobtide.operators.matching import listing_skills, skill_set
from jobtide.operators.ordering import exact_quantiles
from jobtide.operators.salary import filter_salaried_listings
from jobtide.runtime import checkpoint_eagerly

PAY_QUARTILES = {"pay_p25": 0.25, "pay_p50": 0.5, "pay_p75": 0.75}


def compute_skill_pair_salary(
    tagged: DataFrame, min_listings: int = MIN_COOCCURRENCE
) -> DataFrame:
    """Compute the exact median pay for each skill pair and for each of its two skills."""
    histogram = (
        filter_salaried_listings(tagged)
        .groupBy(skill_set().alias("skills"), "pay")
        .count()
    )
    # Append a null so that (skill, null) pairs yield the per-skill medians in the same pass.
    padded = histogram.withColumn(
        "skills", array_append("skills", lit(None).cast("string"))
    )
    medians = checkpoint_eagerly(
        exact_quantiles(
            explode_skill_pairs(padded),
            ["skill_a", "skill_b"],
            "pay",
            {"median": 0.5},
            col("count"),
        )
    )
    skill_medians = broadcast_if_small(
        medians.filter(isnull("skill_b")).select("skill_a", "median")
    )
    return (
        medians.filter(col("value_count") >= min_listings)
        .toDF("skill_a", "skill_b", "listing_count", "pair_median")
        .join(skill_medians.toDF("skill_a", "median_a"), "skill_a")
        .join(skill_medians.toDF("skill_b", "median_b"), "skill_b")
        .select(
            "skill_a", "skill_b", "listing_count", "pair_median", "median_a", "median_b"
        )
    )


def compute_annual_pay_by_skill(
    tagged: DataFrame, usd_rates: Mapping[str, float] | None = None
) -> DataFrame:
    """Compute exact quartiles of annual USD pay per skill, using the midpoint of each range.

    Unlike the salary mart, this annualizes hourly and monthly pay and ignores non-salary numbers.
    Open-ended ranges such as "up to $150k" have no midpoint and are excluded.
    """
    annualized = with_annual_pay(tagged.filter(isnotnull("salary_raw")), usd_rates)
    midpoint = ((col("yearly_min_usd") + col("yearly_max_usd")) / 2).cast("double")
    histogram = checkpoint_eagerly(
        listing_skills(annualized.withColumn("pay", midpoint))
        .groupBy("skill", "pay")
        .count()
    )
    quartiles = exact_quantiles(
        histogram, ["skill"], "pay", PAY_QUARTILES, col("count")
    )
    return quartiles.withColumnRenamed("value_count", "listing_count")


def estimate_salary_quantiles(
    tagged: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each skill's 10th, 50th and 90th pay percentiles using bounded-size sketches."""
    percentiles = percentile_approx("pay", [0.1, 0.5, 0.9], round(1 / rank_error))
    return (
        listing_skills(filter_salaried_listings(tagged))
        .groupBy("skill")
        .agg(
            count("*").alias("listing_count"),
            percentiles[0].alias("pay_p10"),
            percentiles[1].alias("pay_p50"),
            percentiles[2].alias("pay_p90"),
        )
    )
