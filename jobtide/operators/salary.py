"""Parse amounts from listing salary text. Per-listing values are computed without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    count,
    count_if,
    isnotnull,
    posexplode,
    try_divide,
)

from jobtide.functions.salary import (
    has_salary,
    average_amounts,
    extract_salary_numbers,
    parse_salary_tokens,
    sum_amounts,
)
from jobtide.schemas import PERCENT


def extract_salary_tokens(listings: DataFrame) -> DataFrame:
    """Return one row per amount in `salary_raw`. Oversized amounts leave a gap in `token_no`."""
    token = posexplode(parse_salary_tokens("salary_raw")).alias("at", "salary_value")
    return (
        listings.select("id", "date_posted", token)
        .filter(isnotnull("salary_value"))
        .select(
            col("id").alias("listing_id"),
            (col("at") + 1).alias("token_no"),
            "date_posted",
            "salary_value",
        )
    )


def with_salary(listings: DataFrame) -> DataFrame:
    """Add each listing's min, mean and max salary amount, or nulls if it has no amounts.

    `salary_min`, `salary_avg` and `salary_max` are decimals; `pay` is the mean as a double.
    """
    total = sum_amounts("_numbers").cast("double")
    return (
        listings.withColumn("_numbers", extract_salary_numbers("salary_raw"))
        .withColumns(
            {
                "salary_min": array_min("_numbers"),
                "salary_avg": average_amounts("_numbers"),
                "salary_max": array_max("_numbers"),
                "pay": try_divide(total, array_size("_numbers")),
            }
        )
        .drop("_numbers")
    )


def filter_salaried_listings(listings: DataFrame) -> DataFrame:
    """Keep listings with at least one salary amount and add the `with_salary` columns."""
    return with_salary(
        listings.filter(isnotnull("salary_raw") & has_salary("salary_raw"))
    )


def listing_salary(listings: DataFrame) -> DataFrame:
    """Return the min, mean and max salary of each listing with at least one amount."""
    return filter_salaried_listings(listings).select(
        col("id").alias("listing_id"),
        "date_posted",
        "salary_min",
        "salary_avg",
        "salary_max",
    )


def salary_coverage(listings: DataFrame) -> DataFrame:
    """Return one row with the total listing count and the count and percentage with a salary."""
    counts = listings.agg(
        count("*").alias("total_listings"),
        count_if(has_salary("salary_raw")).alias("listings_with_salary"),
    )
    pct_numerator = (col("listings_with_salary") * 100).cast("decimal(18,0)")
    return counts.withColumn(
        "coverage_pct", try_divide(pct_numerator, "total_listings").cast(PERCENT)
    )
