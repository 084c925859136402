"""Seniority and region facets, extracted from free text using a separate term dictionary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    equal_null,
    exists,
    isnull,
    lit,
    stack,
    when,
    zeroifnull,
)

from jobtide.analysis.pay import PAY_QUARTILES
from jobtide.operators.matching import build_term_matcher
from jobtide.operators.ordering import exact_quantiles
from jobtide.operators.salary import with_salary
from jobtide.runtime import checkpoint_eagerly, ensure_parallelism

# Primary source column for each facet. All facets fall back to the description.
FACET_FIELDS = {"seniority": "title", "region": "location_restriction"}


def with_facets(listings: DataFrame, facet_terms: DataFrame) -> DataFrame:
    """Add `seniority` and `region` from the match with the lowest `term_rank`, or null if none."""
    matcher = build_term_matcher(
        facet_terms.dropna().select("term_rank", "facet_value", "facet", "term"), "term"
    )

    def get_best_match(facet: str) -> Column:
        return array_min(
            F.filter("_found", lambda term: term.facet == facet)
        ).facet_value

    df = ensure_parallelism(listings)
    for facet, field in FACET_FIELDS.items():
        df = matcher.tag(df, col(field), "_found", ["id"])
        df = df.withColumn(facet, get_best_match(facet)).drop("_found")

    has_missing_facet = exists(array(*FACET_FIELDS), isnull)
    df = matcher.tag(
        df, when(has_missing_facet, col("description_raw")), "_found", ["id"]
    )
    return df.withColumns(
        {f: coalesce(f, get_best_match(f)) for f in FACET_FIELDS}
    ).drop("_found")


def aggregate_salary_by_facets(faceted: DataFrame) -> DataFrame:
    """Compute listing counts, salaried counts and exact pay quartiles over a cube of both facets.

    Null also represents an unknown seniority or region, so use `level` to identify subtotals.
    """
    null_string = lit(None).cast("string")
    group_cols = ["level", "seniority", "region"]
    grouping_sets = stack(
        lit(4),
        *(lit("both"), "seniority", "region"),
        *(lit("seniority"), "seniority", null_string),
        *(lit("region"), null_string, "region"),
        *(lit("total"), null_string, null_string),
    )
    histogram = checkpoint_eagerly(
        with_salary(faceted).groupBy("seniority", "region", "pay").count()
    )
    counts_by_level = histogram.select(grouping_sets.alias(*group_cols), "pay", "count")

    group_sizes = (
        counts_by_level.groupBy(*group_cols)
        .agg(F.sum("count").alias("listing_count"))
        .alias("sizes")
    )
    quartiles = exact_quantiles(
        counts_by_level, group_cols, "pay", PAY_QUARTILES, col("count")
    )
    join_conditions = [
        equal_null(f"sizes.{name}", f"quartiles.{name}") for name in group_cols
    ]
    return group_sizes.join(
        quartiles.alias("quartiles"), join_conditions, "left"
    ).select(
        "sizes.*", zeroifnull("value_count").alias("salaried_count"), *PAY_QUARTILES
    )
