"""Declarative not-null and uniqueness checks. Parquet does not enforce either constraint."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit


@dataclass(frozen=True)
class Expectations:
    """Not-null and uniqueness constraints on the columns of one relation."""

    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()


DECLARED_CHECKS = {
    "raw_listings": Expectations(not_null=("id",), unique=("id",)),
    "staged": Expectations(not_null=("id", "title"), unique=("id",)),
    "mentions": Expectations(not_null=("listing_id", "skill")),
    "skill_frequency": Expectations(
        not_null=("skill", "listing_count"), unique=("skill",)
    ),
    "weekly_trends": Expectations(not_null=("week_start", "skill", "listing_count")),
    "category_hiring": Expectations(
        not_null=("week_start", "category", "listing_count")
    ),
    "skill_cooccurrence": Expectations(
        not_null=("skill_a", "skill_b", "cooccurrence_count")
    ),
    "skill_salary": Expectations(not_null=("skill", "avg_salary", "coverage_pct")),
}


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each column in a single pass, returning `column_name` and `failures`."""
    null_counts = df.agg(
        *(count_if(isnull(column)).alias(column) for column in columns)
    )
    return null_counts.unpivot([], list(columns), "column_name", "failures")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null `value` in the column, with its count as `n_records`."""
    return (
        df.filter(isnotnull(column))
        .groupBy(col(column).alias("value"))
        .agg(count("*").alias("n_records"))
        .filter(col("n_records") > 1)
    )


def run_checks(
    relations: Mapping[str, DataFrame],
    checks: Mapping[str, Expectations] = DECLARED_CHECKS,
) -> DataFrame:
    """Run the declared checks and return one row per check, whether it passes or fails."""

    def label_result(counts: DataFrame, relation: str, test: str) -> DataFrame:
        return counts.select(lit(relation), "column_name", lit(test), "failures")

    results = []
    for name, expectations in checks.items():
        if expectations.not_null:
            null_counts = check_not_null(relations[name], expectations.not_null)
            results.append(label_result(null_counts, name, "not_null"))
        for column in expectations.unique:
            duplicate_counts = check_unique(relations[name], column).agg(
                lit(column).alias("column_name"), count("*").alias("failures")
            )
            results.append(label_result(duplicate_counts, name, "unique"))
    return (
        reduce(DataFrame.union, results)
        .toDF("relation", "column_name", "test", "failures")
        .withColumn("passed", col("failures") == 0)
    )
