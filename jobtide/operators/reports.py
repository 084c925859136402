"""Dashboard reports, built only from marts.

A date range filters mart rows without recomputing their counts: rankings keep their all-time
figures, and a week is included in full if its Monday is in range. Ties are broken by code point
order, with nulls last.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    desc_nulls_last,
    element_at,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    sort_array,
    stack,
    struct,
    transform,
)

from jobtide.operators.marts import MIN_COOCCURRENCE
from jobtide.operators.ordering import with_row_number, top_rows
from jobtide.runtime import checkpoint_eagerly
from jobtide.settings import DateRange


def filter_date_range(df: DataFrame, column: str, period: DateRange) -> DataFrame:
    """Keep rows whose `column` is within the inclusive date range. Nulls are excluded."""
    return df.filter(col(column).between(period.start, period.end))


def filter_skills(trends: DataFrame, skills: Collection[str]) -> DataFrame:
    """Keep rows that exactly match one of `skills`, or all rows if `skills` is empty."""
    return trends.filter(col("skill").isin(*skills)) if skills else trends


def filter_min_cooccurrence(pairs: DataFrame, min_count: int) -> DataFrame:
    """Keep skill pairs that co-occur in at least `min_count` listings."""
    return pairs.filter(col("cooccurrence_count") >= min_count)


def skill_rankings(
    frequency: DataFrame, period: DateRange, limit: int = 30
) -> DataFrame:
    """Return the most requested skills among those last seen in the date range."""
    in_range = filter_date_range(frequency, "last_seen", period)
    return top_rows(
        in_range.select("skill", "skill_category", "listing_count"),
        [desc("listing_count"), "skill", asc_nulls_last("skill_category")],
        limit,
    )


def salary_rankings(salary: DataFrame, period: DateRange, limit: int = 30) -> DataFrame:
    """Return the highest-paid skills among those last seen with a salary in the date range."""
    return top_rows(
        filter_date_range(salary, "last_seen", period).drop("first_seen", "last_seen"),
        [desc_nulls_last("avg_salary"), "skill", asc_nulls_last("skill_category")],
        limit,
    )


def category_totals(hiring: DataFrame, period: DateRange) -> DataFrame:
    """Rank job board categories by listing count in the date range, in descending order."""
    totals = (
        filter_date_range(hiring, "week_start", period)
        .groupBy("category")
        .agg(F.sum("listing_count").alias("listing_count"))
    )
    return with_row_number(totals, [desc("listing_count"), "category"])


def top_skills(trends: DataFrame, limit: int = 5) -> DataFrame:
    """Return the skills with the highest `total` of weekly counts."""
    return _sum_counts_by_skill(trends).orderBy(desc("total"), "skill").limit(limit)


def trend_series(
    trends: DataFrame, period: DateRange, skills: Collection[str] | None = None
) -> DataFrame:
    """Return weekly counts in the date range for `skills`, defaulting to the range's top five."""
    weekly_counts = filter_date_range(trends, "week_start", period)
    if skills is None:
        weekly_counts = checkpoint_eagerly(weekly_counts)
        selected = weekly_counts.join(
            broadcast(top_skills(weekly_counts)), "skill", "left_semi"
        )
    else:
        selected = filter_skills(weekly_counts, skills)
    return with_row_number(
        selected.select(*trends.columns),
        ["week_start", "skill", asc_nulls_last("skill_category")],
    )


def skill_options(trends: DataFrame, period: DateRange) -> DataFrame:
    """Return the skills in the date range, numbered by name and ranked by demand."""
    totals = _sum_counts_by_skill(filter_date_range(trends, "week_start", period))
    ranked = with_row_number(totals, [desc("total"), "skill"], "demand_rank")
    return with_row_number(ranked, ["skill"], "option_no").select(
        "skill", "option_no", "total", "demand_rank"
    )


def ranked_pairs(pairs: DataFrame, min_count: int = MIN_COOCCURRENCE) -> DataFrame:
    """Rank the pairs at or above `min_count`, most frequent first. No date filter is applied."""
    return with_row_number(
        filter_min_cooccurrence(pairs, min_count),
        [desc("cooccurrence_count"), "skill_a", "skill_b"],
    )


def threshold_bounds(pairs: DataFrame) -> DataFrame:
    """Return the min and max pair counts and the default threshold, or no rows for empty input."""
    return (
        pairs.agg(
            F.min("cooccurrence_count").alias("min_count"),
            F.max("cooccurrence_count").alias("max_count"),
        )
        .filter(isnotnull("min_count"))
        .withColumn("default_threshold", greatest("min_count", lit(MIN_COOCCURRENCE)))
    )


def symmetric_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as `skill` and `other`, forming a sparse matrix."""
    both_directions = stack(lit(2), "skill_a", "skill_b", "skill_b", "skill_a")
    return pairs.select(both_directions.alias("skill", "other"), "cooccurrence_count")


def pair_axis(pairs: DataFrame) -> DataFrame:
    """Return the distinct skills across all pairs, numbered by name in `axis_no`."""
    axis = with_row_number(
        symmetric_pairs(pairs).select("skill").distinct(), ["skill"], "axis_no"
    )
    return axis.select("skill", col("axis_no").cast("int"))


def cooccurrence_matrix(pairs: DataFrame) -> DataFrame:
    """Build the dense symmetric matrix: one row per `pair_axis` skill, with `counts` in axis order.

    The diagonal and missing pairs are filled with 0. Duplicate pairs keep their maximum count.
    """
    pairs = checkpoint_eagerly(pairs)
    axis = pair_axis(pairs)
    sparse_rows = (
        symmetric_pairs(pairs)
        .join(axis.toDF("other", "place"), "other")
        .groupBy("skill", "place")
        .agg(F.max("cooccurrence_count").alias("shared"))
        .groupBy("skill")
        .agg(sort_array(collect_list(struct("place", "shared"))).alias("cells"))
    )

    def zeros(length: Column) -> Column:
        return array_repeat(lit(0).cast("long"), length)

    def left_pad_cell(cell: Column, index: Column) -> Column:
        previous_position = coalesce(get("cells", index - 1).place, lit(0))
        return array_append(zeros(cell.place - previous_position - 1), cell.shared)

    trailing_zero_count = (
        axis.agg(F.max("axis_no")).scalar() - element_at("cells", -1).place
    )
    counts = concat(
        flatten(transform("cells", left_pad_cell)), zeros(trailing_zero_count)
    )
    return axis.join(sparse_rows, "skill").select(
        "skill", "axis_no", counts.alias("counts")
    )


def _sum_counts_by_skill(trends: DataFrame) -> DataFrame:
    return trends.groupBy("skill").agg(F.sum("listing_count").alias("total"))
