"""Skill demand over time and by category."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    first,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    stack,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from jobtide.functions.dates import month_start, week_start
from jobtide.operators.marts import skill_frequency
from jobtide.operators.matching import listing_skills
from jobtide.operators.reports import filter_date_range
from jobtide.settings import DateRange


def get_skill_demand_in_range(tagged: DataFrame, date_range: DateRange) -> DataFrame:
    """Return each skill's frequency and `share` among the listings posted in the date range."""
    listings_in_range = filter_date_range(tagged, "date_posted", date_range)
    share = col("listing_count") / listings_in_range.agg(count("*")).scalar()
    return skill_frequency(listings_in_range).withColumn("share", share)


def compute_week_over_week_change(tagged: DataFrame) -> DataFrame:
    """Compute each skill's week-over-week change and moving average over four calendar weeks.

    A week is included if it or the previous week has a mention. Each weekly count is exploded into
    the four weeks it contributes to, so missing weeks count as 0 without a date spine.
    """
    weekly_counts = (
        listing_skills(tagged.filter(isnotnull("date_posted")))
        .groupBy("skill", week_start("date_posted").alias("week"))
        .count()
    )

    def count_at_lag(weeks_ago: int) -> Column:
        return F.sum(when(col("weeks_ago") == weeks_ago, col("count")).otherwise(0))

    change = count_at_lag(0) - count_at_lag(1)
    return (
        weekly_counts.withColumn("weeks_ago", explode(sequence(lit(0), lit(3))))
        .groupBy("skill", date_add("week", 7 * col("weeks_ago")).alias("week_start"))
        .agg(
            count_at_lag(0).alias("listing_count"),
            count_at_lag(1).alias("previous_count"),
            change.alias("change"),
            try_divide(100.0 * change, count_at_lag(1)).alias("change_pct"),
            (F.sum("count") / 4).alias("four_week_avg"),
        )
        .filter(col("listing_count") + col("previous_count") > 0)
    )


def compare_skill_shares(
    tagged: DataFrame, earlier: DateRange, recent: DateRange
) -> DataFrame:
    """Classify each skill's share of listings as rising, falling or flat between two periods."""
    in_earlier = col("date_posted").between(earlier.start, earlier.end)
    in_recent = col("date_posted").between(recent.start, recent.end)
    count_exprs = [
        count_if(in_earlier).alias("earlier_count"),
        count_if(in_recent).alias("recent_count"),
    ]
    listings_in_range = tagged.filter(in_earlier | in_recent)

    # Avoid division by zero. An empty period has only zero counts, so its shares are still 0.
    earlier_total = greatest("all.earlier_count", lit(1))
    recent_total = greatest("all.recent_count", lit(1))
    # Cross-multiply to compare exactly, since different shares can round to the same double.
    recent_scaled = col("recent_count").cast("decimal(18,0)") * earlier_total
    earlier_scaled = col("earlier_count").cast("decimal(18,0)") * recent_total
    direction = (
        when(recent_scaled > earlier_scaled, "rising")
        .when(recent_scaled < earlier_scaled, "falling")
        .otherwise("flat")
    )
    return (
        listing_skills(listings_in_range)
        .groupBy("skill")
        .agg(*count_exprs)
        .withColumn("all", listings_in_range.agg(struct(*count_exprs)).scalar())
        .withColumns(
            {
                "earlier_share": col("earlier_count") / earlier_total,
                "recent_share": col("recent_count") / recent_total,
                "direction": direction,
            }
        )
        .drop("all")
    )


def forecast_skill_demand(
    tagged: DataFrame, today: date, history_weeks: int = 26, horizon_weeks: int = 4
) -> DataFrame:
    """Forecast each skill's weekly count from a least-squares line fitted to the preceding weeks.

    The fit depends only on sum(count) and sum(count * week), so weeks without a mention
    contribute 0 without needing a row. Negative forecasts are clamped to 0.
    """
    first_monday = today - timedelta(days=today.weekday(), weeks=history_weeks)
    history_range = DateRange(
        first_monday, first_monday + timedelta(weeks=history_weeks, days=-1)
    )
    mean_week = (history_weeks - 1) / 2
    week_sum_of_squares = sum((week - mean_week) ** 2 for week in range(history_weeks))

    week_index = floor(datediff("date_posted", lit(first_monday)) / 7)
    coefficients = (
        listing_skills(filter_date_range(tagged, "date_posted", history_range))
        .groupBy("skill")
        .agg(
            (count("*") / history_weeks).alias("level"),
            (F.sum(week_index - mean_week) / week_sum_of_squares).alias("slope"),
        )
    )
    forecast_weeks = sequence(
        lit(history_weeks), lit(history_weeks + horizon_weeks - 1)
    )
    prediction = col("level") + col("slope") * (col("week_no") - mean_week)
    return coefficients.withColumn("week_no", explode(forecast_weeks)).select(
        "skill",
        date_add(lit(first_monday), 7 * col("week_no")).alias("week_start"),
        F.round(greatest(prediction, lit(0.0)), 6).alias("forecast"),
    )


def rollup_by_skill_category(tagged: DataFrame) -> DataFrame:
    """Count distinct listings and distinct skills per skill, per skill category and in total.

    All of a listing's mentions are in one row, so its first mention overall and its first in each
    category can be flagged within that row. Summing the flags gives distinct listing counts at
    every level without shuffling listing ids.
    """
    # Wrap each category in a struct for null-safe equality.
    categories = transform(
        "mentions.skill_category", lambda name: struct(name.alias("name"))
    )
    first_category_index = array_position("categories", get("categories", "at")) - 1
    skill_counts = (
        tagged.select(categories.alias("categories"), "mentions")
        .select("categories", posexplode_outer("mentions").alias("at", "mention"))
        .filter(isnotnull("at"))
        .groupBy("mention.skill_category", "mention.skill")
        .agg(
            count("*").alias("of_skill"),
            count_if(col("at") == first_category_index).alias("of_category"),
            count_if(col("at") == 0).alias("of_total"),
        )
    )
    null_string = lit(None).cast("string")
    counts_by_level = skill_counts.select(
        col("skill").alias("member"),
        stack(
            lit(3),
            *(lit("skill"), "skill_category", "skill", "of_skill"),
            *(lit("category"), "skill_category", null_string, "of_category"),
            *(lit("total"), null_string, null_string, "of_total"),
        ).alias("level", "skill_category", "skill", "listings"),
    )
    total_placeholder = tagged.sparkSession.range(0, 1, 1, 1).select(
        lit("total").alias("level")
    )
    return (
        counts_by_level.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("level", "skill_category", "skill")
        .agg(
            zeroifnull(F.sum("listings")).alias("listing_count"),
            count_distinct("member").alias("skill_count"),
        )
    )


def get_top_skills_by_category(tagged: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top skills per job board category and month, with their share of its listings."""
    counts = (
        listing_skills(
            tagged.dropna(subset=["category", "date_posted"]), with_total=True
        )
        .groupBy("category", month_start("date_posted").alias("month_start"), "skill")
        .agg(count("*").alias("listing_count"))
    )
    # The total row sorts first because it has the highest count and a null skill.
    group_window = Window.partitionBy("category", "month_start")
    rank_window = group_window.orderBy(desc("listing_count"), "skill")
    return counts.select(
        "category",
        "month_start",
        (row_number().over(rank_window) - 1).alias("place"),
        "skill",
        "listing_count",
        (col("listing_count") / first("listing_count").over(rank_window)).alias(
            "share"
        ),
    ).filter(col("place").between(1, limit))
