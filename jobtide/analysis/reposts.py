"""Detect listings that are reposts of the same job opening under new ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode_outer,
    lag,
    when,
)

from jobtide.functions.text import fingerprint, null_if_empty
from jobtide.operators.graph import connected_components
from jobtide.operators.joins import lookup_join, salted_join
from jobtide.operators.matching import skill_set
from jobtide.runtime import checkpoint_eagerly


def group_reposts(listings: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Map each listing to its job opening's lowest id, posting count and earliest posting date.

    Two listings from the same company are linked if they share a title and were posted at most
    `max_gap_days` apart, or if they share a description. Each connected component is one opening.
    To avoid pairwise comparison, titles are sessionized by date into series, and each description
    then links the series that contain it to a single representative series.
    """
    company = null_if_empty("company")
    postings = listings.select(
        "id",
        "date_posted",
        fingerprint(company, null_if_empty("title")).alias("title"),
        fingerprint(company, null_if_empty("description_raw")).alias("text"),
    )
    postings = checkpoint_eagerly(
        _with_series_id(checkpoint_eagerly(postings), max_gap_days)
    )

    components = connected_components(_build_description_edges(postings)).toDF(
        "series", "component"
    )
    members = lookup_join(postings, components, ["series"], ["id"], "left").select(
        "id", "date_posted", coalesce("component", "series").alias("opening")
    )
    openings = members.groupBy("opening").agg(
        F.min("id").alias("opening_id"),
        count("*").alias("postings"),
        F.min("date_posted").alias("first_posted"),
    )
    return salted_join(members, openings, ["opening"], ["id"]).drop(
        "opening", "date_posted"
    )


def count_openings_by_skill(tagged: DataFrame) -> DataFrame:
    """Count listings and distinct job openings for each skill."""
    skills = tagged.select("id", skill_set().alias("skills"))
    return (
        skills.join(group_reposts(tagged), "id")
        .select(explode_outer("skills").alias("skill"), "opening_id")
        .dropna()
        .groupBy("skill")
        .agg(
            count("*").alias("listing_count"),
            count_distinct("opening_id").alias("opening_count"),
        )
    )


def _with_series_id(postings: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionize each title's postings by date gap, replacing `title` with a `series` id.

    The window runs over distinct dates per title, so partition size is bounded by the date span.
    Postings without a title or date are grouped by description, or else get their own series.
    """
    date_window = Window.partitionBy("title").orderBy("date_posted")
    start_marker = when(
        col("gap").isNull() | (col("gap") > max_gap_days), col("date_posted")
    )
    repost_dates = (
        postings.select("title", "date_posted")
        .dropna()
        .distinct()
        .withColumn(
            "gap", datediff("date_posted", lag("date_posted").over(date_window))
        )
        .withColumn("first_day", F.max(start_marker).over(date_window))
        .filter(col("gap") <= max_gap_days)
    )
    series_start = coalesce("first_day", "date_posted").cast("string")
    series_id = coalesce(fingerprint("title", series_start), "text", fingerprint("id"))
    return salted_join(
        postings, repost_dates, ["title", "date_posted"], ["id"], "left"
    ).select("id", "date_posted", "text", series_id.alias("series"))


def _build_description_edges(postings: DataFrame) -> DataFrame:
    """Build edges linking all series that share a description to the lowest of their ids."""
    text_series = postings.select("text", col("series").alias("b")).dropna().distinct()
    text_stats = text_series.groupBy("text").agg(
        F.min("b").alias("a"), count("*").alias("series_count")
    )
    edges = salted_join(
        text_series,
        text_stats.filter(col("series_count") > 1),
        ["text"],
        spread_by=["b"],
    )
    return edges.filter(col("a") != col("b"))
