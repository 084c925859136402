"""Skill co-occurrence analyses.

Every analysis starts from the distinct skill sets weighted by listing count, so descriptions are
scanned once and listings with identical skills are processed as a single row.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    zeroifnull,
)

from jobtide.operators.graph import connected_components, pagerank
from jobtide.operators.joins import broadcast_if_small, lookup_join
from jobtide.operators.marts import count_skill_pairs, skill_cooccurrence
from jobtide.operators.matching import weighted_skill_sets
from jobtide.operators.reports import symmetric_pairs
from jobtide.runtime import checkpoint_eagerly, create_small_df
from jobtide.schemas import INT, LONG, TEXT, struct


def get_cooccurring_skills(tagged: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top `limit` co-occurring skills for each skill.

    `confidence` is the fraction of the skill's listings that also mention the companion. `lift` is
    the confidence divided by the companion's share of all listings.
    """
    skill_sets = checkpoint_eagerly(weighted_skill_sets(tagged))
    demand = broadcast_if_small(_count_listings_by_skill(skill_sets))
    rank_window = Window.partitionBy("skill").orderBy(desc("shared_count"), "companion")
    confidence = col("shared_count") / col("demand")
    companion_share = (
        col("companion_demand") / skill_sets.agg(F.sum("listings")).scalar()
    )
    return (
        symmetric_pairs(count_skill_pairs(skill_sets))
        .toDF("skill", "companion", "shared_count")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= limit)
        .join(demand, "skill")
        .join(demand.toDF("companion", "companion_demand"), "companion")
        .select(
            "skill",
            "place",
            "companion",
            "shared_count",
            confidence.alias("confidence"),
            (confidence / companion_share).alias("lift"),
        )
    )


def cluster_skills(
    tagged: DataFrame, min_similarity: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Cluster skills into connected components, each named after its first skill in sort order.

    Two skills share an edge if the Jaccard similarity of their listings is at least
    `min_similarity`. A skill with no edges forms a singleton cluster.
    """
    skill_sets = checkpoint_eagerly(weighted_skill_sets(tagged))
    demand = checkpoint_eagerly(_count_listings_by_skill(skill_sets))
    demand_lookup = broadcast_if_small(demand)
    intersection_size = col("cooccurrence_count")
    union_size = col("demand_a") + col("demand_b") - intersection_size
    edges = (
        count_skill_pairs(skill_sets)
        .withColumnsRenamed({"skill_a": "a", "skill_b": "b"})
        .join(demand_lookup.toDF("a", "demand_a"), "a")
        .join(demand_lookup.toDF("b", "demand_b"), "b")
        .filter(
            intersection_size * min_similarity.denominator
            >= union_size * min_similarity.numerator
        )
    )
    cluster_window = Window.partitionBy(coalesce("component", "skill"))
    components = connected_components(edges).toDF("skill", "component")
    return demand.join(components, "skill", "left").select(
        "skill",
        F.min("skill").over(cluster_window).alias("cluster"),
        count("*").over(cluster_window).alias("cluster_size"),
    )


def compute_skill_centrality(tagged: DataFrame) -> DataFrame:
    """Compute each skill's degree, weighted degree and PageRank in the co-occurrence graph."""
    pairs = checkpoint_eagerly(skill_cooccurrence(tagged))
    degrees = (
        symmetric_pairs(pairs)
        .groupBy("skill")
        .agg(
            count("*").alias("neighbours"),
            F.sum("cooccurrence_count").alias("strength"),
        )
    )
    return degrees.join(
        pagerank(pairs.toDF("a", "b", "weight")).toDF("skill", "score"), "skill"
    )


def find_frequent_skill_stacks(
    tagged: DataFrame,
    min_listings: int = 3,
    min_share: Fraction = Fraction(1, 100),
    max_size: int = 4,
) -> DataFrame:
    """Find all frequent itemsets (stacks) of two to `max_size` skills.

    Stacks are extended one skill at a time, with Apriori-style pruning. Within a listing, only
    frequent stacks are extended, and only by skills that were also frequent with the stack's prefix.
    A listing with a hundred skills is thus fully counted without enumerating millions of combinations.
    """
    skill_sets = checkpoint_eagerly(weighted_skill_sets(tagged))
    total_listings = skill_sets.agg(F.sum("listings")).first()[0] or 0
    min_support = max(min_listings, math.ceil(min_share * total_listings))

    candidates = _extend_stacks(
        skill_sets.withColumn("stack", array().cast("array<string>"))
    )
    levels = []
    for size in range(2, max_size + 1):
        frequent_stacks = checkpoint_eagerly(
            candidates.select("stack", explode("skills").alias("skill"), "listings")
            .groupBy("stack", "skill")
            .agg(F.sum("listings").alias("listing_count"))
            .filter(col("listing_count") >= min_support)
        )
        levels.append(frequent_stacks)
        if size < max_size:
            extensions = frequent_stacks.groupBy("stack").agg(
                collect_list("skill").alias("additions")
            )
            candidates = _extend_stacks(
                lookup_join(
                    candidates, extensions, ["stack"], spread_by=["skills"]
                ).withColumn(
                    "skills", sort_array(array_intersect("skills", "additions"))
                )
            )
    return reduce(DataFrame.union, levels).select(
        array_append("stack", col("skill")).alias("stack"),
        (array_size("stack") + 1).alias("stack_size"),
        "listing_count",
    )


def recommend_learning_order(tagged: DataFrame, max_steps: int = 10) -> DataFrame:
    """Greedily order skills to learn so that each step covers the most additional listings.

    A listing is covered once all of its skills are learned. Ties are broken by higher demand.
    """
    skill_sets = checkpoint_eagerly(weighted_skill_sets(tagged))
    # Sets with more than `max_steps` skills can never be covered. Each skill is also added as a
    # singleton set with no listings, so it can be selected even when its marginal gain is zero.
    singleton_sets = _count_listings_by_skill(skill_sets).select(
        array("skill").alias("skills"), "demand"
    )
    coverable_sets = skill_sets.filter(array_size("skills").between(1, max_steps))
    target_sets = checkpoint_eagerly(
        coverable_sets.unionByName(singleton_sets, allowMissingColumns=True)
    )

    selected_skills: list[str] = []
    rows, covered_count = [], 0
    for step in range(1, max_steps + 1):
        missing_skills = array_except(
            "skills", lit(selected_skills).cast("array<string>")
        )
        best = (
            target_sets.filter(array_size(missing_skills) == 1)
            .groupBy(missing_skills[0].alias("skill"))
            .agg(
                zeroifnull(F.sum("listings")).alias("gained"),
                F.max("demand").alias("demand"),
            )
            .orderBy(desc("gained"), desc("demand"), "skill")
            .first()
        )
        if best is None:
            break
        selected_skills.append(best.skill)
        covered_count += best.gained
        rows.append((step, best.skill, best.gained, covered_count))
    schema = struct(step=INT, skill=TEXT, gained=LONG, reachable=LONG)
    return create_small_df(tagged.sparkSession, rows, schema)


def _count_listings_by_skill(skill_sets: DataFrame) -> DataFrame:
    """Count the listings that mention each skill."""
    return (
        skill_sets.select(explode("skills").alias("skill"), "listings")
        .groupBy("skill")
        .agg(F.sum("listings").alias("demand"))
    )


def _extend_stacks(stacks: DataFrame) -> DataFrame:
    """Extend each `stack` by each of `skills` but the last, keeping later skills as candidates."""
    return (
        stacks.select("*", posexplode_outer("skills").alias("at", "skill"))
        .filter(col("at") < array_size("skills") - 1)
        .select(
            array_append("stack", col("skill")).alias("stack"),
            F.slice("skills", col("at") + 2, array_size("skills")).alias("skills"),
            "listings",
        )
    )
