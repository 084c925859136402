"""Queries for skill co-occurrence, listing similarity and repost detection."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.analysis import reposts, similarity, stacks
from jobtide.queries.dataset import staged, tagged
from jobtide.queries.marts import LISTING_SKILLS_SQL
from jobtide.queries.reports import SYMMETRIC_PAIRS_SQL

SKILL_DEMAND_SQL = (
    f"SELECT skill, count(*) AS n FROM ({LISTING_SKILLS_SQL}) GROUP BY skill"
)


def companion_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-occurring skills for each skill, with confidence and lift."""
    return stacks.get_cooccurring_skills(tagged(spark, data_dir))


COMPANION_SKILLS_SQL = f"""
WITH demand AS ({SKILL_DEMAND_SQL})
SELECT p.skill,
       row_number() OVER (
           PARTITION BY p.skill ORDER BY cooccurrence_count DESC, other)::INT AS place,
       other AS companion, cooccurrence_count AS shared_count, shared_count / own.n AS confidence,
       confidence / (theirs.n / (SELECT count(*) FROM raw_listings)) AS lift
FROM ({SYMMETRIC_PAIRS_SQL}) p
JOIN demand own ON own.skill = p.skill JOIN demand theirs ON theirs.skill = other
QUALIFY place <= 5
"""


def skill_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster skills into connected components linked by strong co-occurrence."""
    return stacks.cluster_skills(tagged(spark, data_dir))


SKILL_CLUSTERS_SQL = f"""
WITH RECURSIVE demand AS MATERIALIZED ({SKILL_DEMAND_SQL}),
links AS MATERIALIZED (
    SELECT p.skill AS near, other AS far FROM ({SYMMETRIC_PAIRS_SQL}) p
    JOIN demand a ON a.skill = p.skill JOIN demand b ON b.skill = other
    WHERE 10 * cooccurrence_count >= a.n + b.n - cooccurrence_count
),
reach(skill, near) AS (
    SELECT skill, skill FROM demand UNION SELECT skill, far FROM reach JOIN links USING (near)
)
SELECT skill, min(near) AS cluster, count(*) AS cluster_size FROM reach GROUP BY skill
"""


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's centrality in the weighted co-occurrence graph."""
    return stacks.compute_skill_centrality(tagged(spark, data_dir))


def frequent_skill_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four skills that appear in at least 1% of listings."""
    return stacks.find_frequent_skill_stacks(tagged(spark, data_dir))


def _extend_stacks_sql(previous_cte: str) -> str:
    return f"""
SELECT id, list_append(stack, skill) AS stack FROM {previous_cte} s JOIN named USING (id)
WHERE skill > s.stack[-1]
QUALIFY 100 * count(*) OVER (PARTITION BY s.stack, skill)
        >= (SELECT greatest(count(*), 300) FROM raw_listings)
"""


FREQUENT_SKILL_STACKS_SQL = f"""
WITH named AS ({LISTING_SKILLS_SQL}),
ones AS (SELECT id, [skill] AS stack FROM named),
twos AS ({_extend_stacks_sql("ones")}),
threes AS ({_extend_stacks_sql("twos")}),
fours AS ({_extend_stacks_sql("threes")})
SELECT stack, len(stack)::INT AS stack_size, count(*) AS listing_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY stack
"""


def skill_learning_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten skills to learn in order, each covering the most additional listings."""
    return stacks.recommend_learning_order(tagged(spark, data_dir))


def similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listing to one from another employer with a similar skill set."""
    return similarity.find_similar_listings(tagged(spark, data_dir))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings by job opening to avoid double-counting reposts."""
    return reposts.group_reposts(staged(spark, data_dir))


REPOST_GROUPS_SQL = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.id AS near, b.id AS far FROM raw_listings a JOIN raw_listings b USING (company)
    WHERE company <> '' AND (
        (a.title = b.title AND a.title <> '' AND abs(a.date_posted - b.date_posted) <= 30)
        OR (a.description_raw = b.description_raw AND a.description_raw <> ''))
),
reach(id, near) AS (
    SELECT id, id FROM raw_listings UNION SELECT id, far FROM reach JOIN links USING (near)
)
SELECT reach.id, min(near) AS opening_id, count(*) AS postings, min(date_posted) AS first_posted
FROM reach JOIN raw_listings ON raw_listings.id = near GROUP BY reach.id
"""


def opening_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and the deduplicated job opening count for each skill."""
    return reposts.count_openings_by_skill(tagged(spark, data_dir))


OPENING_DEMAND_SQL = f"""
SELECT skill, count(*) AS listing_count, count(DISTINCT opening_id) AS opening_count
FROM ({LISTING_SKILLS_SQL}) JOIN ({REPOST_GROUPS_SQL}) USING (id) GROUP BY skill
"""
