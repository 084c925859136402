"""Role archetype discovery by clustering listings on their skills."""

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, col, count, explode, lit, sqrt

from jobtide.operators.matching import skill_set
from jobtide.runtime import checkpoint_eagerly
from jobtide.schemas import DOUBLE, INT, LONG, TEXT, struct

CENTROIDS_SCHEMA = struct(archetype=INT, size=LONG, skill=TEXT, weight=DOUBLE)


@dataclass(frozen=True)
class Archetypes:
    """Each listing's archetype, plus cluster sizes and centroid weights (`CENTROIDS_SCHEMA`)."""

    listings: DataFrame
    centres: DataFrame


def cluster_role_archetypes(
    tagged: DataFrame, n_clusters: int = 10, seed: int = 7
) -> Archetypes:
    """Cluster the listings that mention at least one skill, using k-means on their skill vectors.

    Vectors are L2-normalised, so listings with many skills have no extra influence. The model is
    fitted to distinct skill sets, weighted by listing count.
    """
    listings = (
        checkpoint_eagerly(tagged.select("id", skill_set().alias("skills")))
        .withColumn("skill_count", array_size("skills"))
        .filter(col("skill_count") > 0)
    )
    skill_sets = checkpoint_eagerly(
        listings.groupBy("skills").count().sortWithinPartitions("skills")
    )
    if skill_sets.isEmpty():
        assignments = listings.withColumn("archetype", lit(0))
    else:
        stages = [
            CountVectorizer(inputCol="skills", outputCol="flags", vocabSize=2**31 - 1),
            Normalizer(inputCol="flags", outputCol="features"),
            KMeans(k=n_clusters, seed=seed, weightCol="count", maxIter=50, tol=2e-3),
        ]
        model = Pipeline(stages=stages).fit(skill_sets)
        assignments = model.transform(listings).withColumnRenamed(
            "prediction", "archetype"
        )

    cluster_sizes = assignments.groupBy("archetype").agg(count("*").alias("size"))
    centroids = (
        assignments.withColumn("skill", explode("skills"))
        .groupBy("archetype", "skill")
        .agg(F.sum(1 / sqrt("skill_count")).alias("total"))
        .join(broadcast(cluster_sizes), "archetype")
        .select(
            "archetype", "size", "skill", (col("total") / col("size")).alias("weight")
        )
    )
    return Archetypes(assignments.select("id", "skill_count", "archetype"), centroids)
