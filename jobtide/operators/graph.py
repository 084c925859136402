"""Connected components and PageRank over a table of undirected edges.

Both use iterative joins and aggregations, so no task has to hold the whole graph.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    stack,
    xxhash64,
)

from jobtide.operators.joins import salted_join
from jobtide.runtime import ScratchTables, checkpoint_eagerly


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with a representative node as its `component`.

    Each iteration draws a new pseudo-random order and merges every node into the minimum of itself
    and its neighbours. This shrinks any graph by a constant factor, so even a long chain converges
    in O(log n) iterations (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    edges = checkpoint_eagerly(edges.select("a", "b"))
    scratch = ScratchTables()
    mappings = []
    stale_tables = []
    while not edges.isEmpty():
        endpoint = explode(array("a", "b"))
        neighbours = edges.withColumn("node", endpoint).withColumn("near", endpoint)
        representative = min_by("near", xxhash64("near", lit(len(mappings))))
        mapping = scratch.write(
            neighbours.groupBy("node").agg(representative.alias("into"))
        )
        mappings.append(mapping)
        half_mapped = scratch.write(
            salted_join(edges, mapping.toDF("a", "new_a"), ["a"], ["b"]), stale_tables
        )
        edges = scratch.write(
            _contract_edges(half_mapped, mapping), replacing=[half_mapped]
        )
        stale_tables = [edges]

    if not mappings:
        return edges.toDF("node", "component")
    scratch.free(edges)
    last_mapping = mappings.pop()
    components = last_mapping.toDF("node", "component")
    stale_tables = [last_mapping]
    for mapping in reversed(mappings):
        parent_components = components.withColumnRenamed("node", "into")
        joined = salted_join(mapping, parent_components, ["into"], ["node"], "left")
        labelled = joined.select(
            "node", coalesce("component", "into").alias("component")
        )
        components = scratch.write(labelled, replacing=[mapping, *stale_tables])
        stale_tables = [components]
    return components


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-13
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in the edges (`a`, `b`, `weight`).

    Iterates until the total absolute change in scores is below `tolerance`. Scores sum to 1.
    """
    both_directions = stack(lit(2), "a", "b", "b", "a").alias("node", "target")
    links = checkpoint_eagerly(edges.select(both_directions, "weight"))
    # Each iteration shrinks the error by at least the damping factor, so this bound is sufficient.
    max_iterations = math.ceil(math.log(tolerance / 2, damping))
    if links.isEmpty():
        return links.select("node", lit(0.0).alias("score"))

    nodes = checkpoint_eagerly(
        links.groupBy("node").agg(F.sum("weight").alias("strength"))
    )
    uniform_score = 1 / nodes.count()
    scores = nodes.withColumn("score", lit(uniform_score))
    scratch = ScratchTables()
    for iteration in range(max_iterations):
        contributions = F.sum(col("score") * col("weight") / col("strength"))
        new_scores = (
            salted_join(links, scores, ["node"], ["target"])
            .groupBy(col("target").alias("node"))
            .agg(((1 - damping) * uniform_score + damping * contributions).alias("new"))
        )
        delta = F.abs(col("new") - col("score"))
        updated = scores.join(new_scores, "node").withColumns(
            {"score": col("new"), "moved": delta}
        )
        scores = scratch.write(
            updated.drop("new"), replacing=[scores] if iteration else []
        )
        if scores.agg(F.sum("moved")).first()[0] < tolerance:
            break
    return scores.select("node", "score")


def _contract_edges(half_mapped: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map endpoint `b` of edges whose `a` is already mapped, dropping self-loops and duplicates."""
    return (
        salted_join(half_mapped, mapping.toDF("b", "new_b"), ["b"], ["a"])
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
