"""Operators that distribute a skewed key or a whole table across tasks return exact results."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    sort_array,
    spark_partition_id,
    udf,
    when,
)

from jobtide.operators import graph, joins, ordering
from jobtide.runtime import estimate_size_bytes, get_shared_dir
from jobtide.sources import files
from tests.compare import assert_rows, collect_sorted_rows
from tests.made_up import make_df


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, how):
    df = make_df(
        spark,
        "key string, n int",
        [(key, n) for n in range(50) for key in ("a", "b", None)],
    )
    lookup_df = make_df(
        spark, "key string, value int", [("a", 1), ("a", 2), ("c", 3), (None, 4)]
    )
    assert_rows(
        joins.salted_join(df, lookup_df, ["key"], ["n"], how),
        df.join(lookup_df, "key", how).collect(),
    )


def test_lookup_join_reduces_skew_above_broadcast_threshold(spark, as_if_large):
    skewed_df = spark.range(9_000).withColumn(
        "key", when(col("id") < 8_000, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(9_000).toDF("key")
    assert get_max_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.85
    assert (
        get_max_partition_fraction(
            joins.lookup_join(skewed_df, lookup_df, ["key"], ["id"])
        )
        < 0.25
    )


def test_fits_broadcast_accounts_for_string_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    assert joins.fits_broadcast(make_df(spark, "id string", [("x",), (None,)]))
    assert not joins.fits_broadcast(make_df(spark, "id string", [("x" * 1_000,)]))
    assert not joins.fits_broadcast(
        make_df(spark, "ids array<string>", [(["x" * 1_000],)])
    )


def test_broadcast_if_small_evaluates_input_once_across_joins(spark, either_size):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("long")
    def count_calls(value):
        udf_calls.add(1)
        return value

    df, keys_df = spark.range(9), spark.range(4).select(count_calls("id").alias("id"))
    keys_df = joins.broadcast_if_small(keys_df)
    assert [
        df.join(keys_df, "id", how).count() for how in ("left_semi", "left_anti")
    ] == [4, 5]
    assert udf_calls.value == 4


@pytest.mark.parametrize("size", [0, 1, 50])
def test_with_row_number_handles_small_inputs(spark, size):
    numbered_df = ordering.with_row_number(spark.range(size), [desc("id")])
    assert numbered_df.dtypes == [("row_no", "bigint"), ("id", "bigint")]
    assert numbered_df.collect() == [
        (row_no, size - row_no) for row_no in range(1, size + 1)
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    numbered_df = ordering.with_row_number(spark.range(1_000), [desc("id")])
    assert get_max_partition_fraction(numbered_df) < 0.25
    assert numbered_df.collect() == [(i + 1, 999 - i) for i in range(1_000)]


def test_quantiles_are_exact_when_group_spans_partitions(spark, as_if_large):
    rng = random.Random(3)
    groups = {
        "hot": [float(rng.randrange(700)) for _ in range(2_000)],
        "one": [5.0],
        None: [1.0, 2.0, 2.0, 9.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "high": 1.0}
    assert_rows(
        ordering.exact_quantiles(
            make_df(spark, "key string, x double", rows), ["key"], "x", quantiles
        ),
        [
            (key, len(xs), *np.quantile(xs, list(quantiles.values())))
            for key, xs in groups.items()
        ],
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(199)]
        + [(500, n) for n in range(501, 600)]
        + [(900, 900)]
    )
    components_df = graph.connected_components(make_df(spark, "a int, b int", edges))
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(members_df, "nodes") == [
        ([*range(200)],),
        ([*range(500, 600)],),
        ([900],),
    ]


def test_pagerank_matches_closed_form_solution(spark):
    edges = [(a, b, 1 + (a * b) % 3) for a in range(12) for b in range(a)]
    weights = np.zeros((12, 12))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.linalg.solve(
        np.eye(12) - 0.85 * weights / weights.sum(0), np.full(12, 0.15 / 12)
    )
    scores_df = graph.pagerank(make_df(spark, "a int, b int, weight long", edges))
    assert_rows(scores_df, enumerate(expected))


@pytest.mark.parametrize("size", [0, 3])
def test_small_graph_is_not_coalesced_to_single_partition(spark, monkeypatch, size):
    ring_df = make_df(
        spark,
        "a int, b int, weight long",
        [(n, (n + 1) % size, 1) for n in range(size)],
    )
    monkeypatch.setattr(
        type(ring_df), "coalesce", lambda *_: pytest.fail("the graph was gathered")
    )
    components = dict(graph.connected_components(ring_df).collect())
    assert sorted(components) == [*range(size)] and len(
        set(components.values())
    ) == min(size, 1)
    assert_rows(graph.pagerank(ring_df), [(n, 1 / size) for n in range(size)])


def test_size_estimates_stay_bounded_across_iterations(spark):
    chain_df = make_df(
        spark, "a int, b int, weight long", [(n, n + 1, 1) for n in range(30)]
    )
    assert estimate_size_bytes(graph.pagerank(chain_df, tolerance=0.01)) < 10**6
    assert estimate_size_bytes(graph.connected_components(chain_df)) < 10**6


def test_intermediate_iteration_dirs_are_cleaned_up(spark):
    def list_iteration_dirs():
        return {
            n
            for n in files.list_names(spark, get_shared_dir(spark))
            if n.startswith("pass-")
        }

    initial_dirs = list_iteration_dirs()
    chain_df = make_df(
        spark, "a int, b int, weight long", [(n, n + 1, 1) for n in range(12)]
    )
    scores_df = graph.pagerank(chain_df, tolerance=0.05)
    components_df = graph.connected_components(chain_df)
    assert (
        initial_dirs <= list_iteration_dirs()
        and len(list_iteration_dirs() - initial_dirs) == 2
    )
    assert scores_df.count() == components_df.count() == 13


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    df = spark.range(3_000)
    keys_df = spark.range(0, 3_000, 30)
    assert collect_sorted_rows(
        joins.bloom_prefilter(df, keys_df)
    ) == collect_sorted_rows(keys_df)
    monkeypatch.setattr(joins, "_BLOOM_WORDS", 8)
    assert (
        set(collect_sorted_rows(df))
        > set(collect_sorted_rows(joins.bloom_prefilter(df, keys_df)))
        > set(collect_sorted_rows(keys_df))
    )
