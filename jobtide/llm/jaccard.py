"""Exact Jaccard similarity self-join on word shingle sets, and near-duplicate grouping.

Two similar sets share two shingles within their prefixes (the rarest few shingles of each). This
overlap join is size-aware (Deng, Tao and Li, 2018): a small set is indexed by every pair of prefix
shingles, which is selective but quadratic, and a large set by each individual prefix shingle. The
size boundary between the two is chosen to minimize the estimated cost.

Posting lists are never expanded into all candidate pairs:

1. Identical sets are deduplicated, regardless of how many documents share them.
2. The most central set in a posting list is its leader, and the lists with the same leader form a
   canopy. Every member is compared with the leader, which resolves a group of near-duplicates in
   linear time.
3. Members that are not similar to their leader may still be similar to another member. The canopy
   is split into blocks of bounded size, and only block pairs that pass a size filter are compared.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    pmod,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from jobtide.llm.arrays import (
    find_matching_indices,
    from_list_array,
    get_parent_indices,
)
from jobtide.llm.shingles import find_shared_shingles
from jobtide.operators.graph import connected_components
from jobtide.operators.joins import lookup_join, salted_join
from jobtide.runtime import ScratchTables, session_setting, materialize_to_parquet

BLOCK_SHINGLES = 400_000

# Shuffling one row costs about as much as scanning this many posting list entries.
_ENTRIES_PER_ROW = 256
# Cap a list's estimated cost at 2**12 entries: the leader comparison resolves most of a longer one.
_LONGEST_CHARGED_LIST_BITS = 12


class SimilarSets(NamedTuple):
    """`members` has `doc_id`, `n_shingles` and `set_id`; `links` has sets `a`, `b` and `jaccard`.

    Documents with the same `set_id` have identical sets. It is null only for unlinked documents.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    all_links: bool = True,
    boundary: int | None = None,
) -> SimilarSets:
    """Link distinct sets of `width`-word shingles with a Jaccard similarity >= `threshold`.

    Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated. A text
    with fewer than `width` words is a single shingle. A null text or one without words has an empty
    set and is never linked. Every input row appears in `members`, regardless of its id.

    If `all_links` is false, links between already connected sets may be omitted, which keeps the
    cost linear for large near-duplicate groups. `boundary` overrides the estimated optimal maximum
    size of a small set; it does not affect the result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive and threshold within (0, 1]")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    tables = _IntermediateTables()
    rows = tables.write(find_shared_shingles(docs, width, ratio))
    sets = tables.write(
        rows.filter(isnotnull("set_id")).drop("doc_id").dropDuplicates(["set_id"])
    )
    members = tables.write(
        rows.selectExpr("doc_id", "size AS n_shingles", "set_id"), [rows]
    )
    if boundary is None:
        boundary = choose_size_boundary(sets, ratio)

    canopies = tables.write(_build_canopies(sets, ratio, boundary))
    leader_scores = tables.write(
        _compare_with_leader(canopies, sets, ratio), [canopies]
    )
    flagged_members = leader_scores.withColumn(
        "settled", col("linked") & lit(not all_links)
    )
    blocked = tables.write(_split_into_blocks(flagged_members))
    links = (
        _find_canopy_links(blocked, sets, ratio, all_links)
        .union(leader_scores.filter("linked").select("leader", "set_id", "jaccard"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"), "jaccard")
        .distinct()
    )
    return SimilarSets(members, tables.write(links, [sets, leader_scores, blocked]))


def count_links(similar_sets: SimilarSets) -> DataFrame:
    """Return `doc_id` and `n_links`, the number of linked rows, for every member.

    Expects the result of a join with `all_links`. Documents with identical sets are counted from
    the set's member count, without generating pairs.
    """
    linkable = similar_sets.members.filter(isnotnull("set_id"))
    member_counts = linkable.groupBy("set_id").count()
    edges = similar_sets.links.select(
        stack(lit(2), "a", "b", "b", "a").alias("own", "set_id")
    )
    neighbor_counts = salted_join(edges, member_counts, ["set_id"], ["own"]).select(
        "own", "count"
    )
    totals = (
        member_counts.withColumn("count", col("count") - 1)
        .union(neighbor_counts)
        .groupBy("set_id")
        .agg(F.sum("count").alias("n_links"))
    )
    singletons = similar_sets.members.filter(isnull("set_id")).select("doc_id", lit(0))
    link_counts = salted_join(linkable, totals, ["set_id"], ["doc_id"])
    return link_counts.select("doc_id", "n_links").union(singletons)


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for every row.

    `component_id` is the minimum id in the row's connected component; see `jaccard_join` for how
    rows are linked. Duplicate rows are preserved. Rows with a null id still connect other rows but
    are ignored for the minimum, so `component_id` is null only if every id in the group is null.
    """
    members, links = jaccard_join(docs, width, threshold, all_links=False)
    components = connected_components(links).toDF("set_id", "component")
    linkable = members.filter(isnotnull("set_id"))
    sets = materialize_to_parquet(
        linkable.groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"))
        .join(components, "set_id", "left")
        .withColumn("component", coalesce("component", "set_id"))
    )
    min_ids = sets.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = salted_join(sets, min_ids, ["component"], ["set_id"]).select(
        "set_id", "component_id"
    )
    singletons = members.filter(isnull("set_id")).withColumn(
        "component_id", col("doc_id")
    )
    grouped = salted_join(linkable, labels, ["set_id"], ["doc_id"])
    return grouped.unionByName(singletons).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    Rows that share an id are kept if it is the minimum of any group, and are deduplicated by text.
    Rows with a null id are treated as sharing one id. Texts without words are all kept.
    """
    is_representative = F.max(col("doc_id").eqNullSafe(col("component_id")))
    ids_to_dedupe = materialize_to_parquet(
        find_near_duplicate_groups(docs, width, threshold)
        .groupBy(struct("doc_id").alias("id"))
        .agg(is_representative.alias("stays"), count("*").alias("rows"))
        .filter(~col("stays") | (col("rows") > 1))
    )
    rows = docs.select(struct("doc_id").alias("id"), struct("*").alias("row"))
    unique = lookup_join(rows, ids_to_dedupe, ["id"], ["row.text"], "left_anti").select(
        "row.*"
    )
    repeated_ids = ids_to_dedupe.filter("stays")
    if repeated_ids.isEmpty():
        return unique
    duplicates = lookup_join(
        rows, repeated_ids, ["id"], ["row.text"], "left_semi"
    ).select("row.*")
    return unique.unionByName(duplicates.dropDuplicates(["doc_id", "text"]))


def choose_size_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Return the size limit for pair indexing (a power of two, or 0) that minimizes join cost.

    A small set costs one row per pair of prefix shingles. A large set costs one row per prefix
    shingle, plus a scan of that shingle's posting list.
    """
    prefix = _prefix_length(threshold)
    frequency_bits = F.slice("frequency_bits", 1, prefix)
    scanned_entries = aggregate(
        frequency_bits,
        lit(0.0),
        lambda acc, bits: acc + F.pow(2, least(bits, lit(_LONGEST_CHARGED_LIST_BITS))),
    )
    saving = prefix + scanned_entries / _ENTRIES_PER_ROW - prefix * (prefix + 1.0) / 2
    size_buckets = (
        sets.groupBy(ceil(log2("size")).alias("bits")).agg(F.sum(saving)).collect()
    )
    total_saving, candidates = 0.0, [(0.0, 0)]
    for bits, bucket_saving in sorted(size_buckets):
        total_saving += bucket_saving
        candidates.append((total_saving, 2**bits))
    return max(candidates)[1]


class _IntermediateTables(ScratchTables):
    """Scratch tables that also clean up upstream shuffle files after each write."""

    def write(self, rows: DataFrame, replacing: Sequence[DataFrame] = ()) -> DataFrame:
        cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        with session_setting(rows.sparkSession, cleanup_key, "true"):
            return super().write(rows, replacing)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _prefix_length(threshold: Fraction) -> Column:
    """Return how many of a set's rarest shared shingles guarantee overlap with any similar set."""
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = _integer_divide(
        col("size") * numerator + denominator - 1, denominator
    )
    return (F.size("shared") - min_overlap + 1).cast("int")


def _build_postings(sets: DataFrame, threshold: Fraction, boundary: int) -> DataFrame:
    """Index each set under every `key` that could be its first match with a similar set.

    `reach` is the maximum size of the other set, given that they first match on that key.
    """
    numer, denom = threshold.as_integer_ratio()
    size = col("size")
    shared = col("shared")
    prefix = _prefix_length(threshold)

    def make_posting(key: Column, offset: Column) -> Column:
        return struct(key.alias("key"), (F.size(shared) - offset).alias("most_overlap"))

    single_postings = transform(F.slice(shared, 1, prefix), make_posting)
    pair_postings = transform(
        F.slice(shared, 2, prefix),
        lambda second, offset: transform(
            F.slice(shared, 1, offset + 1),
            lambda first: make_posting(xxhash64(first, second), offset),
        ),
    )
    # Also index a small set by single shingles if it may match a large set, or on just one shingle.
    needs_single_keys = (size * denom > boundary * numer) | (size * numer <= denom)
    keys = concat(
        when(needs_single_keys, single_postings).otherwise(array()),
        when(size <= boundary, flatten(pair_postings)).otherwise(array()),
    )
    max_size = (
        _integer_divide(col("most_overlap").cast("long") * (numer + denom), numer)
        - size
    )
    return sets.select("set_id", "size", "centrality", inline(keys)).withColumn(
        "reach", max_size
    )


def _build_canopies(sets: DataFrame, threshold: Fraction, boundary: int) -> DataFrame:
    """Pair each `leader` with the other sets in its posting lists that pass the size filter."""
    postings = _build_postings(sets, threshold, boundary)
    list_stats = (
        postings.groupBy("key")
        .agg(
            F.max(struct("centrality", "set_id"))["set_id"].alias("leader"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            count("*").alias("length"),
        )
        .filter(col("length") > 1)
    )
    return (
        salted_join(postings, list_stats, ["key"], ["set_id"])
        .filter("set_id != leader AND reach >= least_size AND size <= most_reach")
        .groupBy("leader", "set_id")
        .agg(F.max("reach").alias("reach"))
    )


def _compare_with_leader(
    canopies: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add each member's `size`, its `jaccard` with the leader, and whether they are `linked`."""
    leaders = sets.select("set_id", "size", "shared").toDF(
        "leader", "its_size", "its_shared"
    )
    members = canopies.join(sets.select("set_id", "size", "shared"), "set_id")
    overlap = col("overlap")
    union = col("size") + col("its_size") - overlap
    is_linked = overlap * threshold.denominator >= union * threshold.numerator
    return (
        salted_join(members, leaders, ["leader"], ["set_id"])
        .withColumn(
            "overlap", F.size(array_intersect("shared", "its_shared")).cast("long")
        )
        .withColumns({"jaccard": overlap / union, "linked": is_linked})
        .select(*canopies.columns, "size", "jaccard", "linked")
    )


def _split_into_blocks(members: DataFrame) -> DataFrame:
    """Split each canopy into blocks of about `BLOCK_SHINGLES` shingles.

    Members are ordered by `settled` (false first), then by size. Block boundaries come from a
    histogram, which avoids sorting all members of a canopy in a single task.
    """
    bin_cols = ["leader", "settled", "size", "reach"]
    running_total = F.sum("weight").over(
        Window.partitionBy("leader").orderBy(*bin_cols[1:])
    )
    histogram = members.groupBy(*bin_cols).agg(F.sum("size").alias("weight"))
    bin_offsets = histogram.withColumn("before", running_total - col("weight"))
    block = _integer_divide(
        col("before") + pmod(xxhash64("set_id"), "weight"), BLOCK_SHINGLES
    )
    joined = salted_join(members, bin_offsets, bin_cols, ["set_id"])
    return joined.select(*bin_cols, "set_id", block.alias("block"))


def _find_canopy_links(
    blocked: DataFrame, sets: DataFrame, threshold: Fraction, all_links: bool
) -> DataFrame:
    """Find the links within each canopy where at least one endpoint is not `settled`."""
    block_stats = blocked.groupBy("leader", "block").agg(
        F.min("settled").alias("settled"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        count("*").alias("sets"),
    )
    block_pairs = (
        block_stats.filter("NOT settled")
        .alias("x")
        .join(block_stats.alias("y"), "leader")
        .filter("x.block < y.block OR x.block = y.block AND x.sets > 1")
        .filter("x.reach >= y.size AND y.reach >= x.size")
        .selectExpr("leader", "x.block AS probing", "y.block AS indexed")
        .withColumn("block", explode(array_distinct(array("probing", "indexed"))))
    )
    schema = pa.schema({"a": pa.binary(), "b": pa.binary(), "jaccard": pa.float64()})

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        set_ids = block_pair["set_id"].to_pylist()
        links = [
            {"a": set_ids[a], "b": set_ids[b], "jaccard": jaccard}
            for a, b, jaccard in _scan_inverted_lists(block_pair, threshold, all_links)
        ]
        return pa.Table.from_pylist(links, schema)

    return (
        blocked.join(block_pairs, ["leader", "block"])
        .join(sets.select("set_id", "shared"), "set_id")
        .groupBy("leader", "probing", "indexed")
        .applyInArrow(compare_blocks, "a binary, b binary, jaccard double")
    )


def _scan_inverted_lists(
    block_pair: pa.Table, threshold: Fraction, all_links: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield row indices and similarity for links between two blocks, using an inverted index."""
    sizes, blocks, settled = (
        block_pair[name].to_numpy() for name in ("size", "block", "settled")
    )
    is_probe = blocks == block_pair["probing"][0].as_py()
    is_pending = blocks == block_pair["indexed"][0].as_py()
    shingles, lengths = from_list_array(block_pair["shared"])
    set_indices, entries = _diff_against_majority(shingles, lengths)
    offsets = np.searchsorted(set_indices, np.arange(len(sizes) + 1))
    diff_counts = np.diff(offsets) + sizes - lengths
    order = np.argsort(entries)
    posting_keys = entries[order]
    posting_sets = set_indices[order]

    components = np.where(settled, -1, np.arange(len(sizes)))
    for probe in np.flatnonzero(is_probe & ~settled):
        is_pending[probe] = False
        is_candidate = is_pending & (components != components[probe])
        if not is_candidate.any():
            continue
        _, hits = find_matching_indices(
            entries[offsets[probe] : offsets[probe + 1]], posting_keys
        )
        common_diffs = np.bincount(posting_sets[hits], minlength=len(sizes))
        distance = diff_counts + diff_counts[probe] - 2 * common_diffs
        union = (sizes + sizes[probe] + distance) // 2
        overlap = union - distance
        is_similar = overlap * threshold.denominator >= union * threshold.numerator
        matches = np.flatnonzero(is_candidate & is_similar)
        if not all_links:
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            matches = matches[first_indices]
            components[np.isin(components, matched_components)] = components[probe]
        yield from ((probe, other, overlap[other] / union[other]) for other in matches)


def _diff_against_majority(
    shingles: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's symmetric difference from the majority set, ordered by set index.

    The majority set holds the shingles found in more than half of the sets. This encoding preserves
    the distance between any two sets, but keeps posting lists short among near-duplicates.
    """
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    set_indices = get_parent_indices(lengths)
    is_majority = counts > len(lengths) / 2
    majority_ids = np.flatnonzero(is_majority)
    in_majority = is_majority[shingle_ids]
    missing = np.ones((len(lengths), len(majority_ids)), bool)
    missing[
        set_indices[in_majority],
        np.searchsorted(majority_ids, shingle_ids[in_majority]),
    ] = False
    missing_rows, missing_cols = np.nonzero(missing)
    set_indices = np.concatenate((set_indices[~in_majority], missing_rows))
    entries = np.concatenate((shingle_ids[~in_majority], majority_ids[missing_cols]))
    order = np.argsort(set_indices)
    return set_indices[order], entries[order]
