"""Find a listing with a similar skill set at a different company for each listing.

Two skill sets match if their Jaccard similarity is at least 0.5. Only one match is needed, so the
search avoids enumerating all pairs. A set shared by several companies matches itself. MinHash LSH
assigns every set, regardless of size, to one bucket in each of `BANDS` bands. Buckets are split
into small slices, and each pass compares the unmatched sets against more slices until none remain.
Buckets with only a few slices are collected once and searched in full to avoid further shuffles.

A match is therefore missed only if the sets share no bucket. Regardless of the number of listings,
the false negative rate is below 3 in 10,000 pairs at the threshold, and far lower above it. Every
match is verified against the exact similarity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from jobtide.analysis.employers import filter_has_employer
from jobtide.operators.joins import lookup_join, salted_join
from jobtide.operators.matching import skill_set
from jobtide.runtime import ScratchTables, checkpoint_eagerly, get_shuffle_partitions

BANDS = 128
_HASHES_PER_BAND = 4
_MIN_SIMILARITY = 0.5
_SETS_PER_SLICE = 8
# Each pass searches this many times as many slices as all previous passes combined.
_WIDENING = 16
# A small bucket must not have more slices than the first two passes cover.
_SETS_PER_SMALL_BUCKET = 64
# A pass that covers more slices of one bucket than this is sharded across tasks.
_SLICES_PER_SHARE = 512
# Approximate number of bucket members collected per task, sized to avoid spilling.
_MEMBERS_PER_TASK = 1_000_000


def find_similar_listings(tagged: DataFrame, min_skills: int = 5) -> DataFrame:
    """Return `id`, `similar_id` and Jaccard `similarity` for each listing that has a match.

    Only listings with a company and at least `min_skills` skills are considered.
    """
    # Filter via explode, because a row filter would evaluate the skill matching twice.
    eligible_sets = F.filter(
        array(skill_set()), lambda skills: array_size(skills) >= min_skills
    )
    listings = checkpoint_eagerly(
        filter_has_employer(tagged).select(
            "id", "company", explode(eligible_sets).alias("skills")
        )
    )
    skill_sets = checkpoint_eagerly(_deduplicate_skill_sets(listings))

    partner_sets = skill_sets.select(
        col("set_no").alias("partner"), struct("*").alias("other")
    )
    matches = (
        salted_join(
            _find_matching_sets(skill_sets),
            partner_sets,
            ["partner"],
            spread_by=["set_no"],
        )
        .join(skill_sets.select("set_no", "skills"), "set_no")
        .withColumn("similarity", _jaccard("skills", "other.skills"))
        .filter(col("similarity") >= _MIN_SIMILARITY)
        .select("skills", "other.first", "other.last", "similarity")
    )
    first_company_differs = col("first.company") != col("company")
    similar_id = when(first_company_differs, col("first.id")).otherwise(col("last.id"))
    return salted_join(listings, matches, ["skills"], spread_by=["id"]).select(
        "id", similar_id.alias("similar_id"), "similarity"
    )


def _jaccard(one: str, other: str) -> Column:
    return array_size(array_intersect(one, other)) / array_size(array_union(one, other))


def _deduplicate_skill_sets(listings: DataFrame) -> DataFrame:
    """Return one row per distinct skill set, with its `first` and `last` listing.

    The two listings are from different companies whenever possible. Two sets can match only if
    their `owner` differs. `owner` is the hash of the set's only company; an `is_shared` set can
    match any company, so it uses its own `set_no` instead.
    """
    listing_key = struct("company", "id")
    is_shared = col("first.company") != col("last.company")
    set_no = xxhash64("skills")
    owner = when(is_shared, set_no).otherwise(xxhash64("first.company"))
    return (
        listings.groupBy("skills")
        .agg(F.min(listing_key).alias("first"), F.max(listing_key).alias("last"))
        .withColumns({"set_no": set_no, "is_shared": is_shared, "owner": owner})
        .withColumn("hashes", transform("skills", lambda skill: xxhash64(skill)))
    )


def _with_lsh_buckets(skill_sets: DataFrame, num_partitions: int) -> DataFrame:
    """Return each skill set with a `buckets` array holding one LSH bucket per band."""

    def min_hash(seed: Column) -> Column:
        return array_min(
            transform("hashes", lambda skill_hash: xxhash64(seed, skill_hash))
        )

    def hash_band(seed: Column) -> Column:
        return xxhash64(
            *(min_hash(seed + offset) for offset in range(_HASHES_PER_BAND))
        )

    seeds = lit(list(range(0, BANDS * _HASHES_PER_BAND, _HASHES_PER_BAND)))
    hashed_sets = skill_sets.select("set_no", "owner", "hashes").repartition(
        num_partitions, "set_no"
    )
    return hashed_sets.withColumn("buckets", transform(seeds, hash_band))


def _slice_count() -> Column:
    return ceil(col("sets") / _SETS_PER_SLICE)


def _assign_slice(set_no: str) -> Column:
    return pmod(xxhash64("bucket", set_no), _slice_count())


def _is_match() -> Column:
    overlap = array_size(array_intersect("hashes", "its_hashes"))
    size = array_size("hashes")
    candidate_size = array_size("its_hashes")
    return (
        (col("owner") != col("its_owner"))
        & (
            least(size, candidate_size)
            >= greatest(size, candidate_size) * _MIN_SIMILARITY
        )
        & (overlap * (1 + _MIN_SIMILARITY) >= (size + candidate_size) * _MIN_SIMILARITY)
    )


def _search_small_buckets(members: DataFrame, num_partitions: int) -> DataFrame:
    """Return each set's minimum `partner` in a first slice (`pass_no` 0), or else in any slice (1)."""
    buckets = (
        members.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .agg(collect_list(struct("set_no", "owner", "hashes")).alias("members"))
        .withColumn("sets", array_size("members"))
        .filter(col("sets") > 1)
    )
    first_slice_partner = when(_assign_slice("partner") == 0, col("partner"))
    return (
        buckets.select("*", inline("members"))
        .select("*", inline("members").alias("partner", "its_owner", "its_hashes"))
        .filter(_is_match())
        .groupBy("set_no")
        .agg(
            coalesce(F.min(first_slice_partner), F.min("partner")).alias("partner"),
            isnull(F.min(first_slice_partner)).cast("int").alias("pass_no"),
        )
    )


def _search_slices(
    probes: DataFrame, members: DataFrame, start_slice: int, end_slice: int
) -> DataFrame:
    """Return every `partner` of `probes` in `start_slice` through `end_slice` of their buckets.

    Each probe is replicated per shard rather than per slice, and a bucket has no more shards than
    there are shuffle partitions. This keeps shuffle volume from growing quadratically in bucket size.
    """
    max_shards = get_shuffle_partitions(probes.sparkSession)

    def shard_index(slice_no: Column) -> Column:
        return floor((slice_no - start_slice) / _SLICES_PER_SHARE)

    members_in_range = members.filter(col("slice").between(start_slice, end_slice))
    probe_buckets = probes.select("bucket").distinct()
    candidates = lookup_join(
        members_in_range, probe_buckets, ["bucket"], ["set_no"], "left_semi"
    ).select(
        "bucket",
        (shard_index(col("slice")) % max_shards).alias("share"),
        col("set_no").alias("partner"),
        col("owner").alias("its_owner"),
        col("hashes").alias("its_hashes"),
    )
    last_shard = least(
        shard_index(least(lit(end_slice), "last_slice")), lit(max_shards - 1)
    )
    replicated_probes = probes.withColumn(
        "share", explode(sequence(lit(0), last_shard))
    )
    pairs = salted_join(replicated_probes, candidates, ["bucket", "share"], ["set_no"])
    return pairs.filter(_is_match()).select("set_no", "partner")


def _find_matching_sets(skill_sets: DataFrame) -> DataFrame:
    """Return one `partner` per matched `set_no`.

    The partner has a different owner and shares an LSH bucket. Shared sets match themselves.
    """
    scratch = ScratchTables()
    num_partitions = max(
        get_shuffle_partitions(skill_sets.sparkSession),
        skill_sets.count() * BANDS // _MEMBERS_PER_TASK,
    )
    bucketed_sets = scratch.write(_with_lsh_buckets(skill_sets, num_partitions))
    members = bucketed_sets.withColumn("bucket", explode("buckets")).drop("buckets")
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("sets"))
    large_buckets = scratch.write(
        bucket_sizes.filter(col("sets") > _SETS_PER_SMALL_BUCKET)
    )

    small_bucket_members = lookup_join(
        members, large_buckets.select("bucket"), ["bucket"], ["set_no"], "left_anti"
    )
    small_bucket_matches = scratch.write(
        _search_small_buckets(small_bucket_members, num_partitions)
    )
    large_bucket_members = scratch.write(
        lookup_join(members, large_buckets, ["bucket"], ["set_no"])
        .withColumns(
            {"slice": _assign_slice("set_no"), "last_slice": _slice_count() - 1}
        )
        .drop("sets"),
        replacing=[bucketed_sets, large_buckets],
    )
    bucket_owners = large_bucket_members.groupBy("bucket").agg(
        (F.min("owner") != F.max("owner")).alias("is_mixed")
    )
    multi_owner_buckets = scratch.write(
        bucket_owners.filter("is_mixed").select("bucket")
    )
    probes = lookup_join(
        large_bucket_members.drop("slice"),
        multi_owner_buckets,
        ["bucket"],
        ["set_no"],
        "left_semi",
    )
    matches = scratch.write(
        skill_sets.filter("is_shared").selectExpr("set_no", "set_no AS partner")
    )

    pass_no = 0
    start_slice = 0
    end_slice = 0
    previous_scratch = multi_owner_buckets
    # The first two passes always run because they merge in the small-bucket matches.
    while (has_probes := not probes.isEmpty()) or pass_no < 2:
        pass_matches = small_bucket_matches.filter(col("pass_no") == pass_no).drop(
            "pass_no"
        )
        if has_probes:
            pass_matches = pass_matches.union(
                _search_slices(probes, large_bucket_members, start_slice, end_slice)
            )
        new_matches = (
            pass_matches.groupBy("set_no")
            .agg(F.min("partner"))
            .join(matches, "set_no", "left_anti")
        )
        matches = scratch.write(matches.union(new_matches), replacing=[matches])
        pass_no = pass_no + 1
        start_slice = end_slice + 1
        end_slice = (end_slice + 1) * _WIDENING
        if has_probes:
            unfinished_probes = probes.filter(col("last_slice") >= start_slice)
            unmatched_sets = skill_sets.select("set_no").join(
                matches, "set_no", "left_anti"
            )
            next_probes = lookup_join(
                unfinished_probes, unmatched_sets, ["set_no"], ["bucket"], "left_semi"
            )
            probes = previous_scratch = scratch.write(
                next_probes, replacing=[previous_scratch]
            )
    scratch.free(small_bucket_matches, large_bucket_members, previous_scratch)
    return matches
