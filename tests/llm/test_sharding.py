import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from jobtide.llm import queries, sharding
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import documents, stored


def compute_expected_shards(
    rows: list[tuple], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    """Assign (doc_id, hash_bits, size) rows to shards by recursively splitting on hash prefix."""
    if len(rows) == 1 or sum(size for *_, size in rows) <= max_bytes:
        return [(doc_id, f"b{prefix}", len(prefix), size) for doc_id, _, size in rows]
    buckets = {bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"}
    return [
        assignment
        for bit in "01"
        for assignment in compute_expected_shards(buckets[bit], max_bytes, prefix + bit)
    ]


def test_only_oversized_buckets_are_split(spark, either_size):
    rng = random.Random(1)
    texts = {n: "é" * rng.choice((0, 1, 5, 20, 50)) for n in range(400)}
    texts |= {-1: None, -2: "x" * 999}
    docs = documents(spark, texts.items())
    hashed_rows = [
        (doc_id, f"{hash_value % 2**64:064b}", len((texts[doc_id] or "").encode()))
        for doc_id, hash_value in docs.select("doc_id", xxhash64("doc_id")).collect()
    ]
    expected = compute_expected_shards(hashed_rows, 100)
    assert max(depth for _, _, depth, _ in expected) > 8
    sharded_df = sharding.assign_shards(
        docs.withColumn("shard", lit("old")), max_bytes=100
    )
    assert sharded_df.columns == [*docs.columns, "shard", "depth", "n_bytes"]
    assert_rows(sharded_df.select("doc_id", "shard", "depth", "n_bytes"), expected)


def test_skewed_keys_overflow_into_additional_shards(spark, tmp_path):
    rows = (
        [(1, "x" * 30)] * 40
        + [(None, "y" * n) for n in range(60)]
        + [(2, "z" * 500)] * 2
    )
    sharded_df = sharding.assign_shards(documents(spark, rows), max_bytes=200)
    written_df = sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "doc_id", "text") == collect_sorted_rows(
        documents(spark, rows), "doc_id", "text"
    )
    manifest = sharding.build_shard_manifest(written_df).collect()
    assert all(shard.n_bytes <= 200 or shard.n_documents == 1 for shard in manifest)
    file_counts = defaultdict(int)
    for file in tmp_path.glob("shards/*/*.parquet"):
        file_counts[file.parent.name] += 1
    assert file_counts == {f"shard={shard.shard}": 1 for shard in manifest}


def test_overflow_shards_are_independent_of_row_order(spark):
    def collect_assignments(rows: list[tuple]) -> list[tuple]:
        sharded_df = sharding.assign_shards(
            documents(spark, rows).coalesce(1), max_bytes=30
        )
        return collect_sorted_rows(sharded_df, "text", "shard")

    rows = [(1, f"text {n:02d}") for n in range(30)]
    assert collect_assignments(rows) == collect_assignments(rows[::-1])


def test_empty_input_produces_no_shards(spark, tmp_path):
    sharded_df = sharding.assign_shards(documents(spark, []))
    assert sharding.write_shards(sharded_df, str(tmp_path / "shards")).isEmpty()
    with pytest.raises(ValueError):
        sharding.assign_shards(sharded_df, max_bytes=0)


def test_small_corpus_fits_in_one_shard(spark, sample_data):
    docs = stored(sample_data, "documents")
    expected = [(doc["doc_id"], "b", 0, len(doc["text"].encode())) for doc in docs]
    assert_rows(queries.document_shards(spark, sample_data), expected)
