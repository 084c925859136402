import mmap
import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, repeat, when

from jobtide.llm import language, shingles, texts
from jobtide.runtime import session_setting
from tests.llm.corpus import make_df, make_text

MB = 1 << 20
ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_rss_bytes(pid: int) -> int:
    return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_map_batches_limits_batch_size_without_splitting_texts(spark):
    def get_text_lengths(batches):
        for batch in batches:
            lengths = [len(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch({"lengths": [lengths]})

    spark.conf.unset(ARROW_MAX_BATCH_BYTES_KEY)
    length = when(col("id") == 0, 3 * MB).otherwise(10_000)
    df = spark.range(601, numPartitions=1).select(
        repeat(lit("a"), length).alias("text")
    )
    first_batch, *other_batches = texts.map_batches(
        df, get_text_lengths, "lengths array<long>"
    ).collect()
    assert first_batch.lengths == [3 * MB]
    assert [n for batch in other_batches for n in batch.lengths] == [10_000] * 600
    assert max(sum(batch.lengths) for batch in other_batches) < 1.1 * MB


def test_udf_preserves_session_batch_size_limit(spark):
    with session_setting(spark, ARROW_MAX_BATCH_BYTES_KEY, "32m"):
        texts.make_text_udf(list, "string")
        assert spark.conf.get(ARROW_MAX_BATCH_BYTES_KEY) == "32m"


def test_udf_merges_batches_into_chunks_and_limits_output_batch_size(spark):
    chunk_row_counts = []

    def record_chunk_size(chunk):
        chunk_row_counts.append(len(chunk))
        return chunk

    input_texts = [None, "", *(f"{n:010000d}" for n in range(598))]
    batches = (
        pa.array(input_texts[start : start + 50], pa.string())
        for start in range(0, 601, 50)
    )
    results = list(
        texts.make_text_udf(record_chunk_size, "string", 4 * MB).func(batches)
    )
    assert chunk_row_counts == [418, 182]
    assert pa.concat_arrays(results).to_pylist() == [text or "" for text in input_texts]
    assert max(result.nbytes for result in results) < 1.1 * MB


def test_worker_releases_freed_memory_after_task(spark):
    def allocate_memory(chunk):
        arrays = [pa.repeat(n, MB // 8) for n in range(200)]
        return [
            (os.getpid(), get_rss_bytes(os.getpid()), sum(a.nbytes for a in arrays))
        ]

    memory_udf = texts.make_text_udf(
        allocate_memory, "worker long, resident long, freed long"
    )
    worker_pid, rss_bytes, freed_bytes = (
        spark.range(1).select(memory_udf(lit("a"))).collect()[0][0]
    )
    assert get_rss_bytes(worker_pid) < rss_bytes - 0.75 * freed_bytes


@pytest.mark.parametrize("counts_held", [0, 10**6])
def test_ngram_counts_are_independent_of_batching(monkeypatch, counts_held):
    def aggregate_counts(batches):
        counts = pa.Table.from_batches(language._count_batch_ngrams(batches))
        totals = counts.group_by(["lang", "gram"]).aggregate([("times", "sum")])
        return len(counts), sorted(zip(*totals.to_pydict().values()))

    table = pa.table(
        {
            "lang": ["aa", "bb"] * 6,
            "text": [make_text(50, n) for n in range(11)] + [None],
        }
    )
    _, expected = aggregate_counts(table.to_batches())
    monkeypatch.setattr(language, "_COUNTS_HELD", counts_held)
    n_emitted, actual = aggregate_counts(table.to_batches(3))
    assert actual == expected
    assert (n_emitted > len(expected)) == (counts_held == 0)


def test_shingle_sets_are_independent_of_batching():
    input_texts = [
        make_text(30, 1),
        None,
        "",
        make_text(2, 2),
        make_text(40_000, 3),
        make_text(30, 4),
    ]
    unchunked = shingles.build_shingle_sets(pa.array(input_texts), 3)
    chunked = shingles.build_shingle_sets(
        pa.chunked_array([input_texts[:2], [], input_texts[2:]], pa.string()), 3
    )
    assert [array.tolist() for array in chunked] == [
        array.tolist() for array in unchunked
    ]
