"""Shingle sets for a corpus, pruned to the shingles that occur in more than one document.

Almost all shingles are unique, so one row per shingle would shuffle several times the corpus size.
Instead, documents are hashed into partitions of a few megabytes and pre-aggregated. A partition
emits each distinct shingle once, as a four-byte code and a count, in one array per hash bucket.
Each bucket sums the counts and returns only recurring shingles. Even a very frequent shingle is
sent at most once per partition.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    md5,
    octet_length,
    pmod,
    size,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from jobtide.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    get_parent_indices,
    to_list_array,
)
from jobtide.llm.texts import iter_text_chunks, prepare_workers
from jobtide.llm.words import Alphabet, split_words

PART_BYTES = 4 * 1024 * 1024

_CODE_BITS = 32
_BYTES_PER_ROW = 64
_SETS = (
    "doc_id long, size long, checksum long, shared array<long>, frequency_bits array<byte>,"
    " centrality double"
)


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct 64-bit shingle hashes, concatenated into one flat array."""

    hashes: np.ndarray
    sizes: np.ndarray


def build_shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
    """Build each text's set of `width`-word shingles.

    A text shorter than `width` words yields one shingle, and a text with no words yields none.
    """
    sets = []
    for _, chunk in iter_text_chunks(texts):
        words = split_words(chunk, Alphabet.NON_SPACE)
        hashes, _ = words.grams(width)
        for start, count in zip(
            lengths_to_offsets(words.counts).tolist(), words.counts.tolist()
        ):
            sorted_hashes = np.sort(
                hashes[start : start + max(count - width + 1, min(count, 1))]
            )
            sets.append(
                np.concatenate(
                    (
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    )
                )
            )
    return ShingleSets(
        np.concatenate(sets), np.array([len(shingle_set) for shingle_set in sets])
    )


def find_shared_shingles(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each row's `doc_id`, shingle set `size` and the columns a similarity join needs.

    - `shared`: shingles that also occur in other rows, rarest first in a globally consistent
      order. Empty if there are too few to reach `threshold` similarity with any other set.
    - `frequency_bits`: the base-2 logarithm of each shared shingle's document frequency.
    - `centrality`: high for sets made up mostly of frequent shingles, such as an original document
      among its edited copies.
    - `set_id`: a 128-bit fingerprint of the set; null if `shared` is empty.
    """
    prepare_workers(docs.sparkSession)
    row_bytes = zeroifnull(octet_length("text")) + _BYTES_PER_ROW
    n_partitions = math.ceil((docs.agg(F.sum(row_bytes)).first()[0] or 1) / PART_BYTES)
    # Shingles are counted by bucket and code. A collision only overestimates their frequency;
    # sets are still compared by their full hashes.
    dropped_bits = 64 - _CODE_BITS - (n_partitions - 1).bit_length()

    def count_partition_shingles(partition: pa.Table) -> pa.Table:
        keys = build_shingle_sets(partition["text"], width).hashes >> dropped_bits
        keys, counts = np.unique(keys.view(np.int64), return_counts=True)
        buckets, lengths = np.unique(keys >> _CODE_BITS, return_counts=True)
        return _build_counts_table(
            pa.repeat(partition["part"][0], len(buckets)),
            buckets,
            keys,
            counts,
            lengths,
        )

    def order_by_frequency(partition: pa.Table, recurring: pa.Table) -> pa.Table:
        sets = build_shingle_sets(partition["text"], width)
        counts = _lookup_corpus_counts(
            recurring, (sets.hashes >> dropped_bits).view(np.int64)
        )
        return pa.table(
            {"doc_id": partition["doc_id"], **_summarize_sets(sets, counts, threshold)}
        )

    def assign_partitions() -> DataFrame:
        partition_id = pmod(xxhash64("doc_id", "text"), lit(n_partitions))
        return docs.select(
            partition_id.alias("part"), col("doc_id").cast("long"), "text"
        )

    counts_schema = "part long, bucket long, codes array<int>, counts array<int>"
    partial_counts_df = (
        assign_partitions()
        .groupBy("part")
        .applyInArrow(count_partition_shingles, counts_schema)
    )
    recurring_df = partial_counts_df.groupBy("bucket").applyInArrow(
        _aggregate_bucket_counts, counts_schema
    )
    cogrouped = (
        assign_partitions().groupBy("part").cogroup(recurring_df.groupBy("part"))
    )
    digest = unhex(md5(concat_ws(" ", "size", "checksum", xxhash64("shared"))))
    return (
        cogrouped.applyInArrow(order_by_frequency, _SETS)
        .withColumn("set_id", when(size("shared") > 0, digest))
        .drop("checksum")
    )


def _build_counts_table(
    partition_ids, buckets, codes: np.ndarray, counts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    """Build the table of shingle counts that is shuffled between partitions and buckets."""
    counts = counts.clip(max=np.iinfo(np.int32).max)
    columns = {
        "part": partition_ids,
        "bucket": buckets,
        "codes": to_list_array(codes.astype(np.int32), lengths),
        "counts": to_list_array(counts.astype(np.int32), lengths),
    }
    return pa.table(columns).filter(lengths > 0)


def _aggregate_bucket_counts(received: pa.Table) -> pa.Table:
    codes, lengths = from_list_array(received["codes"])
    code_indices, _ = pd.factorize(codes)
    totals = np.bincount(code_indices, from_list_array(received["counts"])[0])[
        code_indices
    ]
    is_recurring = totals > 1
    lengths = np.bincount(
        get_parent_indices(lengths)[is_recurring], minlength=len(lengths)
    )
    return _build_counts_table(
        received["part"],
        received["bucket"],
        codes[is_recurring],
        totals[is_recurring],
        lengths,
    )


def _lookup_corpus_counts(recurring: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Look up each key's corpus-wide count, defaulting to 1 for keys missing from `recurring`."""
    codes, lengths = from_list_array(recurring["codes"])
    buckets = np.repeat(recurring["bucket"].to_numpy(), lengths)
    recurring_keys = pd.Index(buckets << _CODE_BITS | codes.view(np.uint32))
    return np.append(from_list_array(recurring["counts"])[0], 1)[
        recurring_keys.get_indexer(keys)
    ]


def _summarize_sets(sets: ShingleSets, counts: np.ndarray, threshold: Fraction) -> dict:
    row_indices = get_parent_indices(sets.sizes)
    n_rows = len(sets.sizes)
    n_shared = np.bincount(row_indices[counts > 1], minlength=n_rows)
    n_shared *= n_shared * threshold.denominator >= sets.sizes * threshold.numerator
    shared_indices = np.flatnonzero((counts > 1) & (n_shared > 0)[row_indices])
    # The sort is stable, so shingles with equal frequency stay in hash order.
    shared_indices = shared_indices[
        np.lexsort((counts[shared_indices], row_indices[shared_indices]))
    ]
    frequency_bits = np.log2(counts[shared_indices])
    running_sum = np.concatenate(([0], np.cumsum(sets.hashes.view(np.int64))))
    return {
        "size": sets.sizes,
        "checksum": np.diff(running_sum[lengths_to_offsets(sets.sizes)]),
        "shared": to_list_array(sets.hashes[shared_indices].view(np.int64), n_shared),
        "frequency_bits": to_list_array(frequency_bits.astype(np.int8), n_shared),
        "centrality": np.bincount(row_indices[shared_indices], frequency_bits, n_rows)
        ** 2
        / sets.sizes.clip(1),
    }
