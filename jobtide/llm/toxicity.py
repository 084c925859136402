"""Toxicity scoring with a factorization machine over hashed terms.

Unlike a linear model, it can learn term interactions, e.g. that an insult combined with a mention
of a group is toxic while either alone is not. The model is fitted on a bounded sample of labelled
documents and broadcast, so scoring requires no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64, zeroifnull

from jobtide.llm.arrays import from_list_array, to_list_array
from jobtide.llm.factorization import (
    FactorizationMachine,
    TermSets,
    fit_factorization_machine,
)
from jobtide.llm.sampling import sample_bottom_k
from jobtide.llm.texts import make_text_udf
from jobtide.llm.words import split_words
from jobtide.operators.joins import lookup_join
from jobtide.runtime import ensure_parallelism, materialize_to_parquet

# A word's prefix of this length is also a term, so that inflected forms share a feature.
_STEM_LENGTH = 5


def hash_terms(texts: Sequence[str]) -> TermSets:
    """Return 32-bit hashes of each text's distinct words and stems, ignoring case and punctuation."""
    words = split_words(texts)
    stems = split_words(texts, stem=_STEM_LENGTH)
    text_id_bits = words.owners.view(np.uint64) << 32
    keys = np.sort(
        np.concatenate(
            (text_id_bits | words.hashes >> 32, text_id_bits | stems.hashes >> 32)
        )
    )
    keys = np.concatenate((keys[:1], keys[1:][keys[1:] != keys[:-1]])).view(np.int64)
    return TermSets(
        keys.astype(np.int32), np.bincount(keys >> 32, minlength=len(texts))
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 30_000,
    sample_bytes: int = 64 * 1024 * 1024,
    n_factors: int = 4,
) -> FactorizationMachine:
    """Fit a model to `labels` (`doc_id`, `toxic` 0 or 1) on a sample of the labelled documents.

    The hash-based sample holds at most `sample_rows` untruncated texts and `sample_bytes` in total,
    which also bounds the model size. Texts are deduplicated and labelled toxic if any duplicate is.
    Labels that contain a null or have no matching document are ignored. If either class has no
    examples, the model gives every text the same score.
    """
    is_toxic = F.max(col("toxic").cast("boolean")).cast("int").alias("toxic")
    doc_labels = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(is_toxic)
    )
    n_bytes = zeroifnull(octet_length("text")).alias("n_bytes")
    doc_sizes = docs.select("doc_id", xxhash64("text").alias("draw"), n_bytes)
    labelled = materialize_to_parquet(
        lookup_join(doc_sizes, doc_labels, ["doc_id"], ["draw"]).filter(
            col("n_bytes") <= sample_bytes
        )
    )
    sampled_labels = sample_bottom_k(
        labelled, sample_rows, F.max("n_bytes").alias("n_bytes"), is_toxic
    )
    sampled_labels = sampled_labels.filter(
        np.cumsum(sampled_labels["n_bytes"].to_numpy(), dtype=np.int64) <= sample_bytes
    )

    terms_udf = make_text_udf(
        lambda texts: to_list_array(*hash_terms(texts)), "array<int>"
    )
    sample = (
        docs.select(xxhash64("text").alias("draw"), "text")
        .join(broadcast(docs.sparkSession.createDataFrame(sampled_labels)), "draw")
        .dropDuplicates(["draw"])
        .select("draw", "toxic", terms_udf("text").alias("terms"))
        .toArrow()
        .sort_by("draw")
    )
    term_sets = TermSets(*from_list_array(sample["terms"]))
    return fit_factorization_machine(term_sets, sample["toxic"].to_numpy(), n_factors)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the full text is toxic, for every row.

    The score depends only on the text, so duplicates get the same score. A null or empty text gets
    the model's base rate.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        lambda texts: broadcast_model.value.probabilities(hash_terms(texts)), "double"
    )
    return ensure_parallelism(docs.select("doc_id", "text")).select(
        "doc_id", score_udf("text").alias("score")
    )
