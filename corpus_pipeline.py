"""Five-stage pipeline that turns raw documents into tokenized training data.

Each stage consumes the previous stage's output. All but the last preserve their input columns,
including any extra ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from jobtide.llm import bpe, decontamination, jaccard, language, pii
from jobtide.llm.queries import load_default_codec, table
from jobtide.runtime import materialize_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language profile.

    Profiles are learned from `lang`. Rows with a null `lang` are classified by text like any other.
    """
    return language.filter_known_languages(docs, language.learn_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, Jaccard similarity >= 0.8).

    Duplicate rows are kept once. Null and empty texts never count as near-duplicates and are kept.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a `benchmark` item, in any order.

    Null and empty texts are kept. If the benchmark is empty, no rows are dropped.
    """
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`. Null text stays null."""
    masked = pii.mask_pii(docs, pii.train_pii_tagger(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and the SHA-256 of the decoded tokens for each row.

    Null or empty text produces no tokens.
    """
    encoded = bpe.encode_documents(docs, load_default_codec(), decoded=True)
    return encoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results to shared Parquet files."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
