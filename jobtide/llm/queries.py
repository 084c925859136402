"""Predefined queries that run the corpus operators on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, transform

from jobtide.llm import (
    bpe,
    decontamination,
    jaccard,
    language,
    licenses,
    main_text,
    pii,
    sharding,
    toxicity,
)
from jobtide.llm.pii_patterns import STANDARD_KINDS
from jobtide.runtime import new_shared_path

TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the default tokenizer from `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return bpe.BytePairCodec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether `doc_id` hashes to the given deterministic fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = table(spark, data_dir, "documents")
    serialized_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return bpe.encode_documents(docs, load_default_codec(), decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the standard-format matches."""

    def serialize_spans(spans: Column | str) -> Column:
        formatted_spans = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", formatted_spans)

    def count_spans(kind: str) -> Column:
        return size(F.filter(standard_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = table(spark, data_dir, "documents")
    standard_spans = F.filter("spans", lambda span: ~span.learned)
    return pii.find_pii(docs, pii.train_pii_tagger(docs)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in STANDARD_KINDS),
        sha2(serialize_spans(standard_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their positions."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from profile training."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    profiles = language.learn_profiles(docs.filter(~held_out))
    return language.identify_languages(docs, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing at least half a benchmark item, with the item and positions."""
    return decontamination.find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus and adverts."""
    return main_text.extract_main_text(table(spark, data_dir, "pages"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards to the shared directory and return their shard assignments."""
    assigned_df = sharding.assign_shards(table(spark, data_dir, "documents"))
    written_df = sharding.write_shards(assigned_df, new_shared_path(spark, "shards"))
    return written_df.select("doc_id", "shard", "depth", "n_bytes")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by linking pairs whose 3-word shingles have Jaccard similarity >= 0.9."""
    docs = table(spark, data_dir, "documents")
    return jaccard.find_near_duplicate_groups(docs, width=3, threshold=0.9)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the `held_out` quarter's labels from training."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = toxicity.train_toxicity_model(
        docs, table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )
