"""Detection and masking of personally identifiable information (PII).

Regular expressions match the standard formats. A character-level BiLSTM-CRF adds what they miss:
obfuscated emails, IPv6, national phone numbers, other card formats, US social security numbers
and IBANs. The model is trained once on a bounded sample and broadcast; tagging needs no shuffle.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from jobtide.llm.pii_examples import generate_labelled_examples
from jobtide.llm.pii_patterns import KINDS, is_plausible, find_standard_spans
from jobtide.llm.sampling import sample_bottom_k
from jobtide.llm.tagger import Span, SpanTagger, train_tagger
from jobtide.llm.texts import TextFunction, make_text_udf
from jobtide.runtime import ensure_parallelism

_EXCERPT_LENGTH = 400


def train_pii_tagger(
    docs: DataFrame, sample_size: int = 2_000, seed: int = 0
) -> SpanTagger:
    """Train a tagger on synthetic PII inserted into excerpts of at most `sample_size` documents.

    Documents are sampled by text hash, so the sample is independent of partitioning and row order.
    To train on your own labelled spans, use `tagger.train_tagger`.
    """
    sample_hash = xxhash64("text", lit(seed))
    start = (
        pmod(sample_hash, greatest(length("text") - _EXCERPT_LENGTH, lit(0)) + 1) + 1
    )
    excerpt = substring("text", start.cast("int"), _EXCERPT_LENGTH).cast("binary")
    excerpts_df = docs.select(sample_hash.alias("draw"), excerpt.alias("excerpt"))
    sampled = sample_bottom_k(
        excerpts_df, sample_size, F.min("excerpt").alias("excerpt")
    )["excerpt"]
    excerpts = [text.decode(errors="replace") for text in sampled.to_pylist() if text]
    return train_tagger(
        generate_labelled_examples(excerpts, seed=seed), KINDS, seed=seed
    )


def detect_pii_spans(
    tagger: SpanTagger, texts: Sequence[str]
) -> list[dict[Span, bool]]:
    """Map each text's spans, ordered by kind and start, to whether only the model found them."""
    kinds = list(dict.fromkeys((*KINDS, *tagger.kinds)))
    spans_per_text = []
    for text, predicted_spans in zip(texts, tagger.tag(texts)):
        standard_spans = sorted(find_standard_spans(text), key=lambda span: span.start)
        starts = [span.start for span in standard_spans]
        running_max_end = [0, *accumulate((span.end for span in standard_spans), max)]
        spans = dict.fromkeys(standard_spans, False)
        for kind, start, end in predicted_spans:
            if running_max_end[bisect_left(starts, end)] <= start and is_plausible(
                kind, text[start:end]
            ):
                spans[Span(kind, start, end)] = True
        sorted_spans = sorted(
            spans, key=lambda span: (kinds.index(span.kind), span.start)
        )
        spans_per_text.append({span: spans[span] for span in sorted_spans})
    return spans_per_text


def make_pii_detector(spark: SparkSession, tagger: SpanTagger) -> TextFunction:
    """Build a Column function returning a text's PII spans: `kind`, `start`, `end` and `learned`.

    Texts are never truncated; null and empty texts have no spans. Regex matches are always kept,
    even when two kinds overlap. A model prediction is dropped if it overlaps a regex match or fails
    validation for its kind.
    """
    broadcast_tagger = spark.sparkContext.broadcast(tagger)

    def detect_batch(texts: list[str]) -> list[list[tuple]]:
        spans_per_text = detect_pii_spans(broadcast_tagger.value, texts)
        return [
            [(*span, learned) for span, learned in spans.items()]
            for spans in spans_per_text
        ]

    return make_text_udf(
        detect_batch,
        "array<struct<kind string, start long, end long, learned boolean>>",
    )


def find_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return `doc_id` and `spans` for every row, regardless of its id. See `make_pii_detector`."""
    spans = make_pii_detector(docs.sparkSession, tagger)("text").alias("spans")
    return ensure_parallelism(docs.select("doc_id", "text")).select("doc_id", spans)


def mask_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans,
    including nulls, and all other columns are unchanged.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def mask_batch(texts: list[str]) -> list[str | None]:
        spans_per_text = detect_pii_spans(broadcast_tagger.value, texts)
        return [
            _mask_spans(text, list(spans)) if spans else None
            for text, spans in zip(texts, spans_per_text)
        ]

    return docs.withColumn(
        "text", coalesce(make_text_udf(mask_batch, "string")("text"), "text")
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    segments, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
