"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of words in descending order of frequency. A
text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull, row_number

from jobtide.llm.arrays import find_matching_indices, get_parent_indices, concat_ranges
from jobtide.llm.texts import TextFunction, iter_text_chunks, map_batches, make_text_udf
from jobtide.llm.words import HASH_BASE, Alphabet, folded
from jobtide.runtime import ensure_parallelism

UNDETERMINED = "und"
# Limits the broadcast size. More distinct labels than this cannot be languages and are rejected.
MAX_LANGUAGES = 2_000

_LONGEST_GRAM = 4
_TEXT_SIZE = 300
# A key packs a text's index in its chunk into the high bits and an n-gram hash into the low bits.
_GRAM_BITS = 48
# N-grams are generated in segments of this many characters, regardless of text length.
_PIECE_LENGTH = 1 << 19
# Each task aggregates counts across batches and flushes when its buffer exceeds this many entries.
_COUNTS_HELD = 1 << 19

# A text's length class is the bit length of its character count.
_LENGTH_CLASSES = 32
# Minimum number of labelled texts needed to estimate a threshold for a length class.
_FEWEST_TEXTS = 20
# Lower quantile of scores for the labelled language, and upper quantile for the best other one.
_OWN_LOW, _OTHER_HIGH = 0.001, 0.99

# Sorted, distinct keys and their occurrence counts.
_NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """Profiles for all languages, stored as parallel arrays sorted by n-gram hash."""

    languages: list[str]
    size: int
    grams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray

    def closest(self, texts: Sequence[str], text_size: int) -> list[tuple[str, float]]:
        """Return each text's closest language and score, using its top `text_size` n-grams."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        scores, has_letters = self.scores(texts, text_size)
        return [
            (self.languages[best_index], score) if is_scorable else (UNDETERMINED, 0.0)
            for best_index, score, is_scorable in zip(
                scores.argmax(1), scores.max(1), has_letters
            )
        ]

    def scores(
        self, texts: Sequence[str], text_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language score matrix and a mask of the texts that contain letters."""
        text_indices, ngrams, ranks = _build_text_profiles(
            texts, min(text_size, self.size)
        )
        text_matches, profile_matches = find_matching_indices(ngrams, self.grams)
        # An n-gram missing from a profile incurs the maximum penalty, `size`; a match reduces it.
        similarity = np.bincount(
            text_indices[text_matches] * len(self.languages)
            + self.language_numbers[profile_matches],
            self.size - np.abs(ranks[text_matches] - self.ranks[profile_matches]),
            len(texts) * len(self.languages),
        ).reshape(len(texts), -1)
        max_distance = np.bincount(text_indices, minlength=len(texts)) * self.size
        return similarity / np.maximum(max_distance, 1)[:, None], max_distance > 0


def learn_profiles(labelled_df: DataFrame, size: int = 1_000) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams per `lang`, using each `text` in full.

    Rows with a null language or no letters are ignored; duplicate rows are all counted. Frequency
    ties are broken by n-gram hash. Counts are pre-aggregated during the scan and the rank limit is
    applied before the window shuffle, so a dominant language does not cause task skew.
    """
    training_df = labelled_df.select("lang", "text").filter(isnotnull("lang"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("times"), "gram"))
    entries = (
        map_batches(
            training_df, _count_batch_ngrams, "lang string, gram long, times long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
        .select("lang", "gram", rank.alias("rank"))
        .filter(col("rank") <= size)
        .limit(MAX_LANGUAGES * size + 1)
        .toArrow()
        .sort_by("gram")
    )
    languages, lang_ids = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    return LanguageProfiles(
        languages.tolist(),
        size,
        entries["gram"].to_numpy(),
        lang_ids,
        entries["rank"].to_numpy(),
    )


def learn_thresholds(labelled_df: DataFrame, profiles: LanguageProfiles) -> np.ndarray:
    """Estimate the minimum score needed to accept a text, per language and length class.

    Each threshold is the midpoint between a low quantile of the texts' scores for their labelled
    `lang` and a high quantile of their scores for the best other language, which they would get if
    their own had no profile. It is capped at the low quantile. Duplicates count once, and
    misclassified texts are excluded. A class with too few texts falls back to the threshold of the
    next shorter class, or 0. With fewer than two languages there is nothing to compare, so all
    thresholds are 0.
    """
    thresholds = np.zeros((len(profiles.languages), _LENGTH_CLASSES))
    if len(profiles.languages) < 2:
        return thresholds

    def quantile(score_col: str, probability: float) -> Column:
        # Rounding down to hundredths limits aggregation state to 101 distinct values per group.
        hundredths = f"floor({score_col} * 100)"
        return (
            expr(f"percentile_disc({probability}) WITHIN GROUP (ORDER BY {hundredths})")
            / 100
        )

    profiles_bc = labelled_df.sparkSession.sparkContext.broadcast(profiles)
    training_df = labelled_df.select("lang", "text").filter(
        col("lang").isin(profiles.languages)
    )
    schema = "language long, length long, own double, other double"
    class_stats_df = (
        map_batches(
            training_df,
            lambda batches: _score_labelled_batches(batches, profiles_bc.value),
            schema,
        )
        .filter(col("own") > col("other"))
        .distinct()
        .groupBy("language", "length")
        .agg(count("*"), quantile("own", _OWN_LOW), quantile("other", _OTHER_HIGH))
    )
    for lang_id, length_class, text_count, own_low, other_high in sorted(
        class_stats_df.collect()
    ):
        if text_count >= _FEWEST_TEXTS:
            thresholds[lang_id, length_class:] = min(
                own_low, (own_low + other_high) / 2
            )
    return thresholds


def make_language_detector(
    spark: SparkSession, profiles: LanguageProfiles, text_size: int = _TEXT_SIZE
) -> TextFunction:
    """Return a Column function that maps a text to a struct of `lang_pred` and `score`.

    The score is 1 minus the out-of-place distance normalised by its maximum. Ties go to the first
    language by name. The result is `und` with score 0 if the text is null or has no letters, or if
    no language was learned. Texts are never truncated.
    """
    profiles_bc = spark.sparkContext.broadcast(profiles)
    return make_text_udf(
        lambda texts: profiles_bc.value.closest(texts, text_size),
        "lang_pred string, score double",
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, regardless of its id.

    See `make_language_detector` for scoring details.
    """
    prediction = make_language_detector(docs.sparkSession, profiles)("text").alias(
        "found"
    )
    return (
        ensure_parallelism(docs.select("doc_id", "text"))
        .select("doc_id", prediction)
        .select("doc_id", "found.*")
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.3,
    thresholds: np.ndarray | None = None,
) -> DataFrame:
    """Keep rows whose text meets the threshold of its closest language, preserving all columns.

    If omitted, `thresholds` are learned from the input's `lang` column; see `learn_thresholds`.
    `min_score` is a lower bound on all thresholds and by itself rejects only random letters and
    unknown scripts. Texts without letters are always dropped. If no language was learned, all other
    rows are kept.
    """
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    if thresholds is None:
        thresholds = learn_thresholds(docs, profiles)
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (profiles, thresholds.clip(min_score))
    )

    def is_known_language(texts: Sequence[str]) -> np.ndarray:
        lang_profiles, min_scores = model_bc.value
        scores, has_letters = lang_profiles.scores(texts, _TEXT_SIZE)
        return has_letters & (
            scores.max(1) >= min_scores[scores.argmax(1), _get_length_classes(texts)]
        )

    return docs.filter(make_text_udf(is_known_language, "boolean")("text"))


def _get_length_classes(texts: Sequence[str]) -> list[int]:
    return [len(text).bit_length() for text in texts]


def _score_labelled_batches(
    batches: Iterator[pa.RecordBatch], profiles: LanguageProfiles
) -> Iterator[pa.RecordBatch]:
    languages = pa.array(profiles.languages)
    for batch in batches:
        labels = pc.index_in(batch["lang"], languages).to_numpy().astype(np.int64)
        for rows, texts in iter_text_chunks(batch["text"]):
            scores, _ = profiles.scores(texts, _TEXT_SIZE)
            label_mask = labels[rows, None] == np.arange(len(profiles.languages))
            yield pa.record_batch(
                {
                    "language": labels[rows],
                    "length": _get_length_classes(texts),
                    "own": scores[label_mask],
                    "other": np.where(label_mask, 0, scores).max(1),
                }
            )


def _count_text_ngrams(texts: Sequence[str]) -> _NgramCounts:
    """Count the character n-grams of each text's words, padding each word with a space per side."""
    codes, starts = folded(texts, Alphabet.LETTERS)

    def count_segment(offset: int) -> _NgramCounts:
        text_indices = get_parent_indices(
            np.diff((starts - 1).clip(offset, offset + _PIECE_LENGTH))
        )
        segment = codes[offset : offset + _PIECE_LENGTH + _LONGEST_GRAM]
        return np.unique(_compute_ngram_keys(segment, text_indices), return_counts=True)

    return reduce(_added, map(count_segment, range(0, len(codes), _PIECE_LENGTH)))


def _added(*counts: _NgramCounts) -> _NgramCounts:
    keys, frequencies = map(np.concatenate, zip(*counts))
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[group_starts]], np.add.reduceat(frequencies[order], group_starts)


def _compute_ngram_keys(codes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the packed key of every n-gram starting in the first `len(text_indices)` codes.

    `text_indices` maps each start position to the text it belongs to.
    """
    codes = np.concatenate((codes, np.zeros(_LONGEST_GRAM, np.uint32)))
    is_letter = codes != 0
    hashes = np.ones(len(text_indices), np.uint64)
    within_word = np.ones(len(text_indices), bool)
    has_letter = np.zeros(len(text_indices), bool)
    keys = []
    for offset in range(_LONGEST_GRAM):
        window = slice(offset, offset + len(text_indices))
        hashes = (hashes + codes[window]) * HASH_BASE
        has_letter |= is_letter[window]
        valid_starts = np.flatnonzero(within_word & has_letter)
        ngrams = (hashes[valid_starts] >> (64 - _GRAM_BITS)).view(np.int64)
        keys.append(text_indices[valid_starts] << _GRAM_BITS | ngrams)
        if offset:
            within_word &= is_letter[window]
    return np.concatenate(keys)


def _build_text_profiles(
    texts: Sequence[str], size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and 1-based rank of each text's `size` most frequent n-grams."""
    keys, frequencies = _count_text_ngrams(texts)
    text_indices = keys >> _GRAM_BITS
    keys = keys[np.argsort((text_indices << _GRAM_BITS) - frequencies, kind="stable")]
    ranks = concat_ranges(1, np.bincount(text_indices))
    top_mask = ranks <= size
    return (
        text_indices[top_mask],
        keys[top_mask] & ((1 << _GRAM_BITS) - 1),
        ranks[top_mask],
    )


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: dict[str, _NgramCounts] = {}

    def flush_buffer() -> Iterator[pa.RecordBatch]:
        while buffer:
            lang, (ngrams, frequencies) = buffer.popitem()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams,
                    "times": frequencies,
                }
            )

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = (
                _count_text_ngrams([" ".join(texts)])
                for _, texts in iter_text_chunks(lang_texts)
            )
            buffer[lang] = (
                _added(buffer[lang], *counts) if lang in buffer else _added(*counts)
            )
        if sum(len(ngrams) for ngrams, _ in buffer.values()) > _COUNTS_HELD:
            yield from flush_buffer()
    yield from flush_buffer()
