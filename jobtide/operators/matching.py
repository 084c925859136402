"""Match dictionary terms in text and tag listings with their skills.

Matching is literal and case-insensitive, with no word character allowed directly before or after
the term. Matches are stored in an array on the listing's row, so downstream counts need neither a
distinct over listing ids nor a join back to the listings.
"""

import zlib
from collections import Counter, defaultdict
from collections.abc import Sequence
from enum import Enum
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    crc32,
    explode,
    flatten,
    inline_outer,
    isnotnull,
    lit,
    min_by,
    regexp_extract_all,
    regexp_like,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from jobtide.functions.terms import (
    fold_string,
    fold_case,
    is_whole_word,
    is_word_character,
    extract_longest_terms,
    build_term_pattern,
)
from jobtide.functions.text import NON_WORD_CHARACTER, WORD_CHARACTER, nested_literal
from jobtide.operators.joins import salted_join
from jobtide.runtime import checkpoint_eagerly, ensure_parallelism

# Limits for inlining a dictionary in the plan sent to every executor. Larger ones use a join.
MAX_INLINE_ROWS = 500_000
MAX_INLINE_CHARACTERS = 32_000_000
# Java's regex engine recurses once per case-insensitive letter, so terms longer than this are
# matched separately against the case-folded text.
_LONGEST_TERM_IN_PATTERN = 200


class BoundaryMode(Enum):
    """Word-boundary rule that determines which terms can match."""

    STRICT = "strict"
    """Match only terms that start and end with a word character: `Node.js`, but never `C#`."""

    EDGE = "edge"
    """Match any non-empty term, so `C#` matches in "uses C# daily"."""


class TermMatcher(Protocol):
    """A dictionary compiled for matching. If `works_in_scan` is true, tagging needs no shuffle."""

    works_in_scan: bool

    def tag(
        self, rows: DataFrame, text: Column, output: str, key: Sequence[str]
    ) -> DataFrame:
        """Add `output`, an array of the distinct dictionary rows whose term occurs in `text`.

        Each element is a struct of the dictionary's columns plus `copies`, the row's count in the
        dictionary. Null text gives an empty array. `key` must uniquely identify a row of `rows`.
        """


def build_term_matcher(
    dictionary: DataFrame, term: str, boundary: BoundaryMode = BoundaryMode.STRICT
) -> TermMatcher:
    """Build an inline or join matcher for the column `term`, based on the size of `dictionary`."""
    head = dictionary.limit(MAX_INLINE_ROWS + 1).collect()
    char_count = sum(len(str(value)) for row in head for value in row)
    if len(head) <= MAX_INLINE_ROWS and char_count <= MAX_INLINE_CHARACTERS:
        return InlineMatcher(head, dictionary.schema, term, boundary)
    return JoinMatcher(dictionary, term, boundary)


class InlineMatcher:
    """Matcher for dictionaries that fit in executor memory. One scan per text finds all terms."""

    works_in_scan = True

    def __init__(
        self, rows: list[Row], schema: StructType, term: str, boundary: BoundaryMode
    ):
        row_counts = Counter(
            row for row in rows if self._can_be_found(row[term], boundary)
        )
        indices_by_term = defaultdict(list)
        for index, row in enumerate(row_counts):
            indices_by_term[fold_string(row[term])].append(index)
        self._long_terms = [
            {"folded": folded, "numbers": indices_by_term.pop(folded)}
            for folded in list(indices_by_term)
            if len(folded) > _LONGEST_TERM_IN_PATTERN
        ]

        # The scan returns only the longest match at each position, so a term also maps to its
        # prefix terms. Spark map lookups are linear, so the map is split into hash buckets.
        buckets: list[dict[str, list[int]]] = [
            {} for _ in range(len(indices_by_term) + 1)
        ]
        for folded in indices_by_term:
            ends = [
                pos for pos, c in enumerate(folded + " ") if not is_word_character(c)
            ]
            prefix_indices = [
                index for end in ends for index in indices_by_term.get(folded[:end], ())
            ]
            buckets[zlib.crc32(folded.encode()) % len(buckets)][folded] = prefix_indices

        self._terms = list(indices_by_term)
        self._bucket_count = len(buckets)
        self._buckets = nested_literal(buckets, "array<map<string,array<int>>>")
        self._entries = nested_literal(
            [{**row.asDict(), "copies": count} for row, count in row_counts.items()],
            ArrayType(StructType([*schema, StructField("copies", LongType())])),
        )

    @staticmethod
    def _can_be_found(term: str | None, boundary: BoundaryMode) -> bool:
        if not term:
            return False
        return boundary is BoundaryMode.EDGE or all(
            map(is_word_character, (term[0], term[-1]))
        )

    def tag(
        self, rows: DataFrame, text: Column, output: str, key: Sequence[str]
    ) -> DataFrame:
        """See `TermMatcher.tag`."""
        alphabet = set("".join(self._terms))
        text = coalesce(text, lit(""))
        matches = array_distinct(extract_longest_terms(text, self._terms))
        folded = transform(matches, lambda term: fold_case(term, alphabet))
        indices = array_distinct(flatten(transform(folded, self._entry_numbers)))
        if self._long_terms:
            alphabet = {
                character for term in self._long_terms for character in term["folded"]
            }
            long_term_indices = transform(
                array(fold_case(text, alphabet)), self._long_term_numbers
            )
            indices = concat(indices, long_term_indices[0])
        return rows.withColumn(
            output, transform(indices, lambda index: self._entries[index])
        )

    def _long_term_numbers(self, text: Column) -> Column:
        matches = F.filter(
            nested_literal(
                self._long_terms, "array<struct<folded string, numbers array<int>>>"
            ),
            lambda term: text.contains(term.folded)
            & regexp_like(text, build_term_pattern(term.folded)),
        )
        return flatten(matches.numbers)

    def _entry_numbers(self, folded: Column) -> Column:
        return self._buckets[(crc32(folded) % self._bucket_count).cast("int")][folded]


class JoinMatcher:
    """Matcher for any dictionary size: a token equi-join finds candidates, a regex verifies them.

    Every token of a matching term also occurs in the text, so joining on one token is enough. The
    token shared by the fewest terms is used as the join key to keep the candidate set small.
    """

    works_in_scan = False

    def __init__(self, dictionary: DataFrame, term: str, boundary: BoundaryMode):
        is_strict = boundary is BoundaryMode.STRICT
        is_matchable = is_whole_word(term) if is_strict else col(term) != ""
        # In EDGE mode a term may contain no words, in which case it joins on a single character.
        self._token = (
            f"{WORD_CHARACTER}+"
            if is_strict
            else f"{WORD_CHARACTER}+|{NON_WORD_CHARACTER}"
        )
        terms = (
            dictionary.filter(is_matchable)
            .groupBy(*dictionary.columns)
            .agg(F.count("*").alias("copies"))
            .groupBy(fold_case(term).alias("folded"))
            .agg(collect_list(struct(*dictionary.columns, "copies")).alias("entries"))
        )
        tokens = terms.select("folded", explode(self._tokens("folded")).alias("_token"))
        token_rank = struct(col("_token").rlike(NON_WORD_CHARACTER), "count", "_token")
        join_tokens = (
            salted_join(
                tokens, tokens.groupBy("_token").count(), ["_token"], ["folded"]
            )
            .groupBy("folded")
            .agg(min_by("_token", token_rank).alias("_token"))
        )
        # Single-word terms are matched exactly by the join and need no regex check.
        folded = col("folded")
        pattern = when(folded.rlike(NON_WORD_CHARACTER), build_term_pattern(folded))
        self._proposals = checkpoint_eagerly(
            terms.join(join_tokens, "folded").select(
                "_token", struct(pattern.alias("pattern"), "entries").alias("_proposal")
            )
        )

    def _tokens(self, folded: str) -> Column:
        return array_distinct(regexp_extract_all(folded, lit(self._token), 0))

    def tag(
        self, rows: DataFrame, text: Column, output: str, key: Sequence[str]
    ) -> DataFrame:
        """See `TermMatcher.tag`."""
        texts = rows.withColumn("_text", fold_case(text))
        # Both sides come directly from a shuffle, so AQE splits partitions skewed by common tokens.
        candidates = (
            texts.select(*key, explode(self._tokens("_text")).alias("_token"))
            .join(self._proposals, "_token")
            .groupBy(*key)
            .agg(collect_set("_proposal").alias("_proposed"))
        )
        matches = F.filter(
            "_proposed",
            lambda term: term.pattern.isNull() | regexp_like("_text", term.pattern),
        )
        return (
            texts.join(candidates, list(key), "left")
            .withColumn(output, coalesce(flatten(matches.entries), array()))
            .select(*rows.columns, output)
        )


def build_skill_matcher(
    dictionary: DataFrame, boundary: BoundaryMode = BoundaryMode.STRICT
) -> TermMatcher:
    """Build a matcher from a dictionary with `skill` and `category` columns."""
    entries = dictionary.select("skill", col("category").alias("skill_category"))
    return build_term_matcher(entries, "skill", boundary)


def tag_listings(
    listings: DataFrame, skills: TermMatcher, key: Sequence[str] = ("id",)
) -> DataFrame:
    """Add `mentions`, the dictionary rows matched in each listing's description.

    These *tagged* listings, still one row per listing, are the input to the marts and analyses.
    """
    return skills.tag(
        ensure_parallelism(listings), col("description_raw"), "mentions", key
    )


def skill_set() -> Column:
    """Return a tagged listing's distinct skills in code-point order, ignoring their categories."""
    return sort_array(array_distinct("mentions.skill"))


def distinct_mentions(tagged: DataFrame) -> DataFrame:
    """Explode `mentions` into one row per listing and distinct (`skill`, `skill_category`)."""
    # With plain `inline`, Catalyst infers a filter that would rerun matching on every text.
    return tagged.select("*", inline_outer("mentions")).filter(isnotnull("skill"))


def listing_skills(tagged: DataFrame, with_total: bool = False) -> DataFrame:
    """Return one row per listing and distinct `skill` it mentions.

    If `with_total` is set, every listing also gets a row with a null skill, so a single
    aggregation gives both the per-skill counts and the total listing count.
    """
    skills = array_distinct("mentions.skill")
    if with_total:
        skills = array_append(skills, lit(None).cast("string"))
    return tagged.withColumn("skill", explode(skills))


def weighted_skill_sets(tagged: DataFrame) -> DataFrame:
    """Count `listings` per distinct set of `skills`, including the empty set."""
    return tagged.groupBy(skill_set().alias("skills")).agg(
        F.count("*").alias("listings")
    )


def match_skills(tagged: DataFrame) -> DataFrame:
    """Return one row per listing and matching dictionary row, preserving dictionary duplicates."""
    return (
        distinct_mentions(tagged)
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(
            col("id").alias("listing_id"),
            "date_posted",
            col("category").alias("listing_category"),
            "skill",
            "skill_category",
        )
    )
