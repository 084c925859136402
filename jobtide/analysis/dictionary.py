"""Skill dictionary maintenance: preview the impact of changes and suggest missing terms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    arrays_zip,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    flatten,
    get,
    inline_outer,
    isnotnull,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    some,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from jobtide.functions.terms import is_whole_word
from jobtide.operators.joins import lookup_join
from jobtide.operators.matching import (
    BoundaryMode,
    listing_skills,
    build_skill_matcher,
    tag_listings,
)
from jobtide.runtime import checkpoint_eagerly

# A name is a sequence of capitalised words or any single word, with an optional suffix (`Node.js`,
# `C++`). Its context is the previous and next token; punctuation and line breaks count as tokens.
_WORD_SUFFIX_PATTERN = r"[\p{L}\p{Nd}_]*+(?:\.\p{L}++|[+#]++)?+"
_NAME_PATTERN = rf"\p{{Lu}}{_WORD_SUFFIX_PATTERN}(?: \p{{Lu}}{_WORD_SUFFIX_PATTERN})*+|\p{{L}}{_WORD_SUFFIX_PATTERN}"
_TOKEN_PATTERN = rf"{_NAME_PATTERN}|\p{{Nd}}{_WORD_SUFFIX_PATTERN}|[^\h\r]"
# The first word of a sentence is always capitalised, so a name may start at the second word.
_SENTENCE_DELIMITERS = ("\n", ".", "!", "?")


def compute_dictionary_change_impact(
    listings: DataFrame, old_dictionary: DataFrame, new_dictionary: DataFrame
) -> DataFrame:
    """Return the change type and listing count for each skill in either dictionary version."""
    versions = old_dictionary.withColumn("is_new", lit(False)).unionByName(
        new_dictionary.withColumn("is_new", lit(True))
    )
    entries = checkpoint_eagerly(
        versions.filter(isnotnull("skill"))
        .groupBy("skill", "category")
        .agg(some(~col("is_new")).alias("in_old"), some("is_new").alias("in_new"))
    )
    change_type = (
        when(~some("in_old"), "added")
        .when(~some("in_new"), "removed")
        .when(every(col("in_old") & col("in_new")), "same")
        .otherwise("recategorized")
    )
    changes = entries.groupBy("skill").agg(change_type.alias("change"))
    return _with_listing_count(
        changes, tag_listings(listings, build_skill_matcher(entries))
    )


def compare_boundary_rules(listings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count listings per skill under both boundary rules to show what strict matching misses."""
    skills = dictionary.filter(col("skill") != "").select("skill").distinct()
    tagged = tag_listings(listings, build_skill_matcher(dictionary, BoundaryMode.EDGE))
    return _with_listing_count(skills, tagged).select(
        "skill",
        when(is_whole_word("skill"), col("listing_count"))
        .otherwise(0)
        .alias("strict_count"),
        col("listing_count").alias("edge_count"),
    )


def estimate_skill_shares(
    listings: DataFrame, dictionary: DataFrame, fraction: float = 0.1
) -> DataFrame:
    """Estimate each skill's share of listings with a description by tagging only a sample.

    Sampling uses a hash of the id, so it is deterministic across row orders and retries.
    """
    normalized_hash = xxhash64("id") / 2.0**64 + 0.5
    sample = listings.filter(
        isnotnull("description_raw") & (normalized_hash < fraction)
    )
    skills = dictionary.filter(isnotnull("skill")).select("skill").distinct()
    return (
        _with_listing_count(
            skills, tag_listings(sample, build_skill_matcher(dictionary))
        )
        .select(
            "skill",
            sample.agg(count("*")).scalar().alias("sample_size"),
            col("listing_count").alias("sample_count"),
        )
        .withColumn("share", try_divide("sample_count", "sample_size"))
    )


def suggest_new_skills(
    listings: DataFrame,
    dictionary: DataFrame,
    min_employers: int = 3,
    min_score: float = 0.5,
) -> DataFrame:
    """Suggest names missing from the dictionary that occur in the same contexts as known skills.

    Known skills reveal which contexts indicate a tool: most names in "exposure to _ is" are known,
    but few in "Maintain _ ," are. A candidate's `score` is the share of known skills among the
    names in each context, averaged over its occurrences. It must occur at multiple employers, to
    exclude internal project names, and in multiple contexts, to exclude boilerplate phrases.
    A name that only occurs at the start of a line is accepted as a list item, unless it is far more
    frequent there than any known skill, which indicates a heading. `suggested_category` is the
    category most overrepresented in the candidate's listings.
    """
    tagged = tag_listings(listings, build_skill_matcher(dictionary, BoundaryMode.EDGE))
    tagged = checkpoint_eagerly(
        tagged.select("id", "company", "description_raw", "mentions")
    ).withColumn("categories", array_distinct(array_compact("mentions.skill_category")))
    occurrences = _extract_name_contexts(tagged)
    candidates = checkpoint_eagerly(
        _score_candidates(occurrences).filter(col("score") >= min_score)
    )
    candidate_listings = checkpoint_eagerly(
        lookup_join(occurrences, candidates.select("key"), ["key"], ["id"], "left_semi")
        .select("key", "id", "company", "categories")
        .distinct()
    )
    candidate_counts = candidate_listings.groupBy("key").agg(
        count("*").alias("listing_count"),
        count_distinct("company").alias("employer_count"),
    )
    # Exclude known words, or a known phrase split by a line break would yield two new candidates.
    known_words = dictionary.select(explode(split(lower("skill"), " ")).alias("key"))
    return (
        candidates.join(known_words.distinct(), "key", "left_anti")
        .join(candidate_counts.filter(col("employer_count") >= min_employers), "key")
        .join(_infer_categories(candidate_listings, tagged), "key", "left")
        .select(
            "candidate",
            "suggested_category",
            "listing_count",
            "employer_count",
            F.round("score", 4).alias("score"),
        )
    )


def _with_listing_count(skills: DataFrame, tagged: DataFrame) -> DataFrame:
    counts = (
        listing_skills(tagged).groupBy("skill").agg(count("*").alias("listing_count"))
    )
    return skills.join(counts, "skill", "left").fillna({"listing_count": 0})


def _extract_name_contexts(tagged: DataFrame) -> DataFrame:
    """Extract each listing's names and contexts, flagging names made up of its skills' words."""
    padded_text = concat(lit("\n"), "description_raw", lit("\n"))
    trigram_count = array_size("pieces") - 2
    field_offsets = enumerate(("before", "run", "after"), 1)
    trigrams = arrays_zip(
        *(
            F.slice("pieces", n, trigram_count).alias(field)
            for n, field in field_offsets
        )
    )
    first_word, rest = (get(split("run", " ", 2), n) for n in (0, 1))
    name_variants = array(
        struct(col("before").alias("lead"), col("run").alias("name")),
        struct(first_word.alias("lead"), rest.alias("name")),
    )
    starts_sentence = col("before").isin(*_SENTENCE_DELIMITERS) & rest.isNotNull()
    ends_with_known_word = array_contains(
        "known_words", try_element_at(_words("name"), lit(-1))
    )
    return (
        tagged.withColumn("known_words", flatten(transform("mentions.skill", _words)))
        .withColumn("pieces", regexp_extract_all(padded_text, lit(_TOKEN_PATTERN), 0))
        .select("id", "company", "categories", "known_words", inline_outer(trigrams))
        .filter(col("run").rlike(r"^\p{L}"))
        .select(
            "*",
            inline_outer(F.slice(name_variants, 1, 1 + starts_sentence.cast("int"))),
        )
        .withColumn("key", lower("name"))
        .withColumn("context", concat_ws(" ", "lead", "after"))
        .withColumn(
            "is_known", array_size(array_except(_words("name"), "known_words")) == 0
        )
        # Drop names that only add a prefix to a known skill, such as "Knows Go".
        .filter(col("is_known") | ~ends_with_known_word)
    )


def _score_candidates(occurrences: DataFrame) -> DataFrame:
    """Return `key`, `candidate` (spelling) and `score` for each unknown, non-boilerplate name."""
    occurrence_counts = checkpoint_eagerly(
        occurrences.groupBy("key", "name", "context", "is_known").count()
    )
    context_stats = checkpoint_eagerly(
        occurrence_counts.groupBy("context")
        .agg(
            (count_if("is_known") / (count("*") + 1)).alias("known_share"),
            F.max(when(col("is_known"), col("count"))).alias("most_known"),
        )
        .dropna()
    )
    spelling_stats = (
        lookup_join(
            occurrence_counts.filter(~col("is_known")),
            context_stats,
            ["context"],
            ["name"],
            "left",
        )
        .groupBy("key", "name")
        .agg(
            F.sum("count").alias("count"),
            F.sum(col("count") * col("known_share")).alias("weight"),
            F.min("context").alias("one_context"),
            F.max("context").alias("another_context"),
            F.max("most_known").alias("most_known"),
        )
    )
    has_multiple_contexts = F.min("one_context") != F.max("another_context")
    is_not_heading = F.sum("count") <= 3 * F.max("most_known")
    return (
        spelling_stats.groupBy("key")
        .agg(
            max_by("name", struct("weight", "name")).alias("candidate"),
            (F.sum("weight") / F.sum("count")).alias("score"),
            (
                has_multiple_contexts
                | F.min("one_context").startswith("\n") & is_not_heading
            ).alias("is_free"),
        )
        .filter("is_free")
    )


def _words(name: Column | str) -> Column:
    return regexp_extract_all(lower(name), lit(rf"\p{{L}}{_WORD_SUFFIX_PATTERN}"), 0)


def _infer_categories(candidate_listings: DataFrame, tagged: DataFrame) -> DataFrame:
    """Return each candidate's most overrepresented category, ranked by Pearson residual."""
    category = explode("categories").alias("category")
    observed_counts = (
        candidate_listings.select("key", category).groupBy("key", "category").count()
    )
    category_totals = checkpoint_eagerly(
        tagged.select(category).groupBy("category").count()
    )
    share = col("count") / category_totals.agg(F.sum("count")).scalar()
    category_shares = category_totals.select("category", share.alias("overall"))
    expected_count = col("overall") * F.sum("count").over(Window.partitionBy("key"))
    return (
        lookup_join(observed_counts, category_shares, ["category"], ["key"])
        .withColumn("surprise", (col("count") - expected_count) / sqrt(expected_count))
        .groupBy("key")
        .agg(
            max_by("category", struct("surprise", "category")).alias(
                "suggested_category"
            )
        )
    )
