"""I-Match fingerprints with randomized lexicons, using only built-in Spark functions.

The lexicon contains terms whose inverse document frequency (IDF) is within a given range, which
excludes stop words and typos (Chowdhury et al., 2002). A signature is the hash of a document's
sorted, distinct lexicon terms. Changing one term changes the signature, so additional signatures
are computed over random subsets of the lexicon (Kolcz, Chowdhury and Alspector, 2004).

The subsets here are disjoint and shrink geometrically. An edit affects only the subsets containing
the edited terms, and a text of any length has subsets that contain just a few of its terms.

A large cluster of near-duplicates pushes its own terms out of the IDF range, so texts with too few
lexicon terms fall back on their remaining terms as a secondary lexicon.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    floor,
    get,
    isnull,
    lit,
    log,
    log2,
    lower,
    pmod,
    posexplode_outer,
    rint,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from jobtide.operators.joins import lookup_join
from jobtide.runtime import ScratchTables, ensure_parallelism

NUM_SUBSETS = 64

# Number of subsets over which the expected subset size halves.
_SUBSETS_PER_HALVING = 7
# Texts with less than this fraction of their terms in the lexicon also use the secondary lexicon.
_MIN_LEXICON_SHARE = 1 / 3
_TERM_DELIMITER_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# A term code stores the term hash in this many low bits and the subset index in the bits above.
_TERM_BITS = 24
_SEPARATOR = ":"


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 9.0, seed: int = 0
) -> DataFrame:
    """Return `term`, `idf` and `code` for each corpus term with `min_idf` <= `idf` <= `max_idf`.

    Terms are lowercased runs of letters and digits, and `idf` is ln(texts / texts with the term).
    Duplicate texts, identified by a 64-bit hash, count once, and null text is treated as empty. The
    IDF range bounds the lexicon size regardless of corpus size: it has at most exp(`max_idf`) times
    as many terms as the average text.
    """
    text_hash = xxhash64(coalesce("text", lit(""))).alias("text_hash")
    scratch = ScratchTables()
    text_counts = scratch.write(docs.groupBy(text_hash).agg(count("*").alias("copies")))
    idf = log(lit(text_counts.count()) / col("texts"))
    # Weight duplicates so they sum to one, which avoids shuffling the texts to deduplicate them.
    weight = 1 / coalesce("copies", lit(1))
    hashed_docs = ensure_parallelism(docs.select("doc_id", "text")).select(
        "*", text_hash
    )
    lexicon = (
        lookup_join(
            hashed_docs,
            text_counts.filter(col("copies") > 1),
            ["text_hash"],
            ["doc_id"],
            "left",
        )
        .select(explode(_terms("text")).alias("term"), weight.alias("share"))
        .filter(col("term") != "")
        .groupBy("term")
        .agg(rint(F.sum("share")).alias("texts"))
        .select("term", idf.alias("idf"), _encode_term(seed).alias("code"))
        .filter(col("idf").between(min_idf, max_idf))
    )
    return scratch.write(lexicon, replacing=[text_counts])


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each document's `keys` and `keep` columns with the `fingerprint` of its `text`.

    A fingerprint is the full-lexicon signature followed by one signature per subset, separated by
    colons. Subsets with none of the text's terms have an empty signature. If less than a third of a
    text's terms are in the lexicon, the remaining terms are assigned to subsets using `seed` and
    fill in the empty signatures. The other subset signatures are unchanged, so near-duplicates on
    either side of that threshold still match. A text with no terms uses its own hash as its
    signature, and null text is treated as empty. Null keys are treated as regular values. Rows with
    the same `keys`, `keep` columns and text are deduplicated.

    To aggregate a text's codes, Spark sorts one row per term, each carrying the key columns. Keep
    `keys` minimal: use the id, or the column `docs` is already partitioned by. Columns in `keep`
    are stored only once per text. Rows with equal keys are distinguished by a 64-bit hash.
    """
    text = coalesce("text", lit(""))
    key_cols = [f"key_{i}" for i in range(len(keys))]
    keep_cols = [f"kept_{i}" for i in range(len(keep))]
    # xxhash64 skips nulls, so include null flags to capture which columns are null.
    row_hash = xxhash64("text_hash", *keep_cols, *map(isnull, keep_cols)).alias(
        "row_hash"
    )
    first_term_payload = when(col("at") == 0, col("once")).alias("once")
    terms = (
        docs.select(*keys, *keep, xxhash64(text), text)
        .toDF(*key_cols, *keep_cols, "text_hash", "text")
        .select(
            *key_cols, row_hash, struct(*keep_cols, "text_hash").alias("once"), "text"
        )
        .select("*", posexplode_outer(_terms("text")).alias("at", "term"))
        .select(*key_cols, "row_hash", first_term_payload, "term")
    )
    secondary_code = when(isnull("code") & (col("term") != ""), _encode_term(seed))
    doc_codes = (
        lookup_join(
            terms,
            lexicon.select("term", "code"),
            ["term"],
            [*key_cols, "row_hash"],
            "left",
        )
        .select(
            *key_cols, "row_hash", "once", "code", secondary_code.alias("other_code")
        )
        .groupBy("row_hash", *key_cols)
        .agg(
            first("once", ignorenulls=True).alias("once"),
            collect_list("code").alias("primary"),
            collect_list("other_code").alias("secondary"),
            zeroifnull(bit_or(_subset_bit(col("code")))).alias("used"),
        )
        .select(*key_cols, "once.*", _select_signature_codes().alias("codes"))
    )
    with_offsets = doc_codes.withColumn("ends", _find_subset_offsets(col("codes")))
    return with_offsets.select(*key_cols, *keep_cols, _build_signatures()).toDF(
        *keys, *keep, "fingerprint"
    )


def compute_fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring those empty in both fingerprints.

    Identical texts score 1.
    """
    matches = array_compact(
        zip_with(
            split(left, _SEPARATOR),
            split(right, _SEPARATOR),
            lambda x, y: when((x != "") | (y != ""), x == y),
        )
    )
    return try_divide(array_size(array_remove(matches, False)), array_size(matches))


def _terms(text_col: str) -> Column:
    """Split a text column into distinct lowercase terms, which may include the empty string."""
    return array_distinct(split(lower(text_col), _TERM_DELIMITER_PATTERN))


def _encode_term(seed: int) -> Column:
    uniform_sample = (pmod(xxhash64("term", lit(seed)), lit(1 << 32)) + 1) / (1 << 32)
    subset = floor(-log2(uniform_sample) * _SUBSETS_PER_HALVING) % NUM_SUBSETS
    code = shiftleft(subset, _TERM_BITS) + pmod(xxhash64("term"), lit(1 << _TERM_BITS))
    return code.cast("int")


def _subset_bit(code: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), shiftright(code, _TERM_BITS))


def _select_signature_codes() -> Column:
    """Return sorted `primary` codes; if there are too few, fill empty subsets from `secondary`."""
    primary = col("primary")
    secondary = col("secondary")
    needs_fallback = (
        size(primary) < (size(primary) + size(secondary)) * _MIN_LEXICON_SHARE
    )
    fallback = F.filter(
        secondary, lambda code: col("used").bitwiseAND(_subset_bit(code)) == 0
    )
    codes = when(needs_fallback, concat(primary, fallback)).otherwise(primary)
    # Deduplicate, since duplicate input rows contribute the same codes more than once.
    return sort_array(array_distinct(codes))


def _find_subset_offsets(codes: Column) -> Column:
    """Binary search the sorted codes for each subset's start offset, plus the final end offset."""
    steps = lit([1 << bit for bit in reversed(range(30))])

    def find_lower_bound(subset: Column) -> Column:
        min_code = shiftleft(subset, _TERM_BITS)
        return aggregate(
            F.filter(steps, lambda step: step <= size(codes)),
            lit(0),
            lambda n, step: when(
                get(codes, n + step - 1) < min_code, n + step
            ).otherwise(n),
        )

    return transform(sequence(lit(0), lit(NUM_SUBSETS)), find_lower_bound)


def _build_signatures() -> Column:
    codes, offsets = col("codes"), col("ends")

    def hash_subset(start: Column, end: Column) -> Column:
        digest = shiftrightunsigned(
            xxhash64(F.slice(codes, start + 1, end - start)), 32
        )
        return when(end > start, F.hex(digest)).otherwise("")

    full_signature = when(size(codes) > 0, xxhash64(codes)).otherwise(col("text_hash"))
    subset_signatures = zip_with(
        F.slice(offsets, 1, NUM_SUBSETS), F.slice(offsets, 2, NUM_SUBSETS), hash_subset
    )
    return concat_ws(_SEPARATOR, F.hex(full_signature), subset_signatures)
