"""Labels and features shared by the models. A listing's features are an array of tokens."""

from datetime import date

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from jobtide.functions.text import WORD_CHARACTER
from jobtide.operators.salary import with_salary

# A parsed salary is treated as valid annual pay if all its amounts lie in this range.
MIN_VALID_PAY = 20_000
MAX_VALID_PAY = 400_000

# Free-text words are hashed into this many buckets, which bounds model size without dropping any.
NUM_HASH_BUCKETS = 2**18

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def with_stated_pay(listings: DataFrame) -> DataFrame:
    """Add `stated_pay`: the mean of a listing's salary amounts if all are valid, otherwise null."""
    is_valid = (col("salary_min") >= MIN_VALID_PAY) & (
        col("salary_max") <= MAX_VALID_PAY
    )
    stated_pay = when(is_valid, col("pay")).alias("stated_pay")
    return with_salary(listings).select(*listings.columns, stated_pay)


def split_by_time(label_col: str, test_from: date) -> Column:
    """Return a `split` column that holds out labelled listings posted on or after `test_from`.

    A time-based split mirrors production, where a model scores listings newer than its training set.
    """
    return (
        when(isnull(label_col), UNLABELLED)
        .when(col("date_posted") >= test_from, TEST)
        .otherwise(TRAIN)
        .alias("split")
    )


def word_tokens(column: str) -> Column:
    """Return the hash buckets of a column's lower-cased words, prefixed with the column name."""
    text = lower(coalesce(column, lit("")))
    words = regexp_extract_all(text, lit(f"{WORD_CHARACTER}+"), 0)
    buckets = transform(words, lambda word: pmod(xxhash64(word), lit(NUM_HASH_BUCKETS)))
    return _prefix_tokens(column, buckets.cast("array<string>"))


def value_token(column: str) -> Column:
    """Encode a column's value as a single categorical token. Null gets its own token."""
    return array(concat_ws(":", lit(column), column))


def skill_tokens() -> Column:
    """Return one token per distinct skill in a tagged listing."""
    return _prefix_tokens("skill", col("mentions.skill"))


def fit_token_vectorizer(
    df: DataFrame, input_col: str = "tokens"
) -> CountVectorizerModel:
    """Fit a vectorizer that adds `features`, with a vocabulary covering every token in `df`."""
    return CountVectorizer(
        inputCol=input_col, outputCol="features", vocabSize=2**31 - 1
    ).fit(df)


def _prefix_tokens(prefix: str, tokens: Column) -> Column:
    return transform(
        array_distinct(tokens), lambda token: concat(lit(f"{prefix}:"), token)
    )
