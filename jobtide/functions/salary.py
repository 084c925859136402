"""Extract salaries from free text and parse their amounts as exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_size,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    try_divide,
)

from jobtide.functions.text import strip
from jobtide.schemas import AMOUNT, MEAN_AMOUNT

# Keywords that identify a salary line. They also match inside longer words.
PAY_KEYWORD_PATTERN = (
    r"(?iU)salary|compensation|pay\s*range|base\s*pay|ote|on[-\s]*target"
)
# The start of a currency amount.
PAY_AMOUNT_PATTERN = r"(?iU)(?:\$|USD\s*)[\d,]"
# A numeric token: digits and commas, an optional decimal part and an optional k for thousands.
SALARY_TOKEN_PATTERN = r"[0-9][0-9,]*(?:\.[0-9]+)?\s*[kK]?"

_SUM_TYPE = "decimal(34,6)"


def find_salary_tag(tags: Column) -> Column:
    """Return the first of a listing card's tags that contains `$` or uppercase `USD`."""
    return get(F.filter(tags, lambda tag: tag.rlike(r"\$|USD")), 0)


def salary_line(description: Column | str) -> Column:
    """Return the first line with both a pay keyword and an amount, with whitespace trimmed."""
    salary_lines = F.filter(
        split(description, r"\v"),
        lambda line: line.rlike(PAY_AMOUNT_PATTERN) & line.rlike(PAY_KEYWORD_PATTERN),
    )
    return strip(get(salary_lines, 0))


def salary_value(token: Column) -> Column:
    """Parse a numeric token, returning null for values of 10^18 or more.

    A `k` suffix becomes an exponent, so the value is scaled first and rounded only once.
    """
    digits = regexp_replace(token, r"[,\s]", "")
    return regexp_replace(digits, "[kK]", "e3").try_cast(AMOUNT)


def parse_salary_tokens(salary_text: Column | str) -> Column:
    """Parse all numeric tokens from left to right, with null for any that overflow."""
    return transform(
        regexp_extract_all(salary_text, lit(SALARY_TOKEN_PATTERN), 0), salary_value
    )


def extract_salary_numbers(salary_text: Column | str) -> Column:
    """Extract all valid numbers, even those that are not salaries: `401k` parses as 401000."""
    return array_compact(parse_salary_tokens(salary_text))


def has_salary(salary_text: Column | str) -> Column:
    """Return whether the text contains a valid number. The result is never null."""
    return array_max(parse_salary_tokens(salary_text)).isNotNull()


def sum_amounts(amounts: Column | str) -> Column:
    """Return the exact sum of an array of amounts."""
    return aggregate(
        amounts,
        lit(0).cast(_SUM_TYPE),
        lambda total, amount: (total + amount).cast(_SUM_TYPE),
    )


def average_amounts(amounts: Column | str) -> Column:
    """Return the mean of an array of amounts to ten decimal places, or null if it is empty."""
    return try_divide(sum_amounts(amounts), array_size(amounts)).cast(MEAN_AMOUNT)
