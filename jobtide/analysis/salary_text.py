"""Parse salary text into a normalized annual range.

The marts use every number in the text as is. This module interprets each number in context.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    left,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    substr,
    transform,
    upper,
    when,
)

from jobtide.functions.text import nested_literal, null_if_empty
from jobtide.operators.joins import lookup_join
from jobtide.schemas import MONEY
from jobtide.settings import SettingError

_PER_UNIT_PATTERN = r"(?:\b(?:per|an?|each|every)\s+|/\s*)"
# Pay period -> (regex, periods per working year). Pay defaults to annual if no period is stated.
PAY_PERIODS = {
    "hour": (rf"\bhourly|{_PER_UNIT_PATTERN}(?:hour|hr|h)", 2080),
    "day": (rf"\bdaily|\bday\s+rate|{_PER_UNIT_PATTERN}day", 260),
    "week": (rf"\bweekly|{_PER_UNIT_PATTERN}(?:week|wk)", 52),
    "fortnight": (
        rf"\bfortnightly|\bbi-?weekly|{_PER_UNIT_PATTERN}(?:fortnight|(?:two|2|other)\s+weeks?)",
        26,
    ),
    "half month": (r"\bsemi-?monthly|\btwice\s+(?:a\s+month|per\s+month|monthly)", 24),
    "month": (rf"\bmonthly|{_PER_UNIT_PATTERN}(?:month|mo)", 12),
    "quarter": (rf"\bquarterly|{_PER_UNIT_PATTERN}quarter", 4),
    "year": (
        rf"\byearly|\bannual(?:ly)?|\bp\.a|{_PER_UNIT_PATTERN}(?:year|annum|yr)",
        1,
    ),
}
CURRENCY_SYMBOLS = {
    **{"$": "USD", "US$": "USD", "CA$": "CAD", "C$": "CAD", "AU$": "AUD", "A$": "AUD"},
    **{"NZ$": "NZD", "S$": "SGD", "HK$": "HKD", "MX$": "MXN", "R$": "BRL"},
    **{"€": "EUR", "£": "GBP", "₹": "INR", "zł": "PLN"},
}
# Matched case-insensitively. Other three-letter codes next to an amount must be uppercase.
CURRENCY_CODES = "AUD BRL CAD CHF CNY CZK DKK EUR GBP HKD INR JPY KRW MXN NOK NZD PLN SEK SGD USD ZAR".split()
MAX_CURRENCY_SYMBOLS = 2_000
PLAUSIBLE_USD_RANGE = (5_000, 2_000_000)

_KNOWN_CURRENCY_PATTERN = rf"(?<!\p{{L}})(?:{'|'.join(CURRENCY_CODES)})(?!\p{{L}})"
_UNKNOWN_CURRENCY_PATTERN = (
    r"(?<!\p{L})(?!AND|DAY|FOR|MAX|MIN|NET|OTE|PAY|PER|REF|THE)(?-i:[A-Z]{3})(?!\p{L})"
)
_PERIOD_PATTERN = rf"(?:{'|'.join(pattern for pattern, _ in PAY_PERIODS.values())})\b"
_NUMBER_PATTERN = r"([0-9]{1,3}(?:\h[0-9]{3}(?![0-9]))++(?:[.,][0-9]++)?|[0-9]++(?:[.,][0-9]++)*+)(\s*k\b)?"
_NON_SALARY_PATTERN = r"(?i)\b(?:allowance|stipend|budget|bonus|equity|pension|match|requisition|reference|ref)\b"
_PENSION_PLAN_PATTERN = r"(?i)(?<![\p{Sc}\d,.-])\b(?:401\s?\(?k|403\s?\(?b)\b\)?"
_EXTRA_PAY_PATTERN = r"(?:plus|with|including|excluding|\+)\s"
# A standalone pay period after a comma or in parentheses applies to the preceding amount.
_DELIMITED_PERIOD_PATTERN = rf"(?iU)[,(]\s*((?:paid\s+)?{_PERIOD_PATTERN})(?=\s*(?:$|[(),;.]|and\s|{_EXTRA_PAY_PATTERN}))"
_UPPER_BOUND_PATTERN = r"(?iU)\b(?:up\s+to|at\s+most|under|max(?:imum)?(?:\s+of)?)\W*$"
_LOWER_BOUND_PATTERN = (
    r"(?iU)\b(?:from|at\s+least|over|start(?:s|ing)\s+at|min(?:imum)?(?:\s+of)?)\W*$"
)


def normalize_salaries(
    listings: DataFrame, usd_rates: Mapping[str, float] | None = None
) -> DataFrame:
    """Return `id`, `salary_raw` and the `with_annual_pay` columns for listings with salary text."""
    return with_annual_pay(listings.select("id", "salary_raw").dropna(), usd_rates)


def with_annual_pay(
    listings: DataFrame,
    usd_rates: Mapping[str, float] | None = None,
    plausible_range: tuple[float, float] = PLAUSIBLE_USD_RANGE,
) -> DataFrame:
    """Parse the salary text and add it as an annual range in USD.

    Splits the text into clauses and parses the first with a monetary amount that is not an
    allowance, bonus, pension plan or reference number. An open bound, as in "up to $150k", is null.
    `usd_rates` maps other currencies to USD per unit. `status` is `ok` or the reason there is no
    range: `no_amount`, `not_pay`, `implausible`, or `unknown_currency` if the currency is missing
    or has no exchange rate.
    """
    rate_map = nested_literal({"USD": 1.0, **(usd_rates or {})}, "map<string,double>")
    parsed = _with_parsed_pay(listings, CURRENCY_SYMBOLS).withColumn(
        "rate", rate_map[col("currency")]
    )
    return parsed.select(
        *listings.columns,
        *_build_annual_usd_columns(plausible_range, "unknown_currency"),
    )


def convert_pay_offers(
    offers: DataFrame, symbols: DataFrame, rates: DataFrame, max_rate_age_days: int = 60
) -> DataFrame:
    """Convert pay like `with_annual_pay`, using a symbol table and rates as of each posting date.

    Uses the latest valid quote at most `max_rate_age_days` old and returns its date as `rate_date`.
    Non-USD pay with no such quote or no posting date gets the `status` `no_rate`.
    """
    symbol_rows = (
        symbols.select("sign", "currency")
        .dropna()
        .limit(MAX_CURRENCY_SYMBOLS + 1)
        .collect()
    )
    if len(symbol_rows) > MAX_CURRENCY_SYMBOLS:
        raise SettingError(
            f"there cannot be more than {MAX_CURRENCY_SYMBOLS} currency signs"
        )
    quotes = (
        rates.filter(col("usd_per_unit") > 0)
        .groupBy("currency", "rate_date")
        .agg(F.max("usd_per_unit").alias("rate"))
    )
    next_rate_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    valid_to = least(
        date_sub(next_rate_date, 1), date_add("rate_date", max_rate_age_days)
    )
    daily_rates = quotes.withColumn("last_day", valid_to).withColumn(
        "date_posted", explode(sequence("rate_date", "last_day"))
    )
    parsed = _with_parsed_pay(offers, dict(symbol_rows))
    return (
        lookup_join(parsed, daily_rates, ["currency", "date_posted"], ["id"], "left")
        .withColumn("rate", when(col("currency") == "USD", 1.0).otherwise(col("rate")))
        .select(
            *offers.columns,
            *_build_annual_usd_columns(PLAUSIBLE_USD_RANGE, "no_rate"),
            "rate_date",
        )
    )


def _build_annual_usd_columns(
    plausible_range: tuple[float, float], missing_rate_status: str
) -> list[Column]:
    """Build the output columns from `rate` and the columns added by `_with_parsed_pay`."""
    periods_per_year = {period: count for period, (_, count) in PAY_PERIODS.items()}
    factor = (
        col("rate") * nested_literal(periods_per_year, "map<string,int>")[col("period")]
    )
    low = col("low") * factor
    high = col("high") * factor
    is_plausible = (least(low, high) >= plausible_range[0]) & (
        greatest(low, high) <= plausible_range[1]
    )
    status = (
        when(~col("names_money"), "no_amount")
        .when(isnull("period"), "not_pay")
        .when(isnull("currency"), "unknown_currency")
        .when(isnull("rate"), missing_rate_status)
        .when(is_plausible, "ok")
        .otherwise("implausible")
    )
    return [
        status.alias("status"),
        col("currency").alias("stated_currency"),
        col("period").alias("stated_period"),
        when(is_plausible, low).cast(MONEY).alias("yearly_min_usd"),
        when(is_plausible, high).cast(MONEY).alias("yearly_max_usd"),
    ]


def _with_parsed_pay(df: DataFrame, symbols: Mapping[str, str]) -> DataFrame:
    """Parse `salary_raw` into `names_money` and the stated `low`, `high`, `currency`, `period`."""
    symbol_pattern = _build_currency_symbol_pattern(symbols)
    currency_pattern = (
        f"(?:{symbol_pattern}|{_KNOWN_CURRENCY_PATTERN}|{_UNKNOWN_CURRENCY_PATTERN})"
    )
    prefix_pattern = rf"(?:{currency_pattern}\s*){{0,2}}"
    money_pattern = (
        rf"(?iU){currency_pattern}\s*[0-9]|[0-9]\s*(?:k\b|\+?\s*{currency_pattern})"
    )
    range_pattern = rf"{_NUMBER_PATTERN}(?:\s*{currency_pattern}?\s*(?:[-–—]|to|and)\s*{prefix_pattern}{_NUMBER_PATTERN})?"
    amount_pattern = (
        rf"(?iU){prefix_pattern}{range_pattern}\+?(?:\s*{currency_pattern})?"
    )
    delimiter_pattern = (
        rf"(?iU)[;(\n]|[,.]\s|\s{_EXTRA_PAY_PATTERN}|\sand\s(?!{prefix_pattern}[0-9])"
    )

    text = regexp_replace("salary_raw", _PENSION_PLAN_PATTERN, ";pension")
    clauses = split(
        regexp_replace(text, _DELIMITED_PERIOD_PATTERN, " $1"), delimiter_pattern
    )
    # Skip numbers that precede the monetary amount, as in "Level 3 pays $90k".
    amounts = regexp_extract_all("clause", lit(amount_pattern), 0)
    amount_start = position("amount", "clause")
    return (
        df.withColumn(
            "money", F.filter(clauses, lambda clause: clause.rlike(money_pattern))
        )
        .withColumn(
            "clause",
            get(
                F.filter("money", lambda clause: ~clause.rlike(_NON_SALARY_PATTERN)), 0
            ),
        )
        .withColumn(
            "amount",
            get(F.filter(amounts, lambda candidate: candidate.rlike(money_pattern)), 0),
        )
        .withColumn("before", left("clause", amount_start - 1))
        .withColumn("after", substr("clause", amount_start + length("amount")))
        .select(
            *df.columns,
            get("money", 0).isNotNull().alias("names_money"),
            *_parse_range_bounds(f"(?iU){range_pattern}"),
            _resolve_currency(symbol_pattern, symbols).alias("currency"),
            _extract_pay_period().alias("period"),
        )
    )


def _build_currency_symbol_pattern(symbols: Iterable[str]) -> str:
    """Build a regex for `symbols` or any Unicode currency symbol with an optional letter prefix."""
    alternatives = (
        "|".join(map(re.escape, sorted(filter(None, symbols), key=len, reverse=True)))
        or "(?!)"
    )
    return rf"(?:(?<!\p{{L}})\p{{L}}{{1,3}})?\p{{Sc}}|(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})"


def _parse_range_bounds(range_pattern: str) -> tuple[Column, Column]:
    groups = (regexp_extract("amount", range_pattern, index) for index in (1, 2, 3, 4))
    first, first_k, second, second_k = groups
    # In "$58-70k", the k suffix applies to both numbers.
    has_shared_k = (second_k != "") & (
        _parse_number(first) < 10 * _parse_number(second)
    )
    values = (
        _parse_number(first) * when((first_k != "") | has_shared_k, 1000).otherwise(1),
        _parse_number(second) * when(second_k != "", 1000).otherwise(1),
    )
    has_or_more_suffix = col("amount").contains("+") | col("after").rlike(
        r"(?iU)^\s*or\s+more\b"
    )
    is_max_only = (second == "") & col("before").rlike(_UPPER_BOUND_PATTERN)
    is_min_only = (second == "") & (
        col("before").rlike(_LOWER_BOUND_PATTERN) | has_or_more_suffix
    )
    low = when(~is_max_only, least(*values))
    high = when(~is_min_only, greatest(*values))
    return low.alias("low"), high.alias("high")


def _resolve_currency(symbol_pattern: str, symbols: Mapping[str, str]) -> Column:
    """Resolve the currency, preferring a code next to the amount to its symbol ("$70,000 CAD").

    A code elsewhere in the clause applies only if the amount has no symbol or just a bare "$".
    """

    def extract_upper(column: str, pattern: str) -> Column:
        return upper(null_if_empty(regexp_extract(column, f"(?iU){pattern}", 0)))

    symbol_to_code = nested_literal(
        {key.upper(): code for key, code in symbols.items()}, "map<string,string>"
    )
    amount_symbol = extract_upper("amount", symbol_pattern)
    is_ambiguous = isnotnull("amount") & (
        amount_symbol.isNull() | (amount_symbol == "$")
    )
    return coalesce(
        extract_upper("amount", _KNOWN_CURRENCY_PATTERN),
        extract_upper("amount", _UNKNOWN_CURRENCY_PATTERN),
        when(is_ambiguous, extract_upper("clause", _KNOWN_CURRENCY_PATTERN)),
        symbol_to_code[amount_symbol],
    )


def _extract_pay_period() -> Column:
    """Extract the pay period nearest the amount. A period following "paid" is only a fallback."""
    candidates = (
        regexp_extract("after", rf"(?iU)^(?:(?!\bpaid\b).)*?({_PERIOD_PATTERN})", 1),
        regexp_extract(
            "before", rf"(?iU)({_PERIOD_PATTERN})(?!.*{_PERIOD_PATTERN})", 1
        ),
        regexp_extract("after", rf"(?iU)({_PERIOD_PATTERN})", 1),
        when(isnotnull("amount"), "yearly"),
    )

    def normalize_period(phrase: Column) -> Column:
        patterns = {
            name: f"(?iU)^(?:{pattern})$" for name, (pattern, _) in PAY_PERIODS.items()
        }
        return coalesce(
            *(when(phrase.rlike(pattern), name) for name, pattern in patterns.items())
        )

    return get(
        transform(
            F.slice(array_remove(array(*candidates), ""), 1, 1), normalize_period
        ),
        0,
    )


def _parse_number(number_text: Column) -> Column:
    """Parse a number. A comma or dot groups thousands before exactly three digits, else is decimal."""
    ungrouped = regexp_replace(
        number_text, r"\h|[.,](?=[0-9]{3}(?![0-9])|[0-9]{2},)", ""
    )
    return replace(ungrouped, lit(","), lit(".")).try_cast("double")
