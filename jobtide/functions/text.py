"""Column expression helpers for strings and literals."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    from_json,
    lit,
    nullif,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.types import DataType

WORD_CHARACTER = r"[\p{L}\p{Nd}_]"
NON_WORD_CHARACTER = r"[^\p{L}\p{Nd}_]"

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def fingerprint(*cols: Column | str) -> Column:
    """Hash the columns into a 128-bit key using truncated SHA-256; null if any input is null."""
    digest = sha2(concat(*(sha2(col, 256) for col in cols)), 256)
    return substring(unhex(digest), 1, 16)


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Build a single literal from nested lists and dicts, avoiding one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
