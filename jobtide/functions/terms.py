"""Case folding and regex builders for whole-word matching of dictionary terms.

Case folding maps each character to exactly one character. Unlike `lower`, it is context-independent
and preserves string length, so it cannot shift word boundaries.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from functools import cache
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring,
    translate,
)

from jobtide.functions.text import NON_WORD_CHARACTER, WORD_CHARACTER

# Only the first two Unicode planes contain cased characters.
_CASED_CODE_POINTS = range(0x20000)


@cache
def _get_case_fold_table() -> dict[int, str]:
    """Map code points to their case-folded characters, omitting those that do not change."""
    table = {}
    for character in map(chr, _CASED_CODE_POINTS):
        upper = character.upper()
        folded = (upper if len(upper) == 1 else character).lower()[0]
        if folded != character and folded.isalpha() == character.isalpha():
            table[ord(character)] = folded
    return table


@cache
def _get_case_variants() -> dict[str, str]:
    """Map each case-folded character to the other characters that fold to it."""
    variants = defaultdict(str)
    for code_point, folded in _get_case_fold_table().items():
        variants[folded] += chr(code_point)
    return dict(variants)


def fold_string(text: str) -> str:
    """Case-fold `text` for case-insensitive comparison."""
    return text.translate(_get_case_fold_table())


def fold_case(text: Column | str, alphabet: Collection[str] | None = None) -> Column:
    """Case-fold a column using the same rules as `fold_string`.

    If `alphabet` is given, only fold characters whose folded form is in it.
    """
    variants = _get_case_variants()
    source_chars = "".join(
        variants.get(c, "") for c in sorted(variants if alphabet is None else alphabet)
    )
    return translate(text, source_chars, fold_string(source_chars))


def is_word_character(character: str) -> bool:
    """Check whether a character is a letter, a decimal digit or an underscore."""
    return character.isalpha() or character.isdecimal() or character == "_"


def is_whole_word(term: Column | str) -> Column:
    """Check whether a term begins and ends with a word character."""
    return concat(substring(term, 1, 1), substring(term, -1, 1)).rlike(
        WORD_CHARACTER * 2
    )


def extract_longest_terms(text: Column, folded_terms: Iterable[str]) -> Column:
    """Extract the longest whole-word term match at each position, preserving its original case.

    The pattern uses a lookahead, so a single scan also finds overlapping matches.
    """
    terms = sorted(folded_terms)
    alternation = _build_trie_pattern(terms) if terms else "(?!)"
    pattern = f"{NON_WORD_CHARACTER}(?=({alternation})(?!{WORD_CHARACTER}))"
    return regexp_extract_all(concat(lit(" "), text), lit(pattern), 1)


def build_term_pattern(term: Column) -> Column:
    """Build a regex that matches `term` literally, with no word character on either side."""
    escaped = regexp_replace(term, r"\p{Punct}", r"\\$0")
    return concat(
        lit(rf"(?:\A|{NON_WORD_CHARACTER})"), escaped, lit(f"(?!{WORD_CHARACTER})")
    )


def _build_trie_pattern(terms: list[str]) -> str:
    """Build a longest-match regex from sorted terms, testing each common prefix only once."""
    branches = []
    for _, group in groupby(filter(None, terms), key=lambda term: term[0]):
        group_terms = list(group)
        prefix = commonprefix(group_terms)
        branches.append(
            _build_case_insensitive_pattern(prefix)
            + _build_trie_pattern([term[len(prefix) :] for term in group_terms])
        )
    if terms[0] == "":
        branches.append("")
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _build_case_insensitive_pattern(folded: str) -> str:
    variants = _get_case_variants()
    return "".join(
        f"[{c}{variants[c]}]" if c in variants else re.escape(c) for c in folded
    )
