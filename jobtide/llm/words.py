"""Vectorised word tokenization and hashing that avoids creating a Python object per word."""

import sys
import unicodedata
from collections.abc import Sequence
from enum import Enum
from functools import cache
from typing import NamedTuple

import numpy as np

from jobtide.llm.arrays import lengths_to_offsets, get_parent_indices, concat_ranges

# An odd multiplier for polynomial hashes modulo 2**64, derived from the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Unicode has no letters or digits beyond its first four planes.
_LETTER_PLANES_END = 0x40000


class Alphabet(Enum):
    """The set of word characters, given as major Unicode categories."""

    LETTERS = "L"
    ALPHANUMERIC = "LMN"
    # Everything except ASCII whitespace. Only A to Z are lower-cased.
    NON_SPACE = None


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened in order; `counts` is the word count per text."""

    hashes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def positions(self) -> np.ndarray:
        """Return the zero-based index of each word within its text."""
        return concat_ranges(0, self.counts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the Karp-Rabin hash of the n-gram at each word, and a mask of complete n-grams.

        Near the end of a text, the hash covers only the remaining words.
        """
        remaining = self.counts[self.owners] - self.positions()
        padded = np.concatenate((self.hashes, np.zeros(n, np.uint64)))
        hashes = np.zeros_like(self.hashes)
        for offset in range(n):
            hashes = hashes * HASH_BASE + padded[offset : offset + len(hashes)] * (
                remaining > offset
            )
        return mix64(hashes), remaining >= n


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def folded(texts: Sequence[str], alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-folded texts, concatenated with a separator around each, and their offsets.

    Characters in `alphabet` are encoded as their lower-case code point plus one, all others as 0.
    """
    codes = _build_case_fold_table(alphabet).take(
        to_code_points(" ".join(["", *texts, ""]))
    )
    return codes, lengths_to_offsets([len(text) + 1 for text in texts]) + 1


def split_words(
    texts: Sequence[str],
    alphabet: Alphabet = Alphabet.ALPHANUMERIC,
    stem: int | None = None,
) -> TokenizedTexts:
    """Split texts into words with 64-bit hashes, hashing only the first `stem` characters if set."""
    codes, text_starts = folded(texts, alphabet)
    is_word_char = codes != 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    char_positions = concat_ranges(0, ends - starts).view(np.uint64)
    char_hashes = mix64(char_positions << 21 | codes[is_word_char])
    if stem is not None:
        char_hashes *= char_positions < stem
    hashes = mix64(np.add.reduceat(char_hashes, lengths_to_offsets(ends - starts)[:-1]))

    counts = np.diff(np.searchsorted(starts, text_starts))
    text_idx = get_parent_indices(counts)
    return TokenizedTexts(
        hashes,
        text_idx,
        starts - text_starts[text_idx],
        ends - text_starts[text_idx],
        counts,
    )


@cache
def _build_case_fold_table(alphabet: Alphabet) -> np.ndarray:
    if alphabet is Alphabet.NON_SPACE:
        table = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
        table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
        table[to_code_points(" \t\n\v\f\r")] = 0
        return table
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    categories = alphabet.value
    for character in map(chr, range(_LETTER_PLANES_END)):
        if unicodedata.category(character)[0] in categories:
            table[ord(character)] = ord(character.lower()[0]) + 1
    return table
