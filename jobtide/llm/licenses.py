"""License detection by template matching.

The winnowed fingerprints (Schleimer, Wilkerson and Aiken, 2003) of all templates form an inverted
index. When enough fingerprint hits between a template and a text fall near one diagonal, the two
are aligned word by word in a band around it. The index is broadcast, so matching needs no shuffle.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from jobtide.llm.arrays import find_matching_indices, lengths_to_offsets
from jobtide.llm.license_templates import TEMPLATES, Template
from jobtide.llm.texts import make_text_udf
from jobtide.llm.words import TokenizedTexts, split_words
from jobtide.runtime import ensure_parallelism

# Limits the broadcast size. All SPDX license texts combined are well below this.
MAX_TEMPLATE_CHARACTERS = 32_000_000

_MATCH_SCORE = 2
_EDIT_COST = 1


class Alignment(NamedTuple):
    """An alignment of text words `first` to `last`, with a bitmask of `matched` template words."""

    score: int
    first: int
    last: int
    matched: int


class LicenseMatch(NamedTuple):
    license: str
    template: str
    coverage: float
    start: int
    end: int


class LicenseIndex:
    """A fingerprint index of license templates. Case, punctuation and line breaks are ignored.

    A fingerprint is guaranteed for every `gram + window - 1` consecutive words, so shorter
    templates are rejected. An alignment may extend `band` words beyond the fingerprint diagonals.
    """

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        min_coverage: float = 0.7,
        gram: int = 2,
        window: int = 2,
        band: int = 8,
    ):
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError("too many templates for one scan; scan for them in parts")
        self._templates = templates
        self._min_coverage = min_coverage
        self._gram = gram
        self._window = window
        self._band = band

        words = split_words([template.text for template in templates])
        if not len(templates) or words.counts.min() < gram + window - 1:
            raise ValueError(
                f"templates of at least {gram + window - 1} words are needed"
            )
        self._words = [
            part.tolist() for part in np.split(words.hashes, words.counts.cumsum()[:-1])
        ]
        self._key_words = [
            set(split_words([t.key_words]).hashes.tolist()) for t in templates
        ]

        offsets, fingerprints = winnow(words, gram, window)
        offsets = offsets[np.argsort(fingerprints)]
        self._prints = np.sort(fingerprints)
        self._owners = words.owners[offsets]
        self._positions = words.positions()[offsets]
        # Edits invalidate more fingerprints than words, so require a lower fingerprint coverage.
        self._needed = np.bincount(self._owners) * min_coverage ** (gram + window) / 2

    def matches(self, texts: Sequence[str]) -> list[list[LicenseMatch]]:
        """Return each text's matches ordered by position, keeping the best when they overlap."""
        words = split_words(texts)
        bounds = lengths_to_offsets(words.counts)
        scored_matches = []
        for text_idx, template_idx, low, high in self._candidates(words):
            offset = max(bounds[text_idx], low)
            span = words.hashes[
                offset : min(
                    bounds[text_idx + 1], high + len(self._words[template_idx])
                )
            ]
            for alignment in self._alignments(
                template_idx, span.tolist(), low - offset, high - offset
            ):
                coverage = alignment.matched.bit_count() / len(
                    self._words[template_idx]
                )
                start = words.starts[offset + alignment.first]
                end = words.ends[offset + alignment.last]
                match = LicenseMatch(
                    *self._templates[template_idx][:2], coverage, int(start), int(end)
                )
                scored_matches.append((-alignment.score, -coverage, match, text_idx))

        results = [[] for _ in texts]
        for *_, match, text_idx in sorted(scored_matches):
            insert_idx = bisect_left(
                results[text_idx], match.end, key=lambda other: other.start
            )
            if insert_idx == 0 or results[text_idx][insert_idx - 1].end <= match.start:
                results[text_idx].insert(insert_idx, match)
        return results

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, template index, and min and max diagonal of each candidate band."""
        offsets, fingerprints = winnow(words, self._gram, self._window)
        indexed = np.flatnonzero(pd.Index(fingerprints).isin(self._prints))
        text_hits, index_hits = find_matching_indices(
            fingerprints[indexed], self._prints
        )
        offsets = offsets[indexed[text_hits]]
        hits = np.array(
            [
                words.owners[offsets],
                self._owners[index_hits],
                offsets - self._positions[index_hits],
            ]
        )
        texts, templates, diagonals = hits[:, np.lexsort(hits[::-1])]
        is_new_run = (np.diff(texts) != 0) | (np.diff(templates) != 0)
        is_new_run |= np.diff(diagonals) > 2 * self._band
        run_starts = np.flatnonzero(np.concatenate(([len(texts) > 0], is_new_run)))
        run_sizes = np.diff(run_starts, append=len(texts))
        has_enough_hits = run_sizes >= self._needed[templates[run_starts]]
        for start, size in zip(run_starts[has_enough_hits], run_sizes[has_enough_hits]):
            # A notice repeated many times produces a long run of diagonals, so split it into bands.
            max_diagonal = int(diagonals[start + size - 1])
            step = 4 * self._band
            for low in range(diagonals[start], max_diagonal + 1, step):
                high = min(low + step, max_diagonal)
                yield texts[start], templates[
                    start
                ], low - self._band, high + self._band

    def _alignments(
        self, template_idx: int, text: list, low: int, high: int
    ) -> Iterator[Alignment]:
        """Yield the alignments in a band that meet the minimum coverage, best first."""
        template_words = self._words[template_idx]
        while True:
            alignment = compute_banded_alignment(template_words, text, low, high)
            n_matched = alignment.matched.bit_count()
            n_spanned = alignment.last - alignment.first + 1
            if n_matched / len(template_words) < self._min_coverage:
                return
            matched = {
                word
                for i, word in enumerate(template_words)
                if alignment.matched >> i & 1
            }
            if (
                matched >= self._key_words[template_idx]
                and n_matched / n_spanned >= self._min_coverage
            ):
                yield alignment
            text[alignment.first : alignment.last + 1] = [None] * n_spanned


def winnow(
    words: TokenizedTexts, gram: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and value of the minimum n-gram hash in each window (rightmost on ties)."""
    hashes, _ = words.grams(gram)
    n_remaining = words.counts[words.owners] - words.positions()
    starts = np.flatnonzero(n_remaining >= gram + window - 1)
    min_idx = starts
    for step in range(1, window):
        min_idx = np.where(
            hashes[starts + step] <= hashes[min_idx], starts + step, min_idx
        )
    offsets = min_idx[np.diff(min_idx, prepend=-1) != 0]
    return offsets, hashes[offsets]


def compute_banded_alignment(
    template: Sequence, text: Sequence, low: int, high: int
) -> Alignment:
    """Find the best local alignment pairing template word i with text words i + low to i + high."""
    empty_cell = (0, 0, 0, 0)
    best, prev_row = empty_cell, {}
    for i, word in enumerate(template):
        row = {}
        for j in range(max(0, i + low), min(len(text), i + high + 1)):
            diagonal = prev_row.get(j - 1, empty_cell)
            best_prev = max(
                diagonal, prev_row.get(j, empty_cell), row.get(j - 1, empty_cell)
            )
            cell = (best_prev[0] - _EDIT_COST, *best_prev[1:])
            if word == text[j]:
                score, first, _, matched = diagonal
                cell = max(
                    cell,
                    (score + _MATCH_SCORE, first if score else j, j, matched | 1 << i),
                )
            if cell[0] > 0:
                row[j] = cell
                best = cell if cell[0] > best[0] else best
        prev_row = row
    return Alignment(*best)


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Return `doc_id`, sorted distinct `licenses` and `matches` for every row, regardless of id.

    A match has `license`, `template`, `coverage` (the fraction of template words matched in order),
    `start` and `end`. Texts are never truncated; null and empty texts have no matches. Ties between
    overlapping matches are broken by license name.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(index or LicenseIndex())
    match_udf = make_text_udf(
        lambda texts: broadcast.value.matches(texts),
        "array<struct<license string, template string, coverage double, start long, end long>>",
    )
    rows = ensure_parallelism(docs.select("doc_id", "text"))
    scanned = rows.select("doc_id", match_udf("text").alias("matches"))
    licenses = sort_array(array_distinct("matches.license"))
    return scanned.select("doc_id", licenses.alias("licenses"), "matches")
