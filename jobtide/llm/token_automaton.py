"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

It is built as in Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
The initial DFA has one state with a self-loop for every symbol. Each merge of `left` and `right`

- adds a transition on the merged token wherever `left` followed by `right` could be read, and
- redirects the transitions on `left` to a copy of their target with no transition on `right`.

Transitions with the same label share a target state, so the transition table stores one target per
label and the excluded labels per state. A state that excludes `right` also excludes every token
that later merges derive from it. Those tokens get consecutive label IDs, so each row of the table
is just a few ranges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd

from jobtide.llm.arrays import lengths_to_offsets

Merge = tuple[str, str]

# Sentinel for "no label". It indexes an extra last table entry, whose target is the start state.
_NONE = -1
_SYMBOL_BITS = 21
_END_OF_WORD = (1 << _SYMBOL_BITS) - 1


class BpeAutomaton:
    """A DFA built from a list of BPE merges. Tokens are strings with one character per symbol."""

    def __init__(self, symbols: Iterable[str], merges: Sequence[Merge]):
        symbols = list(symbols)
        self.labels, subtree_ends = _index_labels(symbols, merges)
        label_to_id = {label: n for n, label in enumerate(self.labels)}

        rows = {symbol: array("i") for symbol in symbols}
        for left, right in merges:
            if (
                left in rows
                and right in rows
                and _has_transition(rows[left], label_to_id[right])
            ):
                rows[left + right] = rows[right]
                rows[left] = _exclude_label_range(
                    rows[left], label_to_id[right], subtree_ends[right]
                )
            subtree_ends[left] = label_to_id[left + right]

        # Deduplicate states with identical rows, then concatenate the rows into one sorted table.
        # Each row's values are offset by `width` times its index; that offset identifies the state.
        states, width = {b"": 0}, len(self.labels) + 1
        targets = [
            states.setdefault(bytes(rows.get(x, b"")), len(states)) for x in self.labels
        ]
        dtype = np.min_scalar_type(len(states) * width)
        self._targets = (np.array([*targets, 0]) * width).astype(dtype)
        self._lacking = np.concatenate(
            [
                np.frombuffer(row, np.int32).astype(dtype) + n * width
                for row, n in states.items()
            ]
        )
        self._lengths = np.array([*map(len, self.labels), 0])
        self._spellings = _LabelTrie(
            {label: label_to_id[label] for label in rows}, len(self.labels)
        )

    def paths(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize concatenated words, returning the label IDs and the token count of each word.

        Each word has exactly one accepting path. All words advance in lockstep, trying the longest
        match first and backtracking from dead ends. At most one path reaches any position in a
        word, so the number of steps is linear in its length.
        """
        sequence = np.insert(symbols.astype(np.int64), lengths.cumsum(), _END_OF_WORD)
        longest_match = self._spellings.longest_at(sequence)
        fallback = self._spellings.shorter
        if np.count_nonzero(longest_match == _NONE) > len(lengths):
            raise ValueError("a word has a symbol that the vocabulary lacks")
        incoming_labels = np.full(len(sequence), _NONE)
        starts = lengths_to_offsets(lengths + 1)
        positions = starts[:-1][lengths > 0]
        labels = longest_match[positions]
        while len(positions):
            prev_labels = incoming_labels[positions]
            is_dead_end = labels == _NONE
            lookup_keys = self._targets[prev_labels] + labels.astype(
                self._targets.dtype
            )
            can_advance = ~is_dead_end & (
                np.searchsorted(self._lacking, lookup_keys, "right") % 2 == 0
            )
            incoming_labels[positions[is_dead_end]] = _NONE
            positions = (
                positions
                + self._lengths[labels] * can_advance
                - self._lengths[prev_labels] * is_dead_end
            )
            incoming_labels[positions[can_advance]] = labels[can_advance]
            labels = np.where(
                can_advance,
                longest_match[positions],
                fallback[np.where(is_dead_end, prev_labels, labels)],
            )
            is_active = sequence[positions] != _END_OF_WORD
            positions = positions[is_active]
            labels = labels[is_active]
        token_ends = np.flatnonzero(incoming_labels != _NONE)
        return incoming_labels[token_ends], np.diff(np.searchsorted(token_ends, starts))


class _LabelTrie:
    """A trie of labels. `shorter` maps each label to its longest proper prefix that is a label."""

    def __init__(self, numbers: dict[str, int], n_labels: int):
        prefixes = sorted(
            {label[:n] for label in numbers for n in range(1, len(label) + 1)}
        )
        nodes = {"": -1} | {prefix: n for n, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [nodes[p[:-1]] << _SYMBOL_BITS | ord(p[-1]) for p in prefixes]
        )
        longest_match = {"": _NONE}
        for prefix in prefixes:
            longest_match[prefix] = numbers.get(prefix, longest_match[prefix[:-1]])
        self._labels = np.array([longest_match[prefix] for prefix in prefixes])
        self.shorter = np.full(n_labels, _NONE)
        self.shorter[list(numbers.values())] = [
            longest_match[label[:-1]] for label in numbers
        ]

    def longest_at(self, sequence: np.ndarray) -> np.ndarray:
        """Return the ID of the longest label that starts at each position."""
        longest_match = np.full(len(sequence), _NONE)
        positions = np.arange(len(sequence))
        nodes = np.full(len(sequence), -1)
        depth = 0
        while len(positions):
            nodes = self._steps.get_indexer(
                nodes << _SYMBOL_BITS | sequence[positions + depth]
            )
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]
            depth = depth + 1
            longest_match[positions] = self._labels[nodes]
        return longest_match


def _index_labels(
    symbols: list[str], merges: Sequence[Merge]
) -> tuple[list[str], dict[str, int]]:
    """Return all tokens in depth-first preorder, and the exclusive end index of each subtree.

    A merged token is a child of its left token. Children are visited in reverse merge order.
    """
    children = defaultdict(list)
    subtree_size = dict.fromkeys(symbols, 1)
    for left, right in merges:
        if (
            left not in subtree_size
            or right not in subtree_size
            or left + right in subtree_size
        ):
            raise ValueError(
                f"merging {left!r} and {right!r} must make a new token of known ones"
            )
        subtree_size[left + right] = 1
        children[left].append(left + right)
    for left, right in reversed(merges):
        subtree_size[left] += subtree_size[left + right]

    labels, stack = [], list(symbols)
    while stack:
        labels.append(stack.pop())
        stack.extend(children[labels[-1]])
    return labels, {label: n + subtree_size[label] for n, label in enumerate(labels)}


def _has_transition(row: array, label: int) -> bool:
    """Check whether `label` is allowed by `row`, the sorted boundaries of its excluded ranges."""
    return bisect_right(row, label) % 2 == 0


def _exclude_label_range(row: array, start: int, end: int) -> array:
    """Return a copy of `row` that also excludes the labels in [`start`, `end`)."""
    lo = bisect_left(row, start)
    hi = bisect_right(row, end)
    boundaries = [
        boundary for boundary, idx in ((start, lo), (end, hi)) if idx % 2 == 0
    ]
    return row[:lo] + array("i", boundaries) + row[hi:]
