"""A character-level bidirectional LSTM with CRF transitions (Huang, Xu and Yu, 2015), in NumPy.

Arrays have shape (time, direction, feature, batch), so one time step in both directions is a
single matrix product. Tag 0 is "outside"; the other tags correspond to the span kinds.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

import numpy as np

from jobtide.llm.arrays import lengths_to_offsets, concat_ranges
from jobtide.llm.words import to_code_points

EXAMPLE_LENGTH = 72

# Texts are scored in overlapping windows. Only the scores from the middle of each window are kept,
# where the model has context on both sides.
_WINDOW_STRIDE = 272
_WINDOW_MARGIN = 24
# Sized so that the LSTM state for a batch of windows fits in a core's cache.
_WINDOW_BATCH_SIZE = 420
_FLOATS_PER_CACHE_LINE = 16
_IMPOSSIBLE_SCORE = -1e6

_EMBEDDING_DIM = 11
_HIDDEN_DIM = 16
# ASCII characters map to themselves and all digits to "0". Other characters map to one of these.
_OTHER_LOWER, _OTHER_UPPER, _OTHER_SIGN, _SYMBOLS = range(128, 132)
_SPACE = ord(" ")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Example(NamedTuple):
    """A labelled training text. Characters not covered by a span are tagged as outside."""

    text: str
    spans: Sequence[Span]


class Weights(NamedTuple):
    embedding: np.ndarray
    # One matrix per direction, mapping the embedding, a bias input and the hidden state to the
    # input, forget and output gates and the candidate cell state.
    gates: np.ndarray
    emission: np.ndarray
    emission_bias: np.ndarray
    transitions: np.ndarray


@dataclass(frozen=True)
class SpanTagger:
    """A trained BiLSTM-CRF tagger with a few thousand parameters."""

    kinds: Sequence[str]
    weights: Weights

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans in each text. Texts are tagged independently, without truncation."""
        lengths = np.array([len(text) for text in texts])
        # Pad each text to a multiple of the stride, with at least one margin of trailing spaces.
        padded_lengths = (
            (lengths + _WINDOW_MARGIN + _WINDOW_STRIDE - 1)
            // _WINDOW_STRIDE
            * _WINDOW_STRIDE
        )
        offsets = lengths_to_offsets(padded_lengths)
        symbols = np.full(offsets[-1] + 2 * _WINDOW_MARGIN, _SPACE, np.uint8)
        symbols[concat_ranges(offsets[:-1] + _WINDOW_MARGIN, lengths)] = _symbols(
            "".join(texts)
        )

        windows = np.lib.stride_tricks.sliding_window_view(
            symbols, _WINDOW_STRIDE + 2 * _WINDOW_MARGIN
        )[::_WINDOW_STRIDE]
        scores = np.empty(
            (len(self.kinds) + 1, len(windows), _WINDOW_STRIDE), np.float32
        )
        n_batches = max(1, round(len(windows) / _WINDOW_BATCH_SIZE))
        for batch, batch_scores in zip(
            np.array_split(windows, n_batches), np.array_split(scores, n_batches, 1)
        ):
            batch_scores[:] = compute_emissions(self.weights, batch.T)[
                _WINDOW_MARGIN:-_WINDOW_MARGIN
            ].transpose(1, 2, 0)
        scores = scores.reshape(len(scores), -1)
        scores[1:, concat_ranges(offsets[:-1] + lengths, padded_lengths - lengths)] = (
            _IMPOSSIBLE_SCORE
        )
        tags = viterbi_decode(scores, self.weights.transitions)

        spans = [[] for _ in texts]
        boundaries = np.flatnonzero(np.diff(tags, prepend=0)).tolist()
        for start, end in zip(boundaries, boundaries[1:]):
            if tags[start]:
                text_idx = np.searchsorted(offsets, start, "right") - 1
                offset = int(offsets[text_idx])
                spans[text_idx].append(
                    Span(self.kinds[tags[start] - 1], start - offset, end - offset)
                )
        return spans


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi path through `scores` (tag, position) that starts and ends outside.

    Most positions provably have the outside tag on every optimal path. They split the sequence
    into short segments, which are decoded as one batch.
    """
    boundaries = np.flatnonzero(
        np.diff(
            _find_ambiguous_positions(scores, transitions), prepend=False, append=False
        )
    )
    longest_first = np.argsort(boundaries[::2] - boundaries[1::2])
    starts = boundaries[::2][longest_first]
    lengths = (boundaries[1::2] - boundaries[::2])[longest_first]

    best_scores = np.full((len(starts), len(scores)), -np.inf, np.float32)
    best_scores[:, 0] = 0
    backpointers = []
    for step, active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        candidate_scores = best_scores[:active, :, None] + transitions
        backpointers.append(candidate_scores.argmax(1).astype(np.int8))
        best_scores[:active] = (
            candidate_scores.max(1) + scores[:, starts[:active] + step].T
        )

    tags = np.zeros(scores.shape[1], np.int8)
    current_tags = (best_scores + transitions[:, 0]).argmax(1)
    for step in reversed(range(len(backpointers))):
        active = np.arange(len(backpointers[step]))
        tags[starts[active] + step] = current_tags[active]
        current_tags[active] = backpointers[step][active, current_tags[active]]
    return tags


def train_tagger(
    examples: Sequence[Example],
    kinds: Sequence[str],
    steps: int = 700,
    batch_size: int = 48,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> SpanTagger:
    """Train a tagger by maximising the CRF likelihood with Adam. Deterministic for a given `seed`."""
    rng = np.random.default_rng(seed)
    symbols, tags = _build_training_rows(examples, kinds)
    weights = _init_weights(len(kinds) + 1, rng)
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    # Carry the cell state across batches to mimic the longer windows used at inference.
    cell = np.zeros((2, _HIDDEN_DIM, batch_size), np.float32)
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(symbols), size=batch_size)
        _, gradients, cell = compute_loss_and_gradients(
            weights, symbols[batch_idx].T, tags[batch_idx].T, cell
        )
        cell = cell * (rng.random(batch_size) < 0.75)
        grad_norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        step_size = learning_rate * min(1, 2.5 * (1.01 - step / steps))
        for weight, gradient, (exp_avg, exp_avg_sq) in zip(weights, gradients, moments):
            clipped_grad = gradient / max(1.0, grad_norm / 5)
            exp_avg += 0.1 * (clipped_grad - exp_avg)
            exp_avg_sq += 0.02 * (np.square(clipped_grad) - exp_avg_sq)
            weight -= (
                step_size
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.98**step)) + 1e-4)
            )
    return SpanTagger(tuple(kinds), weights)


def compute_loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray, cell: np.ndarray
) -> tuple[float, Weights, np.ndarray]:
    """Return a batch's mean negative log-likelihood, its gradients, and the final cell state."""
    seq_len, batch_size = symbols.shape
    inputs = np.zeros(
        (seq_len + 1, 2, _EMBEDDING_DIM + 1 + _HIDDEN_DIM, batch_size), cell.dtype
    )
    embedded = weights.embedding[symbols].transpose(0, 2, 1)
    inputs[:-1, :, :_EMBEDDING_DIM] = _stack_directions(embedded)
    inputs[:, :, _EMBEDDING_DIM] = 1
    hidden = inputs[1:, :, -_HIDDEN_DIM:]
    gates = np.empty((seq_len, 2, 4 * _HIDDEN_DIM, batch_size), cell.dtype)
    cells = np.repeat(cell[None], seq_len + 1, 0)
    for t in range(seq_len):
        _lstm_step(
            weights.gates, inputs[t], gates[t], cells[t], cells[t + 1], hidden[t]
        )
    scores = _sum_directions(weights.emission @ hidden) + weights.emission_bias
    loss, d_scores, d_transitions = _crf_loss(scores, tags, weights.transitions)

    d_scores = _stack_directions(d_scores.astype(cell.dtype))
    d_hidden = weights.emission.swapaxes(1, 2) @ d_scores
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, 2)
    cell_tanh = np.tanh(cells[1:])
    d_hidden_d_cell = output_gate * (1 - cell_tanh * cell_tanh)
    # Multiplying these by the cell or hidden state gradients turns them into the gate gradients.
    local_grads = np.stack(
        (
            candidate * 2 * input_gate * (1 - input_gate),
            cells[:-1] * 2 * forget_gate * (1 - forget_gate),
            cell_tanh * 2 * output_gate * (1 - output_gate),
            input_gate * (1 - candidate * candidate),
        ),
        2,
    )
    d_gates = local_grads.reshape(gates.shape)
    transposed_weights = weights.gates.swapaxes(1, 2).copy()
    d_inputs = np.zeros_like(inputs)
    d_cell = np.zeros_like(cell)
    for t in reversed(range(seq_len)):
        d_state = d_hidden[t] + d_inputs[t + 1, :, -_HIDDEN_DIM:]
        d_cell += d_state * d_hidden_d_cell[t]
        local_grads[t, :, :2] *= d_cell[:, None]
        local_grads[t, :, 2] *= d_state
        local_grads[t, :, 3] *= d_cell
        np.matmul(transposed_weights, d_gates[t], out=d_inputs[t])
        d_cell *= forget_gate[t]

    d_embedded = _sum_directions(d_inputs[:-1, :, :_EMBEDDING_DIM]).swapaxes(0, 1)
    gradients = Weights(
        np.stack(
            [np.bincount(symbols.ravel(), d.ravel(), _SYMBOLS) for d in d_embedded], 1
        ),
        (d_gates @ inputs[:-1].swapaxes(2, 3)).sum(0),
        (d_scores @ hidden.swapaxes(2, 3)).sum(0),
        d_scores[:, 0].sum((0, 2))[:, None],
        d_transitions,
    )
    return loss, gradients, cells[-1]


def _find_ambiguous_positions(
    scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Flag positions where a run of span tags could outscore outside, given best-case transitions."""
    relative_transitions = transitions - transitions[0, 0]
    continuation_bound = relative_transitions[1:, 1:].max(0)
    entry_exit_bound = (
        relative_transitions[0, 1:] - continuation_bound
    ).max() + relative_transitions[1:, 0].max()
    gains = reduce(np.maximum, map(np.add, scores[1:], continuation_bound)) - scores[0]
    prefix_sums = np.concatenate(([0], np.cumsum(gains, dtype=np.float64)))
    max_run_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(prefix_sums[:-1])
    return max_run_gain + entry_exit_bound >= 0


def _lstm_step(weights, inputs, gates, cell, next_cell, hidden) -> None:
    """Run one LSTM step in both directions, writing into `gates`, `next_cell` and `hidden`."""
    np.tanh(np.matmul(weights, inputs, out=gates), out=gates)
    # A sigmoid is a scaled and shifted tanh, so one call covers all three gates and the candidate.
    sigmoid_gates = gates[:, : 3 * _HIDDEN_DIM]
    sigmoid_gates *= 0.5
    sigmoid_gates += 0.5
    np.multiply(gates[:, _HIDDEN_DIM : 2 * _HIDDEN_DIM], cell, out=next_cell)
    next_cell += np.multiply(
        gates[:, :_HIDDEN_DIM], gates[:, 3 * _HIDDEN_DIM :], out=hidden
    )
    np.tanh(next_cell, out=hidden)
    hidden *= gates[:, 2 * _HIDDEN_DIM : 3 * _HIDDEN_DIM]


def compute_emissions(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return emission scores with shape (time, tag, window).

    This runs for every character of a corpus, so it inlines an optimised `_lstm_step`: one direction
    at a time, in place, on contiguous rows, with the sigmoid gates and hidden state scaled by 2.
    """
    seq_len, batch_size = symbols.shape
    width = batch_size + -batch_size % _FLOATS_PER_CACHE_LINE
    padded = np.zeros((seq_len, width), np.intp)
    padded[:, :batch_size] = symbols
    embedding = weights.embedding.T.copy()
    scores = np.tile(weights.emission_bias, (seq_len, 1, width))
    for direction, timesteps in enumerate((range(seq_len), reversed(range(seq_len)))):
        inputs = _aligned_zeros(_EMBEDDING_DIM + 1 + _HIDDEN_DIM, width)
        state = _aligned_zeros(5 * _HIDDEN_DIM, width)
        embedded, bias_input, hidden = np.split(
            inputs, [_EMBEDDING_DIM, _EMBEDDING_DIM + 1]
        )
        input_gate, forget_gate, output_gate, _, cell = np.split(state, 5)
        gates = state[: 4 * _HIDDEN_DIM]
        sigmoid_gates = state[: 3 * _HIDDEN_DIM]
        input_and_forget_gates = state[: 2 * _HIDDEN_DIM]
        candidate_and_cell = state[3 * _HIDDEN_DIM :]
        bias_input += 1
        gate_weights = weights.gates[direction].copy()
        emission_weights = weights.emission[direction] / 2
        gate_weights[:, -_HIDDEN_DIM:] /= 2
        for t in timesteps:
            embedding.take(padded[t], 1, embedded, "wrap")
            np.tanh(np.matmul(gate_weights, inputs, gates), gates)
            sigmoid_gates += 1
            input_and_forget_gates *= candidate_and_cell
            np.multiply(np.add(input_gate, forget_gate, cell), 0.5, cell)
            np.multiply(np.tanh(cell, hidden), output_gate, hidden)
            scores[t] += emission_weights @ hidden
    return scores[:, :, :batch_size]


def _aligned_zeros(n_rows: int, n_cols: int) -> np.ndarray:
    """Allocate a cache-line-aligned zero array, so that no SIMD vector spans two cache lines."""
    buffer = np.zeros(n_rows * n_cols + _FLOATS_PER_CACHE_LINE, np.float32)
    start = -buffer.ctypes.data // buffer.itemsize % _FLOATS_PER_CACHE_LINE
    return buffer[start : start + n_rows * n_cols].reshape(n_rows, n_cols)


def _crf_loss(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean CRF loss and its gradients with the scaled forward-backward algorithm."""
    seq_len, n_tags, batch_size = scores.shape
    scores = scores.astype(np.float64) - scores.max(1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    scale = np.empty((seq_len, 1, batch_size))
    for t in range(seq_len):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scale[t] = forward[t].sum(0)
        forward[t] /= scale[t]
    weighted_backward = exp_scores / scale
    backward = np.ones_like(exp_scores)
    for t in reversed(range(1, seq_len)):
        weighted_backward[t] *= backward[t]
        backward[t - 1] = exp_transitions @ weighted_backward[t]

    one_hot_tags = (tags[:, None] == np.arange(n_tags)[:, None]).astype(np.float64)
    observed_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].swapaxes(1, 2)).sum(0)
    expected_counts = (forward[:-1] @ weighted_backward[1:].swapaxes(1, 2)).sum(
        0
    ) * exp_transitions
    loss = (
        np.log(scale).sum()
        - (one_hot_tags * scores).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        loss / batch_size,
        (forward * backward - one_hot_tags) / batch_size,
        (expected_counts - observed_counts) / batch_size,
    )


def _stack_directions(values: np.ndarray) -> np.ndarray:
    return np.stack((values, values[::-1]), 1)


def _sum_directions(values: np.ndarray) -> np.ndarray:
    return values[:, 0] + values[::-1, 1]


def _init_weights(n_tags: int, rng: np.random.Generator) -> Weights:
    """Initialise weights, clustering embeddings by character class so rare symbols generalise."""
    sample_chars = [*map(chr, range(_OTHER_LOWER)), "é", "É", "€"]
    char_classes = [
        c.islower() + 2 * c.isupper() + 3 * c.isdigit() + 4 * c.isspace()
        for c in sample_chars
    ]
    noise_scale = np.where(char_classes, 0.1, 0.7)[:, None]
    embedding = rng.normal(size=(5, _EMBEDDING_DIM))[char_classes]
    embedding += noise_scale * rng.normal(size=embedding.shape)
    gates = rng.normal(0, 0.12, (2, 4 * _HIDDEN_DIM, _EMBEDDING_DIM + 1 + _HIDDEN_DIM))
    gates[:, _HIDDEN_DIM : 2 * _HIDDEN_DIM, _EMBEDDING_DIM] = np.linspace(
        0, 1.5, _HIDDEN_DIM
    )
    emission = rng.normal(0, 0.2, (2, n_tags, _HIDDEN_DIM))
    params = embedding, gates, emission, np.eye(n_tags, 1), 3 * np.eye(n_tags) - 3
    return Weights(*(param.astype(np.float32) for param in params))


def _build_training_rows(
    examples: Sequence[Example], kinds: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return symbols and tags in padded rows of `EXAMPLE_LENGTH`, splitting longer examples."""
    padded_lengths = [
        max(1, -(-len(text) // EXAMPLE_LENGTH)) * EXAMPLE_LENGTH for text, _ in examples
    ]
    symbols = _symbols(
        "".join(
            text.ljust(length) for (text, _), length in zip(examples, padded_lengths)
        )
    )
    tags = np.zeros(len(symbols), np.int8)
    for (_, spans), offset in zip(
        examples, lengths_to_offsets(padded_lengths).tolist()
    ):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = kinds.index(kind) + 1
    return symbols.reshape(-1, EXAMPLE_LENGTH), tags.reshape(-1, EXAMPLE_LENGTH)


def _symbols(text: str) -> np.ndarray:
    return _build_symbol_table().take(to_code_points(text))


@cache
def _build_symbol_table() -> np.ndarray:
    symbol_by_category = {"Lu": _OTHER_UPPER, "Nd": ord("0"), "Zs": _SPACE}
    symbol_by_category |= dict.fromkeys(
        ("Ll", "Lo", "Lm", "Lt", "Mn", "Mc"), _OTHER_LOWER
    )
    table = np.full(sys.maxunicode + 1, _OTHER_SIGN, np.uint8)
    categories = map(unicodedata.category, map(chr, range(0x10000)))
    table[:0x10000] = [
        symbol_by_category.get(category, _OTHER_SIGN) for category in categories
    ]
    table[:_OTHER_LOWER] = np.arange(_OTHER_LOWER)
    table[ord("0") : ord("9") + 1] = ord("0")
    return table
