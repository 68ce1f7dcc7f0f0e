"""A character-level bidirectional LSTM with CRF transitions (Huang, Xu and Yu, 2015), in NumPy.

Tag 0 marks characters outside any span. Arrays have the batch of windows on their last axis and the two
LSTM directions on their first, so one matrix product advances both directions of all windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from knockwatch.llm.arrays import Ragged, sizes_to_bounds, ranges, run_bounds
from knockwatch.llm.words import text_bytes

OUTSIDE_TAG = 0
EMBEDDING_DIM = 8
HIDDEN_DIM = 12
CORE_CHARS = 448
MARGIN_CHARS = 32
_NON_ASCII_SYMBOL = 128
_PAD_SYMBOL = ord(" ")
_INFERENCE_BATCH_SIZE = 400
_TRAINING_WINDOW_CHARS = 80
_TRAINING_BATCH_SIZE = 48
_LEARNING_RATE = 0.03
_FINE_TUNE_BATCH_SIZE = 192
_FINE_TUNE_LEARNING_RATE = 0.005
_MAX_TRANSITION = 1.0


class Tagger(NamedTuple):
    """BiLSTM-CRF parameters. ``cell`` maps the embedding, previous hidden state and a bias input to the four gates."""

    embedding: np.ndarray
    cell: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def emissions(self, windows: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores of shape (position, tag, window) from symbols of shape (position, window).

        If ``cache`` is given, each step's activations are appended to it for backpropagation.
        """
        seq_len, batch_size = windows.shape
        scores = (
            np.zeros((seq_len, len(self.bias), batch_size), np.float32)
            + self.bias[:, None]
        )
        inputs = np.zeros((2, EMBEDDING_DIM + HIDDEN_DIM + 1, batch_size), np.float32)
        inputs[:, -1] = 1
        hidden = inputs[:, EMBEDDING_DIM:-1]
        cell_state = np.zeros((2, HIDDEN_DIM, batch_size), np.float32)
        for step in range(seq_len):
            self.embedding.take(
                windows[step], axis=1, out=inputs[0, :EMBEDDING_DIM], mode="clip"
            )
            self.embedding.take(
                windows[-1 - step], axis=1, out=inputs[1, :EMBEDDING_DIM], mode="clip"
            )
            gates = self.cell @ inputs
            np.tanh(gates, out=gates)
            # The sigmoid is a shifted and scaled tanh, which NumPy computes much faster.
            gates[:, : 3 * HIDDEN_DIM] += 1
            gates[:, : 3 * HIDDEN_DIM] *= 0.5
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            prev_cell_state = cell_state
            cell_state = forget_gate * cell_state
            cell_state += input_gate * candidate
            cell_tanh = np.tanh(cell_state)
            if cache is not None:
                cache.append((inputs.copy(), gates, prev_cell_state, cell_tanh))
            np.multiply(output_gate, cell_tanh, out=hidden)
            forward_scores, backward_scores = self.readout @ hidden
            scores[step] += forward_scores
            scores[-1 - step] += backward_scores
        return scores

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Return the row, tag, start and end of each span on the Viterbi path of each full text.

        Overlapping windows are scored independently, and each character takes its scores from the
        window whose core contains it. A single Viterbi path covers all of a text's windows. Wherever
        ``OUTSIDE_TAG`` leads by more than any transitions could offset, it is guaranteed to be on
        that path, so only the segments in between need decoding.
        """
        symbols = encode_symbols(texts)
        lengths = symbols.sizes()
        window_indices = ranges(
            np.zeros(len(lengths), np.int64), -(-lengths // CORE_CHARS)
        )
        rows, offsets = window_indices.owners(), window_indices.values * CORE_CHARS
        padded, text_starts = _pad_and_concat(
            symbols, window_indices.sizes() * CORE_CHARS + MARGIN_CHARS, _PAD_SYMBOL
        )
        view = np.lib.stride_tricks.sliding_window_view(
            padded, CORE_CHARS + 2 * MARGIN_CHARS
        )

        max_entry_gain = (self.transitions - self.transitions[:, :1]).max(axis=0)
        max_exit_gain = (self.transitions - self.transitions[:1]).max(axis=1)
        prune_threshold = (max_entry_gain + max_exit_gain).max()
        candidates = [(rows[:0], offsets[:0], np.zeros((0, len(self.bias))))]
        for batch in np.array_split(
            np.arange(len(rows)), max(round(len(rows) / _INFERENCE_BATCH_SIZE), 1)
        ):
            windows = view[text_starts[rows[batch]] + offsets[batch] - MARGIN_CHARS]
            scores = self.emissions(np.ascontiguousarray(windows.T, np.int64))[
                MARGIN_CHARS:-MARGIN_CHARS
            ]
            window, position = np.nonzero(
                (
                    scores[:, OUTSIDE_TAG] - scores[:, 1:].max(axis=1)
                    <= prune_threshold
                ).T
            )
            candidates.append(
                (
                    rows[batch[window]],
                    offsets[batch[window]] + position,
                    scores[position, :, window],
                )
            )

        rows, positions, scores = map(np.concatenate, zip(*candidates))
        rows, positions, scores = (
            column[positions < lengths[rows]] for column in (rows, positions, scores)
        )
        segment_keys = positions - np.arange(len(positions))
        tags = viterbi_decode(scores, run_bounds(rows, segment_keys), self.transitions)
        runs = run_bounds(rows, segment_keys, tags)
        firsts = runs[:-1][tags[runs[:-1]] != OUTSIDE_TAG]
        lasts = runs[1:][tags[runs[:-1]] != OUTSIDE_TAG] - 1
        return zip(
            *(
                column.tolist()
                for column in (
                    rows[firsts],
                    tags[firsts],
                    positions[firsts],
                    positions[lasts] + 1,
                )
            )
        )


def encode_symbols(texts: pa.Array) -> Ragged:
    """Encode each code point as one symbol. ASCII keeps its value, and all other code points share one symbol."""
    data, bounds = text_bytes(texts)
    is_continuation = data[: bounds[-1]] & 0xC0 == 0x80
    symbols = np.minimum(data[: bounds[-1]][~is_continuation], _NON_ASCII_SYMBOL)
    return Ragged(
        symbols, bounds - np.searchsorted(np.flatnonzero(is_continuation), bounds)
    )


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode a batch of sequences, treating each as preceded and followed by ``OUTSIDE_TAG``."""
    best_scores = scores.astype(float)
    backpointers = np.zeros(scores.shape, np.int8)
    positions, ends = bounds[:-1], bounds[1:]
    best_scores[positions] += transitions[OUTSIDE_TAG]
    while (active := positions + 1 < ends).any():
        positions = positions[active] + 1
        ends = ends[active]
        path_scores = best_scores[positions - 1][:, :, None] + transitions
        backpointers[positions] = path_scores.argmax(axis=1)
        best_scores[positions] += path_scores.max(axis=1)

    tags = np.zeros(len(scores), np.int64)
    positions, starts = bounds[1:] - 1, bounds[:-1]
    tags[positions] = (best_scores[positions] + transitions[:, OUTSIDE_TAG]).argmax(
        axis=1
    )
    while (active := positions > starts).any():
        positions = positions[active] - 1
        starts = starts[active]
        tags[positions] = backpointers[positions + 1, tags[positions + 1]]
    return tags


def train_tagger(
    symbols: Ragged, tags: np.ndarray, tag_count: int, steps: int, seed: int = 0
) -> Tagger:
    """Train a tagger with Adam on randomly sampled windows. ``tags`` holds one label per symbol."""
    rng = np.random.default_rng(seed)
    tagger = init_tagger(tag_count, rng)
    inputs, targets = _concat_training_sequences(symbols, tags, rng)
    batches = [
        rng.integers(len(inputs) - _TRAINING_WINDOW_CHARS, size=_TRAINING_BATCH_SIZE)
        for _ in range(steps)
    ]
    return _run_adam(tagger, inputs, targets, batches, _LEARNING_RATE)


def fine_tune_tagger(
    tagger: Tagger, symbols: Ragged, tags: np.ndarray, seed: int = 0
) -> Tagger:
    """Fine-tune a copy of ``tagger`` for one epoch. The learning rate is low, so such copies can be averaged."""
    rng = np.random.default_rng(seed)
    inputs, targets = _concat_training_sequences(symbols, tags, rng)
    starts = rng.permutation(
        np.arange(0, len(inputs) - _TRAINING_WINDOW_CHARS, _TRAINING_WINDOW_CHARS)
    )
    batches = np.array_split(starts, -(-len(starts) // _FINE_TUNE_BATCH_SIZE))
    return _run_adam(
        Tagger(*map(np.copy, tagger)),
        inputs,
        targets,
        batches,
        _FINE_TUNE_LEARNING_RATE,
    )


def init_tagger(tag_count: int, rng: np.random.Generator) -> Tagger:
    """Initialise a tagger with random parameters.

    Symbols in the same character class start with similar embeddings, so those unseen in training behave well.
    """
    embedding = rng.normal(0, 1, (EMBEDDING_DIM, _NON_ASCII_SYMBOL + 1))
    for in_char_class in (str.isdigit, str.islower, str.isupper, str.isspace):
        members = [
            symbol for symbol in range(_NON_ASCII_SYMBOL) if in_char_class(chr(symbol))
        ]
        embedding[:, members] = (
            rng.normal(0, 1, (EMBEDDING_DIM, 1)) + 0.1 * embedding[:, members]
        )
    embedding[:, _NON_ASCII_SYMBOL] = embedding[:, ord("z")]
    cell = rng.normal(0, 0.15, (2, 4 * HIDDEN_DIM, EMBEDDING_DIM + HIDDEN_DIM + 1))
    cell[:, HIDDEN_DIM : 2 * HIDDEN_DIM, -1] += 0.7
    readout = rng.normal(0, 0.2, (2, tag_count, HIDDEN_DIM))
    bias = np.where(np.arange(tag_count) == OUTSIDE_TAG, 3.0, 0.0)
    parameters = embedding, cell, readout, bias, 2 * np.eye(tag_count) - 1
    return Tagger(*(param.astype(np.float32) for param in parameters))


def loss_and_gradients(
    tagger: Tagger, windows: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Compute the mean loss per character and its gradients by backpropagation through time.

    The loss is the CRF negative log-likelihood plus a per-character cross-entropy. The second term
    keeps the emissions confident, which lets decoding skip nearly all of a text.
    """
    cache = []
    scores = tagger.emissions(windows, cache)
    one_hot = (tags[:, None] == np.arange(scores.shape[1])[:, None]).astype(np.float32)
    potentials = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -40))
    probs = potentials / potentials.sum(axis=1, keepdims=True)
    log_partition, marginals, expected_counts = _forward_backward(
        potentials, np.exp(tagger.transitions)
    )
    transition_counts = np.tensordot(one_hot[:-1], one_hot[1:], axes=([0, 2], [0, 2]))
    loss = (
        log_partition
        - (one_hot * (np.log(potentials) + np.log(probs))).sum()
        - (transition_counts * tagger.transitions).sum()
    )

    d_scores = (marginals + probs - 2 * one_hot) / windows.size
    d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
    inputs, gates, prev_cell_state, cell_tanh = map(np.stack, zip(*cache))
    input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
    d_hidden_from_readout = tagger.readout.mT @ d_outputs
    d_hidden_d_cell = output_gate * (1 - cell_tanh**2)
    d_gates = np.concatenate(
        [candidate, prev_cell_state, cell_tanh, input_gate * (1 - candidate**2)], axis=2
    )
    d_gates[:, :, : 3 * HIDDEN_DIM] *= (
        2 * gates[:, :, : 3 * HIDDEN_DIM] * (1 - gates[:, :, : 3 * HIDDEN_DIM])
    )
    recurrent_weights = np.ascontiguousarray(tagger.cell.mT[:, EMBEDDING_DIM:-1])
    d_hidden = d_cell_state = 0
    for step in reversed(range(len(windows))):
        d_hidden = d_hidden + d_hidden_from_readout[step]
        d_cell_state = d_cell_state + d_hidden * d_hidden_d_cell[step]
        d_gates[step] *= np.concatenate(
            [d_cell_state, d_cell_state, d_hidden, d_cell_state], axis=1
        )
        d_hidden = recurrent_weights @ d_gates[step]
        d_cell_state = d_cell_state * forget_gate[step]

    d_inputs = tagger.cell.mT[:, :EMBEDDING_DIM] @ d_gates
    d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
    return float(loss) / windows.size, Tagger(
        np.stack(
            [
                np.bincount(windows.ravel(), row.ravel(), _NON_ASCII_SYMBOL + 1)
                for row in d_embedded
            ]
        ),
        (d_gates @ inputs.mT).sum(axis=0),
        (d_outputs @ (output_gate * cell_tanh).mT).sum(axis=0),
        d_scores.sum(axis=(0, 2)),
        (expected_counts - transition_counts) / windows.size,
    )


def _concat_training_sequences(
    symbols: Ragged, tags: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate all texts into one space-padded array, and their tags into an aligned array."""
    padded_sizes = symbols.sizes() + np.where(
        rng.random(len(symbols.bounds) - 1) < 0.1, MARGIN_CHARS, 1
    )
    return (
        _pad_and_concat(symbols, padded_sizes, _PAD_SYMBOL)[0],
        _pad_and_concat(Ragged(tags, symbols.bounds), padded_sizes, OUTSIDE_TAG)[0],
    )


def _run_adam(
    tagger: Tagger,
    inputs: np.ndarray,
    targets: np.ndarray,
    batches: list[np.ndarray],
    learning_rate: float,
) -> Tagger:
    """Update ``tagger`` in place with one Adam step per batch of window start offsets."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in tagger] for _ in range(2)
    )
    for step, starts in enumerate(batches, 1):
        positions = starts + np.arange(_TRAINING_WINDOW_CHARS)[:, None]
        _, grads = loss_and_gradients(
            tagger,
            inputs[positions].astype(np.int64),
            targets[positions].astype(np.int64),
        )
        clip_scale = min(
            1.0, 1 / max(np.sqrt(sum(np.square(grad).sum() for grad in grads)), 1e-9)
        )
        step_size = (
            learning_rate
            * min(1.0, 2.02 - 2 * step / len(batches))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            tagger, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_scale * grad - first_moment)
            second_moment += 0.01 * (np.square(clip_scale * grad) - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        np.clip(
            tagger.transitions,
            -_MAX_TRANSITION,
            _MAX_TRANSITION,
            out=tagger.transitions,
        )
    return tagger


def _forward_backward(
    potentials: np.ndarray, transition_potentials: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition function, the tag marginals and the expected transition counts."""
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scales = np.empty_like(potentials[:, :1])
    for step in range(len(potentials)):
        if step:
            forward[step] *= transition_potentials.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    scaled_potentials = potentials / scales
    for step in range(len(potentials) - 1, 0, -1):
        backward[step - 1] = transition_potentials @ (
            scaled_potentials[step] * backward[step]
        )
    pair_weights = np.tensordot(
        forward[:-1], (scaled_potentials * backward)[1:], axes=([0, 2], [0, 2])
    )
    return (
        np.log(scales).sum(),
        forward * backward,
        pair_weights * transition_potentials,
    )


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[..., start : start + HIDDEN_DIM, :]
        for start in range(0, 4 * HIDDEN_DIM, HIDDEN_DIM)
    ]


def _pad_and_concat(
    rows: Ragged, padded_sizes: np.ndarray, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Right-pad rows to ``padded_sizes``, concatenate them and pad both ends. Return the array and row offsets."""
    starts = sizes_to_bounds(padded_sizes) + MARGIN_CHARS
    padded = np.full(starts[-1] + CORE_CHARS + MARGIN_CHARS, pad_value, np.uint8)
    for start, src_start, src_end in zip(
        starts.tolist(), rows.bounds.tolist(), rows.bounds[1:].tolist()
    ):
        padded[start : start + src_end - src_start] = rows.values[src_start:src_end]
    return padded, starts[:-1]
