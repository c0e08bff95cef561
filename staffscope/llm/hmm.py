"""Scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989), vectorized across sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from staffscope.llm.ragged import lengths_to_bounds, element_row_indices, ranges

# Additive smoothing for the expected counts, so that no sequence has zero probability.
_PSEUDO_COUNT = 0.01


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial, transition and emission probabilities. The transition and emission matrices have one row per state."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def starting_point(
        cls, symbol_counts: np.ndarray, n_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialize a model with strong self-transitions and randomly perturbed symbol frequencies as emissions."""
        noise = np.random.default_rng(seed).lognormal(
            size=(n_states, len(symbol_counts))
        )
        transitions = np.ones((n_states, n_states)) + 9 * n_states * np.eye(n_states)
        return cls.from_counts(
            np.column_stack([np.ones(n_states), transitions, symbol_counts * noise])
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """Run the M-step. Each row of `counts` holds one state's initial, transition and emission counts."""
        initial, transitions, emissions = np.split(
            counts + _PSEUDO_COUNT, [1, 1 + len(counts)], axis=1
        )
        return cls(
            *(
                part / part.sum(axis=-1, keepdims=True)
                for part in (initial.ravel(), transitions, emissions)
            )
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        """Shape of the array returned by `expected_counts`."""
        n_states, n_symbols = self.emissions.shape
        return n_states, 1 + n_states + n_symbols

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        indices, steps = _time_major_layout(bounds)
        scales = np.empty(len(symbols))
        for step, (_, scale) in zip(
            steps, self._forward(symbols[indices], steps, self.initial, np.float64)
        ):
            scales[step] = scale[:, 0]
        return np.bincount(
            element_row_indices(bounds)[indices], np.log10(scales), len(bounds) - 1
        )

    def expected_counts(
        self, symbols: np.ndarray, bounds: np.ndarray, window: int = 256
    ) -> np.ndarray:
        """Run the E-step on a batch of complete sequences, returning counts in the layout `from_counts` expects.

        Sequences are split into windows that are processed as one batch. Each window receives the forward and backward
        vectors at its boundaries, so the counts don't depend on `window`.

        The backward pass converts each step's forward probabilities to posteriors in place: `ratio` is each next
        state's posterior divided by its probability given only the preceding symbols. Every step is rescaled, so
        single precision is sufficient within a window.
        """
        n_windows = -(-np.diff(bounds) // window)
        window_indices = ranges(np.zeros_like(n_windows), n_windows)
        window_bounds = np.append(
            np.repeat(bounds[:-1], n_windows) + window_indices * window, len(symbols)
        )
        order = _argsort_by_length_desc(window_bounds)
        alpha_in, beta_out = (
            vectors[order]
            for vectors in self._edge_vectors(symbols, window_bounds, window_indices)
        )
        is_first = window_indices[order] == 0
        priors = np.where(
            is_first[:, None], self.initial, alpha_in.dot(self.transitions)
        )

        indices, steps = _time_major_layout(window_bounds)
        symbols, n_states = symbols[indices].astype(np.intp), len(self.initial)
        posteriors = np.empty((len(symbols), n_states), np.float32)
        transitions = self.transitions.astype(np.float32)
        for step, (alpha, _) in zip(
            steps, self._forward(symbols, steps, priors, np.float32)
        ):
            posteriors[step] = alpha
        last_rows = np.array([step.start for step in steps])[
            np.diff(window_bounds)[order] - 1
        ] + np.arange(len(order))
        posteriors[last_rows] = _normalize_rows(posteriors[last_rows] * beta_out)

        xi_factors = np.zeros((n_states, n_states))
        for next_step, step in pairwise(reversed(steps)):
            active = posteriors[step][: next_step.stop - next_step.start]
            ratio = posteriors[next_step] / active.dot(transitions)
            xi_factors += active.T.dot(ratio)
            active *= ratio.dot(transitions.T)
        first_posteriors = posteriors[steps[0]]
        xi_factors += alpha_in[~is_first].T.dot((first_posteriors / priors)[~is_first])
        emissions = _sum_by_symbol(posteriors, symbols, self.emissions.shape[1])
        return np.column_stack(
            [
                first_posteriors[is_first].sum(axis=0),
                xi_factors * self.transitions,
                emissions,
            ]
        )

    def _edge_vectors(
        self, symbols: np.ndarray, bounds: np.ndarray, window_indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each window's P(preceding state | earlier symbols) and unnormalized P(later symbols | last state).

        `window_indices` holds the zero-based index of each window within its sequence.
        """
        n_states = len(self.initial)
        has_previous = window_indices > 0
        alpha_in, beta_out = np.ones((2, len(window_indices), n_states))
        if not has_previous.any():
            return alpha_in, beta_out
        has_neighbor = has_previous | np.append(has_previous[1:], False)
        lengths = np.diff(bounds)
        transfers = np.empty((len(window_indices), n_states, n_states))
        selected = symbols[np.repeat(has_neighbor, lengths)]
        transfers[has_neighbor] = self._transfers(
            selected,
            lengths_to_bounds(lengths[has_neighbor]),
            has_previous[has_neighbor],
        )
        windows_by_index = np.split(
            np.argsort(window_indices), np.cumsum(np.bincount(window_indices))
        )[1:-1]
        for batch in windows_by_index:
            alpha_in[batch] = _normalize_rows(
                np.einsum("wi,wij->wj", alpha_in[batch - 1], transfers[batch - 1])
            )
        for batch in reversed(windows_by_index):
            beta_out[batch - 1] = _normalize_rows(
                np.einsum("wij,wj->wi", transfers[batch], beta_out[batch])
            )
        return alpha_in, beta_out

    def _transfers(
        self, symbols: np.ndarray, bounds: np.ndarray, has_previous: np.ndarray
    ) -> np.ndarray:
        """Return each window's transfer matrix, P(symbols, last state | preceding state), up to a scale factor."""
        (indices, steps), order, n_states = (
            _time_major_layout(bounds),
            _argsort_by_length_desc(bounds),
            len(self.initial),
        )
        transitions = self.transitions.astype(np.float32)
        emissions = self.emissions.astype(np.float32)
        symbols = symbols[indices]
        transfers = np.empty((len(order), n_states, n_states))
        path_probs = np.where(
            has_previous[order],
            transitions[:, :, None],
            self.initial[:, None].astype(np.float32),
        )
        for step, n_active in zip(
            steps, [*(next_step.stop - next_step.start for next_step in steps[1:]), 0]
        ):
            path_probs *= emissions.take(symbols[step], axis=1) / path_probs[0].sum(
                axis=0
            )
            transfers[order[n_active : path_probs.shape[2]]] = path_probs[
                :, :, n_active:
            ].transpose(2, 0, 1)
            path_probs = transitions.T @ path_probs[:, :, :n_active]
        return transfers

    def _forward(
        self, symbols: np.ndarray, steps: list[slice], priors: np.ndarray, dtype: type
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield P(state | symbols so far) and the scaling factor P(symbol | earlier symbols) at each time step.

        `priors` is the initial state distribution. Both arrays have one row per sequence and one column per state; the
        scaling factor is repeated across columns.
        """
        transitions = self.transitions.astype(dtype)
        emissions = np.ascontiguousarray(self.emissions.T, dtype)
        alpha, ones = None, np.ones_like(transitions)
        for step in steps:
            likelihoods = emissions.take(symbols[step], axis=0)
            alpha = likelihoods * (
                priors.astype(dtype)
                if alpha is None
                else alpha[: len(likelihoods)].dot(transitions)
            )
            scale = alpha.dot(ones)
            alpha /= scale
            yield alpha, scale


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def _argsort_by_length_desc(bounds: np.ndarray) -> np.ndarray:
    return np.argsort(-np.diff(bounds), kind="stable")


def _sum_by_symbol(
    posteriors: np.ndarray, symbols: np.ndarray, n_symbols: int
) -> list[np.ndarray]:
    """Sum each state's posteriors by symbol. States are packed into complex numbers to accumulate two at a time."""
    n_paired = posteriors.shape[1] // 2 * 2
    totals = []
    for pair in posteriors[:, :n_paired].view(np.complex64).T:
        total = np.zeros(n_symbols, complex)
        np.add.at(total, symbols, pair.astype(complex))
        totals += [total.real, total.imag]
    return totals + [
        np.bincount(symbols, unpaired, n_symbols)
        for unpaired in posteriors.T[n_paired:]
    ]


def _time_major_layout(bounds: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the indices that put the symbols in time-major order, and the slice for each time step.

    Within a step, sequences are sorted by descending length, so those still active at the next step form a prefix.
    """
    lengths = np.diff(bounds)
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_bounds = lengths_to_bounds(active_counts)
    starts = bounds[:-1][_argsort_by_length_desc(bounds)]
    indices = starts[
        ranges(np.zeros_like(active_counts), active_counts)
    ] + element_row_indices(step_bounds)
    return indices, [slice(start, end) for start, end in pairwise(step_bounds.tolist())]
