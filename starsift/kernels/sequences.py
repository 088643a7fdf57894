"""Forward-backward and Viterbi algorithms for a hidden Markov model, vectorized across a block of texts.

Tokens are stored in time-major order: by position, then by descending text length. The texts still active at a
time step are therefore a prefix of those at the previous step, so each step takes only a few slice operations.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.kernels.terms import TermOccurrences


def split_tokens(texts: pa.Array) -> TermOccurrences:
    """Tokenize each text on spaces. Other whitespace characters remain part of the token."""
    token_lists = pc.split_pattern(texts.cast(pa.string()), " ")
    is_token = pc.not_equal(token_lists.flatten(), "")
    encoded = token_lists.flatten().filter(is_token).dictionary_encode()
    rows = pc.list_parent_indices(token_lists).filter(is_token)
    return TermOccurrences(
        len(texts), encoded.dictionary, rows.to_numpy(), encoded.indices.to_numpy()
    )


def time_major_order(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the time-major sort order and time step offsets for tokens with ascending row indices `rows`."""
    lengths = np.bincount(rows)
    positions = np.arange(len(rows)) - (lengths.cumsum() - lengths)[rows]
    return np.lexsort((-lengths[rows], positions)), np.cumulative_sum(
        np.bincount(positions), include_initial=True
    )


def _transition_slices(step_offsets: np.ndarray) -> list[tuple[slice, slice]]:
    """Return aligned (previous tokens, current tokens) slices for every time step after the first."""
    step_pairs = pairwise(pairwise(step_offsets.tolist()))
    return [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for (prev_start, _), (start, stop) in step_pairs
    ]


def expected_counts(
    codes: np.ndarray, step_offsets: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Compute the expected start, transition and emission counts given the tokens (the Baum-Welch E-step).

    `parameters` has one column per state. Its rows are the start probabilities, the transition probabilities from
    each state, and then the emission probabilities, which the time-major `codes` index.
    """
    n_states = parameters.shape[1]
    first_step = slice(step_offsets[1])
    transitions = parameters[1 : 1 + n_states]
    emissions = parameters[codes]
    step_slices = _transition_slices(step_offsets)
    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    transition_sums = np.zeros_like(transitions)
    for prev_step, step in [(None, first_step), *step_slices]:
        prior = parameters[0] if prev_step is None else forward[prev_step] @ transitions
        emissions[step] /= (prior * emissions[step]).sum(axis=1, keepdims=True)
        forward[step] = prior * emissions[step]
    for prev_step, step in reversed(step_slices):
        weighted_backward = emissions[step] * backward[step]
        backward[prev_step] = weighted_backward @ transitions.T
        transition_sums += forward[prev_step].T @ weighted_backward

    posterior = forward * backward
    counts = np.column_stack(
        [
            np.bincount(codes, state_posterior, len(parameters))
            for state_posterior in posterior.T
        ]
    )
    counts[: 1 + n_states] = np.vstack(
        [posterior[first_step].sum(axis=0), transition_sums * transitions]
    )
    return counts


def viterbi_decode(
    rows: np.ndarray, emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's state on its text's Viterbi path, and its contribution to the path's log probability.

    `emissions` holds each token's probability under each state. The first row of `transitions` holds the start
    probabilities. Transitions unseen in training get a tiny positive probability so that every text has a path.
    """
    if not len(rows):
        return rows, np.zeros(0)
    order, step_offsets = time_major_order(rows)
    with np.errstate(divide="ignore"):
        log_emissions = np.log(emissions)
        log_transitions = np.log(np.maximum(transitions, np.finfo(float).tiny))
    path_scores = log_emissions[order]
    step_slices = _transition_slices(step_offsets)
    path_scores[: step_offsets[1]] += log_transitions[0]
    for prev_step, step in step_slices:
        path_scores[step] += (
            path_scores[prev_step, :, None] + log_transitions[1:]
        ).max(axis=1)
    best_states = path_scores.argmax(axis=1)
    for prev_step, step in reversed(step_slices):
        best_states[prev_step] = (
            path_scores[prev_step] + log_transitions[1:].T[best_states[step]]
        ).argmax(axis=1)

    states = best_states[order.argsort()]
    transition_rows = np.where(np.diff(rows, prepend=-1) > 0, 0, 1 + np.roll(states, 1))
    return (
        states,
        log_transitions[transition_rows, states]
        + log_emissions[np.arange(len(rows)), states],
    )
