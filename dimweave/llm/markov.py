"""Scaled forward and forward-backward algorithms over concatenated sequences.

``emissions`` has one row per state and one column per token, and ``is_first`` marks the first token
of each sequence. ``start`` and ``transition`` are probabilities or any other positive potentials.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

_LANE_TOKENS = 256


class Posteriors(NamedTuple):
    # The probability of each state at each token, given the token's whole sequence.
    states: np.ndarray
    # Expected transition counts for each pair of states.
    moves: np.ndarray
    log_likelihood: float


def first_token_mask(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the first token of each sequence, given the sequence ``offsets``."""
    is_first = np.zeros(offsets[-1] + 1, bool)
    is_first[offsets] = True
    return is_first[:-1]


def forward(
    emissions: np.ndarray,
    is_first: np.ndarray,
    start: np.ndarray,
    transition: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's state probabilities given the tokens so far, and its scaling factor.

    A sequence's likelihood is the product of its scaling factors. Tokens are split into lanes that
    are processed in parallel, so one long sequence takes no more steps than many short ones. Each
    lane starts from the final state probabilities of the previous lane, which are initially only an
    estimate, so sweeps repeat until the values converge within a floating-point tolerance.
    Dependence on the initial state decays quickly, so this usually happens a few steps into the
    second sweep.
    """
    n_states, n_tokens = emissions.shape
    if not n_tokens:
        return emissions, np.empty(0, emissions.dtype)
    lane_emissions = _to_lanes(emissions)
    lane_is_first = _to_lanes(is_first[None])
    start = start.astype(lane_emissions.dtype)[:, None]
    transition_t = transition.T.astype(lane_emissions.dtype)
    alphas = np.full_like(lane_emissions, 1 / n_states)
    scales = np.empty_like(lane_emissions[:, :1])
    tolerance = np.finfo(lane_emissions.dtype).eps ** 0.7
    for sweep in count():
        alpha = np.roll(alphas[-1], 1, axis=1)
        for step in range(len(lane_emissions)):
            alpha = (
                np.where(lane_is_first[step], start, transition_t @ alpha)
                * lane_emissions[step]
            )
            scales[step] = alpha.sum(axis=0)
            alpha /= scales[step]
            if sweep and (np.abs(alpha - alphas[step]) <= tolerance * alpha).all():
                return _from_lanes(alphas, n_tokens), _from_lanes(scales, n_tokens)[0]
            alphas[step] = alpha
        if not np.isfinite(alpha).all():
            raise FloatingPointError(
                "a token has no positive, finite weight in any state"
            )


def forward_backward(
    emissions: np.ndarray,
    is_first: np.ndarray,
    start: np.ndarray,
    transition: np.ndarray,
) -> Posteriors:
    """Compute posteriors. The backward pass runs :func:`forward` on the reversed sequences."""
    alphas, scales = forward(emissions, is_first, start, transition)
    is_last = np.roll(is_first, -1)
    backward_probs = forward(
        emissions[:, ::-1], is_last[::-1], np.ones_like(start), transition.T
    )[0][:, ::-1]
    prev_alphas = np.roll(alphas, 1, axis=1)
    state_probs = transition.T.astype(prev_alphas.dtype) @ prev_alphas
    state_probs[:, is_first] = start[:, None]
    state_probs *= backward_probs
    normaliser = state_probs.sum(axis=0)
    state_probs /= normaliser
    transition_counts = transition * (
        prev_alphas @ (backward_probs * (~is_first / normaliser)).T
    )
    return Posteriors(
        state_probs, transition_counts, float(np.log(scales).sum(dtype=np.float64))
    )


def _to_lanes(rows: np.ndarray) -> np.ndarray:
    """Reshape (row, token) to (step, row, lane), padding the last lane with ones."""
    n_steps = min(_LANE_TOKENS, rows.shape[1])
    padded = np.pad(rows, ((0, 0), (0, -rows.shape[1] % n_steps)), constant_values=1)
    return np.ascontiguousarray(
        padded.reshape(len(rows), -1, n_steps).transpose(2, 0, 1)
    )


def _from_lanes(lanes: np.ndarray, n_tokens: int) -> np.ndarray:
    return lanes.transpose(1, 2, 0).reshape(lanes.shape[1], -1)[:, :n_tokens]
