"""Forward and backward algorithms for a hidden Markov model, vectorized across sequences.

Both are rescaled at every step to prevent underflow on long sequences. See Rabiner, "A Tutorial on Hidden
Markov Models and Selected Applications in Speech Recognition" (1989).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from viewtide.llm.batches import lengths_to_offsets

# Weight of the background distribution in every estimate, so that no sequence has zero probability.
_SMOOTHING = 0.01
_INITIAL_SELF_TRANSITION_PROB = 0.9


class HiddenMarkovModel(NamedTuple):
    """Initial state, transition and emission probabilities, or the corresponding expected counts."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


def initialize_model(
    background: np.ndarray, num_states: int, seed: int
) -> HiddenMarkovModel:
    """Create a model with high self-transition probabilities and emissions randomly perturbed from ``background``."""
    emission_weights = np.random.default_rng(seed).exponential(
        size=(num_states, len(background))
    )
    transitions = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
    )
    return estimate_parameters(
        HiddenMarkovModel(
            np.ones(num_states), transitions, emission_weights * background
        ),
        background,
    )


def estimate_parameters(
    counts: HiddenMarkovModel, background: np.ndarray
) -> HiddenMarkovModel:
    """Run the Baum-Welch M-step: normalize counts into smoothed probabilities."""

    def normalize(rows: np.ndarray, prior: np.ndarray) -> np.ndarray:
        totals = rows.sum(axis=-1, keepdims=True)
        probs = np.divide(
            rows,
            totals,
            out=np.broadcast_to(prior, rows.shape).copy(),
            where=totals > 0,
        )
        return (1 - _SMOOTHING) * probs + _SMOOTHING * prior

    uniform = np.full(len(counts.initial), 1 / len(counts.initial))
    return HiddenMarkovModel(*map(normalize, counts, (uniform, uniform, background)))


def log10_likelihoods(
    model: HiddenMarkovModel, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the exact log10 likelihood, over all state paths, of each sequence concatenated in ``symbols``."""
    order = np.argsort(-lengths, kind="stable")
    totals = np.zeros(len(lengths))
    for step in _forward_pass(
        model, symbols, lengths_to_offsets(lengths)[order], lengths[order]
    ):
        totals[: len(step.seen)] += np.log10(step.chances)
    return totals[np.argsort(order)]


def expected_counts(
    model: HiddenMarkovModel, symbols: np.ndarray, lengths: np.ndarray
) -> HiddenMarkovModel:
    """Run the Baum-Welch E-step on non-empty sequences. Only the accumulated sums need double precision."""
    order = np.argsort(-lengths, kind="stable")
    model_f32 = HiddenMarkovModel(*(param.astype(np.float32) for param in model))
    steps = list(
        _forward_pass(
            model_f32, symbols, lengths_to_offsets(lengths)[order], lengths[order]
        )
    )
    beta = np.ones_like(steps[0].alpha)
    transition_sums = np.zeros_like(model.transitions)
    for t in reversed(range(len(steps))):
        observations, _, alpha, weighted_beta = steps[t]
        active_beta = beta[:, : len(observations)]
        weighted_beta *= active_beta
        # After this in-place update, the step's alpha holds the posterior state probabilities.
        alpha *= active_beta
        if t:
            transition_sums += (
                steps[t - 1].alpha[:, : len(observations)] @ weighted_beta.T
            )
            active_beta[:] = model_f32.transitions @ weighted_beta
    observations = np.concatenate([step.seen for step in steps])
    emission_counts = [
        np.bincount(
            observations,
            np.concatenate([step.alpha[state] for step in steps], dtype=float),
            model.emissions.shape[1],
        )
        for state in range(len(model.initial))
    ]
    return HiddenMarkovModel(
        steps[0].alpha.sum(axis=1, dtype=float),
        transition_sums * model.transitions,
        np.array(emission_counts),
    )


class _ForwardStep(NamedTuple):
    """One time step of the forward pass, for the sequences that are still active.

    ``seen`` holds the observed symbols and ``chances`` their probabilities given all earlier symbols. The
    forward values ``alpha`` and the per-state emission probabilities ``emitted`` are divided by ``chances``.
    """

    seen: np.ndarray
    chances: np.ndarray
    alpha: np.ndarray
    emitted: np.ndarray


def _forward_pass(
    model: HiddenMarkovModel,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> Iterator[_ForwardStep]:
    """Yield each step of the forward algorithm. Sequences must be sorted by descending length."""
    predicted = model.initial[:, None]
    emissions_by_symbol = model.emissions.T.copy()
    for t, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        observations = symbols[starts[:num_active] + t].astype(np.intp)
        emission_probs = emissions_by_symbol.take(observations, axis=0).T.copy()
        alpha = emission_probs * predicted[:, :num_active]
        observation_probs = alpha.sum(axis=0)
        alpha /= observation_probs
        emission_probs /= observation_probs
        predicted = model.transitions.T @ alpha
        yield _ForwardStep(observations, observation_probs, alpha, emission_probs)
