"""A linear-chain conditional random field with two states: boilerplate (0) and content (1)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from backtrail.llm.batches import segment_ids

_L2 = 1.0
_FINITE_DIFFERENCE_STEP = 1e-5
_MOST_PASSES, _LEAST_GAIN = 40, 1e-2


@dataclass(frozen=True)
class LineModel:
    """A labelling scores `weights @ features` per content line plus `transitions[from, to]`."""

    weights: np.ndarray
    transitions: np.ndarray


def viterbi(
    margins: Sequence[float], transitions: Sequence[Sequence[float]]
) -> list[bool]:
    """Decode the best label sequence from per-line content scores. Ties resolve to content."""
    if not margins:
        return []
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    score_0 = 0.0
    score_1 = margins[0]
    backpointers = []
    for margin in margins[1:]:
        paths_to_0 = score_0 + trans_00, score_1 + trans_10
        paths_to_1 = score_0 + trans_01, score_1 + trans_11
        backpointers.append(
            (paths_to_0[1] >= paths_to_0[0], paths_to_1[1] >= paths_to_1[0])
        )
        score_0 = max(paths_to_0)
        score_1 = max(paths_to_1) + margin
    states = [score_1 >= score_0]
    for prev_states in reversed(backpointers):
        states.append(prev_states[states[-1]])
    return states[::-1]


def fit_crf(loss_fn: Callable[[np.ndarray], np.ndarray], prior: LineModel) -> LineModel:
    """Maximise the likelihood by Newton's method, with a Gaussian prior centred on `prior`.

    `loss_fn` sums `misfit` over all training documents for a parameter vector. Each call is a full
    pass over the data, and Newton's method needs only about ten.
    """
    prior_params = np.append(prior.weights, prior.transitions)
    best_params = prior_params
    best_loss = np.inf
    step = np.zeros_like(prior_params)
    for _ in range(_MOST_PASSES):
        candidate = best_params + step
        totals = loss_fn(candidate)
        delta = candidate - prior_params
        loss = totals[0, 0] + _L2 * delta @ delta / 2
        if not loss <= best_loss:
            step /= 4
            continue
        best_params = candidate
        best_loss = loss
        gradient = totals[0, 1:] + _L2 * delta
        step = -np.linalg.solve(
            totals[1:, 1:] + _L2 * np.eye(len(prior_params)), gradient
        )
        if -gradient @ step < _LEAST_GAIN:
            break
    # Round for reproducibility: the last digits of a floating-point sum depend on summation order.
    return _unpack_parameters(best_params.round(4))


def misfit(
    features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Compute the negative log-likelihood of the labels, with its gradient and Hessian.

    Row 0 holds the loss and gradient; the other rows hold their finite-difference derivatives.
    Document `i` spans lines `bounds[i]:bounds[i + 1]` and is a single chain regardless of length.
    """
    positions = np.arange(len(labels)) - bounds[segment_ids(bounds)]
    non_initial = np.flatnonzero(positions)
    transition_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    observed = np.append(labels @ features, transition_counts)

    def loss_and_gradient(params: np.ndarray) -> np.ndarray:
        model = _unpack_parameters(params)
        margins = features @ model.weights
        probs, counts, log_z = forward_backward(margins, model.transitions, positions)
        return np.append(
            log_z - observed @ params, np.append(probs @ features, counts) - observed
        )

    base = loss_and_gradient(parameters)
    perturbed = map(
        loss_and_gradient,
        parameters + _FINITE_DIFFERENCE_STEP * np.eye(len(parameters)),
    )
    return np.array(
        [base, *((value - base) / _FINITE_DIFFERENCE_STEP for value in perturbed)]
    )


def forward_backward(
    margins: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run forward-backward over concatenated chains. `positions` is each line's index in its chain.

    Returns each line's marginal probability of being content, the expected transition counts, and
    the log partition function.
    """
    has_prev = positions > 0
    log_potentials = has_prev * transitions[:, :, None] + np.outer([0, 1], margins)
    forward = _cumulative_log_matmul(log_potentials, positions)[0]
    reversed_potentials = np.roll(log_potentials * has_prev, -1, axis=2).swapaxes(0, 1)[
        :, :, ::-1
    ]
    ends = np.flatnonzero(~np.roll(has_prev, -1))
    lines_after = ends[np.cumsum(~has_prev) - 1] - np.arange(len(positions))
    backward = _cumulative_log_matmul(reversed_potentials, lines_after[::-1])[
        0, :, ::-1
    ]

    scores = np.roll(forward, 1, axis=1)[:, None] + log_potentials + backward
    probs = np.exp(scores - scores.max(axis=(0, 1)))
    probs /= probs.sum(axis=(0, 1))
    return (
        probs[:, 1].sum(axis=0),
        probs @ has_prev,
        np.logaddexp(*forward[:, ends]).sum(),
    )


def _cumulative_log_matmul(matrices: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute log-space prefix products of 2 x 2 matrices per chain, by recursive doubling."""
    products, stride = matrices.copy(), 1
    while len(lines := np.flatnonzero(positions >= stride)):
        left, right = products[:, :, lines - stride], products[:, :, lines]
        via_0, via_1 = (left[:, [state]] + right[state] for state in range(2))
        products[:, :, lines] = np.maximum(via_0, via_1) + np.log(
            1 + np.exp(-np.abs(via_0 - via_1))
        )
        stride *= 2
    return products


def _unpack_parameters(parameters: np.ndarray) -> LineModel:
    return LineModel(parameters[:-4], parameters[-4:].reshape(2, 2))
