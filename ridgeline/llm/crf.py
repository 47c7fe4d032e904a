"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

The score of a tag sequence is the sum of the `scores` of its positive tokens, plus a
`transition_weight` for each adjacent pair of positive tokens. With two tags, this can express any
transition matrix. Sequences are concatenated, and `start_mask` flags the first token of each.
"""

import numpy as np

_MAX_SCORE = 30.0


def marginals(
    scores: np.ndarray, start_mask: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute unary and pairwise marginals with the forward-backward algorithm.

    Returns the probability that each token is positive, and that both it and the next token are.
    """
    emission = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transition = np.where(start_mask, 1.0, np.exp(transition_weight))
    ones = np.ones(len(emission))
    forward = _solve_recurrence(emission * transition, emission, ones)
    backward = _solve_recurrence(
        (emission * np.roll(transition, -1))[::-1], emission[::-1], ones
    )[::-1]
    odds = forward * backward / emission
    pair_odds = forward[:-1] * transition[1:] * backward[1:]
    return odds / (1 + odds), ~start_mask[1:] * pair_odds / (
        1 + forward[:-1] + backward[1:] + pair_odds
    )


def fit(
    features: np.ndarray,
    start_mask: np.ndarray,
    tags: np.ndarray,
    penalty: float,
    num_steps: int = 50,
) -> tuple[np.ndarray, float, float]:
    """Fit the CRF and return its feature weights, bias and transition weight.

    `features` holds feature ids, with one row per feature type and one column per token. The
    log-likelihood, minus an L2 `penalty`, is maximised with resilient propagation (Rprop), which
    gives rare and common features their own step sizes.
    """
    num_features = features.max(initial=-1) + 1
    observed_pairs = (tags[1:] & tags[:-1] & ~start_mask[1:]).sum()
    params = np.zeros(num_features + 2)
    grad = np.zeros(num_features + 2)
    step_sizes = np.full(num_features + 2, 0.3)
    for _ in range(num_steps):
        token_probs, pair_probs = marginals(
            params[features].sum(0) + params[-2], start_mask, params[-1]
        )
        residuals = tags - token_probs
        feature_grad = sum(
            np.bincount(ids, residuals, num_features) for ids in features
        )
        new_grad = (
            np.append(
                feature_grad, [residuals.sum(), observed_pairs - pair_probs.sum()]
            )
            - penalty * params
        )
        sign_product = np.sign(new_grad * grad)
        step_sizes = np.minimum(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1,
        )
        grad = np.where(sign_product < 0, 0, new_grad)
        params += np.sign(grad) * step_sizes
    return params[:-2], float(params[-2]), float(params[-1])


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1) for all t, starting from x = 0.

    Two consecutive steps compose into one of the same form, so each recursive call halves the
    sequence. This avoids a Python loop over tokens.
    """
    if len(a) < 2:
        return b.copy()
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = c[odd] * b[even] + 1
    values = np.zeros(len(a) + 1)
    values[2::2] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) / scale,
        (a[odd] * b[even] + b[odd]) / scale,
        (c[odd] * a[even] + c[even]) / scale,
    )
    previous = values[:-1:2]
    values[1::2] = (a[::2] * previous + b[::2]) / (c[::2] * previous + 1)
    return values[1:]
