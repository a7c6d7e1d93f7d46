"""A binary linear-chain conditional random field (CRF), vectorized across chains.

See Lafferty et al., "Conditional Random Fields" (2001). The score of tag 0 is fixed at 0, so each
token needs only the odds of tag 1. Forward and backward messages are also represented as odds.
Each chain is implicitly padded with tag 0 at both ends.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TOLERANCE = 1e-10
_DENSE_STEPS = 3
_MAX_LOG_ODDS = 50
_TOKENS_PER_BATCH = 1 << 14


def _forward_messages(
    odds: np.ndarray, is_first: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Compute each token's odds of tag 1 given the preceding tokens in its chain.

    Runs a few dense iterations over all positions, then updates only those whose predecessor has
    not converged. The influence of earlier tokens decays quickly, so convergence is fast
    regardless of chain length.
    """

    def propagate(prev_odds: np.ndarray) -> np.ndarray:
        return (exp_transitions[0, 1] + prev_odds * exp_transitions[1, 1]) / (
            exp_transitions[0, 0] + prev_odds * exp_transitions[1, 0]
        )

    has_predecessor = np.append(~is_first, False)
    messages = propagate(np.zeros(len(odds)))
    predecessor_odds = odds[:-1] * has_predecessor[1:-1]
    for _ in range(_DENSE_STEPS):
        prev_messages = messages.copy()
        messages[1:] = propagate(predecessor_odds * prev_messages[:-1])
    has_changed = np.abs(messages - prev_messages) > _TOLERANCE * messages
    stale_indices = np.flatnonzero(has_changed & has_predecessor[1:]) + 1
    while len(stale_indices):
        new_messages = propagate(odds[stale_indices - 1] * messages[stale_indices - 1])
        has_changed = (
            np.abs(new_messages - messages[stale_indices]) > _TOLERANCE * new_messages
        )
        messages[stale_indices] = new_messages
        stale_indices = stale_indices[has_changed] + 1
        stale_indices = stale_indices[has_predecessor[stale_indices]]
    return messages


def forward_backward(
    scores: np.ndarray, is_first: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-token marginals P(tag = 1) and P(previous tag = 1, tag = 1)."""
    odds = np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    exp_transitions = np.exp(transitions)
    forward_odds = odds * _forward_messages(odds, is_first, exp_transitions)
    posterior_odds = (
        forward_odds
        * _forward_messages(odds[::-1], np.roll(is_first, -1)[::-1], exp_transitions.T)[
            ::-1
        ]
    )
    marginals = posterior_odds / (1 + posterior_odds)
    self_transition = (
        np.where(is_first, 0, np.roll(forward_odds, 1)) * exp_transitions[1, 1]
    )
    return marginals, marginals * self_transition / (
        self_transition + exp_transitions[0, 1]
    )


def _batch_chains(
    is_first: np.ndarray, *columns: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Split ``is_first`` and the per-token ``columns`` into batches at chain boundaries."""
    chain_starts = np.flatnonzero(is_first)
    split_indices = chain_starts[
        np.diff(chain_starts // _TOKENS_PER_BATCH, prepend=0) > 0
    ]
    return list(
        zip(*(np.split(column, split_indices) for column in (is_first, *columns)))
    )


def _feature_indices(vocabulary: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return each feature's index in ``vocabulary``, or ``len(vocabulary)`` if it is unknown."""
    indices = pc.index_in(features.ravel(), pa.array(vocabulary)).fill_null(
        len(vocabulary)
    )
    return indices.to_numpy().reshape(features.shape)


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature weights and bias for tag 1, and tag transition weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of tag 1 for each row of features."""
        return self.bias + np.append(self.weights, 0)[
            _feature_indices(self.features, features)
        ].sum(1)

    def marginals(self, scores: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given all scores in its chain."""
        batches = _batch_chains(is_first, scores)
        return np.concatenate(
            [forward_backward(s, f, self.transitions)[0] for f, s in batches]
        )


def fit_chain(
    features: np.ndarray,
    lexicon: np.ndarray,
    token_ids: np.ndarray,
    is_first: np.ndarray,
    tags: np.ndarray,
    l2_penalty: float = 0.1,
    num_iterations: int = 40,
) -> ChainModel:
    """Fit a CRF by maximizing the L2-regularized log-likelihood of ``tags`` with Rprop.

    ``token_ids`` index into ``lexicon``, which has one row of features per distinct token.
    Weights are learned only for the distinct features listed in ``features``.
    """
    # Group tokens by their pattern of weighted features. Most tokens have no weighted features.
    patterns, token_to_pattern = np.unique(
        _feature_indices(features, lexicon), axis=0, return_inverse=True
    )
    batches = _batch_chains(is_first, token_to_pattern[token_ids], tags)

    def compute_sufficient_stats(
        pattern_ids: np.ndarray, marginals: np.ndarray, pair_marginals: np.ndarray
    ) -> np.ndarray:
        """Count tag 1 per feature and in total, followed by the 0->1, 1->0 and 1->1 transitions."""
        pattern_counts = np.bincount(pattern_ids, marginals, len(patterns)).repeat(
            patterns.shape[1]
        )
        feature_counts = np.bincount(patterns.ravel(), pattern_counts, len(features))[
            : len(features)
        ]
        span_count = marginals.sum() - pair_marginals.sum()
        return np.r_[
            feature_counts,
            marginals.sum(),
            span_count,
            span_count,
            pair_marginals.sum(),
        ]

    def build_model(params: np.ndarray) -> ChainModel:
        return ChainModel(
            features, params[:-4], params[-4], np.r_[0, params[-3:]].reshape(2, 2)
        )

    observed = sum(
        compute_sufficient_stats(pattern_ids, t, t & np.roll(t, 1) & ~start_mask)
        for start_mask, pattern_ids, t in batches
    )
    prior = np.zeros(len(observed))
    prior[-4] = np.log(tags.mean()) if tags.any() else -_MAX_LOG_ODDS
    params, step_sizes, prev_gradient_sign = (
        prior,
        np.full(len(prior), 0.3),
        np.zeros(len(prior)),
    )
    for _ in range(num_iterations if tags.any() else 0):
        model = build_model(params)
        scores = model.bias + np.append(model.weights, 0)[patterns].sum(axis=1)
        expected = sum(
            compute_sufficient_stats(
                pattern_ids,
                *forward_backward(scores[pattern_ids], start_mask, model.transitions)
            )
            for start_mask, pattern_ids, _ in batches
        )
        gradient_sign = np.sign(observed - expected - l2_penalty * (params - prior))
        sign_agreement = gradient_sign * prev_gradient_sign
        step_sizes = np.minimum(
            step_sizes * np.choose(sign_agreement.astype(int) + 1, [0.5, 1, 1.2]), 1
        )
        prev_gradient_sign = np.where(sign_agreement < 0, 0, gradient_sign)
        params = params + prev_gradient_sign * step_sizes
    return build_model(params)
