"""A linear-chain conditional random field in numpy, run on many chains side by side.

Chains lie one after another in flat arrays; ``at`` holds their ``n + 1``
offsets. Step ``t`` handles item ``t`` of every chain that is long enough, so
a batch takes as many numpy steps as its longest chain has items.
"""

from __future__ import annotations

import numpy as np


def _steps(at: np.ndarray) -> list[np.ndarray]:
    """For each step, the flat positions of the items reached in it."""
    length = np.diff(at)
    order = np.argsort(-length, kind="stable")
    length = length[order]
    live = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    return [at[order[:n]] + t for t, n in enumerate(live)]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Crf:
    """``weights``: features by states; ``moves``: from state by to state."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    @classmethod
    def fit(cls, features: np.ndarray, states: np.ndarray, at: np.ndarray, n_states: int, rounds: int = 300,
            rate: float = 0.1, decay: float = 1e-4, weight: np.ndarray | None = None) -> Crf:
        """Maximise the regularised log-likelihood of the labelled chains with Adam; ``weight`` counts each state's items."""
        model = cls(np.zeros((features.shape[1], n_states)), np.zeros((n_states, n_states)))
        truth = np.eye(n_states)[states]
        inner = np.ones(len(states), bool)
        inner[at[:-1][np.diff(at) > 0]] = False
        moves = np.zeros_like(model.moves)
        np.add.at(moves, (states[np.flatnonzero(inner) - 1], states[inner]), 1)
        items = np.ones(len(states)) if weight is None else weight[states]
        params, mean, square = [model.weights, model.moves], [0.0, 0.0], [0.0, 0.0]
        for step in range(1, rounds + 1):
            share, expected = model.marginals(features, at, with_moves=True)
            grads = [features.T @ ((truth - share) * items[:, None]), moves - expected]
            for k, (p, g) in enumerate(zip(params, grads)):
                g = g / len(states) - decay * p
                mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g * g
                p += rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
        return model

    def marginals(self, features: np.ndarray, at: np.ndarray, with_moves: bool = False):
        """Probability of every state at every item (forward-backward), and on request the expected number of moves."""
        emit = features @ self.weights
        steps = _steps(at)
        ahead, behind = emit.copy(), np.zeros_like(emit)
        for now in steps[1:]:
            ahead[now] += _log_sum(ahead[now - 1][:, :, None] + self.moves, 1)
        for now in reversed(steps[1:]):
            behind[now - 1] = _log_sum((emit[now] + behind[now])[:, None, :] + self.moves, 2)
        both = ahead + behind
        total = _log_sum(both, 1) if len(both) else np.zeros(0)
        share = np.exp(both - total[:, None])
        if not with_moves:
            return share
        inner = np.concatenate([np.zeros(0, int), *steps[1:]])
        pairs = ahead[inner - 1][:, :, None] + self.moves + (emit[inner] + behind[inner])[:, None, :]
        return share, np.exp(pairs - total[inner][:, None, None]).sum(0)

    def best(self, features: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The likeliest states of every chain (Viterbi); ties go to the lower state."""
        score = features @ self.weights
        steps = _steps(at)
        came = np.zeros(score.shape, int)
        for now in steps[1:]:
            ways = score[now - 1][:, :, None] + self.moves
            came[now] = ways.argmax(1)
            score[now] += ways.max(1)
        out = np.zeros(len(score), int)
        last = at[1:][np.diff(at) > 0] - 1
        out[last] = score[last].argmax(1)
        for now in reversed(steps[1:]):
            out[now - 1] = came[now, out[now]]
        return out
