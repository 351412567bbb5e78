"""Two-label linear-chain conditional random field over sparse binary features.

Label 1 marks what is looked for (a toxic word, a block of an article), label 0
the rest.  A token's score for label 1 is the sum of the weights of its features;
label 0 scores zero.  Training maximises the conditional likelihood of labelled
sequences with full-batch Adam; all sequences advance together, one position at
a time, so the loops run over positions and not over tokens.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np

Tokens = Sequence[Sequence[Hashable]]


@dataclass(frozen=True)
class ChainCrf:
    """Weights by feature, and ``transitions[a][b]`` for label ``b`` after ``a``."""

    weights: dict[Hashable, float]
    transitions: tuple[tuple[float, float], tuple[float, float]]
    bias: float

    def score(self, features: Sequence[Hashable]) -> float:
        """Score of label 1 against label 0 for a token with these features."""
        return self.bias + sum(self.weights.get(f, 0.0) for f in features)

    def viterbi(self, scores: Sequence[float]) -> list[int]:
        """The most likely labels of a sequence, given each token's score."""
        if not scores:
            return []
        (t00, t01), (t10, t11) = self.transitions
        zero, one = 0.0, scores[0]
        back = []
        for s in scores[1:]:
            from_zero, to_zero = zero + t00 >= one + t10, max(zero + t00, one + t10)
            from_zero_one, to_one = zero + t01 >= one + t11, max(zero + t01, one + t11)
            back.append((0 if from_zero else 1, 0 if from_zero_one else 1))
            zero, one = to_zero, to_one + s
        label = int(one > zero)
        labels = [label]
        for pointers in reversed(back):
            label = pointers[label]
            labels.append(label)
        return labels[::-1]


def _expectations(scores: np.ndarray, mask: np.ndarray, trans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(label 1) by token and the expected transition counts, by forward-backward.

    ``scores`` and ``mask`` are (sequences, positions); padding ends each row.
    """
    count, length = scores.shape
    potential = np.exp(trans)
    emit = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=-1)
    forward = np.empty((length, count, 2))
    forward[0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        step = (forward[t - 1] @ potential) * emit[:, t]
        step /= step.sum(1, keepdims=True)
        forward[t] = np.where(mask[:, t, None], step, forward[t - 1])
    backward = np.ones((count, 2))
    marginal = np.zeros_like(scores)
    moves = np.zeros((2, 2))
    for t in range(length - 1, -1, -1):
        joint = forward[t] * backward
        joint /= joint.sum(1, keepdims=True)
        marginal[:, t] = joint[:, 1] * mask[:, t]
        if t:
            ahead = emit[:, t] * backward
            pairs = forward[t - 1][:, :, None] * potential[None] * ahead[:, None, :]
            pairs /= pairs.sum((1, 2), keepdims=True)
            moves += (pairs * mask[:, t, None, None]).sum(0)
            before = ahead @ potential.T
            before /= before.sum(1, keepdims=True)
            backward = np.where(mask[:, t, None], before, backward)
    return marginal, moves


def fit_chain(
    sequences: Sequence[Tokens],
    labels: Sequence[Sequence[int]],
    steps: int = 60,
    rate: float = 0.5,
    penalty: float = 1.0,
    least_weight: float = 0.0,
) -> ChainCrf:
    """Fit a field to labelled sequences of tokens, each a list of features.

    ``penalty`` is the L2 penalty on all weights; weights smaller in size than
    ``least_weight`` become zero.  Empty sequences are ignored; without any
    token the result predicts label 0 everywhere.
    """
    pairs = [(s, y) for s, y in zip(sequences, labels, strict=True) if len(s)]
    if not pairs:
        return ChainCrf({}, ((0.0, 0.0), (0.0, 0.0)), -10.0)
    names: dict[Hashable, int] = {}
    flat: list[int] = []
    sizes: list[int] = []
    for tokens, _ in pairs:
        for features in tokens:
            flat.append(0)
            flat.extend(names.setdefault(f, len(names) + 1) for f in features)
            sizes.append(len(features) + 1)
    index, per_token = np.array(flat), np.array(sizes)
    starts = np.concatenate([[0], np.cumsum(per_token)[:-1]])
    lengths = np.array([len(s) for s, _ in pairs])
    mask = np.arange(lengths.max())[None, :] < lengths[:, None]
    truth = np.zeros(mask.shape)
    truth[mask] = np.concatenate([np.asarray(y, float) for _, y in pairs])
    moved = np.zeros((2, 2))
    both = mask[:, 1:]
    for a in (0, 1):
        for b in (0, 1):
            moved[a, b] = ((truth[:, :-1] == a) & (truth[:, 1:] == b) & both).sum()

    weights = np.zeros(len(names) + 1 + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        scores = np.zeros(mask.shape)
        scores[mask] = np.add.reduceat(weights[:-4][index], starts)
        marginal, moves = _expectations(scores, mask, weights[-4:].reshape(2, 2))
        miss = np.repeat((marginal - truth)[mask], per_token)
        slope = np.concatenate([np.bincount(index, miss, len(names) + 1), (moves - moved).ravel()])
        slope[1:] += penalty * weights[1:]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    t = weights[-4:].tolist()
    kept = {f: float(weights[i]) for f, i in names.items() if abs(weights[i]) > least_weight}
    return ChainCrf(kept, ((t[0], t[1]), (t[2], t[3])), float(weights[0]))
