"""A small bidirectional recurrent classifier of sequences, in numpy.

Gated recurrent units read a sequence from both ends; attention weighs their
states, and the weighted mean gives the chance that the sequence is positive.
Arrays have the shape (step, sequence, value).
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8
Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_weights(inputs: int, seed: int = 3) -> Weights:
    random = np.random.default_rng(seed)
    shapes = {"attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
    for side in ("ahead", "back"):
        shapes |= {f"{side}_in": (inputs, 3 * HIDDEN), f"{side}_state": (HIDDEN, 3 * HIDDEN), f"{side}_bias": (3 * HIDDEN,)}
    return {name: (random.normal(0, 0.3, shape) * (not name.endswith("bias"))).astype(np.float32) for name, shape in shapes.items()}


def _read(x: np.ndarray, live: np.ndarray, weights: Weights, side: str, trace: list | None) -> np.ndarray:
    """The state after each step; a sequence keeps its state where it is not live."""
    given = x @ weights[f"{side}_in"] + weights[f"{side}_bias"]
    states = np.zeros((*x.shape[:2], HIDDEN), np.float32)
    state = np.zeros_like(states[0])
    for step in range(len(x)) if side == "ahead" else reversed(range(len(x))):
        own = state @ weights[f"{side}_state"]
        gates = _sigmoid(given[step, :, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(given[step, :, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
        if trace is not None:
            trace.append((step, state, own[:, 2 * HIDDEN :], keep, reset, fresh))
        state = np.where(live[step, :, None], fresh + keep * (state - fresh), state)
        states[step] = state
    return states


def _attend(states: np.ndarray, live: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    score = np.where(live, states @ weights["attend"], -np.inf)
    share = np.exp(score - score.max(axis=0))
    share /= share.sum(axis=0)
    pooled = (share[:, :, None] * states).sum(axis=0)
    return share, pooled, _sigmoid(pooled @ weights["out"] + weights["bias"])


def predict(x: np.ndarray, live: np.ndarray, weights: Weights) -> np.ndarray:
    """The chance that each sequence is positive; every sequence has a live step."""
    states = np.concatenate([_read(x, live, weights, side, None) for side in ("ahead", "back")], axis=2)
    return _attend(states, live, weights)[2]


def gradients(x: np.ndarray, live: np.ndarray, positive: np.ndarray, weights: Weights) -> Weights:
    """How the mean log loss of a batch changes with each weight."""
    traces: dict[str, list] = {"ahead": [], "back": []}
    states = np.concatenate([_read(x, live, weights, side, trace) for side, trace in traces.items()], axis=2)
    share, pooled, chance = _attend(states, live, weights)
    wrong = ((chance - positive) / len(positive)).astype(np.float32)
    found = {"out": pooled.T @ wrong, "bias": wrong.sum(keepdims=True)}
    to_pooled = wrong[:, None] * weights["out"]
    to_share = (states * to_pooled).sum(axis=2)
    to_score = share * (to_share - (share * to_share).sum(axis=0))
    found["attend"] = np.einsum("tb,tbh->h", to_score, states)
    to_states = share[:, :, None] * to_pooled + to_score[:, :, None] * weights["attend"]
    for side, part in (("ahead", slice(None, HIDDEN)), ("back", slice(HIDDEN, None))):
        to_given = np.zeros((*x.shape[:2], 3 * HIDDEN), np.float32)
        to_weights = np.zeros_like(weights[f"{side}_state"])
        later = np.zeros_like(states[0, :, part])
        for step, state, own, keep, reset, fresh in reversed(traces[side]):
            arriving = later + to_states[step, :, part]
            alive = live[step, :, None]
            now = arriving * alive
            to_fresh = now * (1 - keep) * (1 - fresh * fresh)
            to_keep = now * (state - fresh) * keep * (1 - keep)
            to_reset = to_fresh * own * reset * (1 - reset)
            to_given[step] = np.concatenate([to_keep, to_reset, to_fresh], axis=1)
            to_own = np.concatenate([to_keep, to_reset, to_fresh * reset], axis=1)
            to_weights += state.T @ to_own
            later = np.where(alive, now * keep + to_own @ weights[f"{side}_state"].T, arriving)
        found[f"{side}_state"] = to_weights
        found[f"{side}_in"] = np.einsum("tbi,tbg->ig", x, to_given, optimize=True)
        found[f"{side}_bias"] = to_given.sum(axis=(0, 1))
    return found


def train(x: np.ndarray, live: np.ndarray, positive: np.ndarray, epochs: int = 10, batch: int = 256, rate: float = 0.01) -> Weights:
    """Fit weights with moment-scaled steps; the same input gives the same weights."""
    weights = new_weights(x.shape[2])
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
    random, step = np.random.default_rng(5), 0
    for _ in range(epochs):
        order = random.permutation(len(positive))
        for at in range(0, len(order), batch):
            chosen, step = order[at : at + batch], step + 1
            for name, slope in gradients(x[:, chosen], live[:, chosen], positive[chosen], weights).items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights
