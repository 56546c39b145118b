"""A character tagger: bidirectional LSTM with conditional random field, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(symbols: int, tags: int, hidden: int, seed: int = 0) -> Weights:
    rng = np.random.default_rng(seed)
    weights = {"out": rng.normal(0, 0.2, (2 * hidden, tags)), "bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
    for way in ("right", "left"):
        weights[f"{way}_in"] = rng.normal(0, 0.3, (symbols, 4 * hidden))
        weights[f"{way}_in"][:, hidden : 2 * hidden] += 1.0  # remember at first
        weights[f"{way}_back"] = rng.normal(0, 0.3 / hidden**0.5, (hidden, 4 * hidden))
    return {name: w.astype(np.float32) for name, w in weights.items()}


def _lstm(inputs: np.ndarray, back: np.ndarray):
    """States of an LSTM over ``inputs`` (time, batch, 4 * hidden), and what learning needs."""
    time, batch, width = inputs.shape
    hidden = width // 4
    state, cell = np.zeros((2, batch, hidden), np.float32)
    states, kept = np.zeros((time, batch, hidden), np.float32), []
    for t in range(time):
        gates = inputs[t] + state @ back
        gates[:, : 3 * hidden] = 0.5 + 0.5 * np.tanh(0.5 * gates[:, : 3 * hidden])
        gates[:, 3 * hidden :] = np.tanh(gates[:, 3 * hidden :])
        enter, keep, leave, new = np.split(gates, 4, axis=1)
        before, cell = cell, keep * cell + enter * new
        bent = np.tanh(cell)
        kept.append((state, before, gates, bent))
        state = states[t] = leave * bent
    return states, kept


def _lstm_slopes(slopes: np.ndarray, kept: list, back: np.ndarray):
    """Slopes of the inputs and of ``back``, given those of the states."""
    hidden, inputs, of_back = back.shape[0], [], np.zeros_like(back)
    d_state = d_cell = 0.0
    for t in range(len(kept) - 1, -1, -1):
        state, before, gates, bent = kept[t]
        enter, keep, leave, new = np.split(gates, 4, axis=1)
        d_state = d_state + slopes[t]
        d_cell = d_cell + d_state * leave * (1 - bent**2)
        d = np.concatenate(
            [d_cell * new * enter * (1 - enter), d_cell * before * keep * (1 - keep), d_state * bent * leave * (1 - leave), d_cell * enter * (1 - new**2)],
            axis=1,
        )
        inputs.append(d)
        of_back += state.T @ d
        d_state, d_cell = d @ back.T, d_cell * keep
    return np.stack(inputs[::-1]), of_back


def tag_scores(weights: Weights, text: np.ndarray, kept: dict | None = None) -> np.ndarray:
    """Score of each tag at each place: (time, batch, tags) for symbols (time, batch)."""
    right, kept_right = _lstm(weights["right_in"][text], weights["right_back"])
    left, kept_left = _lstm(weights["left_in"][text[::-1]], weights["left_back"])
    both = np.concatenate([right, left[::-1]], axis=2)
    if kept is not None:
        kept.update(right=kept_right, left=kept_left, both=both)
    return both @ weights["out"] + weights["bias"]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def loss_and_slopes(weights: Weights, text: np.ndarray, tags: np.ndarray) -> tuple[float, Weights]:
    """Mean negative log-likelihood of the tag sequences, and its slope in each weight."""
    kept: dict = {}
    scores, moves = tag_scores(weights, text, kept), weights["moves"]
    time, batch, n = scores.shape
    ahead, behind = [scores[0]], [np.zeros((batch, n), np.float32)]
    for t in range(1, time):
        ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + scores[t])
        behind.append(_log_sum(moves + (scores[-t] + behind[-1])[:, None, :], 2))
    behind.reverse()
    total = _log_sum(ahead[-1], 1)
    each = np.arange(batch)
    d_scores = np.exp(np.stack(ahead) + np.stack(behind) - total[:, None])
    d_moves, right = np.zeros_like(moves), sum(scores[t, each, tags[t]] for t in range(time))
    for t in range(1, time):
        pair = ahead[t - 1][:, :, None] + moves + (scores[t] + behind[t])[:, None, :] - total[:, None, None]
        d_moves += np.exp(pair).sum(axis=0)
        np.add.at(d_moves, (tags[t - 1], tags[t]), -1)
        right = right + moves[tags[t - 1], tags[t]]
    for t in range(time):
        d_scores[t, each, tags[t]] -= 1
    slopes = {"moves": d_moves, "bias": d_scores.sum((0, 1)), "out": np.tensordot(kept["both"], d_scores, ((0, 1), (0, 1)))}
    d_both, hidden = d_scores @ weights["out"].T, len(weights["right_back"])
    for way, d_states, symbols in (("right", d_both[:, :, :hidden], text), ("left", d_both[::-1, :, hidden:], text[::-1])):
        d_inputs, slopes[f"{way}_back"] = _lstm_slopes(d_states, kept[way], weights[f"{way}_back"])
        slopes[f"{way}_in"] = np.zeros_like(weights[f"{way}_in"])
        np.add.at(slopes[f"{way}_in"], symbols, d_inputs)
    return float((total - right).mean()), {name: s / batch for name, s in slopes.items()}


def train(weights: Weights, text: np.ndarray, tags: np.ndarray, steps: int, batch: int = 64, rate: float = 0.02) -> Weights:
    """Weights after ``steps`` Adam steps over windows (time, windows)."""
    rng, mean, square = np.random.default_rng(0), {}, {}
    weights = dict(weights)
    for step in range(1, steps + 1):
        chosen = rng.integers(0, text.shape[1], batch)
        _, slopes = loss_and_slopes(weights, text[:, chosen], tags[:, chosen])
        for name, s in slopes.items():
            s = np.clip(s, -5, 5)
            mean[name] = 0.9 * mean.get(name, 0) + 0.1 * s
            square[name] = 0.99 * square.get(name, 0) + 0.01 * s * s
            move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
            weights[name] = (weights[name] - rate * (1 - step / (steps + 1)) * move).astype(np.float32)
    return weights


def best_tags(weights: Weights, text: np.ndarray) -> np.ndarray:
    """Likeliest tag sequence of each window (time, windows), by Viterbi."""
    scores, moves, back = tag_scores(weights, text), weights["moves"], []
    best = scores[0]
    for t in range(1, len(scores)):
        options = best[:, :, None] + moves
        back.append(options.argmax(axis=1))
        best = options.max(axis=1) + scores[t]
    path = [best.argmax(axis=1)]
    for step in reversed(back):
        path.append(step[np.arange(len(path[-1])), path[-1]])
    return np.stack(path[::-1])
