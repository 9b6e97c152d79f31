"""A small gated recurrent language model in numpy.

The vocabulary is split into classes: the model gives the probability of a
symbol's class and then of the symbol within it, so a step costs two short
softmaxes instead of one over all symbols.  Training is truncated
backpropagation through time: gradients flow within a window of steps, while
the state goes on from window to window.  Scoring carries it through whole texts.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]

#: Largest output weight; states lie between -1 and 1, so logits cannot overflow.
MOST = 2.0


def new_weights(classes: int, size: int, hidden: int, counts: np.ndarray, seed: int = 5) -> Weights:
    """Weights that give each symbol its share of ``counts`` to begin with."""
    rng = np.random.default_rng(seed)
    table = counts.reshape(classes, size).astype(np.float64) + 0.5

    def small(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.08, shape).astype(np.float32)
    return {
        "inputs": small(classes * size, 3 * hidden), "state": small(hidden, 3 * hidden),
        "class": small(hidden, classes), "class_bias": np.log(table.sum(axis=1) / table.sum()).astype(np.float32),
        "symbol": small(classes, hidden, size),
        "symbol_bias": np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32),
    }


def _step(w: Weights, state: np.ndarray, previous: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The next state: gates choose how much of the old one to use and to keep."""
    n = state.shape[1]
    given, own = w["inputs"].take(previous, axis=0), state @ w["state"]
    own[:, :2 * n] += given[:, :2 * n]
    gates = 0.5 * own[:, :2 * n]                            # 0.5 + 0.5 * tanh(x / 2) is the sigmoid of x
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    keep, use = gates[:, :n], gates[:, n:]
    fresh = use * own[:, 2 * n:]
    fresh += given[:, 2 * n:]
    np.tanh(fresh, out=fresh)
    following = state - fresh
    following *= keep
    following += fresh
    return following, (state, keep, use, fresh, own[:, 2 * n:])


def _logits(states: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    out = states @ weights
    out += bias
    return out


def _misses(logits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Probability of each column per row, less 1 where it came true; takes over ``logits`` (see MOST)."""
    np.exp(logits, out=logits)
    logits *= (1 / (logits @ np.ones(logits.shape[1], logits.dtype)))[:, None]
    logits[np.arange(len(at)), at] -= 1
    return logits


def _summed(rows: np.ndarray, values: np.ndarray, table: np.ndarray) -> None:
    """Add values to rows of a table, of which some come often."""
    order = np.argsort(rows.astype(np.int32), kind="stable")
    first = np.flatnonzero(np.diff(rows[order], prepend=-1))
    table[rows[order[first]]] += np.add.reduceat(values.take(order, axis=0), first)


def _by_class(symbols: np.ndarray, size: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that puts symbols of one class together, and each class's part of it."""
    classes = (symbols // size).astype(np.int16)
    order = np.argsort(classes, kind="stable")
    edges = np.flatnonzero(np.diff(classes[order], prepend=-1))
    return order, [(int(classes[order[a]]), slice(a, b)) for a, b in zip(edges, [*edges[1:], len(order)], strict=True)]


def _chosen(logits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log probability of one column per row; logits are small enough for exp (see MOST)."""
    taken = logits[np.arange(len(at)), at]
    return taken - np.log(np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype))


def log_probabilities(w: Weights, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Natural log probability of each symbol after the state beside it."""
    size = w["symbol"].shape[2]
    out = _chosen(_logits(states, w["class"], w["class_bias"]), symbols // size)
    order, parts = _by_class(symbols, size)
    states, places, within = states.take(order, axis=0), symbols[order] % size, np.empty(len(order), out.dtype)
    for c, at in parts:
        within[at] = _chosen(_logits(states[at], w["symbol"][c], w["symbol_bias"][c]), places[at])
    out[order] += within
    return out


def train(w: Weights, texts: list[np.ndarray], end: int, lanes: int = 64, window: int = 16,
          rounds: int = 4, rate: float = 4e-3) -> Weights:
    """Fit the weights to texts of symbols that each finish with ``end``."""
    stream = np.concatenate(texts) if texts else np.zeros(0, np.int64)
    if len(stream) < 2:
        return w
    lanes = min(lanes, max(1, len(stream) // window))
    steps = -(-len(stream) // lanes)
    # Lanes overlap a little where the length does not divide, so every symbol is in one.
    table = stream[np.linspace(0, len(stream) - steps, lanes).astype(np.int64) + np.arange(steps)[:, None]]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    t = 0
    for _ in range(rounds):
        state = np.zeros((lanes, w["state"].shape[0]), np.float32)
        previous = np.full(lanes, end)
        for at in range(0, steps, window):
            targets = table[at:at + window]
            slopes, state = _gradients(w, state, np.vstack([previous, targets[:-1]]), targets, end)
            previous = targets[-1]
            t += 1
            for k, slope in slopes.items():
                first, second = moments[k]
                np.clip(slope, -1, 1, out=slope)
                first *= 0.9
                first += 0.1 * slope
                second *= 0.99
                slope *= slope
                slope *= 0.01
                second += slope
                # The step is rate * (first / (1 - 0.9 ** t)) / (sqrt(second / (1 - 0.99 ** t)) + 1e-6).
                spread = (1 - 0.99 ** t) ** 0.5
                np.sqrt(second, out=slope)
                slope += 1e-6 * spread
                np.divide(first, slope, out=slope)
                slope *= rate * spread / (1 - 0.9 ** t)
                w[k] -= slope
            for k in ("class", "symbol"):
                np.clip(w[k], -MOST, MOST, out=w[k])
    return w


def packed(w: Weights) -> np.ndarray:
    """All weights in one row."""
    return np.concatenate([v.ravel() for v in w.values()])


def unpacked(row: np.ndarray, like: Weights) -> Weights:
    """Weights from one row, in the shapes of ``like``."""
    edges = np.cumsum([v.size for v in like.values()])[:-1]
    return {k: part.reshape(v.shape).astype(v.dtype)
            for (k, v), part in zip(like.items(), np.split(row, edges), strict=True)}


def _gradients(w: Weights, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray,
               end: int) -> tuple[Weights, np.ndarray]:
    n, size = state.shape[1], w["symbol"].shape[2]
    kept, states = [], []
    for previous in inputs:
        state = state * (previous != end)[:, None]          # each text starts from an empty state
        state, parts = _step(w, state, previous)
        kept.append(parts)
        states.append(state)
    flat, symbols = np.concatenate(states), targets.reshape(-1)
    slopes = {k: np.zeros_like(v) for k, v in w.items()}
    error, ones = _misses(_logits(flat, w["class"], w["class_bias"]), symbols // size), np.ones(len(flat), flat.dtype)
    slopes["class"], slopes["class_bias"] = flat.T @ error, ones @ error
    back = error @ w["class"].T
    order, parts = _by_class(symbols, size)
    sorted_states, places, within = flat.take(order, axis=0), symbols[order] % size, np.empty_like(flat)
    for c, at in parts:
        error = _misses(_logits(sorted_states[at], w["symbol"][c], w["symbol_bias"][c]), places[at])
        slopes["symbol"][c], slopes["symbol_bias"][c] = sorted_states[at].T @ error, ones[at] @ error
        np.matmul(error, w["symbol"][c].T, out=within[at])
    back[order] += within
    back = back.reshape(len(inputs), -1, n)

    # What does not depend on later steps is worked out for the whole window at once.
    before, keep, use, fresh, own = map(np.stack, zip(*kept, strict=True))
    to_fresh = (1 - keep) * (1 - fresh * fresh)
    to_keep, to_use = (before - fresh) * keep * (1 - keep), own * use * (1 - use)
    running = (inputs != end).astype(np.float32)[:, :, None]
    later = np.zeros_like(state)
    by_input, through = (np.empty((*inputs.shape, 3 * n), np.float32) for _ in range(2))
    for i in range(len(inputs) - 1, -1, -1):
        down = back[i] + later
        by_fresh = down * to_fresh[i]
        through[i, :, :n], through[i, :, n:2 * n], through[i, :, 2 * n:] = down * to_keep[i], by_fresh * to_use[i], by_fresh * use[i]
        by_input[i, :, 2 * n:] = by_fresh
        later = (down * keep[i] + through[i] @ w["state"].T) * running[i]
    by_input[:, :, :2 * n] = through[:, :, :2 * n]
    slopes["state"] = before.reshape(-1, n).T @ through.reshape(-1, 3 * n)
    _summed(inputs.reshape(-1), by_input.reshape(-1, 3 * n), slopes["inputs"])
    scale = np.float32(1 / targets.shape[1])
    return {k: v * scale for k, v in slopes.items()}, state


def score(w: Weights, symbols: np.ndarray, first: np.ndarray, end: int, at_once: int = 1 << 15) -> np.ndarray:
    """Natural log probability of each text, all of it.

    Text i is ``symbols[first[i]:first[i + 1]]``.  Texts advance together, the
    longest first, so those still running are always the first rows of the state.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    lengths, starts = lengths[order], first[:-1][order]
    total = np.zeros(len(order))
    state = np.zeros((len(order), w["state"].shape[0]), np.float32)
    previous = np.full(len(order), end)
    states, targets, rows, held = [], [], [], 0
    for t in range(int(lengths[0]) if len(lengths) else 0):
        running = int(np.searchsorted(-lengths, -t, "left"))
        state, _ = _step(w, state[:running], previous[:running])
        previous = symbols[starts[:running] + t]
        states.append(state)
        targets.append(previous)
        rows.append(running)
        held += running
        if held >= at_once or t == lengths[0] - 1:
            found = log_probabilities(w, np.concatenate(states), np.concatenate(targets))
            row = np.concatenate([np.arange(r) for r in rows])
            total += np.bincount(row, found, minlength=len(total))
            states, targets, rows, held = [], [], [], 0
    out = np.empty(len(order))
    out[order] = total
    return out
