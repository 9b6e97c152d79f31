"""The recurrent model against a plain forward pass, one step and one text at a time."""

import tracemalloc

import numpy as np

from wattline.llm import recurrent_model


def plain_score(w, text: list[int], end: int) -> float:
    n, size = w["state"].shape[0], w["symbol"].shape[2]
    state, previous, total = np.zeros(n), end, 0.0

    def shares(logits):
        return np.exp(logits - logits.max()) / np.exp(logits - logits.max()).sum()
    for symbol in text:
        given, own = w["inputs"][previous].astype(float), state @ w["state"].astype(float)
        keep, use = (1 / (1 + np.exp(-(given + own)[k * n:(k + 1) * n])) for k in (0, 1))
        fresh = np.tanh(given[2 * n:] + use * own[2 * n:])
        state = keep * state + (1 - keep) * fresh
        c, at = divmod(symbol, size)
        total += np.log(shares(state @ w["class"] + w["class_bias"])[c])
        total += np.log(shares(state @ w["symbol"][c] + w["symbol_bias"][c])[at])
        previous = symbol
    return total


def trained(texts):
    w = recurrent_model.new_weights(5, 4, 6, np.bincount(np.concatenate(texts), minlength=20))
    return recurrent_model.train(w, texts, 0, lanes=4, rounds=3)


def made_up_texts():
    rng = np.random.default_rng(3)
    return [np.append(rng.integers(1, 20, n), 0) for n in (1, 5, 40, 0, 300, 40)]


def test_scores_equal_a_plain_forward_pass():
    texts = made_up_texts()
    w = trained(texts)
    found = recurrent_model.score(w, np.concatenate(texts), np.cumsum([0, *map(len, texts)]), 0, at_once=50)
    assert np.allclose(found, [plain_score(w, t.tolist(), 0) for t in texts], rtol=1e-4)


def test_slopes_equal_small_changes_of_the_weights():
    texts = made_up_texts()
    w = {k: v.astype(np.float64) for k, v in trained(texts).items()}
    inputs = np.array([[0], *[[s] for s in texts[2][:9]]])
    targets = texts[2][:10].reshape(-1, 1)
    slopes, _ = recurrent_model._gradients(w, np.zeros((1, 6)), inputs, targets, 0)
    rng = np.random.default_rng(4)
    for name, values in w.items():
        flat = values.reshape(-1)
        for i in rng.integers(0, len(flat), 12):
            kept, sums = flat[i], []
            for move in (1e-5, -1e-5):
                flat[i] = kept + move
                sums.append(-plain_score(w, targets[:, 0].tolist(), 0))
            flat[i] = kept
            assert np.isclose(slopes[name].reshape(-1)[i], (sums[0] - sums[1]) / 2e-5, atol=2e-4), name


def test_a_step_makes_few_arrays():
    w = recurrent_model.new_weights(5, 4, 8, np.ones(20))
    state, previous = np.zeros((10_000, 8), np.float32), np.zeros(10_000, np.int64)
    tracemalloc.start()
    recurrent_model._step(w, state, previous)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Inputs and gates take 3 values a unit each, the finished gates 2, the fresh and the next state 1.
    assert peak < 1.05 * (3 + 3 + 2 + 1 + 1) * state.nbytes


def test_training_follows_the_mean_slopes():
    texts = made_up_texts()
    start = recurrent_model.new_weights(5, 4, 6, np.bincount(np.concatenate(texts), minlength=20))
    one = np.array([1, 2, 3, 0])
    slopes, _ = recurrent_model._gradients(start, np.zeros((1, 6), np.float32), np.array([[0], [1], [2], [3]]), one[:, None], 0)
    after = recurrent_model.train({k: v.copy() for k, v in start.items()}, [one], 0, rounds=1, rate=1e-3)
    # The first step is as long as the rate wherever the slope is clear.
    for k, slope in slopes.items():
        clear = np.abs(slope) > 1e-3
        assert np.allclose((start[k] - after[k])[clear], 1e-3 * np.sign(slope[clear]), rtol=0.02), k
