"""A gated recurrent network over word symbols with a class-factored output layer, in numpy.

Symbol s belongs to class s // width. The network predicts the class first and then
the symbol within it, so the output layer costs classes + width instead of all symbols.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _bounded(x: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """x = states @ weights + bias, shifted row by row if exp(x) could overflow otherwise.

    States lie in [-1, 1], so the weights alone tell.
    """
    if (np.abs(weights).sum(-2) + np.abs(bias)).max() > 60:
        x -= x.max(1, keepdims=True)
    return x


def _log_chance(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log-softmax of one entry per row."""
    own = x[np.arange(len(x)), chosen]
    np.exp(x, out=x)
    return own - np.log(x @ np.ones(x.shape[1], x.dtype))


def _errors(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Softmax of each row, less 1 at the chosen entry."""
    np.exp(x, out=x)
    x *= (1 / (x @ np.ones(x.shape[1], x.dtype)))[:, None]
    x[np.arange(len(x)), chosen] -= 1
    return x


class RecurrentModel:
    """Weights: input rows per symbol, recurrent matrix, class layer and one layer per class."""

    def __init__(self, counts: np.ndarray, width: int = 32, hidden: int = 16, seed: int = 5):
        """``counts`` of the symbols (a multiple of ``width``) set the first output biases."""
        rng = np.random.default_rng(seed)
        self.width, self.hidden, self.classes = width, hidden, len(counts) // width
        rate = np.log(counts + 1.0).reshape(self.classes, width)
        total = np.log((counts + 1.0).reshape(self.classes, width).sum(1))
        draw = lambda *shape: (0.1 * rng.standard_normal(shape)).astype(np.float32)
        self.weights = {
            "input": draw(len(counts), 3 * hidden),
            "recur": draw(hidden, 3 * hidden) * 3,
            "class": draw(hidden, self.classes),
            "class_bias": (total - total.max()).astype(np.float32),
            "word": draw(self.classes, hidden, width),
            "word_bias": (rate - total[:, None]).astype(np.float32),
        }

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, flat: np.ndarray) -> None:
        """Set all weights from one row."""
        at = 0
        for k, w in self.weights.items():
            self.weights[k] = flat[at : at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size

    def step(self, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state of each lane after reading a symbol, and the gates."""
        n = self.hidden
        given, kept = self.weights["input"][symbols], state @ self.weights["recur"]
        gates = _sigmoid(given[:, : 2 * n] + kept[:, : 2 * n])
        hold, reset = gates[:, :n], gates[:, n:]
        fresh = np.tanh(given[:, 2 * n :] + reset * kept[:, 2 * n :])
        return fresh + hold * (state - fresh), (hold, reset, fresh, kept[:, 2 * n :])

    def log_probability(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each target after each state."""
        kind = targets // self.width
        out = _log_chance(self._classes(states), kind)
        order, inner, _ = self._within(states, kind)
        out[order] += _log_chance(inner, targets[order] % self.width)
        return out

    def _classes(self, states: np.ndarray) -> np.ndarray:
        """Output layer of the classes."""
        weights, bias = self.weights["class"], self.weights["class_bias"]
        return _bounded(states @ weights + bias, weights, bias)

    def _within(self, states: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
        """(order by class, output layer of each one's class in that order, [(class, begin, end)])."""
        order = np.argsort(kind.astype(np.min_scalar_type(self.classes)), kind="stable")
        ends = np.cumsum(np.bincount(kind, minlength=self.classes))
        spans = [(c, a, b) for c, (a, b) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())) if b > a]
        own, inner = states[order], np.empty((len(order), self.width), states.dtype)
        for c, a, b in spans:
            np.matmul(own[a:b], self.weights["word"][c], out=inner[a:b])
            inner[a:b] += self.weights["word_bias"][c]
        return order, _bounded(inner, self.weights["word"], self.weights["word_bias"]), spans

    def gradients(self, state: np.ndarray, given: np.ndarray, targets: np.ndarray, start: int) -> tuple[dict, tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Gradients over one window (steps x lanes) and the states after it.

        Those of the input layer come apart, as (symbols read, their rows): all others are 0.

        The window begins in ``state``, through which nothing is learned (truncated
        backpropagation). Before the symbol ``start`` is read, a lane's state is cleared.
        """
        w, n, (steps, lanes) = self.weights, self.hidden, given.shape
        before = np.empty((steps, lanes, n), np.float32)
        after, kept = np.empty_like(before), []
        for t in range(steps):
            before[t] = state * (given[t] != start)[:, None]
            after[t], gates = self.step(before[t], given[t])
            state = after[t]
            kept.append(gates)
        flat, goal = after.reshape(-1, n), targets.ravel()
        kind = goal // self.width
        scale = np.float32(1 / len(goal))
        error = _errors(self._classes(flat), kind)
        ones = np.ones(len(goal), error.dtype)
        grad = {"class": flat.T @ error * scale, "class_bias": ones @ error * scale}
        back = error @ w["class"].T
        grad["word"], grad["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
        order, inner, spans = self._within(flat, kind)
        error = _errors(inner, goal[order] % self.width)
        own, through_word = flat[order], np.empty_like(flat)
        for c, a, b in spans:
            grad["word"][c], grad["word_bias"][c] = own[a:b].T @ error[a:b], ones[a:b] @ error[a:b]
            np.matmul(error[a:b], w["word"][c].T, out=through_word[a:b])
        grad["word"] *= scale
        grad["word_bias"] *= scale
        back[order] += through_word
        back *= scale
        back = back.reshape(steps, lanes, n)
        into = np.empty((steps, lanes, 3 * n), np.float32)
        through = np.empty_like(into)
        later = np.zeros((lanes, n), np.float32)
        for t in range(steps - 1, -1, -1):
            hold, reset, fresh, inner = kept[t]
            d = back[t] + later
            new = d * (1 - hold) * (1 - fresh * fresh)
            into[t, :, :n] = d * (before[t] - fresh) * hold * (1 - hold)
            into[t, :, n : 2 * n] = new * inner * reset * (1 - reset)
            into[t, :, 2 * n :] = new
            through[t] = into[t]
            through[t, :, 2 * n :] *= reset
            later = (d * hold + through[t] @ w["recur"].T) * (given[t] != start)[:, None]
        grad["recur"] = before.reshape(-1, n).T @ through.reshape(-1, 3 * n)
        symbols = given.ravel()
        order = np.argsort(symbols.astype(np.min_scalar_type(len(w["input"]))), kind="stable")
        first = np.flatnonzero(np.diff(symbols[order], prepend=-1))
        read = symbols[order][first], np.add.reduceat(into.reshape(-1, 3 * n)[order], first)
        return grad, read, state


class Trainer:
    """Adam steps over consecutive windows of a stream of symbols.

    A row of the input layer moves only in windows that read its symbol.
    """

    def __init__(self, model: RecurrentModel, rate: float, lanes: int = 256, steps: int = 16):
        self.model, self.rate, self.lanes, self.steps, self.count = model, rate, lanes, steps, 0
        self.mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in model.weights.items()}

    def learn(self, stream: np.ndarray, start: int) -> None:
        """Read documents that each end with ``start``; lanes are long pieces of the stream.

        States pass from window to window within a lane; every symbol is a target once.
        """
        lanes = max(1, min(self.lanes, len(stream) // self.steps))
        length = -(-len(stream) // lanes)
        padded = np.full(lanes * length, start, stream.dtype)
        padded[: len(stream)] = stream
        goals = padded.reshape(lanes, length).T
        given = np.concatenate([[start], padded[:-1]]).reshape(lanes, length).T
        state = np.zeros((lanes, self.model.hidden), np.float32)
        for t in range(0, length, self.steps):
            grad, (read, rows), state = self.model.gradients(state, given[t : t + self.steps], goals[t : t + self.steps], start)
            self.count += 1
            fade = np.float32(self.rate * np.sqrt(1 - 0.99**self.count) / (1 - 0.9**self.count))
            for k, g in (*grad.items(), ("input", rows)):
                where = read if k == "input" else slice(None)
                mean, square = self.mean[k][where], self.square[k][where]
                mean += np.float32(0.1) * (g - mean)
                square += np.float32(0.01) * (g * g - square)
                self.model.weights[k][where] -= fade * mean / (np.sqrt(square) + np.float32(1e-7))
                if k == "input":
                    self.mean[k][read], self.square[k][read] = mean, square


def score_documents(model: RecurrentModel, symbols: np.ndarray, first: np.ndarray, start: int, window: int = 16_000) -> np.ndarray:
    """Natural log-likelihood of each whole document symbols[first[i]:first[i+1]].

    Documents advance together, longest first, so a step has only those that still have
    symbols; the output layer works on windows of states, which carry over.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, left = first[:-1][order], sizes[order]
    active = len(left) - np.searchsorted(left[::-1], np.arange(left[0] if len(left) else 0), side="right")
    out = np.zeros(len(left))
    state = np.zeros((len(left), model.hidden), np.float32)
    given = np.full(len(left), start)
    states, goals, held = [], [], 0
    for t, n in enumerate(active):
        state, _ = model.step(state[:n], given[:n])
        given = symbols[begin[:n] + t]
        states.append(state)
        goals.append(given)
        held += n
        if held >= window or t == len(active) - 1:
            values = model.log_probability(np.concatenate(states), np.concatenate(goals))
            rows = np.concatenate([np.arange(len(g)) for g in goals])
            out += np.bincount(rows, values, len(out))
            states, goals, held = [], [], 0
    back = np.empty(len(out))
    back[order] = out
    return back
