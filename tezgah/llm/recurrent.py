"""A small gated recurrent language model over word ids, in numpy.

Words are numbered by frequency. The output layer first predicts the class of
the next word (SIDE words of similar frequency), then the word within it.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

SIDE = 64
WORDS = SIDE * SIDE
HIDDEN = 16
SPAN = 32
"""Words over which gradients flow back, and after which state is handed on."""
LANES = 256
"""Stretches of text learned from side by side, at most."""
ROWS = 2048
"""States whose next words are weighed at once, so that the scores stay in the processor's cache."""
PART = 16384
"""Weights changed at once, for the same reason."""


def _choose(x: np.ndarray, pick: np.ndarray, slopes: bool) -> np.ndarray:
    """Log probability of the picked column of each row of scores; x becomes the slopes of its loss, or is used up."""
    if max(x.max(), -x.min()) > 60:  # else no power of e is too large or too small to add up
        x -= x.max(axis=1, keepdims=True)
    picked = np.arange(len(x)) * x.shape[1] + pick
    chosen = x.ravel().take(picked)
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], x.dtype)
    if slopes:
        x /= total[:, None]
        x.reshape(-1)[picked] -= 1
    return chosen - np.log(total)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Of an array that is used up."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


class RecurrentModel:
    def __init__(self, hidden: int = HIDDEN, seed: int = 5):
        rng = np.random.default_rng(seed)
        shape = {"word": (WORDS, 3 * hidden), "recur": (hidden, 3 * hidden), "group": (hidden + 1, SIDE),
                 "within": (SIDE, hidden + 1, SIDE)}
        self.hidden = hidden
        self.weights = {k: (rng.standard_normal(s) * 0.1).astype(np.float32) for k, s in shape.items()}

    def start(self, counts: np.ndarray) -> None:
        """Begin with the frequencies of the words as biases of the output layer."""
        share = np.log((counts.reshape(SIDE, SIDE) + 0.5) / (counts.sum() + 0.5 * WORDS))
        group = np.log(np.exp(share).sum(axis=1))
        self.weights["group"][-1] = group
        self.weights["within"][:, -1] = share - group[:, None]

    def _step(self, words: np.ndarray, h: np.ndarray) -> tuple:
        """The next state of each text after its word, and what led to it."""
        return tuple(x.T for x in self._advance(self.weights["word"][words].T, h.T))

    def _advance(self, words: np.ndarray, h: np.ndarray) -> tuple:
        """The same with a column for each text, so that numpy works on long rows; `words` has the words' weights."""
        size = self.hidden
        mixed = self.weights["recur"].T @ h
        gates = _sigmoid(words[:2 * size] + mixed[:2 * size])
        keep, use = gates[:size], gates[size:]
        new = use * mixed[2 * size:]
        new += words[2 * size:]
        np.tanh(new, out=new)
        after = h - new
        after *= keep
        after += new
        return after, keep, use, new, mixed[2 * size:]

    def _output(self, h: np.ndarray, target: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each target word after states h, and the gradient for h if gradients are wanted."""
        w, slopes = self.weights, grads is not None
        group = (target // SIDE).astype(np.uint8)
        order = np.argsort(group, kind="stable")
        group, place = group[order], (target % SIDE)[order]
        ends = np.cumsum(np.bincount(group, minlength=SIDE)).tolist()
        h = np.hstack([h, np.ones((len(h), 1), np.float32)])[order]
        chosen, back = np.empty(len(h), np.float32), np.empty_like(h) if slopes else None
        space = np.empty((2, min(ROWS, len(h)), SIDE), np.float32)
        for at in range(0, len(h), ROWS):
            stop = min(at + ROWS, len(h))
            here, (outer, inner) = h[at:stop], space[:, :stop - at]
            parts = [(k, slice(max(ends[k - 1] if k else 0, at) - at, min(ends[k], stop) - at))
                     for k in range(group[at], group[stop - 1] + 1)]
            np.matmul(here, w["group"], out=outer)
            for k, rows in parts:
                np.matmul(here[rows], w["within"][k], out=inner[rows])
            chosen[at:stop] = _choose(outer, group[at:stop], slopes)
            chosen[at:stop] += _choose(inner, place[at:stop], slopes)
            if slopes:
                grads["group"] += here.T @ outer
                into = np.matmul(outer, w["group"].T, out=back[at:stop])
                for k, rows in parts:
                    grads["within"][k] += here[rows].T @ inner[rows]
                    into[rows] += inner[rows] @ w["within"][k].T
        result = np.empty_like(chosen)
        result[order] = chosen
        if not slopes:
            return result, None
        into = np.empty((len(h), self.hidden), np.float32)
        into[order] = back[:, :-1]
        return result, into

    def _gradients(self, words: np.ndarray, target: np.ndarray, h: np.ndarray) -> tuple[float, dict, np.ndarray]:
        """Loss, its gradients and the last state; word 0 ends a text, so the state starts anew with it."""
        w, size = self.weights, self.hidden
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        goes_on = (words != 0).astype(np.float32)[:, None]
        h = h.T
        read = np.ascontiguousarray(w["word"][words].transpose(0, 2, 1))
        before, keep, use, new, mixed, states = np.empty((6, len(words), *h.shape), np.float32)
        for t in range(len(words)):
            np.multiply(h, goes_on[t], out=before[t])
            h, keep[t], use[t], new[t], mixed[t] = self._advance(read[t], before[t])
            states[t] = h
        result, into = self._output(states.transpose(0, 2, 1).reshape(-1, size), target.ravel(), grads)
        into = np.ascontiguousarray(into.reshape(*words.shape, size).transpose(0, 2, 1))
        by_new, by_keep, by_use = (1 - keep) * (1 - new**2), (before - new) * keep * (1 - keep), mixed * use * (1 - use)
        dh, d_word, d_mix = np.zeros(h.shape, np.float32), read, np.empty_like(read)
        for t in reversed(range(len(words))):
            dh += into[t]
            d_keep, d_use, d_new = d_word[t].reshape(3, *h.shape)
            np.multiply(dh, by_keep[t], out=d_keep)
            np.multiply(dh, by_new[t], out=d_new)
            np.multiply(d_new, by_use[t], out=d_use)
            d_mix[t, :2 * size] = d_word[t, :2 * size]
            np.multiply(d_new, use[t], out=d_mix[t, 2 * size:])
            dh *= keep[t]
            dh += w["recur"] @ d_mix[t]
            dh *= goes_on[t]
        grads["recur"] += (before @ d_mix.transpose(0, 2, 1)).sum(axis=0)
        flat = words.ravel().astype(np.intp)
        by_unit = np.empty((3 * size, WORDS), np.float32)
        for k in range(3 * size):
            by_unit[k] = np.bincount(flat, d_word[:, k].ravel(), WORDS)
        grads["word"][:] = by_unit.T
        for g in grads.values():
            g *= SPAN / target.size
        return -float(result.mean()), grads, h.T

    def fit(self, blocks: Iterable[np.ndarray], rate: float = 0.01) -> int:
        """Learn from every word of blocks of texts laid end to end, each ended by word 0; returns how many.

        A block is cut into stretches that are read side by side, each with its own state.
        """
        parts = [(k, slice(at, at + PART)) for k, w in self.weights.items() for at in range(0, w.size, PART)]
        weights = [self.weights[k].reshape(-1)[part] for k, part in parts]
        mean, power = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step, count = 0, 0
        for words in blocks:
            count += len(words)
            lanes = min(LANES, max(1, len(words) // (64 * SPAN)))
            shape = lanes, -(-len(words) // lanes)
            # The last stretch is filled up with words from the beginning.
            target = np.resize(words, shape).T
            before = np.resize(np.append(words[:1] * 0, words[:-1]), shape).T
            h = np.zeros((lanes, self.hidden), np.float32)
            for at in range(0, shape[1], SPAN):
                _, grads, h = self._gradients(before[at:at + SPAN], target[at:at + SPAN], h)
                step += 1
                pace = rate / (1 + step / 300) / (1 - 0.9**step)
                for (k, part), w, m, p in zip(parts, weights, mean, power):
                    g = grads[k].reshape(-1)[part]
                    m += 0.1 * (g - m)
                    g *= g
                    g -= p
                    g *= 0.01
                    p += g
                    change = np.sqrt(p / (1 - 0.99**step))
                    change += 1e-4
                    np.divide(m, change, out=change)
                    change *= pace
                    w -= change
        return count

    def log_likelihoods(self, words: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
        """Natural log probability of whole texts laid end to end, each read after the word `first`.

        All texts advance together, SPAN words at a time, and keep their state.
        """
        total = np.zeros(len(lengths))
        read = np.ascontiguousarray(self.weights["word"].T)
        order = np.argsort(-lengths, kind="stable")
        begin, left = (np.cumsum(lengths) - lengths)[order], lengths[order]
        alive = int((left > 0).sum())
        h = np.zeros((self.hidden, alive), np.float32)
        now = np.full(alive, first, words.dtype)
        for start in range(0, int(left[0]) if len(left) else 0, SPAN):
            states, targets, owners = [], [], []
            for t in range(start, min(start + SPAN, int(left[0]))):
                alive = int(np.searchsorted(-left, -t, side="left"))
                h = self._advance(read.take(now[:alive], axis=1), h[:, :alive])[0]
                now = words[begin[:alive] + t]
                states.append(h.T)
                targets.append(now)
                owners.append(order[:alive])
            result = self._output(np.concatenate(states), np.concatenate(targets))[0]
            total += np.bincount(np.concatenate(owners), result, len(total))
        return total
