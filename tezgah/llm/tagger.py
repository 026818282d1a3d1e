"""A character tagger: bidirectional LSTM with CRF transitions, trained in numpy.

Made to be fast, since it reads whole texts: its curves are softsigns, x / (1 + |x|),
in place of tanh, its gates are straight lines from 0 to 1, and one gate decides
both what a cell forgets and what it takes in.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
SEARCHED = 1 << 18
"""Characters, with what fills up shorter parts, whose tags are searched for together."""


def _bend(x: np.ndarray) -> np.ndarray:
    """Softsign of x, whose slope is the square of what it leaves to 1."""
    size = np.abs(x)
    size += 1
    return np.divide(x, size, out=size)


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


def _by_gate(weights: np.ndarray, size: int) -> np.ndarray:
    """Weights as (gate, from, to)."""
    return np.ascontiguousarray(weights.reshape(-1, 3, size).transpose(1, 0, 2))


def _read(x: np.ndarray, table: np.ndarray, recur: np.ndarray, keep: list) -> np.ndarray:
    """Hidden states (time, batch, hidden) of one LSTM over symbols (time, batch), with notes for learning.

    Its gates say how much of the cell is kept, the rest being new, and how much is shown.
    """
    size = recur.shape[0]
    table, recur = _by_gate(table, size), _by_gate(recur, size)
    h = c = np.zeros((x.shape[1], size), np.float32)
    out = np.empty((*x.shape, size), np.float32)
    for t, symbols in enumerate(x):
        a = np.matmul(h, recur) + table.take(symbols, axis=1)
        gate, new = np.clip(a[:2], 0, 1), _bend(a[2])
        before, last = c, h
        c = new + gate[0] * (c - new)
        squashed = _bend(c)
        h = np.multiply(gate[1], squashed, out=out[t])
        keep.append((symbols, last, before, gate, new, squashed))
    return out


def _read_both(x: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """Hidden states (time, direction, batch, hidden) of both LSTMs, the second from the end.

    The same as two calls of `_read`, without notes and in less time: both
    directions share each step, in memory that is used again.
    """
    size, count = w["left_recur"].shape[0], x.shape[1]
    tables = [_by_gate(w[side], size) for side in ("left", "right")]
    recur = np.stack([_by_gate(w[f"{side}_recur"], size) for side in ("left", "right")], axis=1)
    out = np.empty((len(x), 2, count, size), np.float32)
    a, b = np.empty((2, 3, 2, count, size), np.float32)
    h, c, d = np.zeros((3, 2, count, size), np.float32)
    gates, new = a[:2], a[2]
    for t in range(len(x)):
        np.matmul(h, recur, out=a)
        for side, symbols in enumerate((x[t], x[-1 - t])):
            for gate in range(3):
                tables[side][gate].take(symbols, axis=0, out=b[gate, side], mode="clip")
        a += b
        np.clip(gates, 0, 1, out=gates)
        np.abs(new, out=d)
        d += 1
        new /= d
        c -= new
        c *= a[0]
        c += new
        np.abs(c, out=d)
        d += 1
        np.divide(c, d, out=d)
        h = np.multiply(a[1], d, out=out[t])
    return out


def _learn(keep: list, into: np.ndarray, table: np.ndarray, recur: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the symbol table and the recurrent weights, back through time."""
    size = recur.shape[0]
    slopes = np.empty((len(keep), into.shape[1], 3 * size), np.float32)
    dh = dc = np.zeros_like(into[0])
    for t in reversed(range(len(keep))):
        _, _, before, gate, new, squashed = keep[t]
        dh = dh + into[t]
        dc = dc + dh * gate[1] * (1 - np.abs(squashed))**2
        da = np.stack([dc * (before - new), dh * squashed, dc * (1 - gate[0]) * (1 - np.abs(new))**2])
        da[:2] *= (gate > 0) & (gate < 1)
        slopes[t] = da.transpose(1, 0, 2).reshape(-1, 3 * size)
        dh, dc = slopes[t] @ recur.T, dc * gate[0]
    slopes = slopes.reshape(-1, recur.shape[1])
    symbols, last = (np.concatenate([k[i] for k in keep]) for i in (0, 1))
    shown = (symbols == np.arange(len(table))[:, None]).astype(np.float32)
    return shown @ slopes, last.T @ slopes


class Tagger:
    """Scores tags for each character of equally long windows of symbols.

    Tag 0 is no span. Each kind of span has an odd tag for its first character
    and the next even one for the others.
    """

    def __init__(self, symbols: int, tags: int, hidden: int = HIDDEN, seed: int = 7):
        rng = np.random.default_rng(seed)
        shape = {"left": (symbols, 3 * hidden), "left_recur": (hidden, 3 * hidden),
                 "right": (symbols, 3 * hidden), "right_recur": (hidden, 3 * hidden),
                 "out": (2 * hidden + 1, tags), "move": (tags, tags)}
        self.weights = {k: (rng.standard_normal(s) * 0.3).astype(np.float32) for k, s in shape.items()}
        for side in ("left", "right"):  # begin with open gates, and by remembering
            self.weights[side][:, :2 * hidden] += np.repeat(np.float32([0.8, 0.5]), hidden)

    def emissions(self, x: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Tag scores (time, batch, tag) for symbols (time, batch)."""
        w = self.weights
        if keep is None:
            both, size = _read_both(x.astype(np.intp), w), w["left_recur"].shape[0]
            score = both[:, 0] @ w["out"][:size]
            score += both[::-1, 1] @ w["out"][size:-1]
            score += w["out"][-1]
            return score
        left = _read(x, w["left"], w["left_recur"], keep["left"])
        right = _read(x[::-1], w["right"], w["right_recur"], keep["right"])[::-1]
        keep["both"] = np.concatenate([left, right, np.ones((*x.shape, 1), np.float32)], axis=2)
        return keep["both"] @ w["out"]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of tags y for symbols x, and its gradients."""
        w, keep = self.weights, {"left": [], "right": []}
        score = self.emissions(x, keep)
        move, (steps, batch) = w["move"], x.shape
        ahead, back = [score[0]], [np.zeros_like(score[0])]
        for t in range(1, steps):
            ahead.append(_logsum(ahead[-1][:, :, None] + move, 1) + score[t])
        for t in range(steps - 1, 0, -1):
            back.append(_logsum(move + (score[t] + back[-1])[:, None, :], 2))
        ahead, back = np.array(ahead), np.array(back[::-1])
        total = _logsum(ahead[-1], 1)
        d_score = np.exp(ahead + back - total[:, None])
        pair = np.exp(ahead[:-1, :, :, None] + move + (score[1:] + back[1:])[:, :, None, :] - total[:, None, None])
        d_move = pair.sum(axis=(0, 1))
        np.add.at(d_move, (y[:-1], y[1:]), -1)
        at = np.arange(steps)[:, None], np.arange(batch), y
        loss = float((total - score[at].sum(axis=0) - move[y[:-1], y[1:]].sum(axis=0)).mean())
        d_score[at] -= 1
        into = d_score @ w["out"].T
        size = w["left_recur"].shape[0]
        grads = {"move": d_move, "out": np.einsum("tbi,tbj->ij", keep["both"], d_score)}
        grads["left"], grads["left_recur"] = _learn(keep["left"], into[..., :size], w["left"], w["left_recur"])
        grads["right"], grads["right_recur"] = _learn(
            keep["right"], into[::-1, :, size:2 * size], w["right"], w["right_recur"])
        return loss, {k: g / batch for k, g in grads.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 900, batch: int = 64, rate: float = 0.02) -> float:
        """Train on windows (count, time) by Adam; returns the last loss."""
        rng, loss = np.random.default_rng(11), 0.0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        power = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            loss, grads = self.gradients(x[rows].T, y[rows].T)
            pace = rate * (1 - 0.9 * step / steps)
            for k, g in grads.items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                power[k] = 0.99 * power[k] + 0.01 * g**2
                self.weights[k] -= (pace * mean[k] / (1 - 0.9**step)
                                    / (np.sqrt(power[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return loss

    def decode(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        """Best tags for the scores (time, tag) of each text.

        A bound shows where no span can pay for itself, however far it reaches.
        The best path has tag 0 there, so only the parts between need a search.
        """
        move = self.weights["move"]
        inside = move[1:, 1:].max(axis=0)
        enter, leave = (move[0, 1:] - inside).max(), (move[1:, 0] - move[0, 0]).max()
        places, parts = [], []
        for number, score in enumerate(scores):
            none, *spans = np.ascontiguousarray(score.T)
            gain = np.full(len(score), -np.inf, np.float32)
            for span, value in zip(spans, inside - move[0, 0]):
                span += value
                np.maximum(gain, span, out=gain)
            gain -= none
            gain[0] = score[0, 1:].max() - score[0, 0] - enter
            gain[-1] -= leave
            total = np.cumsum(gain, dtype=np.float64)
            best = np.maximum.accumulate(total[::-1])[::-1] - np.minimum.accumulate(total - gain)
            turns = np.flatnonzero(np.diff(best + enter + leave > -1e-3, prepend=False, append=False))
            for start, end in zip(turns[::2], turns[1::2]):
                low, high = max(0, start - 1), min(len(score), end + 1)
                part = score[low:high].copy()
                if start > 0:
                    part[0, 1:] = -1e6
                if end < len(score):
                    part[-1, 1:] = -1e6
                places.append((number, low, high))
                parts.append(part)
        tags = [np.zeros(len(score), np.int64) for score in scores]
        order = sorted(range(len(parts)), key=lambda i: -len(parts[i]))
        while order:
            together = max(1, min(256, SEARCHED // len(parts[order[0]])))
            group, order = order[:together], order[together:]
            for i, found in zip(group, self.search([parts[i] for i in group])):
                number, low, high = places[i]
                tags[number][low:high] = found
        return tags

    def search(self, parts: list[np.ndarray]) -> list[np.ndarray]:
        """Best tags for each array of scores, all searched together; the longest comes first."""
        move, sizes = self.weights["move"].T, np.array([len(p) for p in parts])
        going = (sizes > np.arange(sizes[0])[:, None]).sum(axis=1)
        score = np.empty((sizes[0], len(parts), len(move)), np.float32)
        for i, part in enumerate(parts):
            score[:len(part), i] = part
        best, came = score[0], np.zeros(score.shape, np.int8)
        for t in range(1, sizes[0]):
            ways = best[:going[t], None] + move
            came[t, :going[t]] = ways.argmax(axis=2)
            best[:going[t]] = ways.max(axis=2) + score[t, :going[t]]
        now, tags = best.argmax(axis=1), np.empty(score.shape[:2], np.int64)
        for t in reversed(range(sizes[0])):
            tags[t, :going[t]] = now[:going[t]]
            now[:going[t]] = came[t][np.arange(going[t]), now[:going[t]]]
        return [tags[:size, i] for i, size in enumerate(sizes)]
