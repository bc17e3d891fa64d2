"""A character tagger: bidirectional LSTM with a conditional random field on top, in NumPy.

It knows shapes, not letters: all digits are alike, as are lower-case letters,
capitals and characters beyond ASCII; every other mark is itself.  Tag 0 is
outside; kind k begins with tag 2k + 1 and goes on with 2k + 2.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Shapes: 0 stands for what lies beyond the text.
_SHAPE = np.arange(1, 130)
_SHAPE[48:58], _SHAPE[65:91], _SHAPE[97:123] = _SHAPE[48], _SHAPE[65], _SHAPE[97]
SHAPES = 130
_FORBIDDEN = -1e4


def shapes(text: str) -> np.ndarray:
    return _SHAPE[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]


def padded(rows: list[np.ndarray], length: int) -> np.ndarray:
    out = np.zeros((len(rows), length), np.int64)
    for line, row in zip(out, rows):
        line[: len(row)] = row
    return out


@dataclass
class Tagger:
    kinds: int
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, kinds: int, hidden: int, rng: np.random.Generator) -> Tagger:
        tags = 2 * kinds + 1
        draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
        inputs = draw(0.3, 2, SHAPES, 4 * hidden)
        inputs[:, :, hidden : 2 * hidden] += 1  # remember at first
        return cls(kinds, {
            "inputs": inputs, "states": draw(hidden**-0.5, 2, hidden, 4 * hidden),
            "out": draw(0.1, 2 * hidden, tags), "bias": np.zeros(tags, np.float32), "moves": np.zeros((tags, tags), np.float32),
        })

    @property
    def moves(self) -> np.ndarray:
        """Score of each tag after each other; a kind goes on only where it has begun."""
        tags = np.arange(2 * self.kinds + 1)
        goes_on = (tags > 0) & (tags % 2 == 0)
        allowed = ~goes_on[None, :] | (tags[:, None] == tags[None, :]) | (tags[:, None] == tags[None, :] - 1)
        return np.where(allowed, self.weights["moves"], _FORBIDDEN)

    def _first(self) -> np.ndarray:
        tags = np.arange(2 * self.kinds + 1)
        return np.where((tags > 0) & (tags % 2 == 0), _FORBIDDEN, 0.0)

    def emissions(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Scores rows x positions x tags.  Both directions run side by side, the second one from the end."""
        w, hidden = self.weights, self.weights["states"].shape[1]
        both = np.stack([x, x[:, ::-1]])
        h = c = np.zeros((2, len(x), hidden), np.float32)
        seen = np.empty((2, len(x), x.shape[1], hidden), np.float32)
        for t in range(x.shape[1]):
            a = h @ w["states"]
            a[0] += w["inputs"][0][both[0, :, t]]
            a[1] += w["inputs"][1][both[1, :, t]]
            gates, new = 0.5 * np.tanh(0.5 * a[..., : 3 * hidden]) + 0.5, np.tanh(a[..., 3 * hidden :])
            i, f, o = np.split(gates, 3, axis=-1)
            before, h_before = c, h
            c = f * c + i * new
            squashed = np.tanh(c)
            h = o * squashed
            seen[:, :, t] = h
            if keep is not None:
                keep.append((i, f, o, new, before, squashed, h_before))
        joined = np.concatenate([seen[0], seen[1][:, ::-1]], axis=-1)
        if keep is not None:
            keep.append(joined)
        return joined @ w["out"] + w["bias"]

    def gradients(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss for each row, and its gradient for all weights."""
        keep: list = []
        scores, moves = self.emissions(x, keep).astype(np.float64), self.moves
        joined, rows, length = keep.pop(), np.arange(len(x)), x.shape[1]
        # Sums over all paths, scaled to 1 at each position.
        top = scores.max(axis=2, keepdims=True)
        likely, step = np.exp(scores - top), np.exp(moves)
        ahead, back, scale = np.empty_like(likely), np.ones_like(likely), np.empty(x.shape)
        now = likely[:, 0] * np.exp(self._first())
        for t in range(length):
            if t:
                now = (now @ step) * likely[:, t]
            scale[:, t] = now.sum(axis=1)
            ahead[:, t] = now = now / scale[:, t, None]
        after = likely / scale[:, :, None]
        for t in range(length - 2, -1, -1):
            back[:, t] = (back[:, t + 1] * after[:, t + 1]) @ step.T
        whole = np.log(scale).sum() + top.sum()
        own = scores[rows[:, None], np.arange(length), tags].sum() + moves[tags[:, :-1], tags[:, 1:]].sum()
        d_scores = ahead * back
        d_scores[rows[:, None], np.arange(length), tags] -= 1
        pairs = step * (ahead[:, :-1].reshape(-1, len(step)).T @ (back * after)[:, 1:].reshape(-1, len(step)))
        np.add.at(pairs, (tags[:, :-1], tags[:, 1:]), -1)
        d_scores = (d_scores / len(x)).astype(np.float32)

        w, hidden = self.weights, self.weights["states"].shape[1]
        flat = d_scores.reshape(-1, d_scores.shape[-1])
        grads = {"out": joined.reshape(len(flat), -1).T @ flat, "bias": flat.sum(axis=0), "moves": (pairs / len(x)).astype(np.float32)}
        d_joined = d_scores @ w["out"].T
        d_seen = np.stack([d_joined[..., :hidden], d_joined[:, ::-1, hidden:]])
        d_inputs, d_states = np.empty((2, len(x), length, 4 * hidden), np.float32), np.zeros_like(w["states"])
        d_h = d_c = np.zeros((2, len(x), hidden), np.float32)
        for t in range(length - 1, -1, -1):
            i, f, o, new, before, squashed, h_before = keep[t]
            d_h = d_h + d_seen[:, :, t]
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_a = np.concatenate([d_c * new * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - new**2)], axis=-1)
            d_inputs[:, :, t] = d_a
            d_states += h_before.transpose(0, 2, 1) @ d_a
            d_h, d_c = d_a @ w["states"].transpose(0, 2, 1), d_c * f
        grads["states"], grads["inputs"] = d_states, np.zeros_like(w["inputs"])
        for grad, marks, d in zip(grads["inputs"], (x, x[:, ::-1]), d_inputs):
            by_mark = np.argsort(marks, axis=None, kind="stable")
            found, firsts = np.unique(marks.ravel()[by_mark], return_index=True)
            grad[found] = np.add.reduceat(d.reshape(-1, 4 * hidden)[by_mark], firsts)
        return float(whole - own) / len(x), grads

    def fit(self, x: np.ndarray, tags: np.ndarray, steps: int, batch: int, rate: float, rng: np.random.Generator) -> float:
        """Train with Adam on random batches; returns the mean loss of the last 20."""
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        losses = []
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            loss, grads = self.gradients(x[rows], tags[rows])
            losses.append(loss)
            size = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                g = g * min(1.0, 5 / (size + 1e-9))
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g**2
                self.weights[k] -= now * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
        return float(np.mean(losses[-20:]))

    def decode(self, x: np.ndarray) -> list[list[tuple[int, int, int, float]]]:
        """Spans of the best tags of each row: start, end, kind, and the score over leaving the span out."""
        scores, moves = self.emissions(x), self.moves
        best, came = scores[:, 0] + self._first(), []
        for t in range(1, x.shape[1]):
            ways = best[:, :, None] + moves
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[:, t]
        tags = np.empty(x.shape, np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(x.shape[1] - 2, -1, -1):
            tags[:, t] = came[t][np.arange(len(x)), tags[:, t + 1]]
        found = []
        for row, line in zip(tags, scores):
            spans = []
            for start in np.flatnonzero(row % 2):
                end = start + 1
                while end < len(row) and row[end] == row[start] + 1:
                    end += 1
                gain = line[np.arange(start, end), row[start:end]] - line[start:end, 0]
                spans.append((int(start), int(end), int(row[start]) // 2, float(gain.sum())))
            found.append(spans)
        return found
