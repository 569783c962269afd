"""A bidirectional LSTM over characters with a conditional random field on top, in numpy.

Texts are arrays of character codes.  Training runs on windows of one length;
tagging runs on overlapping windows, takes each character's evidence from the
window that shows most of its surroundings, and decodes the whole stretch at once.
"""

from __future__ import annotations

import numpy as np

WINDOW, STRIDE = 64, 32
CODES, WIDTH, HIDDEN = 130, 12, 20


def codes_of(text: str) -> np.ndarray:
    """ASCII characters keep their number, all others share one."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32), 128).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Weights of the network for a number of tags; tag 0 is "nothing"."""

    def __init__(self, tags: int, seed: int = 11):
        draw = np.random.default_rng(seed)
        near = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.w = {"codes": draw.normal(0, 0.3, (CODES, WIDTH)).astype(np.float32), "out": near(2 * HIDDEN, tags), "out_0": np.zeros(tags, np.float32),
                  "next": np.zeros((tags, tags), np.float32)}
        for side in ("there", "back"):
            self.w |= {f"{side}_x": near(WIDTH, 4 * HIDDEN), f"{side}_h": near(HIDDEN, 4 * HIDDEN), f"{side}_0": np.zeros(4 * HIDDEN, np.float32)}

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states over time for inputs of shape (time, rows, width), and what the way back needs."""
        given, w_h = x @ self.w[f"{side}_x"] + self.w[f"{side}_0"], self.w[f"{side}_h"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, kept = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            gates = given[t] + h @ w_h
            keep, let_in, out = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN:])
            before, last = c, h
            c = keep * c + let_in * new
            shown = np.tanh(c)
            h = out * shown
            states[t] = h
            kept.append((keep, let_in, out, new, before, shown, last))
        return states, kept

    def _learn(self, x: np.ndarray, side: str, kept: list, d_states: np.ndarray, slopes: dict) -> np.ndarray:
        w_h, d_gates = self.w[f"{side}_h"], np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        d_h = d_c = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in reversed(range(len(x))):
            keep, let_in, out, new, before, shown, _ = kept[t]
            d_h = d_h + d_states[t]
            d_c = d_c + d_h * out * (1 - shown ** 2)
            d_gates[t] = np.hstack([d_c * before * keep * (1 - keep), d_c * new * let_in * (1 - let_in), d_h * shown * out * (1 - out), d_c * let_in * (1 - new ** 2)])
            d_h, d_c = d_gates[t] @ w_h.T, d_c * keep
        flat = d_gates.reshape(-1, 4 * HIDDEN)
        slopes[f"{side}_x"] = x.reshape(-1, WIDTH).T @ flat
        slopes[f"{side}_h"] = np.concatenate([k[6] for k in kept]).T @ flat
        slopes[f"{side}_0"] = flat.sum(0)
        return d_gates @ self.w[f"{side}_x"].T

    def evidence(self, codes: np.ndarray) -> np.ndarray:
        """Scores of each tag for windows of shape (rows, time): (rows, time, tags)."""
        x = self.w["codes"][codes.T]
        states = np.concatenate([self._run(x, "there")[0], self._run(x[::-1], "back")[0][::-1]], axis=2)
        return (states @ self.w["out"] + self.w["out_0"]).transpose(1, 0, 2)

    def _slopes(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the negative log-likelihood of the tags, per window."""
        x, step = self.w["codes"][codes.T], self.w["next"]
        there, kept_there = self._run(x, "there")
        back, kept_back = self._run(x[::-1], "back")
        states = np.concatenate([there, back[::-1]], axis=2)
        score, n, rows = states @ self.w["out"] + self.w["out_0"], len(x), np.arange(len(codes))

        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, n):
            ahead[t] = score[t] + _log_sum(ahead[t - 1][:, :, None] + step, 1)
        for t in reversed(range(n - 1)):
            behind[t] = _log_sum(step + (score[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        d_score = np.exp(ahead + behind - total[:, None])
        d_score[np.arange(n)[:, None], rows, tags.T] -= 1
        d_step = np.exp(ahead[:-1, :, :, None] + step + (score[1:] + behind[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
        np.subtract.at(d_step, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)

        slopes = {"next": d_step, "out": states.reshape(-1, 2 * HIDDEN).T @ d_score.reshape(-1, d_score.shape[2]), "out_0": d_score.sum((0, 1))}
        d_states = d_score @ self.w["out"].T
        d_x = self._learn(x, "there", kept_there, d_states[:, :, :HIDDEN], slopes)
        d_x += self._learn(x[::-1], "back", kept_back, d_states[::-1, :, HIDDEN:], slopes)[::-1]
        slopes["codes"] = np.zeros_like(self.w["codes"])
        np.add.at(slopes["codes"], codes.T, d_x)
        return {k: v / len(codes) for k, v in slopes.items()}

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int = 400, rows: int = 64, rate: float = 0.02) -> None:
        """Adam over random batches of windows, with a falling rate."""
        draw = np.random.default_rng(5)
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for i in range(1, steps + 1):
            chosen = draw.integers(0, len(codes), rows)
            for k, slope in self._slopes(codes[chosen], tags[chosen]).items():
                slope = np.clip(slope, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope ** 2
                move = mean[k] / (1 - 0.9 ** i) / (np.sqrt(square[k] / (1 - 0.99 ** i)) + 1e-6)
                self.w[k] -= (rate * (1 - i / (steps + 1)) * move).astype(np.float32)

    def tag(self, stretches: list[np.ndarray]) -> list[np.ndarray]:
        """The best tags of whole stretches of codes, of any length."""
        windows, places = [], []
        for codes in stretches:
            starts = np.arange(0, max(1, len(codes) - STRIDE), STRIDE)
            padded = np.pad(codes, (0, int(starts[-1]) + WINDOW - len(codes)), constant_values=CODES - 1)
            places.append((len(windows), len(starts)))
            windows += [padded[s:s + WINDOW] for s in starts]
        found = np.concatenate([self.evidence(np.array(windows[i:i + 512])) for i in range(0, len(windows), 512)]) if windows else None
        scores, edge = [], (WINDOW - STRIDE) // 2
        for codes, (first, n) in zip(stretches, places, strict=True):
            own = found[first:first + n]
            middle = own[:, edge:edge + STRIDE].reshape(n * STRIDE, -1)
            scores.append(np.concatenate([own[0, :edge], middle, own[-1, edge + STRIDE:]])[:len(codes)])
        return self._decode(scores)

    def _decode(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        """Viterbi paths, many stretches at a time; behind its end each stretch holds nothing."""
        out: list = [None] * len(scores)
        order, step = sorted(range(len(scores)), key=lambda i: len(scores[i])), self.w["next"]
        for at in range(0, len(order), 256):
            group = order[at:at + 256]
            n = len(scores[group[-1]])
            padded = np.full((n, len(group), len(step)), -1e4, np.float32)
            padded[:, :, 0] = 0
            for row, i in enumerate(group):
                padded[:len(scores[i]), row] = scores[i]
            best, came = padded[0], np.zeros((n, len(group), len(step)), np.int8)
            for t in range(1, n):
                ways = best[:, :, None] + step
                came[t] = ways.argmax(1)
                best = ways.max(1) + padded[t]
            path, rows = np.zeros((n, len(group)), np.int8), np.arange(len(group))
            path[-1] = best.argmax(1)
            for t in range(n - 1, 0, -1):
                path[t - 1] = came[t, rows, path[t]]
            for row, i in enumerate(group):
                out[i] = path[:len(scores[i]), row]
        return out
