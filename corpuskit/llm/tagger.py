"""A character-level sequence tagger: a bidirectional LSTM under a conditional random field.

Everything is NumPy over many windows of equal length at once. Arrays are laid out as (step,
feature, window), so every operation runs over whole rows of windows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

HIDDEN = 12


@dataclass
class Tagger:
    """Weights of the tagger; tag 0 is "outside"."""

    symbols: int
    tags: int
    hidden: int = HIDDEN
    seed: int = 1
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.weights:
            return
        rng, size = np.random.default_rng(self.seed), self.hidden
        for way in ("forward", "backward"):
            self.weights[f"{way}.input"] = rng.normal(0, 0.3, (4 * size, self.symbols)).astype(np.float32)
            self.weights[f"{way}.input"][size : 2 * size] += 1  # remember by default
            self.weights[f"{way}.state"] = rng.normal(0, 0.3, (4 * size, size)).astype(np.float32)
        self.weights["emit"] = rng.normal(0, 0.3, (self.tags, 2 * size)).astype(np.float32)
        self.weights["bias"] = np.zeros((self.tags, 1), np.float32)
        self.weights["moves"] = np.zeros((self.tags, self.tags), np.float32)

    def _read(self, way: str, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction, for symbols in reading order."""
        size, (steps, width) = self.hidden, codes.shape
        table, turn = self.weights[f"{way}.input"], self.weights[f"{way}.state"]
        state, cell = np.zeros((size, width), np.float32), np.zeros((size, width), np.float32)
        out = np.empty((steps, size, width), np.float32)
        for step in range(steps):
            gates = turn @ state
            gates += np.take(table, codes[step], axis=1)
            opened = gates[: 3 * size]
            opened *= 0.5
            np.tanh(gates, out=gates)
            opened *= 0.5
            opened += 0.5
            before = cell
            cell = gates[size : 2 * size] * before + gates[:size] * gates[3 * size :]
            shown = np.tanh(cell)
            if keep is not None:
                keep.append((gates, before, shown, state))
            state = np.multiply(gates[2 * size : 3 * size], shown, out=out[step])
        return out

    def _emissions(self, codes: np.ndarray, keep: tuple[list, list] = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        states = np.concatenate([self._read("forward", codes, keep[0]), self._read("backward", codes[::-1], keep[1])[::-1]], axis=1)
        return np.matmul(self.weights["emit"], states) + self.weights["bias"], states

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tags of every window, by the Viterbi algorithm."""
        scores, _ = self._emissions(codes)
        moves, best, came = self.weights["moves"][:, :, None], scores[0], []
        for step in range(1, len(scores)):
            reached = best[:, None] + moves
            came.append(reached.argmax(axis=0).astype(np.int8))
            best = reached.max(axis=0) + scores[step]
        tags = np.empty(codes.shape, np.int8)
        tags[-1] = best.argmax(axis=0)
        for step in range(len(scores) - 2, -1, -1):
            tags[step] = np.take_along_axis(came[step], tags[step + 1][None].astype(np.int64), axis=0)[0]
        return tags

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean log-likelihood of the given tags and its gradient."""
        keep, width = ([], []), codes.shape[1]
        scores, states = self._emissions(codes, keep)
        likelihood, pull, moves = _field_gradients(scores, self.weights["moves"], tags)
        out = {"moves": moves, "bias": pull.sum(axis=(0, 2))[:, None], "emit": np.einsum("tkb,thb->kh", pull, states, optimize=True)}
        onward = np.matmul(self.weights["emit"].T, pull)
        out |= self._unroll("forward", codes, keep[0], onward[:, : self.hidden])
        out |= self._unroll("backward", codes[::-1], keep[1], onward[::-1, self.hidden :])
        return likelihood / width, {name: value / width for name, value in out.items()}

    def _unroll(self, way: str, codes: np.ndarray, kept: list, pull: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction, from the last step back to the first."""
        size, turn = self.hidden, self.weights[f"{way}.state"]
        changes = np.empty((len(codes), 4 * size, codes.shape[1]), np.float32)
        onward, carried = np.zeros_like(pull[0]), np.zeros_like(pull[0])
        for step in range(len(codes) - 1, -1, -1):
            gates, before, shown, _ = kept[step]
            add, hold, show, new = (gates[k * size : (k + 1) * size] for k in range(4))
            onward = onward + pull[step]
            carried = carried + onward * show * (1 - shown**2)
            change = np.concatenate([carried * new * add * (1 - add), carried * before * hold * (1 - hold),
                                     onward * shown * show * (1 - show), carried * add * (1 - new**2)], out=changes[step])
            onward, carried = turn.T @ change, carried * hold
        flat = changes.transpose(1, 0, 2).reshape(4 * size, -1)
        read = np.zeros((flat.shape[1], self.symbols), np.float32)
        read[np.arange(len(read)), codes.ravel()] = 1
        states = np.stack([last for *_, last in kept]).transpose(0, 2, 1).reshape(-1, size)
        return {f"{way}.input": flat @ read, f"{way}.state": flat @ states}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int, batch: int = 64, rate: float = 0.02) -> None:
        """Maximise the likelihood of labelled windows by Adam, on ``steps`` random batches."""
        rng = np.random.default_rng(self.seed)
        mean, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, codes.shape[1], batch)
            _, slopes = self.gradients(codes[:, chosen], tags[:, chosen])
            for name, slope in slopes.items():
                slope = np.clip(slope, -1, 1)
                mean[name] += 0.1 * (slope - mean[name])
                spread[name] += 0.01 * (slope**2 - spread[name])
                size = rate * min(1, 2 * (1 - step / (steps + 1)))
                self.weights[name] += size * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def _field_gradients(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood of the tags, and its gradients by emission and by transition."""
    steps, kinds, width = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for step in range(1, steps):
        ahead[step] = scores[step] + _log_sum(ahead[step - 1][:, None] + moves[:, :, None], 0)
    for step in range(steps - 2, -1, -1):
        behind[step] = _log_sum(moves[:, :, None] + (scores[step + 1] + behind[step + 1])[None], 1)
    total = _log_sum(ahead[-1], 0)
    given = (tags[:, None] == np.arange(kinds)[None, :, None]).astype(np.float32)
    pull = given - np.exp(ahead + behind - total)
    pairs = np.exp(ahead[:-1, :, None] + moves[None, :, :, None] + (scores[1:] + behind[1:])[:, None] - total)
    seen = np.zeros_like(moves)
    np.add.at(seen, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    likelihood = float((given * scores).sum() + (seen * moves).sum() - total.sum())
    return likelihood, pull, seen - pairs.sum(axis=(0, 3))
