"""A linear-chain conditional random field over word shapes, in numpy.

Each token has features of its own shape and of its neighbours' shapes. Training
maximises the likelihood of a small labelled set by gradient ascent over
forward-backward marginals. Decoding runs Viterbi on many sequences at a time.
"""

from __future__ import annotations

import re

import numpy as np

EDGES = ".,;:!?\"'()[]<>"
OFFSETS = (-1, 0, 1)


def word_shape(token: str) -> str:
    """``a`` for a run of small letters, ``A`` for a run of capitals, one ``9`` for each digit up to 20."""
    shape = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_A-Z]+", "a", re.sub(r"[A-Z]+", "A", token)))
    return re.sub(r"9{21,}", "9+", shape)


def token_features(token: str) -> list[str]:
    """Shape, shape without runs, number of digits, inner marks, and the word itself if it has no digit."""
    shape = word_shape(token)
    digits = shape.count("9")
    found = [f"shape {shape.strip(EDGES)}", f"form {re.sub(r'9+', '9', shape).strip(EDGES)}", f"digits {min(digits, 20)}",
             f"marks {''.join(sorted(set(re.sub(r'[9aA+]', '', shape.strip(EDGES)))))} {digits > 0}"]
    if not digits:
        found.append(f"word {token.lower().strip(EDGES)}")
    return found


class ShapeCrf:
    """Labels are numbers from 0; 0 stands for no label."""

    def __init__(self, labels: int):
        self.labels = labels
        self.index: dict[str, int] = {}
        self.weights = np.zeros((0, labels))
        self.moves = np.zeros((labels, labels))

    def _rows(self, tokens: list[str], learn: bool) -> list[list[int]]:
        own = [token_features(t) for t in tokens]
        rows = []
        for i in range(len(tokens)):
            names = [f"{o} {f}" for o in OFFSETS for f in (own[i + o] if 0 <= i + o < len(own) else ["edge"])]
            rows.append([self.index.setdefault(n, len(self.index)) if learn else self.index[n]
                         for n in names if learn or n in self.index])
        return rows

    def _padded(self, rows: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        """Label scores of each token, and which places hold a token."""
        scores = np.zeros((len(rows), max(map(len, rows)), self.labels))
        real = np.zeros(scores.shape[:2], bool)
        for i, tokens in enumerate(rows):
            for t, found in enumerate(tokens):
                scores[i, t] = self.weights[found].sum(0)
            real[i, :len(tokens)] = True
        return scores, real

    def fit(self, sequences: list[list[str]], labels: list[list[int]], steps: int = 300, rate: float = 0.1,
            shrink: float = 0.02) -> ShapeCrf:
        rows = [self._rows(s, True) for s in sequences]
        self.weights = np.zeros((len(self.index), self.labels))
        places = np.array([(i, t, f) for i, s in enumerate(rows) for t, found in enumerate(s) for f in found])
        _, real = self._padded(rows)
        gold = np.zeros((*real.shape, self.labels))
        for i, given in enumerate(labels):
            gold[i, range(len(given)), given] = 1
        gold_moves = np.einsum("btk,btl->kl", gold[:, :-1], gold[:, 1:])
        speed, speed_moves = np.full(self.weights.shape, 1e-8), np.full(self.moves.shape, 1e-8)
        for _ in range(steps):
            scores = np.zeros(gold.shape)
            np.add.at(scores, (places[:, 0], places[:, 1]), self.weights[places[:, 2]])
            likely, likely_moves = self._marginals(scores, real)
            rise = np.zeros(self.weights.shape)
            np.add.at(rise, places[:, 2], (gold - likely)[places[:, 0], places[:, 1]])
            rise -= shrink * self.weights
            rise_moves = gold_moves - likely_moves - shrink * self.moves
            speed += rise ** 2
            speed_moves += rise_moves ** 2
            self.weights += rate * rise / np.sqrt(speed)
            self.moves += rate * rise_moves / np.sqrt(speed_moves)
        return self

    def _marginals(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities by token, and expected label pairs summed over all neighbours."""
        size = scores.shape[1]
        ahead, behind = scores.copy(), np.zeros(scores.shape)
        for t in range(1, size):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.moves, axis=1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(size - 2, -1, -1):
            step = np.logaddexp.reduce(self.moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        likely = np.exp(ahead + behind - total[:, None, None]) * real[..., None]
        pairs = (ahead[:, :-1, :, None] + self.moves + (scores + behind)[:, 1:, None, :] - total[:, None, None, None])
        return likely, (np.exp(pairs) * real[:, 1:, None, None]).sum((0, 1))

    def decode(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The most probable labels of each sequence, by Viterbi on all of them together."""
        if not sequences:
            return []
        scores, real = self._padded([self._rows(s, False) for s in sequences])
        best, origin = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + self.moves
            origin[:, t] = np.where(real[:, t, None], paths.argmax(1), np.arange(self.labels))
            best = np.where(real[:, t, None], paths.max(1) + scores[:, t], best)
        found = np.zeros(real.shape, np.int8)
        found[:, -1] = best.argmax(1)
        for t in range(scores.shape[1] - 1, 0, -1):
            found[:, t - 1] = np.take_along_axis(origin[:, t], found[:, t, None].astype(int), 1)[:, 0]
        return [row[:len(s)] for row, s in zip(found, sequences)]

    def decode_long(self, tokens: list[str], block: int = 1 << 14) -> np.ndarray:
        """As ``decode`` for one sequence of any length; features are held for a block of tokens at a time."""
        origin = np.zeros((len(tokens), self.labels), np.int8)
        best = np.zeros(self.labels)
        for start in range(0, len(tokens), block):
            # Features reach one token to each side.
            before = min(start, 1)
            rows = self._rows(tokens[start - before:start + block + 1], False)[before:before + block]
            for t, found in enumerate(rows, start):
                if t:
                    paths = best[:, None] + self.moves
                    origin[t], best = paths.argmax(0), paths.max(0)
                best = best + self.weights[found].sum(0)
        labels = np.zeros(len(tokens), np.int8)
        labels[-1:] = best.argmax()
        for t in range(len(tokens) - 1, 0, -1):
            labels[t - 1] = origin[t, labels[t]]
        return labels
