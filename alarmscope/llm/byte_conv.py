"""A small convolutional network over bytes, in numpy.

Bytes are looked up in a table of learned vectors. Filters of several widths slide
over them; the strongest response of each filter in a window is kept (max pooling),
and one layer turns these into a probability for each class. A text is covered by
windows of a fixed length that overlap by the widest filter, so that every run
of bytes is seen whole by some window; windows are run in batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def windows(texts: list[str | None], length: int, overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of (text numbers, window bytes, byte counts) that cover all bytes of all texts; zeros fill the last window.

    An empty text has one window of zeros.
    """
    step, most = length - overlap, 2048
    owners, rows, counts, held = [], [], [], 0
    for i, text in enumerate(texts):
        data = np.frombuffer((text or "").encode(), np.uint8)
        number = max(1, -(-(len(data) - overlap) // step))
        for start in range(0, number, most):
            some = min(most, number - start)
            part = np.zeros((some - 1) * step + length, np.uint8)
            piece = data[start * step:start * step + len(part)]
            part[:len(piece)] = piece
            rows.append(np.lib.stride_tricks.sliding_window_view(part, length)[::step])
            owners.append(np.full(some, i))
            counts.append(np.clip(len(piece) - step * np.arange(some), 1, length))
            held += some
            if held >= most:
                yield np.concatenate(owners), np.concatenate(rows), np.concatenate(counts)
                owners, rows, counts, held = [], [], [], 0
    if held:
        yield np.concatenate(owners), np.concatenate(rows), np.concatenate(counts)


class ByteConvNet:
    """``filters`` of each of ``widths`` bytes over vectors of ``depth`` numbers, for ``classes`` classes."""

    def __init__(self, classes: int, widths: tuple[int, ...] = (3, 5), filters: int = 16, depth: int = 8, seed: int = 0):
        random = np.random.default_rng(seed)
        self.widths, self.depth = widths, depth
        scale = lambda *shape: (random.normal(size=shape) / np.sqrt(np.prod(shape[:-1]))).astype(np.float32)
        self.values = {"bytes": random.normal(size=(256, depth)).astype(np.float32) * np.float32(0.5)}
        for w in widths:
            self.values |= {f"filters{w}": scale(w, depth, filters), f"bias{w}": np.zeros(filters, np.float32)}
        self.values |= {"out": scale(filters * len(widths), classes), "out_bias": np.zeros(classes, np.float32)}

    def _pooled(self, data: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest response of every filter, at least 0, and where it stands."""
        pooled, places = [], []
        for w in self.widths:
            # One table of responses for each place in the filter, so that a byte costs a lookup.
            tables = np.einsum("vd,wdf->wvf", self.values["bytes"], self.values[f"filters{w}"])
            count = data.shape[1] - w + 1
            response = tables[0][data[:, :count]]
            for j in range(1, w):
                response += tables[j][data[:, j:j + count]]
            places.append(response.argmax(1))
            pooled.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0] + self.values[f"bias{w}"])
        return np.maximum(np.concatenate(pooled, 1), 0), places

    def scores(self, data: np.ndarray) -> np.ndarray:
        """Class scores of each window, before the softmax."""
        strongest = []
        for w in self.widths:
            tables = np.einsum("vd,wdf->wvf", self.values["bytes"], self.values[f"filters{w}"])
            count = data.shape[1] - w + 1
            best = np.empty((len(data), tables.shape[2]), np.float32)
            for at in range(0, len(data), 32):  # few enough windows to stay in the processor's cache
                rows = data[at:at + 32]
                response = tables[0].take(rows[:, :count], 0)
                for j in range(1, w):
                    response += tables[j].take(rows[:, j:j + count], 0)
                best[at:at + 32] = response.max(1)
            strongest.append(best + self.values[f"bias{w}"])
        return np.maximum(np.concatenate(strongest, 1), 0) @ self.values["out"] + self.values["out_bias"]

    def fit(self, data: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.004,
            seed: int = 0) -> ByteConvNet:
        """Train on labelled windows by Adam on the cross entropy."""
        random = np.random.default_rng(seed)
        speed = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.values.items()}
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(data))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                step += 1
                for name, slope in self._slopes(data[chosen], labels[chosen]).items():
                    mean, square = speed[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope ** 2 - square)
                    self.values[name] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        return self

    def _slopes(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        pooled, places = self._pooled(data)
        error = softmax(pooled @ self.values["out"] + self.values["out_bias"])
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        slopes = {"out": pooled.T @ error, "out_bias": error.sum(0), "bytes": np.zeros_like(self.values["bytes"])}
        back = (error @ self.values["out"].T) * (pooled > 0)
        rows = np.arange(len(data))[:, None]
        for w, place, part in zip(self.widths, places, np.split(back, len(self.widths), 1)):
            slopes[f"bias{w}"] = part.sum(0)
            slope = np.zeros_like(self.values[f"filters{w}"])
            for j in range(w):
                seen = data[rows, place + j]  # the byte under this place of each filter where it responds most
                slope[j] = np.einsum("bfd,bf->df", self.values["bytes"][seen], part)
                np.add.at(slopes["bytes"], seen, part[:, :, None] * self.values[f"filters{w}"][j].T[None])
            slopes[f"filters{w}"] = slope
        return slopes


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def text_probabilities(net: ByteConvNet, texts: list[str | None], length: int) -> np.ndarray:
    """Class probabilities of each text: the mean over its windows, each weighted by its bytes."""
    total = np.zeros((len(texts), len(net.values["out_bias"])))
    weight = np.zeros(len(texts))
    for owners, rows, counts in windows(texts, length, max(net.widths) - 1):
        np.add.at(total, owners, softmax(net.scores(rows)) * counts[:, None])
        np.add.at(weight, owners, counts)
    return total / weight[:, None]
