"""Packing documents into fixed-length sequences by non-negative least squares.

Documents longer than a sequence fill whole sequences first. What remains of
each, and every shorter document, is a piece of some length. Lengths are
counted in classes, and all combinations of up to three classes that fill a
sequence are enumerated. Non-negative least squares finds how often to repeat each
combination so that together they use up the histogram of pieces. The counts are
rounded down and filled with pieces; the pieces left over are packed greedily, cut
where a sequence ends.

Each task packs its own documents, a block at a time, so nothing is shuffled and
the memory is that of a block. Only the last sequence of a task may stay short; it
is cut into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmscope.llm.words_encoder import encoder

# Ids of documents that a task packs together.
BLOCK_IDS = 1 << 22
# Classes of length in a sequence.
CLASSES = 128
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@functools.cache
def combinations(classes: int = CLASSES) -> np.ndarray:
    """All ways (a, b, c) with a >= b >= c >= 0 to fill ``classes`` with up to three lengths."""
    return np.array([(a, b, classes - a - b) for a in range(1, classes + 1) for b in range(min(a, classes - a) + 1)
                     if 0 <= classes - a - b <= b])


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int | None = None) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], bool)
    square, target = a.T @ a, a.T @ b
    tolerance = 1e-9 * max(np.abs(target).max(initial=0), 1)
    for _ in range(rounds or 3 * a.shape[0]):
        slope = np.where(used, -np.inf, target - square @ x)
        if slope.max(initial=-np.inf) <= tolerance:
            break
        used[slope.argmax()] = True
        while True:
            at = np.flatnonzero(used)
            best = np.linalg.lstsq(square[np.ix_(at, at)], target[at], rcond=None)[0]
            if best.min() > 0:
                x[:] = 0
                x[at] = best
                break
            falling = best <= 0
            step = (x[at][falling] / np.maximum(x[at][falling] - best[falling], 1e-300)).min()
            x[at] += step * (best - x[at])
            used[at[x[at] <= 1e-12]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


def planned_counts(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combinations and how often to use each, at most as often as ``histogram``, pieces by class from 0, allows."""
    ways = combinations(len(histogram) - 1)
    ways = ways[((histogram[ways] > 0) | (ways == 0)).all(1)]
    present = np.flatnonzero(histogram[1:]) + 1
    if not len(ways):
        return ways, np.zeros(0, int)
    uses = (ways[None, :, :] == present[:, None, None]).sum(2).astype(float)
    return ways, np.floor(non_negative_least_squares(uses, histogram[present].astype(float)) + 1e-6).astype(int)


def pack_lengths(lengths: np.ndarray, size: int) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Sequences of parts (document, start, length) that hold all documents, and the parts of a last one that isn't full."""
    full: list[list[tuple[int, int, int]]] = []
    classes: list[list[int]] = [[] for _ in range(CLASSES + 1)]
    step = size / CLASSES
    for doc, length in enumerate(lengths.tolist()):
        full += [[(doc, at, size)] for at in range(0, length - size + 1, size)]
        if length % size:
            classes[int(np.ceil(length % size / step))].append(doc)
    ways, counts = planned_counts(np.array([0, *map(len, classes[1:])]))
    piece = lambda doc: (doc, int(lengths[doc] // size * size), int(lengths[doc] % size))
    for way, count in zip(ways.tolist(), counts.tolist()):
        parts = [c for c in way if c]
        for _ in range(count):
            if all(len(classes[c]) >= parts.count(c) for c in parts):
                full.append([piece(classes[c].pop()) for c in parts])
    # The rest, longest first, one after another; a piece is cut where a sequence is full.
    room, last = size, []
    for doc in (d for c in reversed(classes) for d in c):
        _, start, length = piece(doc)
        while length:
            part = min(length, room)
            last.append((doc, start, part))
            start, length, room = start + part, length - part, room - part
            if not room:
                full.append(last)
                room, last = size, []
    return full, last


def cut_to_powers(parts: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """The parts as sequences whose lengths are powers of two, longest first."""
    total = sum(p[2] for p in parts)
    out = []
    parts = parts[::-1]
    for bit in reversed(range(total.bit_length())):
        room, sequence = (1 << bit) & total, []
        while room:
            doc, start, length = parts.pop()
            part = min(length, room)
            sequence.append((doc, start, part))
            room -= part
            if part < length:
                parts.append((doc, start + part, length - part))
        if sequence:
            out.append(sequence)
    return out


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Pieces of documents with the sequence and the place in it where each belongs.

    A document is its ids with ``end_id`` after them; ``start`` counts its ids before the
    piece, ``doc_tokens`` all of them. ``ids`` holds the piece's ids as little-endian
    32-bit numbers. The pieces of a sequence have the same ``sequence_id`` and fill it
    from ``offset`` 0 without gaps. Null and empty texts are one id long. Rows that
    repeat an id are packed like any others. ``tokenizer`` is a vocabulary file that every executor has.
    """
    if size < CLASSES:
        raise ValueError(f"sequences must hold at least {CLASSES} ids")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        # Room for 2^33 sequences in each task.
        sequence = TaskContext.get().partitionId() << 33
        words = encoder(tokenizer)
        names: list[int | None] = []
        # Where the kept part of each document begins, how long all of it is, and the kept ids.
        begins: list[int] = []
        totals: list[int] = []
        tokens: list[np.ndarray] = []

        def rows(sequences: list[list[tuple[int, int, int]]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            for at in range(0, len(sequences), 4096):
                columns: list[list] = [[] for _ in range(7)]
                for parts in sequences[at:at + 4096]:
                    offset = 0
                    for doc, start, length in parts:
                        ids = tokens[doc][start:start + length].astype("<u4").tobytes()
                        for column, value in zip(columns, (names[doc], begins[doc] + start, length, totals[doc], sequence, offset, ids)):
                            column.append(value)
                        offset += length
                    sequence += 1
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())],
                                                 ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        def settle() -> Iterator[pa.RecordBatch]:
            """Pack what is held, and keep the parts of the last sequence if it isn't full."""
            full, last = pack_lengths(np.array(list(map(len, tokens))), size)
            yield from rows(full)
            kept = [(names[d], begins[d] + start, totals[d], tokens[d][start:start + length].copy()) for d, start, length in last]
            for held, values in zip((names, begins, totals, tokens), zip(*kept) if kept else ((),) * 4):
                held[:] = values

        waiting = 0
        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1))):
                names.append(name)
                begins.append(0)
                tokens.append(np.append(ids, np.uint32(end_id)))
                totals.append(len(tokens[-1]))
                waiting += totals[-1]
                if waiting >= BLOCK_IDS:
                    yield from settle()
                    waiting = sum(map(len, tokens))
        if names:
            yield from settle()
            yield from rows(cut_to_powers([(i, 0, len(t)) for i, t in enumerate(tokens)]))

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, PIECES)
