"""Token ids in binary files with Elias-Fano document boundaries.

A file holds the ids of consecutive documents in one array of 16-bit (or, for larger
vocabularies, 32-bit) numbers. Where each document begins, and which document it
is, are two Elias-Fano sequences, so a trainer that maps the file into memory
finds any document without a table of 64-bit offsets.

Documents are range-partitioned by id; each task writes its range as one or more
files, under names given by the task's place, to the shared folder. A repeated task
writes the same files again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alarmscope.llm.elias_fano import EliasFano
from alarmscope.llm.words_encoder import encoder
from alarmscope.session import materialize, open_path

MAGIC = 0x31534449  # "IDS1"
# Ids after which a task begins its next file.
FILE_IDS = 1 << 23
WRITTEN = "path string, part int, number int, n_docs long, n_ids long"
OFFSETS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def pack_file(doc_ids: list[int | None], tokens: list[np.ndarray], width: int) -> bytes:
    """One file. ``doc_ids`` must not decrease; documents without an id come first."""
    missing = sum(d is None for d in doc_ids)
    known = np.array(doc_ids[missing:], np.int64)
    base = int(known[0]) if len(known) else 0
    names = EliasFano.encode(known.view(np.uint64) - np.uint64(base % (1 << 64)))
    starts = EliasFano.encode(np.cumsum([0, *map(len, tokens)]))
    ids = np.concatenate([np.zeros(0, np.uint32), *tokens]).astype(f"<u{width}")
    head = np.array([MAGIC, width, len(ids), missing, base], "<i8").tobytes()
    return head + ids.tobytes() + starts.to_bytes() + names.to_bytes()


class TokenFile:
    """Reads one file from bytes or a memory map."""

    def __init__(self, data):
        data = np.frombuffer(data, np.uint8)
        magic, width, size, self.missing, self.base = (int(x) for x in data[:40].view("<i8"))
        if magic != MAGIC:
            raise ValueError("not a token file")
        end = 40 + width * size
        self.ids = data[40:end].view(f"<u{width}")
        self.starts, used = EliasFano.from_buffer(data[end:])
        self.names, _ = EliasFano.from_buffer(data[end + used:])

    def __len__(self) -> int:
        return self.starts.size - 1

    def document(self, index: int) -> np.ndarray:
        """The ids of one document, found through the select structure."""
        start, end = self.starts.select([index, index + 1]).astype(np.int64)
        return self.ids[start:end]

    def doc_ids(self) -> list[int | None]:
        known = self.names.decode() + np.uint64(self.base % (1 << 64))
        return [None] * self.missing + known.view(np.int64).tolist()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode each text, append ``end_id``, and write all documents in ascending order of id to ``folder``.

    Returns one row per file, in the order of (part, number). ``tokenizer`` is a
    vocabulary file that every executor has. Null and empty texts hold only the
    end id. Documents without an id come first; those that repeat one keep the
    order of their texts.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        words = encoder(tokenizer)
        width = 2 if words.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        store, root = open_path(folder)
        names: list[int | None] = []
        tokens: list[np.ndarray] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal number, held
            path = f"{root}/part-{part:06d}-{number:04d}.ids"
            with store.open_output_stream(f"{path}.{TaskContext.get().taskAttemptId()}") as out:
                out.write(pack_file(names, tokens, width))
            store.move(f"{path}.{TaskContext.get().taskAttemptId()}", path)
            row = pa.RecordBatch.from_pylist([{"path": path, "part": part, "number": number, "n_docs": len(names), "n_ids": held}],
                                             pa.schema([("path", pa.string()), ("part", pa.int32()), ("number", pa.int32()),
                                                        ("n_docs", pa.int64()), ("n_ids", pa.int64())]))
            names.clear()
            tokens.clear()
            number, held = number + 1, 0
            return row

        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1))):
                names.append(name)
                tokens.append(np.append(ids, end_id).astype(f"<u{width}"))
                held += len(tokens[-1])
                if held >= FILE_IDS:
                    yield flush()
        if names:
            yield flush()

    store, root = open_path(folder)
    store.create_dir(root, recursive=True)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(write, WRITTEN))


def read_offsets(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document, read back from the written ``files``.

    ``start`` is the number of ids of all documents before it. The checksum is over the
    ids as little-endian 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_path(folder)
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(path) as source:
                    found = TokenFile(source.read())
                borders = found.starts.decode().astype(np.int64)
                sums = [zlib.crc32(found.ids[a:b].astype("<u4")) for a, b in zip(borders[:-1], borders[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(found.doc_ids(), pa.int64()), pa.array(borders[:-1] + before),
                                                  pa.array(np.diff(borders)), pa.array(sums, pa.int64())],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(max(files.count(), 1)).mapInArrow(read, OFFSETS)
