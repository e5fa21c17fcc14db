"""Encoding texts with a tokenizer that treats each white-space-separated word alone.

For such vocabularies a text's ids are those of its words in turn. Words repeat, so
each worker remembers the ids of the words it has met and asks the tokenizers library
only for new ones; a text then costs a dictionary lookup per word.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Words remembered by a worker before it starts anew; about 100 MB.
MAX_WORDS = 500_000
# Bytes of text encoded at a time.
BLOCK_BYTES = 8_000_000
# A single word made of these letters only is one piece for the tokenizer's splitter.
LAST_LATIN = "ɏ"


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordsEncoder:
    """Raises ValueError for a tokenizer whose ids depend on the white space between words."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        apart = [i for w in ("Some", "words,", "and", "more") for i in self._ids(w)]
        if self._ids(" Some  words, and\nmore ") != apart or [t.id for t in self.model.tokenize("some")] != self._ids("some"):
            raise ValueError(f"{path} does not encode each word of a text alone")
        self.marks = {m: self._ids(m.decode()) for m in (b".", b",")}
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids, self.starts = array("I"), array("I", [0])

    def _spelled(self, word: bytes) -> str | None:
        """The word as the model spells it, if it is one run of Latin letters and so one piece for the splitter."""
        if word.isalpha() and word.islower():  # ASCII
            return word.decode()
        text = word.decode().lower()
        if not text.isascii() and text.isalpha() and max(text) <= LAST_LATIN:
            return text.encode().decode("latin-1").translate(self.letters)
        return None

    def _learn(self, words: set[bytes]) -> None:
        tokenize, places, ids, starts = self.model.tokenize, self.places, self.ids, self.starts
        rest = []
        for word in words:
            # A full stop or comma after letters is a piece of its own.
            mark = self.marks.get(word[-1:])
            if (spelled := self._spelled(word[:-1] if mark else word)) is None:
                rest.append(word)
                continue
            places[word] = len(starts) - 1
            ids.extend([t.id for t in tokenize(spelled)])
            if mark:
                ids.extend(mark)
            starts.append(len(ids))
        for word, found in zip(rest, self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)):
            places[word] = len(starts) - 1
            ids.extend(found.ids)
            starts.append(len(ids))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts, "")
        # Names of special tokens keep their case.
        lower = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(lower)
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        coded = pc.drop_null(split.flatten()).dictionary_encode()
        words = coded.dictionary.cast(pa.binary()).to_pylist()
        if new := set(words).difference(self.places):
            if len(self.places) + len(new) > MAX_WORDS:
                self._forget()
                new = set(words)
            self._learn(new)
        starts = np.frombuffer(self.starts, np.uint32).astype(np.int32)
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        sizes = starts[at + 1] - starts[at]
        ends = np.cumsum(sizes)
        picks = np.repeat((starts[at] - ends + sizes).astype(np.int32), sizes)
        picks += np.arange(len(picks), dtype=np.int32)
        ids = np.frombuffer(self.ids, np.uint32)[picks] if len(picks) else np.zeros(0, np.uint32)
        return ids, np.diff(np.concatenate([[0], ends])[np.cumsum(np.concatenate([[0], counts]))])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, without special tokens. Null texts have none."""
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
        borders = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
        for start, end in zip(borders[:-1], borders[1:]):
            if end > start:
                ids, counts = self._encode(texts.slice(start, end - start))
                yield from np.split(ids, np.cumsum(counts)[:-1])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordsEncoder:
    """One encoder per worker and vocabulary file. Workers have a core each, so the library starts no threads."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordsEncoder(path)
