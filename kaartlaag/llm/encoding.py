"""Tokenize Arrow batches with the tokenizers library, each distinct piece of text once.

Tokenizers of words cut a text before white space and between a letter and a
punctuation mark before they merge anything, so the chunks between such cuts
get the same ids wherever they stand.  The distinct chunks of a batch go
through the library, and their ids are put back in order with array
operations.  The ids equal those of encoding each whole text.
"""

from __future__ import annotations

import os
import re
import sys
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .words import LOWER, SPACES, text_bytes

#: A Python worker forgets its chunks beyond this number or size, to bound its memory.
MOST_CHUNKS, MOST_BYTES = 1_000_000, 64 << 20

PLAIN = np.zeros(256, dtype=bool)
PLAIN[0x21:0x7F] = True
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
MARKS = PLAIN & ~LETTERS
MARKS[[ord("'"), *range(ord("0"), ord("9") + 1)]] = False


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def worker_store() -> dict:
    """What one Python worker keeps between tasks; it only saves time and may be empty at any moment."""
    return sys.__dict__.setdefault("_kaartlaag_llm", {})


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets at which every text, run of white space and run of marks after a letter begins.

    A run may begin with white space outside ASCII, so a space after a
    character that could be such is no cut; chunks are then merely longer.
    """
    cuts = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(SPACES[data])
    spaces = spaces[spaces > 0]
    before = data[spaces - 1]
    second = data[np.maximum(spaces - 2, 0)]
    third = data[np.maximum(spaces - 3, 0)]
    wide = (before >= 0x80) & (second != 0xC2) & ~((third >= 0xE1) & (third <= 0xE3))
    cuts[spaces[PLAIN[before] | wide]] = True
    marks = np.flatnonzero(MARKS[data])
    marks = marks[marks > 1]
    before = data[marks - 1]
    accented = (data[marks - 2] == 0xC3) & (before != 0x97) & (before != 0xB7)  # U+00C0 to U+00FF but for the signs × and ÷
    cuts[marks[LETTERS[before] | accented]] = True
    cuts[offsets] = True
    return np.flatnonzero(cuts[:-1])


@dataclass
class Encoder:
    """Ids of whole texts from a tokenizer definition (JSON), with a memory of chunks."""

    definition: str
    seen: pa.Array = field(default_factory=lambda: pa.array([], pa.large_string()))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))
    ends: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))

    def __post_init__(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share out the cores
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.encode_special_tokens = True
        # Reading the whole definition as JSON would take far more memory than the tokenizer.
        lower = re.search(r'"type":\s*"Lowercase"', self.definition)
        self.table = LOWER if lower else None  # then more chunks are alike

    @staticmethod
    def of_worker(definition: str, job: str) -> Encoder:
        """The worker's encoder for one job; its tasks share what they have seen, and the next job begins anew."""
        store = worker_store()
        if store.get("job") != job:
            store.update(job=job, encoder=Encoder(definition))
        return store["encoder"]

    def _numbers(self, chunks: pa.Array) -> np.ndarray:
        """Places of distinct chunks in the memory, after adding those that are new."""
        if len(self.seen) > MOST_CHUNKS or self.seen.nbytes + self.ids.nbytes > MOST_BYTES:
            self.seen, self.ids, self.ends = self.seen[:0], self.ids[:0], self.ends[:1]
        place = pc.index_in(chunks, value_set=self.seen).fill_null(-1).to_numpy().astype(np.int64)
        unknown = place < 0
        if unknown.any():
            new = chunks.filter(pa.array(unknown))
            place[unknown] = len(self.seen) + np.arange(len(new))
            found, lengths = [self.ids], []
            for i in range(0, len(new), 20_000):
                texts = new.slice(i, 20_000).to_pylist()
                ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                lengths += map(len, ids)
                found.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            self.seen = pa.concat_arrays([self.seen, new])
            self.ids = np.concatenate(found)
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        return place

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin; a null text has none."""
        data, offsets = text_bytes(texts)
        data = data if self.table is None else self.table[data]
        starts = chunk_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        chunks = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
        place = self._numbers(chunks.dictionary)[chunks.indices.to_numpy()]
        begin = self.ends[place]
        length = self.ends[place + 1] - begin
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], length)]
        return ids, ends[np.searchsorted(starts, offsets)]
