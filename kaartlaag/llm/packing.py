"""Pack documents into training sequences of a fixed length.

Sum-of-squares packing (Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing", J. ACM 2006): with N(g) open sequences that have g places left, a
piece goes where the sum of all N(g) squared becomes smallest.  That keeps gaps
of every size in stock, so nearly every sequence gets filled.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch
from .encoding import Encoder
from .schemas import LONG, extended
from .words import slices, text_bytes

#: Pieces that one task packs; what a task leaves unfilled is small against that.
PIECES_PER_TASK = 50_000
#: Bytes of text that are encoded at a time.
SLICE_BYTES = 4 << 20


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, and its place there; long pieces are placed first."""
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, np.int64)
    used: list[int] = []
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Moving a sequence from gap g to g - size changes the sum by 2 * (N(g - size) - N(g) + 1); full ones don't count.
        change = 2 * (counts[:capacity - size + 1] - counts[size:] + 1)
        change[0] = 1 - 2 * counts[size]
        if size == 0:
            change[:] = 0
        change[counts[size:] == 0] = np.iinfo(np.int64).max
        left = int(change.argmin())
        fresh = 2 * counts[capacity - size] + 1 if size < capacity else 0
        if change[left] > fresh:
            left = capacity - size
            used.append(0)
            bin_ = len(used) - 1
        else:
            bin_ = open_by_gap[left + size].pop()
            counts[left + size] -= 1
        sequence[i], offset[i] = bin_, used[bin_]
        used[bin_] += size
        if left:
            open_by_gap[left].append(bin_)
            counts[left] += 1
    return sequence, offset


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id``, and cut what is longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids``: pieces count from 0,
    ``start`` is the number of the document's ids before, ``ids`` are
    little-endian unsigned 32-bit integers.  A null or empty text is ``end_id`` alone.
    """
    job = uuid.uuid4().hex

    def run(batches):
        encoder = Encoder.of_worker(definition, job)
        for batch in batches:
            for a, b in slices(np.diff(text_bytes(batch["text"])[1]) + 1, SLICE_BYTES):
                ids, at = encoder.encode(batch["text"].slice(a, b - a))
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at = at + np.arange(b - a + 1)
                pieces = -(-np.diff(at) // capacity)
                row = np.repeat(np.arange(b - a), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = at[row] + piece * capacity
                end = np.minimum(begin + capacity, at[row + 1])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(a, b - a).take(pa.array(row)), pa.array(piece.astype(np.int32)),
                    pa.array(piece * capacity), pa.array(end - begin),
                    pa.array([ids[i:j].tobytes() for i, j in zip(begin, end)], pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary"))


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity``; each sequence is gapless from 0.

    The pieces are written once to the shared folder and dealt by a hash of
    their own columns to tasks of bounded size, each of which fills sequences of its own.
    All columns are kept, so leave out what is large.
    """
    pieces = Scratch(pieces.sparkSession, "packing").table(pieces.drop("sequence_id", "offset"), "pieces")
    tasks = pieces.count() // PIECES_PER_TASK + 1
    dealt = pieces.withColumn("_task", F.pmod(F.xxhash64(*pieces.columns), F.lit(tasks)))

    def run(key, group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = sum_of_squares(group[length_col].to_numpy(), capacity)
        return group.drop(columns="_task").assign(sequence_id=sequence * tasks + int(key[0]), offset=offset)

    return dealt.groupBy("_task").applyInPandas(run, extended(pieces, sequence_id=LONG, offset=LONG))
