"""Token files: the ids of a corpus in document order, with compressed document boundaries.

A token file is a Parquet table of blocks.  A block holds the ids of
consecutive documents, one after the other, as little-endian integers of 2
bytes (4 if an id needs them), and the end of each document in that row of ids
as an Elias-Fano sequence: about 2 + log2(mean length) bits a document instead
of 64, with any boundary found by a short scan from a sampled position.
Spark's writer commits the blocks, so a lost executor or a repeated task
leaves no half or double files, on any store that Spark writes to.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .encoding import Encoder
from .words import slices, text_bytes

#: Every so many values the position of its bit in the upper part is kept.
SAMPLE = 256
#: Bytes of text in one block; a longer document has a block of its own.
BLOCK_BYTES = 4 << 20

BLOCKS = ("shard int, block int, start long, n_tokens long, width int, ids binary, doc_ids array<long>, "
          "low_bits int, low binary, high binary, samples binary")
DOCUMENTS = "doc_id long, shard int, at long, n_tokens long, ids binary"


@dataclass
class EliasFano:
    """A non-decreasing sequence of integers from 0, split into packed low bits and unary high parts."""

    size: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.int64)
        n = len(values)
        if not n:
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, int(values[-1] // n).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(ones[-1] + 1, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), ones[::SAMPLE].astype("<u4").tobytes())

    def _low(self, first: int, last: int) -> np.ndarray:
        """Low parts of the values from ``first`` up to ``last``."""
        begin, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8)[begin // 8:(end + 7) // 8], bitorder="little")
        bits = bits[begin % 8:begin % 8 + end - begin].reshape(last - first, self.low_bits)
        return bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """Value i, from the nearest sampled position on."""
        at = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE])
        high, byte, left = np.frombuffer(self.high, np.uint8), at // 8, i % SAMPLE
        bits = np.unpackbits(high[byte:byte + 64], bitorder="little")
        bits[:at % 8] = 0
        while left >= (n := int(bits.sum())):
            left, byte = left - n, byte + 64
            bits = np.unpackbits(high[byte:byte + 64], bitorder="little")
        one = byte * 8 + int(np.flatnonzero(bits)[left])
        return ((one - i) << self.low_bits) + int(self._low(i, i + 1)[0])

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return ((ones - np.arange(self.size)) << self.low_bits) + self._low(0, self.size)


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, end each with ``end_id``, and write token files in ascending id order.

    ``definition`` is a tokenizer in the JSON form of the tokenizers library.
    A null or empty text gives ``end_id`` alone; null ids come first; rows
    with equal ids stay side by side in any order.  Other columns are ignored.
    """
    job = uuid.uuid4().hex

    def encode(batches):
        from pyspark import TaskContext
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        encoder = Encoder.of_worker(definition, job)
        for batch in batches:
            for a, b in slices(np.diff(text_bytes(batch["text"])[1]) + 1, BLOCK_BYTES):
                ids, at = encoder.encode(batch["text"].slice(a, b - a))
                ids = np.insert(ids, at[1:], end_id)
                ends = EliasFano.of(at[1:] + np.arange(1, b - a + 1))
                width = 2 if ids.max() < 1 << 16 else 4
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "block": block, "start": start, "n_tokens": len(ids), "width": width,
                    "ids": ids.astype(f"<u{width}").tobytes(), "doc_ids": batch["doc_id"].slice(a, b - a).to_pylist(),
                    "low_bits": ends.low_bits, "low": ends.low, "high": ends.high, "samples": ends.samples}], BLOCK_SCHEMA)
                block, start = block + 1, start + len(ids)

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, BLOCKS).write.parquet(path))


BLOCK_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32()),
    ("ids", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("low_bits", pa.int32()), ("low", pa.binary()),
    ("high", pa.binary()), ("samples", pa.binary())])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are
    little-endian unsigned 32-bit integers.
    """

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                n = len(row["doc_ids"])
                ends = EliasFano(n, row["low_bits"], row["low"], row["high"], row["samples"]).values()
                at = np.concatenate([[0], ends])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(n, row["shard"], np.int32)),
                    pa.array(row["start"] + at[:-1]), pa.array(np.diff(at)),
                    pa.array([ids[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())],
                    ["doc_id", "shard", "at", "n_tokens", "ids"])

    blocks = spark.read.parquet(path)
    # One row per shard, and as many shards as the writing job had tasks: small for any corpus.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return (blocks.mapInArrow(decode, DOCUMENTS).join(F.broadcast(before), "shard")
            .select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids"))
