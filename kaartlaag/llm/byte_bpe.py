"""Byte-level BPE from a rank file: ids, places in the text, and the way back.

Byte-level BPE writes every byte as one printable character, so that a
vocabulary of strings covers all texts.  A rank file lists token bytes by
rank; it is turned into a definition for the tokenizers library here, and the
table of token bytes serves to decode.
"""

from __future__ import annotations

import base64
import json
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoding import Encoder
from .schemas import BYTES, INTS, extended
from .words import slices, text_bytes

#: How byte-level vocabularies of 50 thousand tokens cut text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text that are encoded at a time.
SLICE_BYTES = 2 << 20


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by rank, from lines of base64 and rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def definition_of(tokens: list[bytes], split: str = SPLIT) -> str:
    """A tokenizers definition that merges the pair whose joined bytes have the lowest rank.

    A token can come of several pairs; each is listed, in order of rank.
    """
    names = byte_characters()
    rank = {token: i for i, token in enumerate(tokens)}
    spelled = ["".join(names[b] for b in token) for token in tokens]
    merges = [[spelled[rank[t[:k]]], spelled[rank[t[k:]]]]
              for t in tokens for k in range(1, len(t)) if t[:k] in rank and t[k:] in rank]
    return json.dumps({
        "version": "1.0", "added_tokens": [], "normalizer": None, "post_processor": None, "decoder": None,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": split}, "behavior": "Isolated", "invert": False},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}]},
        "model": {"type": "BPE", "vocab": {s: i for i, s in enumerate(spelled)}, "merges": merges}})


def _lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def _encoder(tokens: list[bytes], split: str, names: list[str], text_col: str, places: bool):
    """A function over Arrow batches with these columns that adds the ids, and with ``places`` where they begin."""
    job, definition, text_at = uuid.uuid4().hex, definition_of(tokens, split), names.index(text_col)
    sizes = np.array([len(t) for t in tokens], np.int32)

    def run(batches):
        encoder = Encoder.of_worker(definition, job)
        for batch in batches:
            texts = batch.column(text_at)
            for a, b in slices(np.diff(text_bytes(texts)[1]) + 1, SLICE_BYTES):
                part = texts.slice(a, b - a)
                ids, offsets = encoder.encode(part)
                columns = [*batch.slice(a, b - a).columns, _lists(ids.astype(np.int32), offsets, pa.int32())]
                if places:
                    data, begin = text_bytes(part)
                    before = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
                    byte = np.cumsum(sizes[ids], dtype=np.int32) - sizes[ids]
                    first = before[begin[:-1].clip(max=max(len(data) - 1, 0))] if len(data) else begin[:-1]
                    at = before[byte] - np.repeat(first, np.diff(offsets)) if len(ids) else byte
                    columns.append(_lists(at.astype(np.int32), offsets, pa.int32()))
                yield pa.RecordBatch.from_arrays(columns, [*names, "ids", *["ids_at"] * places])

    return run


def _decoder(tokens: list[bytes], names: list[str], ids_col: str):
    """A function over Arrow batches with these columns that adds the tokens' bytes."""
    table = np.frombuffer(b"".join(tokens), np.uint8)
    ends = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int32)
    ids_at = names.index(ids_col)

    def run(batches):
        for batch in batches:
            lists = batch.column(ids_at)
            for a, b in slices(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) + 1, SLICE_BYTES // 2):
                part = lists.slice(a, b - a)
                ids = part.flatten().to_numpy(zero_copy_only=False)
                begin, length = ends[ids], ends[ids + 1] - ends[ids]
                stops = np.concatenate([[0], np.cumsum(length)])
                data = table[np.arange(stops[-1], dtype=np.int32) + np.repeat(begin - stops[:-1].astype(np.int32), length)]
                rows = np.concatenate([[0], np.cumsum(part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
                offsets = pa.array(stops[rows], pa.int32())
                valid = part.is_valid() if part.null_count else None
                joined = pa.Array.from_buffers(pa.binary(), b - a, [
                    None if valid is None else valid.buffers()[1], offsets.buffers()[1], pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, joined], [*names, "bytes"])

    return run


def encode(docs: DataFrame, tokens: list[bytes], split: str = SPLIT, text_col: str = "text",
           places: bool = True) -> DataFrame:
    """Add ``ids`` and, with ``places``, ``ids_at``: for each id the character in which it begins.

    A character may be spread over several tokens, which then share a place.
    A null or empty text has no ids.  Existing columns of these names are replaced.
    """
    kept = docs.drop("ids", "ids_at")
    added = {"ids": INTS, "ids_at": INTS} if places else {"ids": INTS}
    return kept.mapInArrow(_encoder(tokens, split, kept.columns, text_col, places), extended(kept, **added))


def decode(encoded: DataFrame, tokens: list[bytes], ids_col: str = "ids") -> DataFrame:
    """Add ``bytes`` and ``decoded``: the tokens' bytes joined, and the text that they spell.

    Bytes are joined over the whole list before they are read as UTF-8, so a
    character that is split between tokens comes back whole; one that the list
    itself cuts off becomes U+FFFD.  Null ids give nulls.  Existing columns of
    these names are replaced.
    """
    kept = encoded.drop("bytes", "decoded")
    return (kept.mapInArrow(_decoder(tokens, kept.columns, ids_col), extended(kept, bytes=BYTES))
            .withColumn("decoded", F.make_valid_utf8(F.col("bytes").cast("string"))))


def encode_and_decode(docs: DataFrame, tokens: list[bytes], split: str = SPLIT, text_col: str = "text") -> DataFrame:
    """Add ``ids``, ``ids_at`` and ``bytes`` as ``encode`` and ``decode`` do, in one pass of one Python worker a task."""
    kept = docs.drop("ids", "ids_at", "bytes")
    there = _encoder(tokens, split, kept.columns, text_col, True)
    back = _decoder(tokens, [*kept.columns, "ids", "ids_at"], "ids")
    return kept.mapInArrow(lambda batches: back(there(batches)), extended(kept, ids=INTS, ids_at=INTS, bytes=BYTES))
