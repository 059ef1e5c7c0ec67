"""Remove passages that repeat word for word from an earlier document.

A passage of ``window`` words contains a whole block of half that length that
begins at a multiple of its length.  So only those blocks are indexed, a
fraction of the text, and every rolling window of a block's length looks them
up.

1. Blocks and rolling windows meet by hash.  What a later document repeats of
   an earlier one becomes an anchor, on both sides.
2. Anchors are extended: the full windows around an anchor meet those of the
   other documents that have it, and windows that also begin in an earlier
   document are repeats.
3. Each document loses the words that its repeats cover.

Hashes travel as packed arrays, one row for each task and partition; what is
found travels as runs of places, one row for each document.

A passage may stand in a third of all documents.  So each slice of text first
settles what it can by itself: where it holds an earlier copy already, the
later ones go straight to their documents, and only the first goes on to meet
the copies in other slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch
from .schemas import LONG, extended, free_name
from .words import Words, hash_runs, slices, split_words, text_bytes, word_hashes

SLICE_BYTES = 2 << 20
#: Text whose hashes make up a partition.
PART_BYTES = 8 << 20
#: Hashes that a task holds before it passes them on.
HELD_ENTRIES = 500_000
#: A row with ``part`` from 0 on has hashes of many documents; one below 0 has places in document ``row``.
ENTRIES = "part long, row long, hashes binary, places binary, sizes binary, ids binary, rows binary"
ENTRY_SCHEMA = pa.schema([("part", pa.int64()), ("row", pa.int64()),
                          *((c, pa.binary()) for c in ("hashes", "places", "sizes", "ids", "rows"))])
#: Stands for a null id, which counts as later than every other.
NO_ID = np.iinfo(np.int64).max


def planes(values: np.ndarray) -> bytes:
    """Integers with their lowest bytes first, then the next ones: small numbers compress well like this."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unplane(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).reshape(-1).view(kind)


@dataclass
class Entries:
    """Hashes of windows, with the id and the row key of their document and their place in it."""

    hashes: np.ndarray
    ids: np.ndarray
    rows: np.ndarray
    places: np.ndarray

    def __getitem__(self, some: np.ndarray) -> Entries:
        return Entries(self.hashes[some], self.ids[some], self.rows[some], self.places[some])

    def deal(self, part: np.ndarray) -> Iterator[pa.RecordBatch]:
        """One row of packed entries for each partition."""
        order = np.argsort(part, kind="stable")
        part, own = part[order], self[order]
        cuts = _cuts(part)
        rows = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            # Neighbours come from one document, which is named once for all of them.
            runs = _cuts(own.rows[a:b])
            packed = (own.hashes[a:b], own.places[a:b], np.diff(runs).astype(np.uint32),
                      np.diff(own.ids[a:b][runs[:-1]], prepend=0), own.rows[a:b][runs[:-1]])
            rows.append((int(part[a]), None, *map(planes, packed)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), ENTRY_SCHEMA)], schema=ENTRY_SCHEMA)

    @classmethod
    def gather(cls, table: pa.Table, kind: type) -> Entries:
        """All entries of packed rows."""
        found = []
        for hashes, places, sizes, ids, rows in zip(*(table[c].to_pylist() for c in ENTRY_SCHEMA.names[2:])):
            n = unplane(sizes, np.uint32)
            found.append((unplane(hashes, kind), np.repeat(np.cumsum(unplane(ids, np.int64)), n),
                          np.repeat(unplane(rows, np.int64), n), unplane(places, np.int32)))
        return cls(*(np.concatenate(x) for x in zip(*found)))


def _cuts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])) if len(values) else np.zeros(1, int)


def _found(entries: Entries, parts: int) -> Iterator[pa.RecordBatch]:
    """The places of some entries, one row for each document: the first and last place of every run."""
    order = np.lexsort((entries.places, entries.rows))
    row, place = entries.rows[order], entries.places[order]
    ahead = np.concatenate([np.ones(min(1, len(row)), bool), (row[1:] != row[:-1]) | (place[1:] > place[:-1] + 1)])
    first = np.flatnonzero(ahead)
    runs = np.column_stack([place[first], place[np.append(first[1:], len(row)) - 1]]) if len(first) else np.zeros((0, 2), np.int32)
    row = row[first]
    cuts = _cuts(row)
    if len(row):
        own = row[cuts[:-1]]
        nothing = pa.nulls(len(own), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(-1 - own % parts), pa.array(own), nothing,
             pa.array([runs[a:b].astype("<i4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
             nothing, nothing, nothing], schema=ENTRY_SCHEMA)


def _runs(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last place of all runs in a column of lists of packed runs."""
    joined = [b"".join(x or ()) for x in lists.to_pylist()]
    runs = np.frombuffer(b"".join(joined), "<i4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(joined)), [len(x) // 8 for x in joined]), runs[:, 0], runs[:, 1]


def _unless_found(run):
    """Let places of documents pass through a grouping as they are, and only hashes go to ``run``."""
    def either(table: pa.Table) -> pa.Table:
        return table if table["part"][0].as_py() < 0 else run(table)
    return either


def _rolling(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document row, place and hash of every window of ``length`` words inside one document."""
    n = np.maximum(np.diff(words.first) - length + 1, 0)
    row = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    begin = words.first[row] + place
    return row, place.astype(np.int32), hash_runs(hashes, begin, begin + length)


def _earliest(keys: np.ndarray, ids: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """For each entry the smallest id among counted entries of its key."""
    _, number = np.unique(keys, return_inverse=True)
    first = np.full(number.max(initial=-1) + 1, NO_ID, np.int64)
    np.minimum.at(first, number[counted], ids[counted])
    return first[number]


def _ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word that a repeated window covers out of the texts; adds ``n_words`` and ``n_removed``.

    A window is ``window`` consecutive words of one document (an even number);
    it is a repeat if the same words also begin in a document with a smaller
    id.  All windows are judged on the texts as given.  A word goes with the
    white space after it; the rest of a text stays as it is.  Null texts stay
    null and have no words; a null id counts as the largest; rows with equal
    ids, or without one, are not compared with each other.  Existing columns of
    the two added names are replaced.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeats")
    block = window // 2
    text, id_ = F.col(text_col).cast("string"), F.col(id_col).cast("long")
    key = F.xxhash64(id_, text)  # ids may be null or repeated
    texts = docs.select(key.alias("row"), id_.alias("doc_id"), text.alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES + 1) | 1

    def repeated(entries: Entries) -> tuple[np.ndarray, np.ndarray]:
        """Which entries are anchors, and which others may need to become one: the first block and the last window of a key."""
        order = np.argsort(entries.hashes)
        own = entries.hashes[order]
        alike = np.concatenate([np.zeros(min(1, len(own)), bool), own[1:] == own[:-1]])
        alike[:-1] |= alike[1:]
        some = order[alike]
        keys, own, indexed = entries.hashes[some], entries.ids[some], entries.places[some] % block == 0
        first, last = _earliest(keys, own, indexed), -_earliest(keys, -own, np.ones(len(own), bool))
        found, needed = np.zeros((2, len(entries.ids)), bool)
        found[some] = (first < own) | (indexed & (last > own))
        needed[some] = (indexed & (first == own)) | (last == own)
        return found, needed

    def anchors(batches):
        held: list[tuple[np.ndarray, Entries]] = []

        def passed_on():
            if held:
                own = Entries(*(np.concatenate(x) for x in zip(*((e.hashes, e.ids, e.rows, e.places) for _, e in held))))
                yield from own.deal(np.concatenate([p for p, _ in held]))
                held.clear()

        for batch in batches:
            for a, b in slices(np.diff(text_bytes(batch["text"])[1]) + 1, SLICE_BYTES):
                words = split_words(*text_bytes(batch["text"].slice(a, b - a)))
                row, place, hashes = _rolling(words, word_hashes(words), block)
                own = Entries(hashes, _ids(batch["doc_id"])[a:b][row], batch["row"].to_numpy()[a:b][row], place)
                found, needed = repeated(own)
                yield from _found(own[found & ~needed], parts)
                own = own[~found | needed]
                part = _part(own.hashes, parts)
                own.hashes = own.hashes.astype(np.uint32)
                held.append((part, own))
                if sum(len(p) for p, _ in held) > HELD_ENTRIES:
                    yield from passed_on()
        yield from passed_on()

    def meet(table: pa.Table) -> pa.Table:
        entries = Entries.gather(table, np.uint32)
        # Half of the hash is enough to find anchors among the entries of one partition; what meets by chance isn't extended.
        return pa.Table.from_batches(_found(entries[repeated(entries)[0]], parts), schema=ENTRY_SCHEMA)

    def extend(batches):
        for batch in batches:
            for a, b in slices(np.diff(text_bytes(batch["text"])[1]) + 1, SLICE_BYTES):
                words = split_words(*text_bytes(batch["text"].slice(a, b - a)))
                hashes = word_hashes(words)
                doc, first, last = _runs(batch["found"].slice(a, b - a))
                n = last - first + 1
                doc, at = np.repeat(doc, n), np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                begin = words.first[doc] + at
                part = _part(hash_runs(hashes, begin, begin + block), parts)
                # All windows that hold the anchor go where it goes, so a document's windows stay together.
                ahead = np.arange(window - block + 1)
                place = (at[:, None] - ahead).ravel()
                doc, part = np.repeat(doc, len(ahead)), np.repeat(part, len(ahead))
                inside = (place >= 0) & (words.first[doc] + place + window <= words.first[doc + 1])
                doc, part, place = doc[inside], part[inside], place[inside]
                begin = words.first[doc] + place
                own = Entries(hash_runs(hashes, begin, begin + window), _ids(batch["doc_id"])[a:b][doc],
                              batch["row"].to_numpy()[a:b][doc], place.astype(np.int32))
                done = _earliest(own.hashes, own.ids, np.ones(len(doc), bool)) < own.ids
                yield from _found(own[done], parts)
                yield from own[~done].deal(part[~done])

    def settle(table: pa.Table) -> pa.Table:
        entries = Entries.gather(table, np.uint64)
        found = _earliest(entries.hashes, entries.ids, np.ones(len(entries.ids), bool)) < entries.ids
        return pa.Table.from_batches(_found(entries[found], parts), schema=ENTRY_SCHEMA)

    def by_document(entries: DataFrame, run, name: str) -> DataFrame:
        """Let hashes meet, and gather the places found in each document."""
        met = scratch.table(entries.groupBy("part").applyInArrow(_unless_found(run), ENTRIES).select("row", "places"), name)
        return met.groupBy("row").agg(F.collect_list("places").alias("found"))

    marked = by_document(texts.mapInArrow(anchors, ENTRIES), meet, "anchors")
    repeats = by_document(texts.join(marked, "row").mapInArrow(extend, ENTRIES), settle, "repeats")

    kept = docs.drop("n_words", "n_removed")
    names = kept.columns
    row, found = free_name("row", docs), free_name("found", docs)

    def cut(batches):
        for batch in batches:
            texts = batch[text_col]
            for a, b in slices(np.diff(text_bytes(texts)[1]) + 1, SLICE_BYTES):
                data, offsets = text_bytes(texts.slice(a, b - a))
                words = split_words(data, offsets)
                doc, first, last = _runs(batch[found].slice(a, b - a))
                change = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(change, words.first[doc] + first, 1)
                np.add.at(change, words.first[doc] + last + window, -1)
                gone = np.cumsum(change)[:-1] > 0
                ends = np.append(words.starts[1:], len(data))
                some = words.first[1:] > words.first[:-1]
                ends[words.first[1:][some] - 1] = offsets[1:][some]
                change = np.zeros(len(data) + 1, np.int8)
                change[words.starts[gone]] += 1
                change[ends[gone]] -= 1
                stay = np.cumsum(change, dtype=np.int8)[:-1] == 0
                left = np.concatenate([[0], np.cumsum(stay)])[offsets]
                cleaned = pa.LargeStringArray.from_buffers(b - a, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[stay]))
                text = pc.if_else(texts.slice(a, b - a).is_valid(), cleaned, None).cast(texts.type)
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
                columns = [text if n == text_col else batch[n].slice(a, b - a) for n in names]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(np.diff(words.first)), pa.array(removed)], [*names, "n_words", "n_removed"])

    repeats = repeats.select(F.col("row").alias(row), F.col("found").alias(found))
    return kept.withColumn(row, key).join(repeats, row, "left").select(*names, found).mapInArrow(
        cut, extended(kept, n_words=LONG, n_removed=LONG))
