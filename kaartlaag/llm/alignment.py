"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes without gaps.  Where a token of each ends in
the same place, a group ends; inside a group every pair of tokens that share a
byte is a link.  How many documents link a pair of ids tells which tokens of
one vocabulary stand for those of the other, for instance to carry embeddings
or probabilities over.

No token of either vocabulary reaches over a space behind a printable
character.  So texts fall into chunks there, and each distinct chunk is
encoded and aligned once for all its occurrences in a worker.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch
from .byte_bpe import byte_characters
from .encoding import PLAIN, worker_store
from .repeats import planes, unplane
from .schemas import BYTES, LONG, TEXT, extended
from .words import slices, text_bytes

SLICE_BYTES = 2 << 20
#: Bytes of chunks and their groups that a worker remembers; beyond that it begins anew.
MOST_BYTES = 48 << 20
#: Pairs whose counts are looked up at a time: 12 bytes each in every worker.
MOST_PAIRS = 4_000_000

#: How SentencePiece writes a space.
SPACE = "▁"


def _ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, as many as its length, all in a row."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + length, length)


def _ends(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


@dataclass
class Vocabulary:
    """The bytes of every token, in a row."""

    data: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(np.frombuffer(b"".join(tokens), np.uint8), _ends([len(t) for t in tokens]))

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        return self.ends[ids + 1] - self.ends[ids]

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[_ranges(self.ends[ids], self.sizes(ids))]


def byte_level_vocabulary(tokenizer) -> Vocabulary:
    """Token bytes of a byte-level vocabulary of the tokenizers library."""
    byte = {c: b for b, c in enumerate(byte_characters())}
    names = {i: s for s, i in tokenizer.get_vocab(with_added_tokens=False).items()}
    return Vocabulary.of([bytes(byte[c] for c in names.get(i, "")) for i in range(max(names) + 1)])


def piece_vocabulary(model) -> Vocabulary:
    """Token bytes of a SentencePiece vocabulary; control pieces have none."""
    def spelled(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:-1], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ").encode()

    return Vocabulary.of([spelled(i) for i in range(model.get_piece_size())])


def piece_count(pieces: bytes) -> int:
    """The size of a SentencePiece vocabulary."""
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_proto=pieces).get_piece_size()


def coalesce(begin_a: np.ndarray, end_a: np.ndarray, begin_b: np.ndarray, end_b: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """Merge the byte ranges of two token sequences into groups.

    Returns the tokens in order of begin, A before B (B's numbers follow A's),
    and the group of each of them.  A group ends where the next token begins at
    or after the furthest end so far.
    """
    begin, end = np.concatenate([begin_a, begin_b]), np.concatenate([end_a, end_b])
    order = np.lexsort((np.arange(len(begin)), begin))
    furthest = np.maximum.accumulate(end[order])
    group = np.cumsum(np.concatenate([np.zeros(min(1, len(order)), np.int64), begin[order][1:] >= furthest[:-1]]))
    return order, group


def overlaps(begin_a: np.ndarray, end_a: np.ndarray, begin_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an A and a B token that share a byte; both sequences are in order and without gaps."""
    first = np.searchsorted(end_b, begin_a, side="right")
    n = np.searchsorted(begin_b, end_a, side="left") - first
    return np.repeat(np.arange(len(begin_a)), n), _ranges(first, n)


@dataclass
class Aligner:
    """Encodes and aligns distinct chunks, and remembers them: one row each in the arrays below."""

    definition: str
    pieces: bytes
    seen: pa.Array = field(default_factory=lambda: pa.array([], pa.large_string()))
    #: Numbers of A tokens, B tokens and groups; all -1 where a tokenizer doesn't give the text back.
    sizes: np.ndarray = field(default_factory=lambda: np.zeros((0, 3), np.int64))
    groups: list[str] = field(default_factory=list)
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    pair_ends: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))

    def __post_init__(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share out the cores
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_str(self.definition)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=self.pieces)
        self.bytes_a, self.bytes_b = byte_level_vocabulary(self.a), piece_vocabulary(self.b)

    @staticmethod
    def of_worker(definition: str, pieces: bytes) -> Aligner:
        """The worker's aligner, shared by its tasks."""
        store, key = worker_store(), ("aligner", hash(definition), hash(pieces))
        if key not in store:
            store[key] = Aligner(definition, pieces)
        return store[key]

    @property
    def width(self) -> int:
        """Pairs are numbered A id * width + B id."""
        return len(self.bytes_b.ends) - 1

    def numbers(self, chunks: pa.Array) -> np.ndarray:
        """Places of distinct chunks in the memory, after adding those that are new."""
        if self.seen.nbytes + self.pairs.nbytes + 100 * len(self.groups) > MOST_BYTES:
            self.seen, self.sizes, self.groups = self.seen[:0], self.sizes[:0], []
            self.pairs, self.pair_ends = self.pairs[:0], self.pair_ends[:1]
        place = pc.index_in(chunks, value_set=self.seen).fill_null(-1).to_numpy().astype(np.int64)
        unknown = place < 0
        if unknown.any():
            new = chunks.filter(pa.array(unknown))
            place[unknown] = len(self.seen) + np.arange(len(new))
            sizes, pairs, pair_ends = self._align(new)
            self.seen = pa.concat_arrays([self.seen, new])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.pairs = np.concatenate([self.pairs, pairs])
            self.pair_ends = np.concatenate([self.pair_ends, self.pair_ends[-1] + pair_ends[1:]])
        return place

    def _align(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Align all chunks in one go, as if they were one text: each begins where the one before ends."""
        texts = chunks.to_pylist()
        data, at = text_bytes(chunks)
        encoded_a = [x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        encoded_b = self.b.encode([t[1:] for t in texts], num_threads=1)  # it puts the space back
        sides, whole = [], np.ones(len(texts), bool)
        for encoded, vocabulary in ((encoded_a, self.bytes_a), (encoded_b, self.bytes_b)):
            count = np.fromiter(map(len, encoded), np.int64, len(encoded))
            ids = np.fromiter((i for x in encoded for i in x), np.int64, count.sum())
            owner = np.repeat(np.arange(len(texts)), count)
            size = np.bincount(owner, vocabulary.sizes(ids), minlength=len(texts)).astype(np.int64)
            fits = size == np.diff(at)
            same = vocabulary.spell(ids[fits[owner]]) == data[_ranges(at[:-1][fits], size[fits])]
            whole[~fits] = False
            whole[np.repeat(np.flatnonzero(fits), size[fits])[~same]] = False
            sides.append((ids, owner, vocabulary))
        kept = []
        for ids, owner, vocabulary in sides:
            ids, owner = ids[whole[owner]], owner[whole[owner]]
            ends = _ends(vocabulary.sizes(ids))
            kept.append((ids, owner, ends[:-1], ends[1:]))
        (a, owner_a, begin_a, end_a), (b, owner_b, begin_b, end_b) = kept

        order, group = coalesce(begin_a, end_a, begin_b, end_b)
        owner = np.concatenate([owner_a, owner_b])[order]
        last = np.concatenate([group[1:] != group[:-1], np.ones(min(1, len(group)), bool)])
        sizes = np.column_stack([np.bincount(x, minlength=len(texts)) for x in (owner_a, owner_b, owner[last])])
        sizes[~whole] = -1
        self.groups += self._written(np.concatenate([a, b])[order], order >= len(a), group, owner, len(texts))

        i, j = overlaps(begin_a, end_a, begin_b, end_b)
        return sizes, a[i] * self.width + b[j], _ends(np.bincount(owner_a[i], minlength=len(texts)))

    @staticmethod
    def _written(ids: np.ndarray, of_b: np.ndarray, group: np.ndarray, owner: np.ndarray, n: int) -> list[str]:
        """Groups as ``a1,a2|b1;a3|b2,b3``, for each of n chunks."""
        order = np.lexsort((np.arange(len(ids)), of_b, group))
        ids, of_b, group = ids[order], of_b[order], group[order]
        mark = np.full(len(ids), 2)  # what follows an id: a comma, the change to B, or the end of the group
        mark[:-1][group[1:] == group[:-1]] = 0
        mark[:-1][(group[1:] == group[:-1]) & (of_b[1:] != of_b[:-1])] = 1
        marks = np.array([",", "|", ";"], object)[mark].tolist()
        flat = [str(i) + m for i, m in zip(ids.tolist(), marks)]
        ends = _ends(np.bincount(owner, minlength=n)).tolist()
        return ["".join(flat[a:b])[:-1] for a, b in zip(ends[:-1], ends[1:])]


def _chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The chunks of all texts, each text with a space before it, and where each text's begin; null and empty texts have none."""
    some = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False)
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    data, offsets = text_bytes(pc.if_else(some, pc.binary_join_element_wise(nothing, texts, space), None))
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = (data[1:] == 0x20) & PLAIN[data[:-1]]
    cuts[offsets[1:] - 1] = False  # a last space alone would be no text to SentencePiece
    cuts[offsets] = True
    starts = np.flatnonzero(cuts[:-1])
    chunks = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data))
    return chunks.dictionary_encode(), np.searchsorted(starts, offsets)


def _distinct_pairs(rows: np.ndarray, chunk: np.ndarray, aligner: Aligner) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row its distinct pairs in ascending order, and how often it has each of them."""
    def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
        return keys[first], np.add.reduceat(times[order], first) if len(first) else times

    keys, times = summed(rows << 32 | chunk, np.ones(len(rows), np.int64))
    rows, chunk = keys >> 32, keys & 0xFFFFFFFF
    begin, n = aligner.pair_ends[chunk], aligner.pair_ends[chunk + 1] - aligner.pair_ends[chunk]
    known, number = np.unique(aligner.pairs, return_inverse=True)
    keys, times = summed(np.repeat(rows, n) << 32 | number[_ranges(begin, n)], np.repeat(times, n))
    return keys >> 32, known[keys & 0xFFFFFFFF], times


def align_tokens(docs: DataFrame, definition: str, pieces: bytes, text_col: str = "text") -> DataFrame:
    """Encode every text with two tokenizers and align their tokens.

    A is a byte-level tokenizer in the JSON form of the tokenizers library, B a
    SentencePiece model that puts a space before a text; A reads that space too.
    Adds

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups, and pairs that share a byte;
    - ``groups``: the ids of all groups as ``a1,a2|b1;a3|b2,b3``;
    - ``pairs``, ``times``: the distinct linked pairs of ids and how often each occurs, packed for ``score_links``.

    A null or empty text has no tokens.  Neither has one that a tokenizer
    doesn't give back byte for byte, for instance because it holds the
    character that SentencePiece writes for a space.  Special tokens are
    ordinary text.  Existing columns of these names are replaced.
    """
    added = {"n_a": LONG, "n_b": LONG, "n_groups": LONG, "n_links": LONG, "groups": TEXT, "pairs": BYTES, "times": BYTES}
    kept = docs.drop(*added)
    names = kept.columns
    text_at = names.index(text_col)

    def run(batches):
        aligner = Aligner.of_worker(definition, pieces)
        for batch in batches:
            for a, b in slices(np.diff(text_bytes(batch.column(text_at))[1]) + 1, SLICE_BYTES):
                part = batch.slice(a, b - a)
                chunks, first = _chunks(part.column(text_at).cast(pa.large_string()))
                chunk = aligner.numbers(chunks.dictionary)[chunks.indices.to_numpy()]
                row = np.repeat(np.arange(b - a), np.diff(first))
                whole = np.bincount(row, aligner.sizes[chunk, 0] < 0, minlength=b - a) == 0
                fine = whole[row]
                counts = [np.bincount(row[fine], x[fine], minlength=b - a).astype(np.int64) for x in (
                    *aligner.sizes[chunk].T, np.diff(aligner.pair_ends)[chunk])]
                places = chunk.tolist()
                groups = [";".join([aligner.groups[k] for k in places[i:j]]) if ok else ""
                          for i, j, ok in zip(first[:-1].tolist(), first[1:].tolist(), whole.tolist())]
                owner, pairs, times = _distinct_pairs(row[fine], chunk[fine], aligner)
                cuts = np.searchsorted(owner, np.arange(b - a + 1)).tolist()
                steps = pairs.copy()
                steps[1:] -= pairs[:-1]
                for i in cuts[:-1]:
                    if i < len(pairs):
                        steps[i] = pairs[i]
                packed = [[planes(x[i:j].astype(np.uint32)) for i, j in zip(cuts[:-1], cuts[1:])] for x in (steps, times)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *map(pa.array, counts), pa.array(groups, pa.string()), *(pa.array(x, pa.binary()) for x in packed)],
                    [*names, *added])

    return kept.mapInArrow(run, extended(kept, **added))


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, pair and number of occurrences, for all rows of a batch."""
    pairs = [np.cumsum(unplane(x, np.uint32), dtype=np.int64) for x in batch["pairs"].to_pylist()]
    times = [unplane(x, np.uint32).astype(np.int64) for x in batch["times"].to_pylist()]
    none = [np.zeros(0, np.int64)]
    return np.repeat(np.arange(len(pairs)), [len(p) for p in pairs]), np.concatenate(none + pairs), np.concatenate(none + times)


def _documents_by_pair(batches) -> Iterator[pa.RecordBatch]:
    held, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for i in range(0, len(batch), 512):
            own, n = np.unique(_unpacked(batch.slice(i, 512))[1], return_counts=True)
            held, place = np.unique(np.concatenate([held, own]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), minlength=len(held)).astype(np.int64)
            if len(held) > MOST_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], ["pair", "documents"])
                held, counts = held[:0], counts[:0]
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], ["pair", "documents"])


def score_links(aligned: DataFrame, width: int) -> DataFrame:
    """Add to aligned texts how common their links are; ``pairs`` and ``times`` are left out.

    A pair's count is the number of rows that hold it linked.  Adds
    ``count_sum``, the counts summed over all links, and ``n_best``, the links
    whose count is the highest of their A id.  ``width`` is the size of B's
    vocabulary.  ``aligned`` is read several times, so it should be a written table.

    The counts are looked up in tables of at most ``MOST_PAIRS`` pairs.  There
    are as many rounds as that takes; two vocabularies bound their number,
    however large the corpus.
    """
    scratch = Scratch(aligned.sparkSession, "links")
    counts = aligned.select("pairs", "times").mapInArrow(_documents_by_pair, "pair long, documents long")
    counts = counts.groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn("a", F.floor(F.col("pair") / width))
    counts = scratch.table(counts, "counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    counts = counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    rounds = counts.count() // MOST_PAIRS + 1
    counts = scratch.table(counts.withColumn("round", F.pmod(F.xxhash64("pair"), F.lit(rounds))), "scored")

    scored = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for i in range(rounds):
        own = counts.where(F.col("round") == i).select("pair", "documents", "best").toArrow().sort_by("pair")
        known, documents, best = own["pair"].to_numpy(), own["documents"].to_numpy(), own["best"].to_numpy()
        scored = _looked_up(scored, known, documents, best)
        if i < rounds - 1:
            scored = scratch.table(scored, f"round{i}")
    return scored.drop("pairs", "times")


def _looked_up(scored: DataFrame, known: np.ndarray, documents: np.ndarray, best: np.ndarray) -> DataFrame:
    """Add what one table of counts has to ``n_best`` and ``count_sum``."""
    names = scored.columns

    def run(batches):
        for whole in batches:
            for i in range(0, len(whole), 512):
                batch = whole.slice(i, 512)
                row, pairs, times = _unpacked(batch)
                at = np.searchsorted(known, pairs).clip(max=max(len(known) - 1, 0))
                hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                at, row, times = at[hit], row[hit], times[hit]
                more = {"n_best": times * best[at], "count_sum": times * documents[at]}
                columns = {name: batch[name] for name in names}
                for name, value in more.items():
                    total = np.zeros(len(batch), np.int64)
                    np.add.at(total, row, value)
                    columns[name] = pa.array(batch[name].to_numpy() + total)
                yield pa.RecordBatch.from_pydict(columns)

    return scored.mapInArrow(run, scored.schema)
