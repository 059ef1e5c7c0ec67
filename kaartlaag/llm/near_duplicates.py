"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A sketch (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017) deals a
document's shingle hashes to buckets and keeps of each bucket's smallest hash
only the number of leading zeros and a few bits after them: 16 bits.

1. Documents with the same set are one class; from here on one stands for all.
2. Runs of registers are bands.  Documents that share a band and at least two
   others are neighbours; neighbourhoods form groups.
3. Inside a group, pairs whose estimated similarity comes near the limit are
   compared on their full sets.  Linked documents form components.

Groups are compared in blocks of bounded size.  A block reports one label for
each of its documents, never its pairs, and two blocks report only how those
labels hang together: the edges grow with the documents of a group, not with
their square.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import Scratch
from .words import LOWER, hash_runs, mix, slices, split_words, text_bytes, word_hashes

SHINGLE = 5
BUCKET_BITS, MANTISSA_BITS = 7, 10
BUCKETS = 1 << BUCKET_BITS
#: Registers in a band.  Two sets share none of 32 bands with a probability of 6e-11 at a similarity of 0.85, and 5e-8 at 0.8.
BAND = 4
#: Common bands that make neighbours.  Fewer than 3 have a probability of 3e-8 at a similarity of 0.85, where 17 are
#: expected, and 1.2e-5 at 0.8, where 13 are.
COMMON_BANDS = 3
#: How many standard deviations an estimate may fall short before a pair is left out.  With 128 independent registers
#: that loses a pair with a probability of 4e-9 at a similarity of 0.85, and 1e-9 at 0.8: less than the bands do.
SLACK = 6.5
SLICE_BYTES = 4 << 20
#: Documents of a bucket, and shingles of a group, that are compared at a time with as many others.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1 << 17


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and where each text's begin."""
    data, offsets = text_bytes(texts)
    words = split_words(LOWER[data], offsets)
    hashes = word_hashes(words)
    begins = np.arange(max(0, len(hashes) - SHINGLE + 1))
    windows = hash_runs(hashes, begins, begins + SHINGLE)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE:
            own = np.sort(windows[a:b - SHINGLE + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(hash_runs(hashes[a:b], np.zeros(int(b > a), int), np.full(int(b > a), b - a)))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


#: For an empty register, the registers to borrow from, in order; each row holds every bucket's next choice.
BORROW = (mix(np.arange(64 * BUCKETS, dtype=np.uint64) + np.uint64(1)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64).reshape(64, BUCKETS)


def registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of 16-bit registers for each sorted set; 0 stands for an empty set only.

    An empty register takes over the content of another, so that small sets
    match as often in each register as they are similar.
    """
    result = np.zeros((len(offsets) - 1, BUCKETS), np.uint16)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    cell = owner * BUCKETS + (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else cell
    rest = (hashes[first] << np.uint64(BUCKET_BITS)) >> np.uint64(11)  # 53 bits, which a float holds exactly
    part, exponent = np.frexp(rest.astype(np.float64))
    mantissa = ((part * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64).clip(min=0)
    result.ravel()[cell[first]] = ((53 - exponent) << MANTISSA_BITS) + mantissa + 1
    filled = result.copy()
    row, column = np.nonzero((result == 0) & result.any(axis=1)[:, None])
    for choice in BORROW:
        filled[row, column] = result[row, choice[column]]
        left = filled[row, column] == 0
        row, column = row[left], column[left]
    filled[row, column] = result.max(axis=1)[row]
    return filled


def estimate(matches: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the number of equal registers, less those that are equal by chance.

    Two different minima share zeros and mantissa with a probability of
    0.1699 / 2^mantissa bits, whatever the (similar) sizes of the sets.
    """
    chance = 0.169919487 / (1 << MANTISSA_BITS)
    return (matches / BUCKETS - chance) / (1 - chance)


def _sketches(batches):
    for batch in batches:
        for a, b in slices(np.diff(text_bytes(batch["text"])[1]) + 1, SLICE_BYTES):
            hashes, offsets = shingle_sets(batch["text"].slice(a, b - a))
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)]) for x in (hashes, mix(~hashes))]
            one, two = (np.diff(s[offsets]).view(np.int64) for s in sums)
            bands = registers(hashes, offsets).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(a, b - a), pa.array(np.diff(offsets)), pa.array(one), pa.array(two),
                pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1) * bands.shape[1], pa.int32()), pa.array(bands.ravel()))],
                ["doc_id", "n_shingles", "one", "two", "bands"])


def _labels(near: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each row of a symmetric matrix of links."""
    label = np.arange(len(near))
    near = near | np.eye(len(near), dtype=bool)
    while True:
        new = np.where(near, label[None], len(near)).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _edges(ids: np.ndarray, own: np.ndarray, inner: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    """An edge from each row to its label; of two blocks, only from the rows that stand for others of their block.

    ``inner`` has the labels by links inside the blocks alone, which each block reports when it is compared with itself.
    """
    every = np.arange(len(ids))
    other = (label != every) & ((inner == every) | (own == own[0]).all())
    return pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[label[other]])], ["src", "dst"])


def _neighbours(batches):
    """Edges between documents of a block that share enough bands."""
    for batch in batches:
        for members in batch["members"]:
            rows = members.values
            rows = rows.take(np.argsort(rows.field("doc_id").to_numpy()))
            ids, own = rows.field("doc_id").to_numpy(), rows.field("_own").to_numpy()
            bands = rows.field("bands").flatten().to_numpy().reshape(len(ids), -1)
            common = np.zeros((len(ids), len(ids)), np.uint8)
            for column in bands.T:
                common += column[:, None] == column
            near = common >= COMMON_BANDS
            yield _edges(ids, own, _labels(near & (own[:, None] == own)), _labels(near))


def _links(percent: int):
    def run(batches):
        """Edges between documents of a block whose full sets are similar enough."""
        for batch in batches:
            for members in batch["members"]:
                rows = members.values
                rows = rows.take(np.argsort(rows.field("doc_id").to_numpy()))
                ids, own = rows.field("doc_id").to_numpy(), rows.field("_own").to_numpy()
                sets = [np.frombuffer(x, np.uint64) for x in rows.field("shingles").to_pylist()]
                yield _edges(ids, own, *link_blocks(sets, percent, own))
    return run


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that links lead to; a link is a Jaccard similarity of ``percent`` or more."""
    return link_blocks(sets, percent, np.zeros(len(sets), int))[1]


def link_blocks(sets: list[np.ndarray], percent: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set the first one that links lead to: by links inside its block ``own`` alone, and by all links."""
    size = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    sketch = registers(every, np.concatenate([[0], np.cumsum(size)]))
    _, number, count = np.unique(every, return_inverse=True, return_counts=True)
    # Only shingles that several sets hold can be common; they become bits.
    place = np.cumsum(count > 1) - 1
    shared = count[number] > 1
    owner, bit = np.repeat(np.arange(len(sets)), size)[shared], place[number[shared]]
    bits = np.zeros((len(sets), (place[-1] + 64) // 64 * 8 if len(place) else 8), np.uint8)
    np.bitwise_or.at(bits, (owner, bit // 8), (1 << (bit % 8)).astype(np.uint8))
    bits = bits.view(np.uint64)
    label = np.arange(len(sets))
    limit = percent / 100
    slack = SLACK * np.sqrt(limit * (1 - limit) / np.minimum(size, BUCKETS))

    def link(i: int, rest: np.ndarray) -> None:
        rest = rest[label[rest] != label[i]]
        rest = rest[estimate((sketch[rest] == sketch[i]).sum(axis=1)) >= limit - np.maximum(slack[rest], slack[i])]
        common = np.bitwise_count(bits[rest] & bits[i]).sum(axis=1, dtype=np.int64)
        for j in rest[100 * common >= percent * (size[rest] + size[i] - common)].tolist():
            low, high = sorted((label[i], label[j]))
            label[label == high] = low

    for i in range(len(sets) - 1):
        link(i, i + 1 + np.flatnonzero(own[i + 1:] == own[i]))
    inner = label.copy()
    if (own != own[0]).any():
        for i in range(len(sets) - 1):
            link(i, i + 1 + np.flatnonzero(own[i + 1:] != own[i]))
    return inner, label


def _blocks(rows: DataFrame, key: str, blocks: Column, *fields: str) -> DataFrame:
    """Members of every pair of blocks of a group, in one row; a group of one block is one row."""
    dealt = (rows.withColumn("_blocks", blocks.cast("int")).withColumn("_own", F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    return (dealt.groupBy(key, F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j"))
            .agg(F.collect_list(F.struct("doc_id", "_own", *fields)).alias("members")).where(F.size("members") > 1).select("members"))


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles are similar, directly or through others.

    Returns a row for each document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in its component) and ``kept`` (whether
    the document has that id).  Two documents are linked if 100 times the
    common shingles are at least ``percent`` times all shingles of both; A-Z
    count as lower case.  A text of fewer than five words is one shingle; a
    null text or one without words has none and stays alone, as does a
    document with a null id.  Rows with equal ids count as one document.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = scratch.table(texts.mapInArrow(
        _sketches, "doc_id long, n_shingles long, one long, two long, bands array<long>"), "sketches")

    same = ["n_shingles", "one", "two"]
    classes = scratch.table(
        sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands")), "classes")
    sets = classes.select(F.col("first_id").alias("doc_id"), "n_shingles", "bands")

    banded = sets.select("doc_id", F.posexplode("bands").alias("band", "value")).select("doc_id", F.xxhash64("band", "value").alias("bucket"))
    full = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = banded.join(full, "bucket").join(sets.select("doc_id", "bands"), "doc_id")
    # With powers of two a document has the same companions in buckets of similar size, and so mostly the same label.
    blocks = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.col("n") / BLOCK_DOCUMENTS, F.lit(1)))))
    near = _blocks(crowded, "bucket", blocks, "bands").mapInArrow(_neighbours, "src long, dst long")
    near = scratch.table(near.distinct(), "neighbours")
    ends = near.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(ends, near).select(F.col("id").alias("doc_id"), F.col("component").alias("group"))

    members = groups.join(sets.select("doc_id", "n_shingles"), "doc_id")
    sizes = members.groupBy("group").agg(F.sum("n_shingles").alias("n"))

    def shingled(batches):
        for batch in batches:
            for a, b in slices(np.diff(text_bytes(batch["text"])[1]) + 1, SLICE_BYTES):
                hashes, at = shingle_sets(batch["text"].slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), batch["group"].slice(a, b - a), batch["n"].slice(a, b - a),
                     pa.array([hashes[i:j].tobytes() for i, j in zip(at[:-1], at[1:])], pa.binary())],
                    ["doc_id", "group", "n", "shingles"])

    compared = (texts.join(members.join(sizes, "group").select("doc_id", "group", "n"), "doc_id")
                .select("doc_id", "group", "n", "text").mapInArrow(shingled, "doc_id long, group long, n long, shingles binary"))
    links = scratch.table(_blocks(compared, "group", F.floor(F.col("n") / BLOCK_SHINGLES) + 1, "shingles")
                          .mapInArrow(_links(percent), "src long, dst long").distinct(), "links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    components = connected_components(ends, links).select(F.col("id").alias("first_id"), "component")

    known = classes.join(components, "first_id", "left").select(*same, F.coalesce("component", "first_id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketches.drop("bands").join(known, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
