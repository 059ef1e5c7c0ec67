"""Group words that are spelled almost alike: each word with the more common one it may stand for.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Then they share a beginning and an end that leave out one letter
of the longer one.  So words meet by everything but a window of two letters:
no group is larger than the number of one- and two-letter strings.

Inside a group words are compared densely.  They are the rows of two padded
matrices, one aligned left and one aligned right; common beginnings and ends
of a block of rows with another come of one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import Scratch
from .encoding import LETTERS
from .words import LOWER, code_points, slices, split_words, text_bytes

SLICE_BYTES = 4 << 20
#: Rows of a block, and letters in it.
BLOCK, BLOCK_LETTERS = 128, 1 << 12
#: Letters in a window, and the most windows of a word: those of longer words are wider.
WINDOW, WINDOWS = 2, 16


def words_by_document(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_letters: int = 1) -> DataFrame:
    """The distinct words of every text and how often each occurs there: ``doc_id, word, n``.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are put into lower
    case.  Those of fewer than ``least_letters`` are left out.  A null text has
    no words; repeated rows have rows of their own.
    """
    def run(batches):
        for batch in batches:
            for a, b in slices(np.diff(text_bytes(batch["text"])[1]) + 1, SLICE_BYTES):
                data, offsets = text_bytes(batch["text"].slice(a, b - a))
                accented = data == 0xC3
                solid = LETTERS[data] | accented
                solid[1:] |= accented[:-1]
                words = split_words(LOWER[data], offsets, solid)
                row = np.repeat(np.arange(b - a), np.diff(words.first))
                letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                long = letters[words.ends] - letters[words.starts] >= least_letters
                edges = np.column_stack([words.starts[long], words.ends[long]]).ravel()
                found = pa.LargeStringArray.from_buffers(  # words and the gaps between them
                    len(edges), pa.py_buffer(np.append(edges, len(data)).astype(np.int64)), pa.py_buffer(words.data))
                found = found.take(pa.array(np.arange(0, len(edges), 2))).dictionary_encode()
                keys, n = np.unique(row[long] << 32 | found.indices.to_numpy(), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a).take(pa.array(keys >> 32)),
                     found.dictionary.take(pa.array(keys & 0xFFFFFFFF)).cast(pa.string()), pa.array(n)], ["doc_id", "word", "n"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, word string, n long"))


def _meeting_places(word: Column) -> Column:
    """Keys that a word shares with each near one, for pairs whose longer word is as long as this one or longer by one.

    A key stands for a window: it hashes the letters before and behind it.
    """
    def places(longer: Column) -> Column:
        width = F.greatest(F.lit(WINDOW), F.ceil(longer / WINDOWS).cast("int"))
        return F.transform(F.sequence(F.lit(0), longer - 1, width), lambda at: F.struct(
            longer.alias("longer"), at.alias("at"), width.alias("width"),
            F.xxhash64(longer, at, F.substring(word, F.lit(1), at),
                       F.right(word, F.greatest(longer - at - width, F.lit(0)))).alias("key")))

    return F.concat(places(F.length(word)), places(F.length(word) + 1))


def _matrices(code: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of some words, aligned left and aligned right from the end backwards, with -1 behind them."""
    step = np.arange(length.max() + 1)
    inside = step < length[:, None]
    left = np.where(inside, code[np.where(inside, begin[:, None] + step, 0)], -1)
    return left, np.where(inside, code[np.where(inside, (begin + length)[:, None] - 1 - step, 0)], -1)


def _common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each row of one matrix and each of the other, the number of equal letters at the beginning."""
    width = min(one.shape[1], other.shape[1])
    apart = one[:, None, :width] != other[None, :, :width]
    apart[:, :, -1] = True  # nothing but padding stands there
    return apart.argmax(axis=2)


def compare(words: pa.Array, counts: np.ndarray, group: np.ndarray, longer: np.ndarray, at: np.ndarray, width: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of near words in its group, and the row of the most frequent one (-1: none).

    Rows of a group lie together.  A pair counts only in the window that holds
    its first difference, so it counts once over all groups.
    """
    data, offsets = text_bytes(words)
    code, first = code_points(data, offsets)
    begin, length = first[:-1], np.diff(first)
    order = np.argsort(np.argsort(np.array(words.to_pylist(), object), kind="stable"), kind="stable")
    value = counts * len(counts) + (len(counts) - 1 - order)  # of equally frequent words the first in order
    near, best = np.zeros(len(counts), np.int64), np.full(len(counts), -1, np.int64)

    def block(i: np.ndarray, j: np.ndarray) -> None:
        (left_i, right_i), (left_j, right_j) = (_matrices(code, begin[x], length[x]) for x in (i, j))
        most, least = np.maximum(length[i][:, None], length[j]), np.minimum(length[i][:, None], length[j])
        before = np.minimum(_common(left_i, left_j), least)
        hit = ((before + np.minimum(_common(right_i, right_j), least) >= most - 1) & (before < most) & (most == longer[i][:, None])
               & (group[i][:, None] == group[j]) & (before >= at[i][:, None]) & (before < (at + width)[i][:, None]))
        near[i] += hit.sum(axis=1)
        values = np.where(hit, value[j], -1)
        top = values.argmax(axis=1)
        found = values[np.arange(len(i)), top]
        better = found > np.where(best[i] >= 0, value[best[i]], -1)
        best[i[better]] = j[top[better]]

    cuts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])) if len(group) else np.zeros(1, int)
    size = np.diff(cuts)
    for a, b in slices(size * np.maximum(longer[cuts[:-1]], BLOCK_LETTERS // BLOCK), BLOCK_LETTERS):
        rows = np.arange(cuts[a], cuts[b])
        parts = [rows[k:k + BLOCK] for k in range(0, len(rows), BLOCK)]
        for i in parts:
            for j in parts:
                block(i, j)
    return near, best


def _near_words(batches) -> Iterator[pa.RecordBatch]:
    """Compare the words of whole groups; the last group of a batch waits for the next batch."""
    def compared(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        key, longer, at, width, n = (table[c].to_numpy() for c in ("key", "longer", "at", "width", "n"))
        group = np.cumsum(np.concatenate([np.zeros(min(1, len(key)), np.int64), key[1:] != key[:-1]]))
        some = np.flatnonzero(np.bincount(group)[group] > 1) if len(group) else group
        words = table["word"].combine_chunks().take(pa.array(some))
        near, best = compare(words, n[some], group[some], longer[some], at[some], width[some])
        hit = np.flatnonzero(near)
        return pa.RecordBatch.from_arrays(
            [words.take(pa.array(hit)), pa.array(near[hit]), words.take(pa.array(best[hit])), pa.array(n[some][best[hit]])],
            ["word", "n_near", "form", "form_n"])

    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        key = held["key"].to_numpy()
        last = len(key) - int((key[::-1] != key[-1]).argmax()) if len(key) and key[0] != key[-1] else 0
        if last:
            yield compared(held.slice(0, last))
            held = held.slice(last)
    if held is not None:
        yield compared(held)


def spelling_variants(counts: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Find for every word the more common one that it may be a misspelling of.

    ``counts`` has ``word`` and ``n``; rows of a word are added up.  Words of
    fewer than ``least_letters`` or with fewer than ``least_count``
    occurrences are left out, as are null words.  Returns a row for each word:

    - ``n``: its occurrences; ``n_near``: the number of words one letter away;
    - ``form``, ``form_n``: the most frequent of these (of equals the first in
      code-point order), if it is at least ``ratio`` times as frequent, else null;
    - ``root``: the word at the end of the chain of forms, else the word itself.
    """
    scratch = Scratch(counts.sparkSession, "spelling")
    words = (counts.where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least_count))
    words = scratch.table(words, "words")
    met = (words.select("word", "n", F.inline(_meeting_places(F.col("word")))).repartition("key")
           .sortWithinPartitions("longer", "key"))
    found = (met.mapInArrow(_near_words, "word string, n_near long, form string, form_n long").groupBy("word")
             .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")))
    found = scratch.table(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best")["less"] >= ratio * F.col("n"), F.struct(
            F.col("best")["form"].alias("form"), (-F.col("best")["less"]).alias("form_n"))).alias("better")), "found")

    # Each round doubles the steps that have been followed; a chain is short, as its words grow more frequent.
    roots = found.where("better is not null").select("word", F.col("better")["form"].alias("root"))
    roots, i, longer = scratch.table(roots, "roots"), 0, True
    while longer:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = scratch.table(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), f"roots{i}")
        longer, roots, i = bool(further.where("moved").limit(1).count()), further.drop("moved"), i + 1
    return found.join(roots, "word", "left").select(
        "word", F.col("better")["form"].alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.col("better")["form_n"].alias("form_n"))
