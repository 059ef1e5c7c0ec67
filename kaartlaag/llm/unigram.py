"""Fit the scores of a unigram vocabulary to a corpus, and count the tokens of texts under it.

The best way to cut a word into pieces is the one with the highest sum of
piece scores.  Its forward scores depend on the characters read so far only,
so all distinct words of a batch go into a trie, and each shared beginning is
scored once; the counts at the words' ends then serve every occurrence.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch
from .schemas import LONG, extended
from .words import slices, split_words, text_bytes

#: Stands for the space before a word.
SPACE = "▁"
#: Bytes of text whose distinct words share a trie.
SLICE_BYTES = 16 << 20


def rank_scores(pieces: list[str]) -> dict[str, float]:
    """Log probabilities by Zipf's law for a vocabulary that lists frequent pieces first."""
    total = math.log(sum(1 / (i + 1) for i in range(len(pieces))))
    return {piece: -math.log(i + 1) - total for i, piece in enumerate(pieces)}


def piece_table(scores: dict[str, float]) -> dict[str, dict]:
    """The vocabulary as nested dicts by last character first; a piece's score stands under the empty string."""
    root: dict = {}
    for piece, score in scores.items():
        node = root
        for c in reversed(piece):
            node = node.setdefault(c, {})
        node[""] = score
    return root


def count_pieces(words: list[str], table: dict, unknown: float) -> np.ndarray:
    """Tokens of each word on its best path; of equally good paths the one whose last piece is longest.

    Words in sorted order walk the trie depth first: the scores along the
    current path are those of all shared beginnings, and only what follows the
    part shared with the word before is new.  A character outside the
    vocabulary is a token with the score ``unknown``.
    """
    result = np.zeros(len(words), np.int64)
    path, best, counts = "", [0.0], [0]
    for i in sorted(range(len(words)), key=words.__getitem__):
        word = words[i]
        shared, most = 0, min(len(word), len(path))
        while shared < most and word[shared] == path[shared]:
            shared += 1
        del best[shared + 1:], counts[shared + 1:]
        for end in range(shared, len(word)):
            top, count = best[end] + unknown, counts[end] + 1
            node, at = table, end
            while at >= 0 and (node := node.get(word[at])) is not None:
                if "" in node and best[at] + node[""] >= top:
                    top, count = best[at] + node[""], counts[at] + 1
                at -= 1
            best.append(top)
            counts.append(count)
        path = word
        result[i] = counts[-1]
    return result


def expected_pieces(words: list[str], times: list[int], table: dict, unknown: float) -> dict[str, float]:
    """How often each piece occurs over all ways to cut the words, each way weighted by its probability."""
    found: dict[str, float] = {}
    for word, n in zip(words, times):
        before = [0.0]  # log probability of each beginning, over all ways to cut it
        last: list[list[tuple[int, float]]] = [[]]  # for each end: where the last piece can begin, and its probability there
        for end in range(len(word)):
            ways = [(end, before[end] + unknown)]
            node, at = table, end
            while at >= 0 and (node := node.get(word[at])) is not None:
                if "" in node:
                    ways.append((at, before[at] + node[""]))
                at -= 1
            top = max(score for _, score in ways)
            shares = [(at, math.exp(score - top)) for at, score in ways]
            total = sum(share for _, share in shares)
            before.append(top + math.log(total))
            last.append([(at, share / total) for at, share in shares])
        reached = [0.0] * len(word) + [float(n)]  # how often a piece ends here
        for end in range(len(word), 0, -1):
            for i, (at, share) in enumerate(last[end]):
                part = reached[end] * share
                reached[at] += part
                if i:  # the first way is the unknown character
                    found[word[at:end]] = found.get(word[at:end], 0.0) + part
    return found


def fit_scores(docs: DataFrame, scores: dict[str, float], rounds: int = 2, text_col: str = "text") -> dict[str, float]:
    """Log probabilities of a vocabulary's pieces in a corpus, by expectation-maximisation from the given scores.

    Every round cuts all distinct words of all texts in every way and counts
    the pieces, as often as a word occurs.  Only the sum for each piece
    comes back, at most as many as the vocabulary has.  Each piece gets a tenth of an
    occurrence on top, so that none becomes impossible; without any words the scores stay as they are.
    """
    text = F.col(text_col).cast("string")
    words = (docs.select(F.explode(F.split(text, r"[ \x09-\x0D]+")).alias("word")).where("word <> ''")
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    words = Scratch(docs.sparkSession, "unigram").table(words, "words")
    # Few bytes, but much work: a fixed number of tasks isn't merged into fewer.
    words = words.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word")
    for _ in range(rounds):
        def pieces(batches, scores=scores):
            table, unknown = piece_table(scores), min(scores.values(), default=0.0) - 10
            for batch in batches:
                found = expected_pieces([SPACE + w for w in batch["word"].to_pylist()], batch["n"].to_pylist(), table, unknown)
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.float64())], ["piece", "n"])

        counts = dict(map(tuple, words.mapInArrow(pieces, "piece string, n double").groupBy("piece").agg(F.sum("n")).collect()))
        if counts:
            total = math.log(sum(counts.values()) + 0.1 * len(scores))
            scores = {piece: math.log(counts.get(piece, 0.0) + 0.1) - total for piece in scores}
    return scores


def count_tokens(docs: DataFrame, scores: dict[str, float], text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``n_words`` to every row; null and texts of white space have 0 of both.

    Words are cut at ASCII white space and get a leading space mark.  Work and
    memory follow the distinct words of a slice of text; nothing is shuffled.
    Existing columns of these names are replaced.
    """
    kept = docs.drop("n_tokens", "n_words")
    names = kept.columns
    text_at = names.index(text_col)
    unknown = min(scores.values(), default=0.0) - 10

    def run(batches):
        table = piece_table(scores)
        for batch in batches:
            for a, b in slices(np.diff(text_bytes(batch.column(text_at))[1]) + 1, SLICE_BYTES):
                part = batch.slice(a, b - a)
                data, offsets = text_bytes(part.column(text_at))
                words = split_words(data, offsets)
                # Words and the gaps between them, as strings over the same bytes.
                edges = np.empty(2 * len(words.starts) + 1, np.int64)
                edges[0:-1:2], edges[1::2], edges[-1] = words.starts, words.ends, len(data)
                found = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data))
                found = found.take(pa.array(np.arange(0, len(edges) - 1, 2))).dictionary_encode()
                counts = count_pieces([SPACE + w for w in found.dictionary.to_pylist()], table, unknown)
                total = np.concatenate([[0], np.cumsum(counts[found.indices.to_numpy()])])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.diff(total[words.first])), pa.array(np.diff(words.first).astype(np.int64))],
                    [*names, "n_tokens", "n_words"])

    return kept.mapInArrow(run, extended(kept, n_tokens=LONG, n_words=LONG))
