import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer, models

from kaartlaag.llm import byte_bpe
from kaartlaag.llm.encoding import tokenizer_file
from kaartlaag.llm.packing import pack, sum_of_squares, token_pieces
from kaartlaag.llm.queries import definition, run_byte_bpe
from kaartlaag.llm.token_files import EliasFano, read_tokens, write_tokens
from kaartlaag.llm.unigram import SPACE, count_tokens, fit_scores, rank_scores

from .texts import documents, made_up, words_of


def library_ids(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return [x.ids for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("values", [[], [0], [5_000_000], [0, 0, 0, 7, 7, 900], list(range(0, 90_000, 7)), [3] * 1000 + [10 ** 9]])
def test_elias_fano_keeps_every_value(values):
    kept = EliasFano.of(np.array(values, np.int64))
    assert [kept.select(i) for i in range(len(values))] == values
    if values:
        assert kept.values().tolist() == values


def test_token_files_give_back_the_ids_in_order(spark, scratch):
    rows = made_up()
    write_tokens(documents(spark), f"{scratch}/tokens", definition("byte_bpe_50k.json"), 2)
    got = {r.doc_id: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in read_tokens(spark, f"{scratch}/tokens").collect()}
    ids = dict(zip([r[0] for r in rows], library_ids("byte_bpe_50k.json", [r[1] for r in rows])))
    start, expected = 0, {}
    for doc in sorted(ids):
        own = np.array([*ids[doc], 2], "<u4")
        expected[doc] = start, len(own), zlib.crc32(own.tobytes())
        start += len(own)
    assert got == expected


def test_token_files_of_an_empty_table(spark, scratch):
    write_tokens(documents(spark, []), f"{scratch}/tokens", definition("byte_bpe_50k.json"), 2)
    assert read_tokens(spark, f"{scratch}/tokens").count() == 0


def test_byte_bpe_agrees_with_tiktoken_and_decodes(spark):
    tokens = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(documents(spark), tokens), tokens).collect():
        text = row.text or ""
        assert row.ids == reference.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode() and row.decoded == text
        assert row.ids_at == reference.decode_with_offsets(row.ids)[1]


def test_a_cut_character_is_replaced(spark):
    tokens = [bytes([b]) for b in range(256)]
    ids = spark.createDataFrame([(list("é".encode()),), (list("aé".encode())[:-1],), (None,), ([],)], "ids array<int>")
    assert [r.decoded for r in byte_bpe.decode(ids, tokens).collect()] == ["é", "a�", None, ""]


def test_byte_bpe_of_a_table_has_a_checksum_of_places(spark, scratch):
    documents(spark).write.parquet(f"{scratch}/documents.parquet")
    encoded = byte_bpe.encode(documents(spark), byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))).collect()
    expected = {r.doc_id: hashlib.sha256(" ".join(map(str, r.ids_at)).encode()).hexdigest() for r in encoded}
    assert {r.doc_id: r.ids_at_sha256 for r in run_byte_bpe(spark, scratch).collect()} == expected


def test_packing_places_every_token_once(spark):
    capacity = 256
    pieces = token_pieces(documents(spark), definition("word_bpe_49k.json"), 1, capacity)
    packed = pack(pieces, capacity).collect()
    rows = made_up()
    ids = dict(zip([r[0] for r in rows], library_ids("word_bpe_49k.json", [r[1] for r in rows])))
    by_doc, by_sequence = {}, {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(by_doc.setdefault(r.doc_id, []))
        by_doc[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert by_doc == {d: [*x, 1] for d, x in ids.items()}
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_sum_of_squares_fills_sequences():
    lengths = np.random.default_rng(5).integers(1, 700, 5000)
    sequence, _ = sum_of_squares(lengths, 1000)
    assert np.bincount(sequence, lengths).max() <= 1000
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 1000


def test_token_counts_agree_with_a_unigram_model(spark):
    scores = rank_scores([SPACE, *"abcdeé", SPACE + "a", "ab", "abc", "cd", "de", "éa", SPACE + "cab", "bcde", "on", "lo", "ng"])
    model = Tokenizer(models.Unigram([("<unk>", 0.0), *scores.items()], 0, False))
    known = set("".join(scores))
    for row in count_tokens(documents(spark), scores).collect():
        words = words_of(row.text)
        assert row.n_words == len(words)
        if all(set(w) <= known for w in words):  # the library joins unknown characters into one token
            assert row.n_tokens == sum(len(model.encode(SPACE + w).ids) for w in words)


def test_scores_agree_with_trying_every_way_to_cut(spark):
    texts = ["abab ba", "ab\tabcab  b", None, "", "a?b abab"]
    first = rank_scores([SPACE, "a", "b", "ab", SPACE + "a", "ba", "never", "c"])
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")

    def cuts(word):
        if not word:
            yield []
        for k in range(1, len(word) + 1):
            yield from ([word[:k], *rest] for rest in cuts(word[k:]))

    expected = first
    for _ in range(2):
        counts, unknown = Counter(), min(expected.values()) - 10
        for word in (SPACE + w for t in texts for w in words_of(t)):
            # A single character may also be read as unknown, beside its own piece.
            ways = []
            for cut in cuts(word):
                options = [[]]
                for piece in cut:
                    own = [(piece, expected[p]) for p in [piece] if p in expected] + [(None, unknown)] * (len(piece) == 1)
                    options = [[*o, x] for o in options for x in own]
                ways += options
            weights = [math.exp(sum(score for _, score in way)) for way in ways]
            for way, weight in zip(ways, weights):
                for piece, _ in way:
                    if piece:
                        counts[piece] += weight / sum(weights)
        total = sum(counts.values()) + 0.1 * len(expected)
        expected = {p: math.log((counts[p] + 0.1) / total) for p in expected}
    assert fit_scores(docs, first, rounds=2) == {p: pytest.approx(x) for p, x in expected.items()}
    assert fit_scores(docs.where("false"), first) == first
