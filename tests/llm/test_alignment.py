from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kaartlaag.llm import alignment
from kaartlaag.llm.alignment import align_tokens, piece_count, score_links
from kaartlaag.llm.byte_bpe import byte_characters
from kaartlaag.llm.encoding import tokenizer_file
from kaartlaag.llm.queries import definition

from .texts import documents, made_up

ODD = [(2001, "a  b\n\n c \t", "s"), (2002, " leading", "s"), (2003, "x▁y", "s"), (2004, "</s> <|endoftext|> it's", "s"),
       (2005, "don't… “stop” 12345 naïve", "s"), (2006, " ", "s"), (2007, "Ⅳ\x00ﬁ", "s"), (2008, "x▁y", "s"), (2009, "it's", "s")]


def plain(rows):
    """Each text as a whole, every A token against every B token."""
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    byte = {c: i for i, c in enumerate(byte_characters())}
    found, documents_of = {}, Counter()
    for doc, text, _ in rows:
        tokens = []
        if text:
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            spelled_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
            spelled_b = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                         for i in ids_b]
            if b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
                tokens = [(ids_a, spelled_a), (ids_b, spelled_b)]
        ends = []
        for ids, spelled in tokens:
            at, own = 0, []
            for i, s in zip(ids, spelled):
                own.append((at, at + len(s), i))
                at += len(s)
            ends.append(own)
        (sa, sb) = ends or ([], [])
        shared = sorted({e for _, e, _ in sa} & {e for _, e, _ in sb})
        groups, before = [], 0
        for end in shared:
            groups.append("|".join(",".join(str(i) for s, e, i in side if before <= s and e <= end) for side in (sa, sb)))
            before = end
        j = 0
        links = []
        for s, e, i in sa:
            while j and sb[j - 1][1] > s:
                j -= 1
            while j < len(sb) and sb[j][0] < e:
                if sb[j][1] > s:
                    links.append((i, sb[j][2]))
                j += 1
        found[doc] = len(sa), len(sb), len(groups), links, ";".join(groups)
        documents_of.update(set(links))
    best = defaultdict(int)
    for (i, _), n in documents_of.items():
        best[i] = max(best[i], n)
    return {doc: (na, nb, ng, len(links), text, sum(documents_of[x] == best[x[0]] for x in links), sum(documents_of[x] for x in links))
            for doc, (na, nb, ng, links, text) in found.items()}


@pytest.mark.parametrize("most", [alignment.MOST_PAIRS, 5000])
def test_alignment_agrees_with_whole_texts(spark, scratch, monkeypatch, most):
    monkeypatch.setattr(alignment, "MOST_PAIRS", most)
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    rows = [*made_up(n=60), *ODD]
    align_tokens(documents(spark, rows), definition("byte_bpe_50k.json"), pieces).write.parquet(f"{scratch}/aligned")
    got = score_links(spark.read.parquet(f"{scratch}/aligned"), piece_count(pieces)).collect()
    expected = plain(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) == expected[r.doc_id], r.doc_id


def test_an_empty_table(spark, scratch):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    align_tokens(documents(spark, []), definition("byte_bpe_50k.json"), pieces).write.parquet(f"{scratch}/aligned")
    assert score_links(spark.read.parquet(f"{scratch}/aligned"), piece_count(pieces)).count() == 0
