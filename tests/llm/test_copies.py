from itertools import combinations

import numpy as np
import pytest

from kaartlaag.llm import near_duplicates as near
from kaartlaag.llm.near_duplicates import BUCKETS, link_sets, near_duplicates
from kaartlaag.llm.repeats import remove_repeats

from .texts import documents, made_up, words_of

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = words_of((text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    label = {d: d for d in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {d: low if x == high else x for d, x in label.items()}
    return {d: (len(sets[d]), label[d], label[d] == d) for d in sets}


def chained():
    """Each text differs from the one before in one word, so the ends of the chain have little in common."""
    words = [f"w{i}" for i in range(90)]
    rows = []
    for i in range(60):
        rows.append((100 - i, " ".join(words), "s"))
        words[i] = f"new{i}"
    return rows


@pytest.mark.parametrize("rows", [made_up(), chained(), []])
def test_near_duplicates_finds_the_components_of_all_links(spark, rows):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(spark, rows)).collect()}
    assert got == components(rows)


def test_repeated_and_null_ids_keep_a_row_each(spark):
    text = "a b c d e f g h"
    got = near_duplicates(documents(spark, [(1, text, "s"), (1, text, "s"), (None, text, "s")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (1, 1, True), (1, 1, True)]


def test_edges_grow_with_the_documents_of_a_group(spark, monkeypatch):
    # Near copies made up for this test: each has one word of its own among 120, at one of 60 places; two chains go through blocks.
    words = [f"w{i}" for i in range(120)]
    rows = [(i * 7 % 601, " ".join([*words[:i % 60], f"own{i}", *words[i % 60 + 1:]]), "s") for i in range(600)]
    rows += [(1000 + i, text, "s") for i, text, _ in chained()]
    monkeypatch.setattr(near, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 1 << 11)
    edges, grouped = [], near.connected_components
    monkeypatch.setattr(near, "connected_components", lambda ids, links: edges.append(links.count()) or grouped(ids, links))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(spark, rows)).collect()}
    assert got == components(rows)
    assert len(edges) == 2 and max(edges) < BUCKETS // near.BAND * len(rows)  # one for each band


def test_similar_sets_with_few_equal_registers_are_linked():
    buckets = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(57)
    one = np.sort((buckets[:, None] + (np.arange(10, 20, dtype=np.uint64) << np.uint64(50))).ravel())
    other = one.copy()
    other[:420:10] -= np.uint64(5 << 50)  # the smallest hashes of 42 buckets
    assert link_sets([one, other], 85).tolist() == [0, 0]


def repeats(rows, window=50):
    words, first = {r[0]: words_of(r[1]) for r in rows}, {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - window + 1):
            first.setdefault(tuple(words[doc][i:i + window]), doc)
    kept = {}
    for doc, own in words.items():
        gone = {j for i in range(len(own) - window + 1) if first[tuple(own[i:i + window])] < doc for j in range(i, i + window)}
        kept[doc] = len(own), len(gone), [w for i, w in enumerate(own) if i not in gone]
    return kept


@pytest.mark.parametrize("rows", [made_up(), chained(), []])
def test_remove_repeats_cuts_exactly_the_repeated_windows(spark, rows):
    result = remove_repeats(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, words_of(r.text)) for r in result} == repeats(rows)
    before = {r[0]: r[1] for r in rows}
    assert all(r.text == before[r.doc_id] for r in result if not r.n_removed)


def test_texts_without_ids_or_under_one_lose_only_their_own_repeats(spark):
    passage, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "pq")
    rows = [(1, passage, "s"), (2, other, "s"), (None, f"a b {passage}", "s"), (None, f"{'x ' * 70}{other} end", "s"),
            (7, f"{passage} c", "s"), (7, f"{other} d", "s"), (7, f"{other} d", "s"), (None, None, "s")]
    table = documents(spark, rows).withColumnsRenamed({"part": "row", "n": "Found"})
    got = remove_repeats(table).collect()
    assert sorted(((r.doc_id, (r.text or "").strip(), r.n_removed) for r in got), key=repr) == sorted([
        (1, passage, 0), (2, other, 0), (None, "a b", 60), (None, ("x " * 70 + "end"), 60), (7, "c", 60), (7, "d", 60), (7, "d", 60),
        (None, "", 0)], key=repr)
    assert got[0].row == "a" and got[0].Found == 1
