import random
import re
from collections import Counter

import pytest

from kaartlaag.llm.spelling import spelling_variants, words_by_document

from .texts import documents, made_up


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    found = {}
    for w, n in words.items():
        others = [x for x in words if abs(len(x) - len(w)) < 2 and near(w, x)]
        form = min(others, key=lambda x: (-words[x], x), default=None)
        found[w] = form if form and words[form] >= 2 * n else None, n, len(others)

    def root(w):
        while found[w][0]:
            w = found[w][0]
        return w

    return {(w, f, root(w), n, k, words.get(f)) for w, (f, n, k) in found.items()}


def made_up_words():
    """Made-up words, many of them one letter apart, with chains of ever more frequent ones, ties and long words."""
    rng = random.Random(7)
    counts = Counter()
    for _ in range(700):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(4, 9)))
        counts[word] += rng.choice([1, 3, 4, 8, 20])
    for i in range(6):
        counts["chain" + "x" * i] = 3 * 2 ** i
    for length in (31, 32, 33, 90, 5000):
        counts["z" * length], counts["z" * (length - 3) + "yzz"] = 3, 9
    return counts


def test_variants_agree_with_comparing_all(spark):
    counts = made_up_words()
    rows = [(w, n - 1, 0) for w, n in counts.items()] + [(w, 1, 1) for w in counts] + [(None, 9, 0)]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n long, key int"))
    assert {tuple(r) for r in got.collect()} == plain(counts)


def test_large_groups_are_compared_in_blocks(spark):
    letters = [chr(c) for c in range(0x100, 0x100 + 400)]
    counts = Counter({"same" + c + "same": 3 + i for i, c in enumerate(letters)})
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == plain(counts)


@pytest.mark.parametrize("least", [1, 5])
def test_words_of_documents(spark, least):
    rows = [*made_up(), (3000, "Ünd DÉJÀ × Straße\nSTRASSE naïve Łódź straße", "s")]
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = {(i, w): n for i, t, _ in rows for w, n in Counter(
        x.translate(upper) for x in re.findall("[A-Za-zÀ-ÿ]+", t or "")).items() if len(w) >= least}
    assert {(r.doc_id, r.word): r.n for r in words_by_document(documents(spark, rows), least_letters=least).collect()} == expected


def test_empty_tables(spark):
    assert words_by_document(documents(spark, [])).count() == 0
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
