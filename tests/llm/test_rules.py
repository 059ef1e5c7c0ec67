from collections import Counter
from fnmatch import fnmatchcase

import numpy as np
import pytest

from kaartlaag.llm.dialogue import ROTATED_DIALOGUES_SQL, rotate_perspectives
from kaartlaag.llm.line_rules import MEASURES, SYMBOLS, apply_line_rules
from kaartlaag.llm.url_rules import Automaton, SiteRule, judge_urls
from kaartlaag.llm.vector_search import top_inner_products
from tests.oracle import rows_of

from .texts import documents, made_up, words_of


def measured(text):
    text, words = text or "", words_of(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if words_of(x)]
    return len(words), sum(map(len, words)), sum(c in SYMBOLS for c in text), len(lines) - len(set(lines)), len(covered)


def test_measures_agree_with_a_plain_count(spark):
    rows = [*made_up(), (6, "a b c d e\na b c d e\n# x\n# x\n", "s0")]
    got = {r.doc_id: tuple(r[m] for m in MEASURES) for r in apply_line_rules(documents(spark, rows)).collect()}
    assert got == {r[0]: measured(r[1]) for r in rows}


def test_places_in_long_texts_leave_hashes_whole(spark):
    long = " ".join(map(str, range(4_500_000)))  # some shortened hashes are equal by chance
    got = apply_line_rules(documents(spark, [(1, f"{long} a b c d e - a b c d e", "s")])).first()
    assert (got.n_words, got.n_repeat_words) == (4_500_011, 10)


def test_lines_that_a_source_repeats_go_and_copies_do_not_count(spark):
    body = "w{0}a w{0}b w{0}c w{0}d w{0}e w{0}f w{0}g w{0}h w{0}i w{0}j w{0}k"
    letters = "abcdefghijklmnopqrst"
    rows = [(i, body.format(c) + "\nRead  more 12", "s") for i, c in enumerate(letters)]
    rows += [(100 + i, "just these words stand in every copy of a text that many have taken over", "s") for i in range(20)]
    rows += [(200 + i, f"z{c}\nread more 99", "s") for i, c in enumerate(letters)]
    got = {r.doc_id: r for r in apply_line_rules(documents(spark, rows)).collect()}
    assert all(got[i].kept and got[i].cleaned == body.format(c) for i, c in enumerate(letters))
    assert all(got[100 + i].kept and got[100 + i].words_left == 15 for i in range(20))
    assert not any(got[200 + i].kept for i in range(20))


def test_each_text_of_a_group_of_near_copies_counts(spark):
    letters = "abcdefghijklmnopqrst"
    own = {i: " ".join(f"{c}{x}" for x in letters) for i, c in enumerate(letters)}
    shared = "\n".join(f"all of them say {c}" for c in letters)
    got = {r.doc_id: r for r in apply_line_rules(documents(spark, [(i, f"{shared}\n{x}", "s") for i, x in own.items()])).collect()}
    assert {i: r.cleaned for i, r in got.items()} == own


@pytest.mark.parametrize("same", [None, 7])
def test_texts_under_one_id_lose_only_their_own_lines(spark, same):
    letters = "abcdefghijklmnopqrst"
    own = [" ".join(f"{c}{x}" for x in letters) for c in letters]
    rows = [(same, f"read more\n{x}" if i < 15 else f"{x}\nthe end {x[0]}", "s") for i, x in enumerate(own)]
    got = apply_line_rules(documents(spark, [*rows, rows[0]])).collect()
    assert all(r.kept for r in got)
    assert sorted(r.cleaned for r in got) == sorted([own[0], *own[:15], *(r[1] for r in rows[15:])])


def test_automaton_agrees_with_fnmatch():
    rng = np.random.default_rng(4)
    patterns = ["".join(rng.choice(list("ab*?."), rng.integers(0, 12))) for _ in range(60)]
    texts = ["".join(rng.choice(list("ab."), rng.integers(0, 14))) for _ in range(500)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    found = Automaton([p.encode() for p in patterns]).matches(data, np.cumsum([0, *map(len, texts)]))
    assert found.tolist() == [[fnmatchcase(t, p) for p in patterns] for t in texts]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://A.Example.COM/en/1?x#y", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://x.org/a.example.com/en/", "x.org", "/a.example.com/en/", None, "allow"),
    ("http://example.com?q", "example.com", "", None, "allow"), ("http://casino.org", "casino.org", "", None, "block"),
    ("no scheme", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ("http://é.com/" + "long/" * 5000, "é.com", "/" + "long/" * 5000, "com/", "allow")])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    rules = [SiteRule("com", "/", "allow"), SiteRule("example.com", "/en/", "block"), SiteRule("www.example.com", "/en/", "allow")]
    row = judge_urls(spark.createDataFrame([(url, "old")], "url string, rule string"), rules).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_dialogues_from_every_perspective(spark, duck_conversations):
    turns, expected = duck_conversations
    got = rotate_perspectives(turns)
    assert rows_of(got) == expected(ROTATED_DIALOGUES_SQL)
    masked = got.where("masked and name is null").selectExpr("substr(text, mask_start + 1, mask_length) as said").first()
    assert masked.said.endswith("<|im_end|>")


@pytest.fixture()
def duck_conversations(spark):
    import duckdb
    # A made-up dialogue of three speakers, with a null speaker, a null text, a repeated turn and a null conversation.
    rows = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "hello\nthere"), (1, 3, None, "?"), (1, 4, "cy", None),
            (1, 4, "cy", None), (2, 0, "system", "alone"), (None, 0, "ann", ""), (None, None, "bob", "x")]

    def expected(sql):
        con = duckdb.connect()
        con.execute("CREATE TABLE conversations (conv_id BIGINT, turn BIGINT, role VARCHAR, text VARCHAR)")
        con.executemany("INSERT INTO conversations VALUES (?, ?, ?, ?)", rows)
        return sorted(con.execute(sql).fetchall(), key=repr)

    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), expected


def test_search_agrees_with_comparing_all(spark):
    rng = np.random.default_rng(6)
    vectors = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(900)]  # many ties
    odd = [(2000, None), (2001, []), (2002, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2003, [float("nan")] * 6), (2004, [1.0, 2.0]), (2005, [float("inf")] * 6)]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in vectors + odd], "vec_id long, embedding array<double>, shard int, id string")
    got = {tuple(r) for r in top_inner_products(df, df.where("vec_id % 20 = 0"), k=7).collect()}
    ids, matrix = np.arange(900), np.floor(64 * np.array([v for _, v in vectors])).astype(int)
    expected = set()
    for q in range(0, 900, 20):
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:7]
        expected |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert got == expected


def test_search_with_repeated_ids(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)]
    other = (0, [-1.0, 0.0])  # another vector under the id of a query
    df = spark.createDataFrame([*rows, *rows, rows[0], other], "vec_id long, embedding array<double>")
    got = sorted(tuple(r)[:3] for r in top_inner_products(df, df.where("vec_id in (0, 29)"), k=5, scale=1).collect())
    first = [(0, rank, i) for rank, i in enumerate(range(1, 6), 1)]
    assert got == sorted([*first, *first, *((29, rank, i) for rank, i in enumerate(range(28, 23, -1), 1))])
