"""Texts made up for the tests: copies, shared passages, odd white space, nulls, empty and long ones."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


def made_up(seed: int = 3, n: int = 120) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randrange(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(70))
    rows = []
    for i in range(n):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 60, 200]))]
        if i % 6 == 1:
            words[len(words) // 2:len(words) // 2] = passage.split()
        text = "".join(w + rng.choice([" ", " ", "\n", "  ", ". ", "\t"]) for w in words)
        if i % 5 == 2 and rows[-1][1]:
            near = rows[-1][1].split(" ")
            near[len(near) // 2] = "changed"
            text = " ".join(near)
        if i % 9 == 4:
            text = rows[-2][1]
        rows.append((i * 3, text, f"s{i % 3}"))
    rows += [(1, None, None), (2, "", "s0"), (4, " \n ", "s0"), (5, "one", "s0"), (7, "One", "s1"),
             (8, "long " * 30_000 + passage, "s0"), (10, "中文 <|endoftext|> \U0001f600 x　y", "s1")]
    return rows


def documents(spark, rows=None):
    """The texts with columns whose names clash with those that operators use inside."""
    rows = made_up() if rows is None else rows
    return spark.createDataFrame([(*r, "a", 1) for r in rows], "doc_id long, text string, source string, part string, n long")
