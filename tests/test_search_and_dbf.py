"""Attribute search over layers with different columns, and attribute tables with fixed-width records."""

from __future__ import annotations

import struct

from kaartlaag.plans.search import attribute_values, search_values


def test_search_finds_values_of_all_layers(spark):
    a = spark.createDataFrame([(1, "Dam  Straat", 12, 1.5, "dam"), (2, "dám", None, 2.0, "x"), (2, "dám", None, 2.0, "x")],
                              "id long, straat string, nummer int, km double, geometry string")
    b = spark.createDataFrame([("k1", "AmsterDAM", 125), ("k2", None, 3)], "code string, title string, n long")
    values = attribute_values({"a": a, "b": b}, {"b": "code"})
    assert {tuple(r) for r in search_values(values, " DAM ").collect()} == {
        ("a", "1", "straat", "Dam  Straat"), ("a", "2", "straat", "dám"), ("b", "k1", "title", "AmsterDAM")}
    assert {tuple(r) for r in search_values(values, "12").collect()} == {("a", "1", "nummer", "12"), ("b", "k1", "n", "125")}
    assert search_values(values, "dam str").count() == 1 and search_values(values, " \t").count() == 0


def write_table(path, fields, rows):
    """A table by the published format: a header of 32 bytes, 32 for each field, and records behind a mark."""
    width = 1 + sum(w for _, _, w in fields)
    head = struct.pack("<B3BIHH20x", 3, 126, 1, 1, len(rows), 33 + 32 * len(fields), width)
    head += b"".join(struct.pack("<11sc4xBB14x", n.encode(), k.encode(), w, 0) for n, k, w in fields) + b"\r"
    body = b"".join(mark + b"".join(v.encode().ljust(w) if k == "C" else v.encode().rjust(w) for v, (_, k, w) in zip(row, fields))
                    for mark, *row in rows)
    with open(path, "wb") as file:
        file.write(head + body + b"\x1a")
