"""Shapes cut into tiles, against overlaps of rectangles and against points along lines."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kaartlaag.functions import geometry as G
from kaartlaag.operators.tiles import tile_pieces
from kaartlaag.plans import map_tiles as P
from kaartlaag.session import Scratch, read_table


def sizes(spark, wkt, lowest=0, highest=3):
    shapes = G.with_wkt_geometry(spark.createDataFrame([("a", wkt)], "id string, wkt string"), "wkt", "g")
    pieces = tile_pieces(shapes.select("id", F.col("g.parts").alias("parts")), lowest, highest, Scratch(spark, "test"))
    rows = pieces.collect()
    for r in rows:
        assert all(0 <= c <= 1 for p in r.parts for ring in p.rings for v in ring for c in v)
    return {(r.zoom, r.x, r.y): r.size for r in rows}


def test_polygons_with_holes_and_bays(spark):
    # A U whose left arm has a hole, and a second part in another tile; all are sums and differences of rectangles.
    wkt = ("MULTIPOLYGON (((0.1 0.1, 1.9 0.1, 1.9 1.7, 1.3 1.7, 1.3 0.6, 0.8 0.6, 0.8 1.7, 0.1 1.7, 0.1 0.1),"
           " (0.2 0.9, 0.7 0.9, 0.7 1.6, 0.2 1.6, 0.2 0.9)), ((2.5 0, 3 0, 3 0.5, 2.5 0.5, 2.5 0)))")
    boxes = [(0.1, 0.1, 1.9, 1.7, 1), (0.8, 0.6, 1.3, 1.7, -1), (0.2, 0.9, 0.7, 1.6, -1), (2.5, 0, 3, 0.5, 1)]
    expected = {}
    for zoom in range(4):
        n = 2 ** zoom
        for x in range(3 * n):
            for y in range(2 * n):
                area = sum(sign * max(0, min(c * n, x + 1) - max(a * n, x)) * max(0, min(d * n, y + 1) - max(b * n, y))
                           for a, b, c, d, sign in boxes)
                if area > 1e-9:
                    expected[zoom, x, y] = pytest.approx(area)
    got = {k: v for k, v in sizes(spark, wkt).items() if v > 1e-9}
    assert got == expected


def test_lines_that_leave_and_come_back(spark):
    line = [(0.2, 0.2), (1.7, 0.4), (0.3, 0.7), (2.6, 2.9), (2.6, 2.9), (0.4, 2.2)]
    got = sizes(spark, "LINESTRING (" + ", ".join(f"{x} {y}" for x, y in line) + ")")
    steps, near = 40_000, Counter()
    for zoom in range(4):
        for (ax, ay), (bx, by) in zip(line, line[1:]):
            for i in range(steps):
                t = (i + 0.5) / steps
                at = [math.floor((a + t * (b - a)) * 2 ** zoom) for a, b in ((ax, bx), (ay, by))]
                near[zoom, *at] += math.hypot(bx - ax, by - ay) * 2 ** zoom / steps
    assert {k for k, v in got.items() if v > 0.01} == {k for k, v in near.items() if v > 0.01}
    assert all(v == pytest.approx(near[k], abs=2e-3) for k, v in got.items())


def test_lines_on_a_border_count_once(spark):
    got = sizes(spark, "MULTILINESTRING ((1 0.25, 1 0.75), (0.5 1, 1 1))", highest=1)
    assert got == {(0, 1, 0): 0.5, (0, 0, 1): 0.5, (1, 2, 0): 0.5, (1, 2, 1): 0.5, (1, 1, 2): 1.0}
    assert sizes(spark, "POINT (1 1)") == {}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_every_zoom_has_the_whole_map(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    tiles = P.run_vector_map_tiles(spark, folder, out=scratch, lowest=6, highest=9).collect()
    total = Counter()
    for r in tiles:
        total[r.layer, r.zoom] += r.size * (2 if r.layer == "nwb" else 4) ** -r.zoom
    assert len(total) == 12
    assert all(v == pytest.approx(total[layer, 6]) for (layer, _), v in total.items())
    ids = G.with_wkt_geometry(read_table(spark, folder, "buildings"), "geovlak", "g").where(
        F.size("g.parts") > 0).select("identificatie").distinct().count()
    assert sum(r.objects for r in tiles if r.layer == "bag.pand" and r.zoom == 6) >= ids


def test_shapes_within_one_tile_are_not_cut(spark):
    class Seen(Scratch):
        tables = {}

        def table(self, df, name):
            self.tables[name] = super().table(df, name)
            return self.tables[name]

    rows = [("in", "POLYGON ((5.51 2.26, 5.52 2.26, 5.52 2.27, 5.51 2.26))"), ("over", "LINESTRING (5.49 2.26, 5.51 2.26)")]
    shapes = G.with_wkt_geometry(spark.createDataFrame(rows, "id string, wkt string"), "wkt", "g")
    seen = Seen(spark, "test")
    got = tile_pieces(shapes.select("id", F.col("g.parts").alias("parts")), 0, 3, seen).collect()
    assert {(r.zoom, r.x, r.y) for r in got if r.id == "in"} == {(0, 5, 2), (1, 11, 4), (2, 22, 9), (3, 44, 18)}
    assert {(r.zoom, r.x, r.y) for r in got if r.id == "over"} == {
        (0, 5, 2), (1, 10, 4), (1, 11, 4), (2, 21, 9), (2, 22, 9), (3, 43, 18), (3, 44, 18)}
    assert [r.size for r in sorted(got, key=lambda r: r.zoom) if r.id == "in"] == pytest.approx([5e-5 * 4 ** z for z in range(4)])
    cut = [df.where("id = 'in'").count() for name, df in seen.tables.items() if name.startswith("zoom")]
    assert cut == [0, 0, 0, 0]
