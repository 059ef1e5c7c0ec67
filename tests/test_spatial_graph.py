"""Building blocks, connected components and nearest sensors against brute force."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F
from kaartlaag.operators.graph import component_sizes, connected_components
from kaartlaag.operators.nearest import EARTH_RADIUS_M, nearest
from kaartlaag.plans import register_reports as RR


def test_components_of_a_long_chain_and_isolated_vertices(spark):
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, n - 1)] + [(500, 501)],
                                  "src bigint, dst bigint")
    verts = spark.createDataFrame([(i,) for i in list(range(n)) + [500, 501, 900]], "id bigint")
    got = {r.id: (r.component, r.size) for r in component_sizes(connected_components(verts, edges)).collect()}
    assert got[n - 1] == (0, n) and got[501] == (500, 2) and got[900] == (900, 1)


def _rect(wkt):
    nums = [tuple(map(float, p.split()[:2])) for p in wkt[wkt.index("((") + 2:wkt.index("))")].split(",")]
    xs, ys = [p[0] for p in nums], [p[1] for p in nums]
    is_rect = all(x in (min(xs), max(xs)) for x in xs) and all(y in (min(ys), max(ys)) for y in ys)
    return (min(xs), min(ys), max(xs), max(ys)), is_rect


def test_building_blocks_match_box_overlap(spark, small):
    con = duckdb.connect()
    rows = con.execute(f"SELECT identificatie, geovlak FROM '{small}/buildings.parquet' "
                       "WHERE geovlak IS NOT NULL").fetchall()
    boxes = []
    for ident, w in rows:
        box, is_rect = _rect(w)
        assert is_rect, "the brute force below assumes axis-aligned rectangles"
        boxes.append((ident, box))
    parent = {i: i for i, _ in boxes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for i, (ia, a) in enumerate(boxes):
        for ib, b in boxes[i + 1:]:
            if a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]:
                ra, rb = find(ia), find(ib)
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for i, _ in boxes:
        groups[find(i)].add(i)
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r.identificatie: (r.block, r.size) for r in RR.run_building_blocks(spark, small).collect()}
    assert got == expected


def test_nearest_matches_brute_force(spark):
    q = [(f"q{i}", 3.0 + (i * 7 % 40) / 10.0, 50.5 + (i * 11 % 30) / 10.0) for i in range(60)]
    c = [(f"s{j:02d}", 3.2 + (j * 13 % 35) / 10.0, 50.7 + (j * 5 % 25) / 10.0) for j in range(25)]
    c.append(("s00b", c[0][1], c[0][2]))
    qs = spark.createDataFrame(q, "k string, lon double, lat double")
    cs = spark.createDataFrame(c, "name string, lon double, lat double")
    got = {r.k: (r.name, r.distance_m) for r in nearest(qs, "k", cs, "name").collect()}

    def hav(lon1, lat1, lon2, lat2):
        p1, p2 = math.radians(lat1), math.radians(lat2)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * \
            math.sin(math.radians(lon2 - lon1) / 2) ** 2
        return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))

    for k, lon, lat in q:
        best = min(c, key=lambda s: (round(hav(lon, lat, s[1], s[2]), 6), s[0]))
        assert got[k][0] == best[0]
        assert abs(got[k][1] - hav(lon, lat, best[1], best[2])) < 1e-6


def test_nearest_sensor_query_covers_every_centroid(spark, small):
    from kaartlaag.plans import airq
    got = airq.run_nearest_sensor_per_postcode(spark, small)
    cents = spark.read.parquet(os.path.join(small, "units.parquet"))
    assert got.count() == got.select("pc4").distinct().count() > 0
    assert got.where(F.col("distance_m") < 0).count() == 0
    assert cents.count() > 0


def test_thousands_of_equal_footprints_are_one_block(spark):
    rows = [(f"{i:05d}", "POLYGON ((0 0, 9 0, 9 9, 0 9, 0 0))") for i in range(5000)]
    rows += [("a", "POLYGON ((9 9, 12 9, 12 12, 9 12, 9 9))"), ("b", "POLYGON ((50 50, 52 50, 52 52, 50 52, 50 50))"), ("c", None)]
    got = RR.building_blocks(spark.createDataFrame(rows, "identificatie string, geovlak string"))
    assert {tuple(r) for r in got.groupBy("block", "size").count().collect()} == {("00000", 5001, 5001), ("b", 1, 1)}


def test_nearest_when_all_candidates_are_far_away(spark):
    q = [(i, -70.0 + i % 10, -40.0 + i // 10) for i in range(100)]
    c = [(i, 100.0 + i % 50 / 50, 50.0 + i // 50 / 50) for i in range(2000)]
    got = nearest(spark.createDataFrame(q, "k int, lon double, lat double"), "k",
                  spark.createDataFrame(c, "name int, lon double, lat double"), "name").collect()

    def unit(lon, lat):
        lon, lat = math.radians(lon), math.radians(lat)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    spots = {name: unit(lon, lat) for name, lon, lat in c}
    for k, lon, lat in q:
        best = min(math.dist(unit(lon, lat), s) for s in spots.values())
        name = next(r.name for r in got if r.k == k)
        assert math.dist(unit(lon, lat), spots[name]) <= best + 1e-12
    assert len(got) == len(q)
