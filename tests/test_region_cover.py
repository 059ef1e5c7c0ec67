"""Placing objects in regions against exact arithmetic on made-up shapes."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kaartlaag.functions import geometry as G
from kaartlaag.operators.cover import cover_cells, objects_in_regions, outline_rows
from kaartlaag.plans.region_objects import region_objects, units_far_from_sensors

# Whole numbers, so that the comparison below is exact. Each part is a shell followed by its holes.
REGIONS = {
    1: [[[(0, 0), (90, 0), (90, 60), (0, 60)], [(20, 20), (40, 20), (40, 50), (20, 50)]]],
    2: [[[(5, 5), (50, 9), (33, 70), (12, 40)]]],
    3: [[[(60, 0), (80, 0), (80, 10), (70, 10), (70, 30), (60, 30)]], [[(65, 5), (95, 5), (95, 25)]]],
    4: [[[(25, 25), (27, 25), (27, 27), (25, 27)]]],
    5: [[[(-30, -30), (130, -30), (130, 100), (-30, 100)], [(-10, -10), (110, -10), (110, 90), (-10, 90)]]],
}


def edges(ring):
    return list(zip(ring, [*ring[1:], ring[0]]))


def side(a, b, p):
    v = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
    return (v > 0) - (v < 0)


def on(a, b, p):
    return side(a, b, p) == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])


def cross(a, b, c, d):
    return (side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0
            or on(a, b, c) or on(a, b, d) or on(c, d, a) or on(c, d, b))


def inside(rings, p):
    if any(on(a, b, p) for r in rings for a, b in edges(r)):
        return True
    odd = False
    for a, b in (e for r in rings for e in edges(r)):
        if (a[1] > p[1]) != (b[1] > p[1]):
            odd ^= (side(a, b, p) > 0) == (b[1] > a[1])
    return odd


def meet(kind, shape, rings):
    own = edges(shape) if kind == "POLYGON" else list(zip(shape, shape[1:]))
    return (inside(rings, shape[0]) or any(cross(a, b, c, d) for a, b in own for r in rings for c, d in edges(r))
            or kind == "POLYGON" and inside([shape], rings[0][0]))


def written(points):
    return "(" + ", ".join(f"{x} {y}" for x, y in points) + ")"


def wkt(parts):
    return "MULTIPOLYGON (" + ", ".join("(" + ", ".join(written([*r, r[0]]) for r in p) + ")" for p in parts) + ")"


def made_up_objects():
    rng = random.Random(2)
    found = {i: ("POINT", [(rng.randrange(-35, 135), rng.randrange(-35, 105))]) for i in range(300)}
    for i in range(300, 500):
        x, y = rng.randrange(-35, 130), rng.randrange(-35, 100)
        found[i] = "LINESTRING", [(x, y), *((x + rng.randrange(-15, 16), y + rng.randrange(-15, 16)) for _ in range(2))]
    for i in range(500, 700):
        x, y, w, h = rng.randrange(-35, 130), rng.randrange(-35, 100), rng.randrange(1, 25), rng.randrange(1, 25)
        found[i] = "POLYGON", [(x, y), (x + w, y), (x + w, y + h), (x, y + h)]
    found[700] = "POLYGON", [(22, 22), (30, 22), (30, 30), (22, 30)]  # around region 4
    return found


def test_objects_are_placed_as_by_exact_comparison(spark):
    objects = made_up_objects()
    texts = [(i, k + " " + (written(s) if k != "POLYGON" else "(" + written([*s, s[0]]) + ")")) for i, (k, s) in objects.items()]
    shapes = G.with_wkt_geometry(spark.createDataFrame([*texts, (-1, None)], "id long, wkt string"), "wkt", "shape").drop("wkt")
    regions = spark.createDataFrame([(i, wkt(p)) for i, p in REGIONS.items()] + [(9, None)], "gid long, geometrie string")
    expected = {(g, i) for g, parts in REGIONS.items() for i, (k, s) in objects.items() if any(meet(k, s, p) for p in parts)}
    for size in (10.0, 64.0):
        got = region_objects(shapes.withColumn("layer", F.lit("x")), regions, size).collect()
        assert len(got) == len(expected) and {(r.gid, r.id) for r in got} == expected


def test_inner_cells_carry_no_edges(spark):
    country = spark.createDataFrame([(1, wkt([[[(0, 0), (1000, 0), (1000, 1000), (0, 1000)]]]))], "gid long, w string")
    rows = outline_rows(G.with_wkt_geometry(country, "w", "g"), "gid", "g", 10.0)
    cells = cover_cells(rows, "gid", 10.0)
    assert cells.where("inside").count() == 98 * 98 + 98  # an edge on the top of a row counts in the next
    assert rows.select(F.sum(F.size("edges"))).first()[0] <= 2 * 101 + 2


def test_no_objects(spark):
    none = spark.createDataFrame([], "id long, wkt string")
    regions = spark.createDataFrame([(1, wkt(REGIONS[1]))], "gid long, geometrie string")
    objects = G.with_wkt_geometry(none, "wkt", "shape").drop("wkt")
    assert objects_in_regions(objects, "shape", G.with_wkt_geometry(regions, "geometrie", "g"), "gid", "g", 10.0).count() == 0


def test_units_far_from_sensors(spark):
    ring = "POLYGON ((120000 480000, 130000 480000, 130000 490000, 120000 490000, 120000 480000))"
    regions = spark.createDataFrame([(1, "buurt", "B1", ring), (2, "buurt", "B2", None), (3, "wijk", None, ring)],
                                    "gid long, niveau string, BU_CODE string, geometrie string")
    units = spark.createDataFrame([("a", "POINT (125000 485000)"), ("a", "POINT (125000 485000)"), ("b", "POINT Z (125000 488000 1)"),
                                   ("c", "POINT (129999 480001)"), ("c", "POINT (140000 485500)"), ("d", None)],
                                  "identificatie string, geopunt string")
    near = G.rd_to_wgs84(F.col("x"), F.col("y"))
    sites = spark.createDataFrame([(1, 125000.0, 485500.0), (2, 140000.0, 485000.0), (3, None, 1.0)], "site_id long, x double, y double")
    sites = sites.select("site_id", near[0].alias("lon"), near[1].alias("lat"))
    got = {r.gid: tuple(r)[2:] for r in units_far_from_sensors(units, regions, sites).collect()}
    assert got == {1: (3, 1, 1 / 3), 2: (0, 0, None)}
    alone = {r.gid: tuple(r)[2:] for r in units_far_from_sensors(units, regions, sites.where("site_id = 3")).collect()}
    assert alone == {1: (3, 3, 1.0), 2: (0, 0, None)}


def test_geometry_is_never_grouped_by(spark):
    wkt = "POLYGON ((0 0, 30 0, 30 30, 0 30, 0 0))"
    shapes = G.with_wkt_geometry(spark.createDataFrame([(1, wkt), (2, wkt)], "id long, wkt string"), "wkt", "shape", 28992).drop("wkt")
    found = objects_in_regions(shapes, "shape", shapes.select(F.col("id").alias("gid"), "shape"), "gid", "shape", 10.0)
    assert sorted(map(tuple, found.collect())) == [(1, 1), (1, 2), (2, 1), (2, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line.split("], [")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not [g for g in grouped if "shape" in g]
