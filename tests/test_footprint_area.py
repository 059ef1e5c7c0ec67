"""Footprint areas, the bucketed exact median and the footprint area report by brute force."""

from __future__ import annotations

import os
import random
import re
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kaartlaag.functions import geometry as G
from kaartlaag.operators.aggregates import exact_median
from kaartlaag.plans import register_reports as RR


def _ring_area(text):
    pts = [tuple(float(v) for v in p.split()[:2]) for p in text.split(",")]
    if len(pts) < 4 or pts[0] != pts[-1]:
        return None
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(pts, pts[1:]))) / 2


def _area(wkt):
    """Shoelace area of POLYGON or MULTIPOLYGON text by plain Python, or None."""
    if wkt is None or not re.match(r"(?i)^\s*(MULTI)?POLYGON", wkt):
        return None
    total = 0.0
    for poly in re.findall(r"\(\s*(\((?:[^()]*)\)(?:\s*,\s*\([^()]*\))*)\s*\)", wkt):
        rings = [_ring_area(r) for r in re.findall(r"\(([^()]*)\)", poly)]
        if any(r is None for r in rings):
            return None
        total += rings[0] - sum(rings[1:])
    return total


def test_planar_area_of_shells_and_holes(spark):
    rows = [("sq", "POLYGON((0 0, 10 0, 10 10, 0 10, 0 0))"),
            ("hole", "POLYGON Z ((0 0 1, 10 0 1, 10 10 1, 0 10 1, 0 0 1), (2 2 1, 4 2 1, 4 4 1, 2 4 1, 2 2 1))"),
            ("multi", "MULTIPOLYGON(((0 0, 1 0, 1 1, 0 0)), ((5 5, 7 5, 7 7, 5 7, 5 5)))"),
            ("line", "LINESTRING(0 0, 3 4)"), ("none", None)]
    df = spark.createDataFrame(rows, "k string, w string")
    g = G.with_wkt_geometry(df, "w", "g", 28992)
    got = {r.k: r.a for r in g.select("k", G.planar_area(F.col("g")).alias("a")).collect()}
    assert got == {"sq": 100.0, "hole": 96.0, "multi": 4.5, "line": 0.0, "none": None}


def _median_frame(seed):
    rnd = random.Random(seed)
    rows = []
    for g, n in [("hot", 3000), ("a", 1), ("b", 2), ("c", 7), (None, 5)]:
        for _ in range(n):
            v = rnd.choice([12.5, 12.5, 80.0]) if rnd.random() < 0.3 else round(rnd.uniform(0, 400), 3)
            rows.append((g, v if rnd.random() > 0.05 else None))
    rows.append(("empty", None))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_bucketed_median_equals_plain_median(spark, seed):
    rows = _median_frame(seed)
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m", bucket=F.floor("v")).collect()}
    plain = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        if vals:
            want[g] = statistics.median(vals)
    assert got.keys() == plain.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g]) and plain[g] == pytest.approx(want[g])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_footprint_area_by_postcode_by_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)

    def read(name):
        return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))

    b = read("buildings").rename(columns={"pandstatus": "status"})
    b = b.sort_values(["identificatie", "status", "bouwjaar", "geovlak"], na_position="first")
    b = b.drop_duplicates("identificatie")
    area = {r.identificatie: _area(r.geovlak) for r in b.itertuples()}
    a = read("addresses")
    a = a[a.postcode.notna()]
    pc4 = dict(zip(a.identificatie, a.postcode.str[:4]))
    u = read("units")
    upc = {(r.identificatie, pc4[r.hoofdadres]) for r in u.itertuples() if r.hoofdadres in pc4}
    by_unit = {}
    for uid, p in upc:
        by_unit.setdefault(uid, set()).add(p)
    links = read("unit_buildings")
    pairs = {(r.gerelateerdpand, p) for r in links.itertuples() for p in by_unit.get(r.identificatie, ())
             if r.gerelateerdpand in area}
    want = {}
    for bid, p in pairs:
        want.setdefault(p, []).append(area[bid])
    got = {r.pc4: r for r in RR.run_building_footprint_area_by_postcode(spark, folder).collect()}
    assert got.keys() == want.keys()
    for p, areas in want.items():
        known = [v for v in areas if v is not None]
        r = got[p]
        assert (r.buildings, r.with_area) == (len(areas), len(known))
        if known:
            assert r.total_area_m2 == pytest.approx(sum(known))
            assert r.median_area_m2 == pytest.approx(statistics.median(known))
        else:
            assert r.total_area_m2 is None and r.median_area_m2 is None
