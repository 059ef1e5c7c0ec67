"""Geometry and key expressions on hand-made cases."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from kaartlaag.functions import geometry as G
from kaartlaag.functions import keys as K


def _geo(spark, texts, srid=28992, op=None):
    df = spark.createDataFrame([(t,) for t in texts], "w string")
    df = G.with_wkt_geometry(df, "w", "g", srid)
    if op is not None:
        df = df.withColumn("g", op(F.col("g")))
    return [None if r.j is None else json.loads(r.j)
            for r in df.select(G.to_geojson(F.col("g")).alias("j")).collect()]


def test_malformed_wkt_gives_null(spark):
    bad = ["POLYGON ((0 0, 1", "POLYGON ((0 0, 1 0, 1 1, 0 1))", "FOO (1 2)", "", None,
           "POINT (1)", "LINESTRING (1 2, x 3)", "POLYGON ((0 0, 1 0, 1 1, 0 0)"]
    assert _geo(spark, bad) == [None] * len(bad)


def test_types_and_srid_prefix(spark):
    out = _geo(spark, ["POINT Z (1 2 3)", "SRID=4326;POINT (5 52)", "MULTIPOINT ((1 2), (3 4))",
                       "MULTIPOINT (1 2, 3 4)", "POINT EMPTY"])
    assert out[0] == {"type": "Point", "coordinates": [1.0, 2.0, 3.0]}
    assert out[1]["coordinates"] == [5.0, 52.0]
    assert out[2] == out[3] == {"type": "MultiPoint", "coordinates": [[1.0, 2.0], [3.0, 4.0]]}
    assert out[4] == {"type": "Point", "coordinates": []}


def test_keep_polygons_flattens_collections(spark):
    texts = ["GEOMETRYCOLLECTION (POINT (1 2), POLYGON ((0 0, 1 0, 1 1, 0 0)), "
             "GEOMETRYCOLLECTION (POLYGON ((5 5, 6 5, 6 6, 5 5))))",
             "GEOMETRYCOLLECTION (LINESTRING (0 0, 1 1))",
             "GEOMETRYCOLLECTION (MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((2 2, 3 2, 3 3, 2 2))))",
             "POINT (1 2)"]
    out = _geo(spark, texts, 4326, G.keep_polygons)
    assert out[0]["type"] == "MultiPolygon" and len(out[0]["coordinates"]) == 2
    assert out[1] == {"type": "MultiPolygon", "coordinates": []}
    assert len(out[2]["coordinates"]) == 2
    assert out[3]["type"] == "Point"


def test_homogenize(spark):
    out = _geo(spark, ["MULTILINESTRING ((1 2, 3 4))", "MULTILINESTRING ((1 2, 3 4), (5 6, 7 8))"],
               op=G.homogenize)
    assert out[0] == {"type": "LineString", "coordinates": [[1.0, 2.0], [3.0, 4.0]]}
    assert out[1]["type"] == "MultiLineString" and len(out[1]["coordinates"]) == 2


def test_homogenize_and_force_2d_are_idempotent(spark):
    texts = ["MULTILINESTRING ((1 2 9, 3 4 9))", "POLYGON Z ((0 0 1, 1 0 1, 1 1 1, 0 0 1))"]
    once = _geo(spark, texts, op=lambda g: G.force_2d(G.homogenize(g)))
    twice = _geo(spark, texts, op=lambda g: G.force_2d(G.homogenize(G.force_2d(G.homogenize(g)))))
    assert once == twice


@pytest.mark.parametrize("x,y,lon,lat", [
    (155000, 463000, 5.38720621, 52.15517440),
    (120700.723, 487525.501, 4.88352559, 52.37453253),
    (233883.131, 582065.167, 6.56820053, 53.21938317),
])
def test_rd_to_wgs84_check_points(spark, x, y, lon, lat):
    row = spark.createDataFrame([(float(x), float(y))], "x double, y double").select(
        *G.rd_to_wgs84(F.col("x"), F.col("y"))).first()
    assert row[0] == pytest.approx(lon, abs=1e-7) and row[1] == pytest.approx(lat, abs=1e-7)


def test_unsupported_srid_fails(spark):
    df = G.with_wkt_geometry(spark.createDataFrame([("SRID=3857;POINT (1 2)",)], "w string"),
                             "w", "g")
    with pytest.raises(Exception):
        df.select(G.to_geojson(G.to_wgs84(F.col("g")))).collect()


def test_planar_length(spark):
    df = G.with_wkt_geometry(spark.createDataFrame(
        [("MULTILINESTRING ((0 0, 3 4), (0 0, 0 1, 1 1))",), (None,)], "w string"), "w", "g")
    assert [r.n for r in df.select(G.planar_length(F.col("g")).alias("n")).collect()] == [7.0, 0.0]


def test_address_keys(spark):
    rows = [("Dam", 1, "A", "hs"), ("Dam", None, "A", "hs"), (None, 1, None, None),
            ("Dam", 12, "A", "HS")]
    df = spark.createDataFrame(rows, "s string, n int, l string, a string")
    got = df.select(K.format_address("s", "n", "l", "a").alias("f"),
                    K.house_number_key("n", "l", "a").alias("k")).collect()
    assert [r.f for r in got] == ["Dam 1 A hs", "Dam", None, "Dam 12 A HS"]
    assert got[3].k == "12ahs" and got[1].k is None
    pc = spark.createDataFrame([("1012AB", 1, None, "2")], "p string, n int, l string, a string")
    assert pc.select(K.postcode_house_key("p", "n", "l", "a")).first()[0] == "1012ab12"
    pre = pc.select(*[v.alias(k) for k, v in K.postcode_prefixes("p").items()]).first()
    assert (pre.pc4, pre.pc5, pre.pc6) == ("1012", "1012A", "1012AB")
    assert spark.createDataFrame([(None, "A")], "m string, a string").select(
        K.composite_key("m", "a")).first()[0] == ".A"


def test_region_ids(spark):
    rows = [("gemeente", "GM0363", "", None, None, None, None, None),
            ("gemeente", "", "", None, None, None, None, None),
            ("wijk", "GM1", "Utrecht", "WK1", "", None, None, None),
            ("wijk", "GM1", "", "WK1", "", None, None, None),
            ("buurt", None, None, None, None, "", "", None),
            ("buurt", None, None, None, None, "BU1", "Oost", None),
            ("provincie", None, None, None, None, None, None, "Noord Holland"),
            ("land", None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "lv string, gc string, gn string, wc string, wn string, "
                                     "bc string, bn string, p string")
    ids = [r.i for r in df.select(K.region_id("lv", "gc", "gn", "wc", "wn", "bc", "bn", "p")
                                  .alias("i")).collect()]
    assert ids == ["nl.GM0363", None, "nl.Utrecht.", "nl.GM1.WK1", None, "nl.BU1.Oost",
                   "nl.prov.noord holland", "nederland"]


def test_spellings_of_valid_wkt(spark):
    square = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]
    out = _geo(spark, ["POLYGON ((0 0,\n1 0,\n1 1, 0 0))", "POINT (+1 .5)", "POINT (-.5 1e+2)",
                       "GEOMETRYCOLLECTION (\nPOLYGON ((0 0, 1 0,\n1 1, 0 0)))"])
    assert out[0]["coordinates"] == [square]
    assert [o["coordinates"] for o in out[1:3]] == [[1.0, 0.5], [-0.5, 100.0]]
    assert out[3] is not None
    assert _geo(spark, ["POLYGON Z ((0 0 1, 1 0 1, 1 1 1, 0 0 2))"], op=G.force_2d)[0]["coordinates"] == [square]


def test_collection_members_follow_the_rules_of_single_texts(spark):
    members = ["POINT (.5 +1)", "POINTZ (1 2 3)", "MULTIPOLYGON (EMPTY, ((0 0, 1 0, 1 1, 0 0)))", "LINESTRING EMPTY",
               "POLYGON Z ((0 0 1, 1 0 2, 1 1 3, 0 0 4))", "MULTIPOINT ((1 2), 3 4)", "MULTILINESTRING ((0 0, 1 1), (2 2, 3 3e1))",
               "POLYGON ((0 0, 1 0, 1 1))", "POINT (1)", "POINT (1 2", "CIRCLE (1 2)", "POINT (1 2) x"]
    texts = [(i, m, f"GEOMETRYCOLLECTION ({m}, GEOMETRYCOLLECTION(POINT (7 7)))") for i, m in enumerate(members)]
    df = G.with_wkt_geometry(G.with_wkt_geometry(spark.createDataFrame(texts, "i int, one string, many string"), "one", "a"), "many", "b")
    for r in df.collect():
        assert (r.b is None) == (r.a is None), r.one
        assert r.a is None or r.b.parts[:-1] == r.a.parts, r.one
    assert df.where("a is null").count() == 5


def test_texts_are_parsed_together_and_like_one_by_one():
    import pyarrow as pa

    from kaartlaag.functions import wkt
    texts = ["POINT Z (1 2 3 4)", "LINESTRING (1e1 .5, +2 -3)", "POLYGON ((0 0, 4 0, 4 4, 0 0), (2 1, 3 1, 3 2, 2 1))",
             "MULTIPOINT ((1 2), 3 4 5)", "MULTILINESTRING ((0 0, 1 1), (2 2, 3 3))", "POLYGON ((0 0, 4 0, 4 4, 0 1))",
             "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 0), (2 1, 3 1, 3 2, 2 1)), ((7 7, 8 7, 8 8, 7 7)))"]
    expected = [("Point", [[[[1, 2, 3]]]]), ("LineString", [[[[10, 0.5], [2, -3]]]]),
                ("Polygon", [[[[0, 0], [4, 0], [4, 4], [0, 0]], [[2, 1], [3, 1], [3, 2], [2, 1]]]]),
                ("MultiPoint", [[[[1, 2]]], [[[3, 4, 5]]]]), ("MultiLineString", [[[[0, 0], [1, 1]]], [[[2, 2], [3, 3]]]]), None,
                ("MultiPolygon", [[[[0, 0], [4, 0], [4, 4], [0, 0]], [[2, 1], [3, 1], [3, 2], [2, 1]]], [[[7, 7], [8, 7], [8, 8], [7, 7]]]])]
    got = wkt.parse_texts(pa.array(texts), 28992).to_pylist()
    assert [g and (g["type"], [p["rings"] for p in g["parts"]]) for g in got] == expected
    assert got == [wkt.parse_text(t, 28992) for t in texts]
    # Missing, malformed and prefixed texts among them keep their places.
    mixed = [None, texts[0], "POINT (1)", "SRID=4326;POINT (5 6)", texts[2]]
    assert wkt.parse_texts(pa.array(mixed), 28992).to_pylist() == [
        None, got[0], None, {"type": "Point", "srid": 4326, "parts": [{"type": "Point", "rings": [[[5.0, 6.0]]]}]}, got[2]]


def test_parsing_straight_to_degrees_is_the_same_conversion(spark):
    texts = ["POLYGON Z ((120000.5 480000.25 1, 120010 480000 1, 120010 480010 1, 120000.5 480000.25 1))",
             "SRID=4326;POINT (5.1 52.2 7)", "GEOMETRYCOLLECTION (POINT (155000 463000), LINESTRING (1 2, 3 4))", "POINT (x)", None]
    df = spark.createDataFrame([(t,) for t in texts], "wkt string")
    apart = G.with_wkt_geometry(df, "wkt", "g", 28992).select(G.to_wgs84(F.col("g")).alias("g"))
    assert G.with_wkt_geometry(df, "wkt", "g", 28992, wgs84=True).select("g").collect() == apart.collect()
