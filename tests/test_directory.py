"""Address directory, units outside buildings, map tiles, outages and road length per town."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kaartlaag.functions import geometry as G
from kaartlaag.plans import airq, directory
from tests.oracle import assert_same, rows_of

def test_address_directory(spark, odd, scratch):
    assert_same(directory.run_address_directory(spark, odd, scratch), odd,
                directory.ADDRESS_DIRECTORY_SQL)
    assert spark.sql("SELECT adres('Dam', 1, 'A', 'HS') a, nummer_letter_toevoeging(1, 'A', 'HS') n").first() == (
        "Dam 1 A HS", "1ahs")


def test_outages(spark, odd):
    assert_same(airq.run_sensor_outages(spark, odd), odd, airq.SENSOR_OUTAGES_SQL)


def test_units_outside_buildings(spark):
    # A square with a square hole; the units are made up.
    square = "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"
    units = {"in": "POINT (1 1)", "edge": "POINT (10 5)", "hole": "POINT (5 5.5)", "corner": "POINT (13 14)",
             "none": None}
    u = spark.createDataFrame(list(units.items()), "identificatie string, geopunt string")
    links = spark.createDataFrame([(k, b) for k in units for b in ("b", "unread")] * 2,
                                  "identificatie string, gerelateerdpand string")
    b = spark.createDataFrame([("b", square), ("b", None), ("unread", "POLYGON ((")],
                              "identificatie string, geovlak string")
    assert rows_of(directory.units_outside_buildings(u, links, b)) == [("corner", "b", 5.0), ("hole", "b", 0.5)]


@pytest.mark.parametrize("text,parts", [
    ("MULTIPOLYGON (EMPTY, ((0 0, 1 0, 1 1, 0 0)))", 1), ("MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), EMPTY)", 1),
    ("MULTIPOLYGON (EMPTY)", 0), ("MULTIPOINT ((1 2), 3 4)", 2), ("MULTIPOINT (1 2, 3 4)", 2),
    ("MULTIPOINT ((1 2), (3 4))", 2), ("MULTIPOINT ((1 2) 3 4)", None), ("MULTIPOLYGON (EMPTY,,EMPTY)", None)])
def test_members_of_multi_geometry(spark, text, parts):
    row = G.with_wkt_geometry(spark.createDataFrame([(text,)], "t string"), "t", "g").select(
        F.size("g.parts").alias("n"), F.col("g").isNull().alias("none")).first()
    assert (None if row.none else row.n) == parts
