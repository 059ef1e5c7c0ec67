"""Garage occupancy against SQL, and inhabitants per postcode area against shares worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kaartlaag.plans import garages as P
from kaartlaag.plans import inhabitants as I
from kaartlaag.session import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small", "odd"])
def test_profile_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(P.run_garage_occupancy_profile(spark, folder), folder, P.GARAGE_OCCUPANCY_PROFILE_SQL)


def test_states_hold_until_the_next_and_are_cut_at_full_hours(spark):
    # Garage states made up for this test; 1 March 2026 is a Sunday.
    rows = [(1, "g", "2026-03-01T23:30:00Z", "9", "10"), (2, "g", "2026-03-01T23:30:00Z", "0", "10"),
            (4, "g", "2026-03-02T00:15:00Z", "5", "10"), (3, "g", "2026-03-02T00:45:00Z", "onbekend", "10"),
            (5, "g", "2026-03-02", "5", "10"), (6, "h", "2026-03-02T00:00:00Z", "5", "0")]
    states = spark.createDataFrame(rows, "melding_id bigint, garage string, PubDate string, FreeSpaceShort string, "
                                         "ShortCapacity string")
    assert sorted(map(tuple, P.occupancy_profile(states).collect())) == [
        ("g", 1, 0, 2700, pytest.approx(2 / 3), pytest.approx(1 / 3)), ("g", 7, 23, 1800, 1.0, 1.0)]


def test_inhabitants_are_spread_over_dwellings(spark):
    # Two neighbourhoods that share the strip from x = 10 to 20, an empty one and a secret one, made up for this test.
    def box(x0, x1):
        return f"POLYGON (({x0} 0, {x1} 0, {x1} 10, {x0} 10, {x0} 0))"

    regions = spark.createDataFrame(
        [(1, "buurt", "a", 90, box(0, 20)), (2, "buurt", "b", 20, box(10, 30)), (3, "buurt", "c", 7, box(50, 60)),
         (4, "buurt", "d", -99999999, box(0, 60)), (5, "wijk", None, 500, box(0, 60))],
        "gid bigint, niveau string, BU_CODE string, AANT_INW bigint, geometrie string")
    units = spark.createDataFrame(
        [("u1", "a1", "POINT Z (5 5 0)"), ("u1", "a1", "POINT Z (5 5 0)"), ("u2", "a2", "POINT Z (15 5 0)"),
         ("u2", "a3", "POINT Z (15 5 0)"), ("u3", "a4", "POINT Z (5 6 0)"), ("u4", "a1", "POINT Z (5 7 0)")],
        "identificatie string, hoofdadres string, geopunt string")
    purposes = spark.createDataFrame([("u1", "woonfunctie"), ("u1", "woonfunctie"), ("u2", "woonfunctie"),
                                      ("u3", "woonfunctie"), ("u4", "winkelfunctie")],
                                     "identificatie string, gebruiksdoelverblijfsobject string")
    addresses = spark.createDataFrame([("a1", "1000AA"), ("a2", "1000AB"), ("a3", "2000AA"), ("a4", None)],
                                      "identificatie string, postcode string")
    got = {r.pc4: (r.dwellings, r.inhabitants) for r in
           I.inhabitants_per_postcode(regions, units, purposes, addresses).collect()}
    assert got == {"1000": (2, 55.0), "2000": (1, 25.0), None: (1, 37.0)}
    nobody = I.inhabitants_per_postcode(regions.where("false"), units, purposes, addresses)
    assert list(map(tuple, nobody.collect())) == [(None, 0, 0.0)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_nobody_is_lost(spark, request, which):
    folder = request.getfixturevalue(which)
    got = I.run_inhabitants_per_postcode(spark, folder).agg(F.sum("inhabitants"), F.max("pc4")).first()
    known = read_table(spark, folder, "regions").where("niveau = 'buurt' AND AANT_INW >= 0").agg(F.sum("AANT_INW")).first()
    assert got[0] == pytest.approx(known[0]) and got[1] is not None
