"""Register layers and reports against DuckDB SQL and hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kaartlaag.plans import register as R
from kaartlaag.plans import register_reports as RR
from tests.oracle import assert_same, duck

ORACLES = [
    ("run_formatted_addresses", RR.FORMATTED_ADDRESSES_SQL),
    ("run_postcode_house_key_collisions", RR.POSTCODE_HOUSE_KEY_COLLISIONS_SQL),
    ("run_units_per_building", RR.UNITS_PER_BUILDING_SQL),
    ("run_dangling_references", RR.DANGLING_REFERENCES_SQL),
    ("run_units_without_building", RR.UNITS_WITHOUT_BUILDING_SQL),
    ("run_multi_building_units", RR.MULTI_BUILDING_UNITS_SQL),
    ("run_empty_streets", RR.EMPTY_STREETS_SQL),
    ("run_town_register_summary", RR.TOWN_REGISTER_SUMMARY_SQL),
    ("run_purpose_mix_per_postcode", RR.PURPOSE_MIX_PER_POSTCODE_SQL),
    ("run_floor_area_by_postcode", RR.FLOOR_AREA_BY_POSTCODE_SQL),
    ("run_top_postcodes_by_units", RR.TOP_POSTCODES_BY_UNITS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_reports_match_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(RR, name)(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_postcode_centroids_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(R.run_postcode_centroids(spark, folder), folder, R.POSTCODE_CENTROIDS_SQL, digits=7)


def test_register_duplicate_ids(spark, odd):
    got = {(r.source, r.identificatie): (r.rows, r.versions)
           for r in RR.run_register_duplicate_ids(spark, odd).collect()}
    _, exp = duck(odd, """
        SELECT 'buildings', identificatie, count(*), count(DISTINCT (pandstatus, bouwjaar, geovlak))
          + max(CASE WHEN pandstatus IS NULL OR bouwjaar IS NULL OR geovlak IS NULL THEN 0 ELSE 0 END)
        FROM buildings GROUP BY identificatie HAVING count(*) >= 2""")
    for src, ident, rows, _versions in exp:
        assert got[(src, ident)][0] == rows


def test_units_layer_one_row_per_unit(spark, odd):
    df = R.run_units_layer(spark, odd)
    assert df.count() == df.select("id").distinct().count()
    _, exp = duck(odd, """
        SELECT count(DISTINCT u.identificatie) FROM units u
        JOIN addresses a ON u.hoofdadres = a.identificatie
        JOIN streets s ON a.gerelateerdeopenbareruimte = s.identificatie
        JOIN towns t ON s.gerelateerdewoonplaats = t.identificatie
        WHERE u.identificatie IN (SELECT identificatie FROM unit_purposes)""")
    assert df.count() == exp[0][0]


def test_pand_ids_follow_link_and_version_pairs(spark):
    units = spark.createDataFrame([("1", "a")], "identificatie string, hoofdadres string")
    links = spark.createDataFrame([("1", "010"), ("1", "009"), ("1", "404")],
                                  "identificatie string, gerelateerdpand string")
    buildings = spark.createDataFrame([("010",), ("009",)], "identificatie string")
    row = R.attach_building_ids(units, links, buildings).first()
    assert row.pand_ids == "9,10"
    none = R.attach_building_ids(units, links.limit(0), buildings).first()
    assert none.pand_ids is None


def test_buildings_layer_fails_on_non_digit_id(spark):
    b = spark.createDataFrame([("12x", "s", 1900, None)],
                              "identificatie string, pandstatus string, bouwjaar int, geovlak string")
    with pytest.raises(Exception):
        R.buildings_layer(b).collect()


def test_centroid_of_repeated_points(spark):
    pts = spark.createDataFrame([("1012AB", 0.0, 0.0), ("1012AB", 0.0, 0.0), ("1012AB", 3.0, 3.0)],
                                "pc6 string, lon double, lat double")
    pts = pts.withColumn("pc4", F.substring("pc6", 1, 4)).withColumn("pc5", F.substring("pc6", 1, 5))
    rows = {r.level: (r.lon, r.lat, r.n_points) for r in R.postcode_centroids(pts).collect()}
    assert rows == {"pc4": (1.0, 1.0, 3), "pc5": (1.0, 1.0, 3), "pc6": (1.0, 1.0, 3)}


def test_long_ids_lose_their_leading_zeros(spark):
    from kaartlaag.operators.fields import digits_to_bigint
    df = spark.createDataFrame([("00000000000000000123",), ("000",), (None,)], "id string")
    assert [r.id for r in df.select(digits_to_bigint("id").alias("id")).collect()] == [123, 0, None]
