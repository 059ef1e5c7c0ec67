"""Reports over the register: integrity checks, summaries and lookups.

Each report is a lazy plan of joins and aggregates.  Distinct counts are
written as a grouping on (group, value) first, so they combine map-side and a
group with a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import keys as K
from ..functions.text import fold_name
from ..operators.aggregates import exact_median
from ..session import Scratch, read_table
from .register import rd_lon_lat


def _ids(df: DataFrame, col: str = "identificatie", alias: str | None = None) -> DataFrame:
    return df.select(F.col(col).alias(alias or col)).distinct()


def formatted_addresses(addresses: DataFrame, streets: DataFrame) -> DataFrame:
    """Each address as one display line; a missing street gives NULL."""
    s = streets.select(F.col("identificatie").alias("__sid"), F.col("openbareruimtenaam").alias("__s"))
    j = addresses.join(s, addresses["gerelateerdeopenbareruimte"] == s["__sid"], "left")
    return j.select("identificatie", K.format_address("__s", "huisnummer", "huisletter",
                                                      "huisnummertoevoeging").alias("adres"))


FORMATTED_ADDRESSES_SQL = """
SELECT a.identificatie,
       CASE WHEN s.openbareruimtenaam IS NULL THEN NULL
            WHEN a.huisnummer IS NULL THEN s.openbareruimtenaam
            ELSE concat_ws(' ', s.openbareruimtenaam, CAST(a.huisnummer AS VARCHAR),
                           a.huisletter, a.huisnummertoevoeging) END AS adres
FROM addresses a LEFT JOIN streets s ON a.gerelateerdeopenbareruimte = s.identificatie
"""


def postcode_house_key_collisions(addresses: DataFrame) -> DataFrame:
    """Postcode-house keys held by two or more distinct addresses."""
    k = addresses.select(K.postcode_house_key("postcode", "huisnummer", "huisletter",
                                              "huisnummertoevoeging").alias("postcode_huisnummer"),
                         "identificatie").where(F.col("postcode_huisnummer").isNotNull()).distinct()
    return (k.groupBy("postcode_huisnummer").agg(F.count(F.lit(1)).alias("addresses"))
            .where(F.col("addresses") >= 2))


POSTCODE_HOUSE_KEY_COLLISIONS_SQL = """
SELECT k AS postcode_huisnummer, count(DISTINCT identificatie) AS addresses
FROM (SELECT lower(postcode || CAST(huisnummer AS VARCHAR) || coalesce(huisletter, '')
                   || coalesce(huisnummertoevoeging, '')) AS k, identificatie
      FROM addresses WHERE postcode IS NOT NULL AND huisnummer IS NOT NULL)
GROUP BY k HAVING count(DISTINCT identificatie) >= 2
"""


def units_per_building(links: DataFrame, buildings: DataFrame, units: DataFrame) -> DataFrame:
    """Per existing building, the number of distinct existing units linked to it."""
    pairs = links.select("identificatie", "gerelateerdpand").distinct().join(
        _ids(units), "identificatie", "left_semi")
    counts = pairs.groupBy("gerelateerdpand").agg(F.count(F.lit(1)).alias("units"))
    b = _ids(buildings)
    j = b.join(counts, b["identificatie"] == counts["gerelateerdpand"], "left")
    return j.select("identificatie", F.coalesce("units", F.lit(0)).alias("units"))


UNITS_PER_BUILDING_SQL = """
SELECT b.identificatie, count(DISTINCT l.identificatie) AS units
FROM (SELECT DISTINCT identificatie FROM buildings) b
LEFT JOIN (SELECT * FROM unit_buildings
           WHERE identificatie IN (SELECT identificatie FROM units)) l
  ON l.gerelateerdpand = b.identificatie
GROUP BY b.identificatie
"""

# (reference name, source table, source column, target table)
REFERENCES = [
    ("units.hoofdadres", "units", "hoofdadres", "addresses"),
    ("moorings.hoofdadres", "moorings", "hoofdadres", "addresses"),
    ("addresses.gerelateerdeopenbareruimte", "addresses", "gerelateerdeopenbareruimte", "streets"),
    ("streets.gerelateerdewoonplaats", "streets", "gerelateerdewoonplaats", "towns"),
    ("unit_buildings.gerelateerdpand", "unit_buildings", "gerelateerdpand", "buildings"),
    ("unit_buildings.identificatie", "unit_buildings", "identificatie", "units"),
    ("unit_purposes.identificatie", "unit_purposes", "identificatie", "units"),
]


def dangling_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per register reference: rows, rows whose target id is missing, distinct such values."""
    out = None
    for name, src, col, target in REFERENCES:
        vals = tables[src].select(F.col(col).alias("v")).where(F.col("v").isNotNull())
        tgt = _ids(tables[target], alias="v").withColumn("__hit", F.lit(True))
        j = vals.join(tgt, "v", "left")
        broken = F.col("__hit").isNull()
        r = j.agg(F.count(F.lit(1)).alias("rows"),
                  F.count(F.when(broken, F.lit(1))).alias("broken"),
                  F.count_distinct(F.when(broken, F.col("v"))).alias("distinct_broken"))
        r = r.select(F.lit(name).alias("reference"), "rows", "broken", "distinct_broken")
        out = r if out is None else out.unionByName(r)
    return out


DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE t.identificatie IS NULL) AS broken,
       count(DISTINCT CASE WHEN t.identificatie IS NULL THEN s.{col} END) AS distinct_broken
FROM {src} s LEFT JOIN (SELECT DISTINCT identificatie FROM {target}) t ON s.{col} = t.identificatie
WHERE s.{col} IS NOT NULL"""
    for name, src, col, target in REFERENCES)


def register_duplicate_ids(buildings: DataFrame, units: DataFrame, moorings: DataFrame) -> DataFrame:
    """Ids occurring in two or more rows of a table, with the number of distinct versions."""
    out = None
    for name, df in (("buildings", buildings), ("units", units), ("moorings", moorings)):
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        r = (versions.groupBy("identificatie")
             .agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("versions"))
             .where(F.col("rows") >= 2)
             .select(F.lit(name).alias("source"), "identificatie",
                     F.col("rows").cast("bigint").alias("rows"), "versions"))
        out = r if out is None else out.unionByName(r)
    return out


def units_without_building(units: DataFrame, links: DataFrame, buildings: DataFrame) -> DataFrame:
    """Units none of whose link rows points at an existing building, with their link count."""
    b = _ids(buildings, alias="gerelateerdpand").withColumn("__ok", F.lit(1))
    stats = links.join(b, "gerelateerdpand", "left").groupBy("identificatie").agg(
        F.count(F.lit(1)).alias("links"), F.count("__ok").alias("__good"))
    j = _ids(units).join(stats, "identificatie", "left")
    return j.where(F.coalesce("__good", F.lit(0)) == 0).select(
        "identificatie", F.coalesce("links", F.lit(0)).alias("links"))


UNITS_WITHOUT_BUILDING_SQL = """
SELECT u.identificatie, count(l.identificatie) AS links
FROM (SELECT DISTINCT identificatie FROM units) u
LEFT JOIN unit_buildings l ON l.identificatie = u.identificatie
GROUP BY u.identificatie
HAVING count(*) FILTER (WHERE l.gerelateerdpand IN (SELECT identificatie FROM buildings)) = 0
"""


def multi_building_units(units: DataFrame, links: DataFrame, buildings: DataFrame) -> DataFrame:
    """Units linked to two or more distinct existing buildings."""
    pairs = (links.select("identificatie", "gerelateerdpand").distinct()
             .join(_ids(buildings, alias="gerelateerdpand"), "gerelateerdpand", "left_semi")
             .join(_ids(units), "identificatie", "left_semi"))
    return (pairs.groupBy("identificatie").agg(F.count(F.lit(1)).alias("buildings"))
            .where(F.col("buildings") >= 2))


MULTI_BUILDING_UNITS_SQL = """
SELECT l.identificatie, count(DISTINCT l.gerelateerdpand) AS buildings
FROM unit_buildings l
WHERE l.gerelateerdpand IN (SELECT identificatie FROM buildings)
  AND l.identificatie IN (SELECT identificatie FROM units)
GROUP BY l.identificatie HAVING count(DISTINCT l.gerelateerdpand) >= 2
"""


def street_name_variants(streets: DataFrame) -> DataFrame:
    """Streets of one town whose names differ only in case, spacing or accents."""
    s = streets.where(F.col("openbareruimtenaam").isNotNull()).select(
        "gerelateerdewoonplaats", "identificatie", "openbareruimtenaam")
    s = s.withColumn("norm", fold_name(F.col("openbareruimtenaam")))
    keys = ["gerelateerdewoonplaats", "norm"]
    names = s.select(*keys, "openbareruimtenaam").distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("variants"))
    ids = s.select(*keys, "identificatie").distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("streets"))
    return names.where(F.col("variants") >= 2).join(ids, keys)


def empty_streets(streets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Streets that no address refers to."""
    used = addresses.select(F.col("gerelateerdeopenbareruimte").alias("identificatie"))
    return (streets.join(used, "identificatie", "left_anti").groupBy("identificatie")
            .agg(F.min("openbareruimtenaam").alias("name")))


EMPTY_STREETS_SQL = """
SELECT identificatie, min(openbareruimtenaam) AS name FROM streets
WHERE identificatie NOT IN (SELECT gerelateerdeopenbareruimte FROM addresses)
GROUP BY identificatie
"""


def _count_distinct_by(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    return (df.select(key, value).where(F.col(value).isNotNull()).distinct()
            .groupBy(key).agg(F.count(F.lit(1)).alias(out)))


def town_register_summary(towns: DataFrame, streets: DataFrame, addresses: DataFrame,
                          units: DataFrame) -> DataFrame:
    """Per town: its streets, the addresses on them, units at those addresses, postcodes."""
    s = streets.select(F.col("identificatie").alias("sid"), F.col("gerelateerdewoonplaats").alias("town"))
    a = addresses.select(F.col("identificatie").alias("aid"), "postcode",
                         F.col("gerelateerdeopenbareruimte").alias("sid")).join(s, "sid")
    u = units.select(F.col("identificatie").alias("uid"), F.col("hoofdadres").alias("aid")).join(
        a.select("aid", "town"), "aid")
    parts = [_count_distinct_by(s, "town", "sid", "streets"),
             _count_distinct_by(a, "town", "aid", "addresses"),
             _count_distinct_by(u, "town", "uid", "units"),
             _count_distinct_by(a, "town", "postcode", "postcodes")]
    out = towns.select("identificatie", F.col("woonplaatsnaam").alias("name"))
    for p in parts:
        out = out.join(p.withColumnRenamed("town", "identificatie"), "identificatie", "left")
    return out.select("identificatie", "name", *[F.coalesce(c, F.lit(0)).alias(c) for c in
                                                 ("streets", "addresses", "units", "postcodes")])


TOWN_REGISTER_SUMMARY_SQL = """
WITH s AS (SELECT identificatie AS sid, gerelateerdewoonplaats AS town FROM streets),
a AS (SELECT ad.identificatie AS aid, ad.postcode, s.town FROM addresses ad
      JOIN s ON ad.gerelateerdeopenbareruimte = s.sid),
u AS (SELECT un.identificatie AS uid, a.town FROM units un JOIN a ON un.hoofdadres = a.aid)
SELECT t.identificatie, t.woonplaatsnaam AS name,
  (SELECT count(DISTINCT sid) FROM s WHERE s.town = t.identificatie) AS streets,
  (SELECT count(DISTINCT aid) FROM a WHERE a.town = t.identificatie) AS addresses,
  (SELECT count(DISTINCT uid) FROM u WHERE u.town = t.identificatie) AS units,
  (SELECT count(DISTINCT postcode) FROM a WHERE a.town = t.identificatie) AS postcodes
FROM towns t
"""


def _unit_pc4(units: DataFrame, addresses: DataFrame) -> DataFrame:
    a = addresses.where(F.col("postcode").isNotNull()).select(
        F.col("identificatie").alias("hoofdadres"), F.substring("postcode", 1, 4).alias("pc4"))
    return units.select("identificatie", "hoofdadres").join(a, "hoofdadres").select(
        "identificatie", "pc4").distinct()


def purpose_mix_per_postcode(units: DataFrame, purposes: DataFrame, addresses: DataFrame
                             ) -> DataFrame:
    """Units per (4-character postcode, purpose); a unit counts under each of its purposes."""
    up = purposes.select("identificatie", F.col("gebruiksdoelverblijfsobject").alias("purpose")
                         ).distinct()
    j = _unit_pc4(units, addresses).join(up, "identificatie")
    return j.groupBy("pc4", "purpose").agg(F.count(F.lit(1)).alias("units"))


PURPOSE_MIX_PER_POSTCODE_SQL = """
WITH up AS (SELECT DISTINCT u.identificatie, substr(a.postcode, 1, 4) AS pc4
            FROM units u JOIN addresses a ON u.hoofdadres = a.identificatie
            WHERE a.postcode IS NOT NULL)
SELECT up.pc4, p.gebruiksdoelverblijfsobject AS purpose, count(DISTINCT up.identificatie) AS units
FROM up JOIN unit_purposes p ON p.identificatie = up.identificatie
GROUP BY up.pc4, p.gebruiksdoelverblijfsobject
"""


def floor_area_by_postcode(units: DataFrame, addresses: DataFrame) -> DataFrame:
    """Units, total and median floor area per 4-character postcode area."""
    a = addresses.where(F.col("postcode").isNotNull()).select(
        F.col("identificatie").alias("hoofdadres"), F.substring("postcode", 1, 4).alias("pc4"))
    j = units.select("identificatie", "hoofdadres", F.col("oppervlakteverblijfsobject").alias("m2")
                     ).join(a, "hoofdadres")
    counts = _count_distinct_by(j, "pc4", "identificatie", "units")
    pairs = j.select("pc4", "identificatie", "m2").where(F.col("m2").isNotNull()).distinct()
    totals = pairs.groupBy("pc4").agg(F.sum("m2").cast("bigint").alias("total_m2"))
    med = exact_median(pairs, ["pc4"], "m2", "median_m2")
    return counts.join(totals, "pc4", "left").join(med, "pc4", "left").select(
        "pc4", "units", "total_m2", "median_m2")


FLOOR_AREA_BY_POSTCODE_SQL = """
WITH j AS (SELECT u.identificatie, u.oppervlakteverblijfsobject AS m2, substr(a.postcode, 1, 4) AS pc4
           FROM units u JOIN addresses a ON u.hoofdadres = a.identificatie
           WHERE a.postcode IS NOT NULL),
p AS (SELECT DISTINCT pc4, identificatie, m2 FROM j WHERE m2 IS NOT NULL)
SELECT c.pc4, c.units, t.total_m2, t.median_m2
FROM (SELECT pc4, count(DISTINCT identificatie) AS units FROM j GROUP BY pc4) c
LEFT JOIN (SELECT pc4, sum(m2) AS total_m2, median(m2) AS median_m2 FROM p GROUP BY pc4) t
  ON c.pc4 = t.pc4
"""


def building_footprints(buildings: DataFrame) -> DataFrame:
    """One row per building id, the same version the building layer keeps, with the
    planar area of its footprint in RD square metres (NULL when the footprint is
    missing, malformed or not a polygon)."""
    from ..functions import geometry as G
    from ..operators.ranking import distinct_on
    b = buildings.select("identificatie", F.col("pandstatus").alias("status"), "bouwjaar", "geovlak")
    b = distinct_on(b, ["identificatie"])
    b = G.with_wkt_geometry(b, "geovlak", "__g", 28992)
    poly = F.col("__g")["type"].isin("Polygon", "MultiPolygon")
    return b.select("identificatie", F.when(poly, G.planar_area(F.col("__g"))).alias("area_m2"))


def building_footprint_area_by_postcode(buildings: DataFrame, links: DataFrame, units: DataFrame,
                                        addresses: DataFrame) -> DataFrame:
    """Buildings and their footprint area per 4-character postcode area.

    A building lies in every postcode area that one of its units' main
    addresses lies in, and counts once per area.  Columns: pc4, buildings,
    with_area (buildings with a polygon footprint), total_area_m2 and
    median_area_m2 over those footprints, in RD square metres.
    """
    bp = (links.select("identificatie", F.col("gerelateerdpand").alias("bid"))
          .join(_unit_pc4(units, addresses), "identificatie").select("bid", "pc4").distinct())
    fp = building_footprints(buildings).withColumnRenamed("identificatie", "bid")
    j = bp.join(fp, "bid")
    agg = j.groupBy("pc4").agg(F.count(F.lit(1)).alias("buildings"),
                               F.count("area_m2").alias("with_area"),
                               F.sum("area_m2").alias("total_area_m2"))
    med = exact_median(j, ["pc4"], "area_m2", "median_area_m2", bucket=F.floor("area_m2"))
    return agg.join(med, "pc4", "left").select("pc4", "buildings", "with_area", "total_area_m2",
                                               "median_area_m2")


def building_age_by_town(buildings, links, units, addresses, streets, towns) -> DataFrame:
    """Per town: buildings located through their units' addresses, and their construction years."""
    years = buildings.groupBy("identificatie").agg(F.min("bouwjaar").alias("year"))
    s = streets.select(F.col("identificatie").alias("sid"), F.col("gerelateerdewoonplaats").alias("town"))
    s = s.join(_ids(towns, alias="town"), "town", "left_semi")
    a = addresses.select(F.col("identificatie").alias("hoofdadres"),
                         F.col("gerelateerdeopenbareruimte").alias("sid")).join(s, "sid")
    u = units.select("identificatie", "hoofdadres").join(a, "hoofdadres").select(
        "identificatie", "town").distinct()
    bt = (links.select("identificatie", F.col("gerelateerdpand").alias("bid")).join(u, "identificatie")
          .select("bid", "town").distinct())
    bt = bt.join(years.withColumnRenamed("identificatie", "bid"), "bid")
    agg = bt.groupBy("town").agg(F.count(F.lit(1)).alias("buildings"),
                                 F.min("year").alias("oldest"), F.max("year").alias("newest"))
    med = exact_median(bt, ["town"], "year", "median_year")
    return agg.join(med, "town", "left").select("town", "buildings", "oldest", "newest",
                                                "median_year")


def geocode_address_lookup(units: DataFrame, addresses: DataFrame) -> DataFrame:
    """Postcode-house key to the WGS84 points of the units at that address."""
    a = addresses.select(F.col("identificatie").alias("hoofdadres"), K.postcode_house_key(
        "postcode", "huisnummer", "huisletter", "huisnummertoevoeging").alias("postcode_huisnummer")
    ).where(F.col("postcode_huisnummer").isNotNull())
    j = units.select("identificatie", "hoofdadres", "geopunt").join(a, "hoofdadres")
    j = rd_lon_lat(j, "geopunt").where(F.col("lon").isNotNull())
    return j.select("postcode_huisnummer", "identificatie", "lon", "lat").distinct()


def top_postcodes_by_units(units: DataFrame, addresses: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` 4-character postcode areas with the most distinct units, ties by code.

    The limit is the report itself: a top-k that keeps ``k`` rows per task
    and merges them, then ranks those ``k`` rows.
    """
    counts = _unit_pc4(units, addresses).groupBy("pc4").agg(F.count(F.lit(1)).alias("units"))
    top = counts.orderBy(F.desc("units"), F.asc("pc4")).limit(k)
    w = Window.orderBy(F.desc("units"), F.asc("pc4"))
    return top.select(F.row_number().over(w).alias("rank"), "pc4", "units")


TOP_POSTCODES_BY_UNITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units DESC, pc4) AS INTEGER) AS rank, pc4, units
FROM (SELECT substr(a.postcode, 1, 4) AS pc4, count(DISTINCT u.identificatie) AS units
      FROM units u JOIN addresses a ON u.hoofdadres = a.identificatie
      WHERE a.postcode IS NOT NULL GROUP BY 1)
ORDER BY units DESC, pc4 LIMIT 20
"""


def approx_distinct_postcodes_per_town(towns: DataFrame, streets: DataFrame, addresses: DataFrame,
                                       rsd: float = 0.01) -> DataFrame:
    """Approximate distinct postcodes per town (HyperLogLog++, relative error ``rsd``)."""
    s = streets.select(F.col("identificatie").alias("sid"), F.col("gerelateerdewoonplaats").alias("town"))
    s = s.join(_ids(towns, alias="town"), "town", "left_semi")
    a = addresses.where(F.col("postcode").isNotNull()).select(
        F.col("gerelateerdeopenbareruimte").alias("sid"), "postcode").join(s, "sid")
    return a.groupBy("town").agg(F.approx_count_distinct("postcode", rsd).alias("postcodes"))


# --- jobs over a tables folder ------------------------------------------------

REGISTER_TABLES = ["buildings", "units", "unit_purposes", "unit_buildings", "addresses", "streets",
                   "towns", "moorings"]


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in REGISTER_TABLES}


def run_formatted_addresses(spark, tables):
    """Display lines of all addresses."""
    t = _tables(spark, tables)
    return formatted_addresses(t["addresses"], t["streets"])


def run_postcode_house_key_collisions(spark, tables):
    """Shared postcode-house keys."""
    return postcode_house_key_collisions(_tables(spark, tables)["addresses"])


def run_units_per_building(spark, tables):
    """Units per existing building."""
    t = _tables(spark, tables)
    return units_per_building(t["unit_buildings"], t["buildings"], t["units"])


def run_dangling_references(spark, tables):
    """Broken references across the register."""
    return dangling_references(_tables(spark, tables))


def run_register_duplicate_ids(spark, tables):
    """Repeated ids and conflicting versions."""
    t = _tables(spark, tables)
    return register_duplicate_ids(t["buildings"], t["units"], t["moorings"])


def run_units_without_building(spark, tables):
    """Units with no existing building."""
    t = _tables(spark, tables)
    return units_without_building(t["units"], t["unit_buildings"], t["buildings"])


def run_multi_building_units(spark, tables):
    """Units spanning several buildings."""
    t = _tables(spark, tables)
    return multi_building_units(t["units"], t["unit_buildings"], t["buildings"])


def run_street_name_variants(spark, tables):
    """Candidate street merges."""
    return street_name_variants(_tables(spark, tables)["streets"])


def run_empty_streets(spark, tables):
    """Streets without addresses."""
    t = _tables(spark, tables)
    return empty_streets(t["streets"], t["addresses"])


def run_town_register_summary(spark, tables):
    """Register summary per town."""
    t = _tables(spark, tables)
    return town_register_summary(t["towns"], t["streets"], t["addresses"], t["units"])


def run_purpose_mix_per_postcode(spark, tables):
    """Units by purpose per postcode area."""
    t = _tables(spark, tables)
    return purpose_mix_per_postcode(t["units"], t["unit_purposes"], t["addresses"])


def run_floor_area_by_postcode(spark, tables):
    """Floor area per postcode area."""
    t = _tables(spark, tables)
    return floor_area_by_postcode(t["units"], t["addresses"])


def run_building_age_by_town(spark, tables):
    """Construction years per town."""
    t = _tables(spark, tables)
    return building_age_by_town(t["buildings"], t["unit_buildings"], t["units"], t["addresses"],
                                t["streets"], t["towns"])


def run_geocode_address_lookup(spark, tables):
    """Geocoding lookup by postcode-house key."""
    t = _tables(spark, tables)
    return geocode_address_lookup(t["units"], t["addresses"])


def run_top_postcodes_by_units(spark, tables, k: int = 20):
    """Top postcode areas by units."""
    t = _tables(spark, tables)
    return top_postcodes_by_units(t["units"], t["addresses"], k)


def run_approx_distinct_postcodes_per_town(spark, tables):
    """Approximate distinct postcodes per town."""
    t = _tables(spark, tables)
    return approx_distinct_postcodes_per_town(t["towns"], t["streets"], t["addresses"])


def run_building_footprint_area_by_postcode(spark, tables):
    """Footprint area of buildings per 4-character postcode area."""
    t = _tables(spark, tables)
    return building_footprint_area_by_postcode(t["buildings"], t["unit_buildings"], t["units"],
                                               t["addresses"])


# Grid cell edge in RD metres for finding touching building footprints.
BLOCK_CELL_M = 200.0


def building_blocks(buildings: DataFrame, cell_size: float = BLOCK_CELL_M) -> DataFrame:
    """Blocks of buildings whose footprints touch or overlap, directly or through others.

    Columns: identificatie, block (smallest id in the block, text order), size.
    """
    from ..functions import geometry as G
    from ..operators.graph import component_sizes, connected_components
    from ..operators.spatial import intersecting_pairs, meeting_points
    b = buildings.select("identificatie", "geovlak").where(F.col("geovlak").isNotNull())
    # Buildings with the same footprint are one block already; one of them stands for all of them.
    first = b.groupBy("geovlak").agg(F.min("identificatie").alias("first"))
    first = G.with_wkt_geometry(first, "geovlak", "__g", 28992)
    first = first.where(F.col("__g").isNotNull() & (F.col("__g")["type"].isin("Polygon", "MultiPolygon")))
    # Footprints are parsed once into a table in the shared folder, which the joins read again.
    scratch = Scratch(buildings.sparkSession, "building-blocks")
    first = scratch.table(first.withColumn("__g", G.force_2d(F.col("__g"))), "footprints")
    members = scratch.table(b.join(first.select("geovlak", "first"), "geovlak").select("identificatie", "first"), "members")
    # Footprints on top of each other are grouped first, so that only pairs from different groups are compared.
    stacked = scratch.table(meeting_points(first, "first", "__g"), "stacked")
    groups = connected_components(first.select(F.col("first").alias("id")), stacked).withColumnRenamed("id", "first")
    pairs = intersecting_pairs(first.join(groups, "first"), "first", "__g", cell_size, apart="component")
    labels = connected_components(
        members.select(F.col("identificatie").alias("id")),
        pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
        .unionByName(groups.select(F.col("first").alias("src"), F.col("component").alias("dst")))
        .unionByName(members.select(F.col("identificatie").alias("src"), F.col("first").alias("dst"))))
    scratch.close()
    return component_sizes(labels).select(F.col("id").alias("identificatie"),
                                          F.col("component").alias("block"), "size")


def run_building_blocks(spark, tables):
    """Blocks of touching buildings."""
    return building_blocks(_tables(spark, tables)["buildings"])
