"""The building and address register: its layers and the postcode rollups.

Inputs are the register tables (buildings, units, unit purposes, unit to
building links, addresses, streets, towns, moorings).  Every layer is one
lazy plan of scans, joins and aggregates; rows cross the network only at the
join and aggregate exchanges.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import keys as K
from ..operators.aggregates import collect_ids
from ..operators.fields import digits_to_bigint, require_fields
from ..operators.ranking import distinct_on
from ..session import Scratch, layers_dir, read_table
from ..sinks.layers import materialize, publish_layer

# Descriptor values shared by every register layer, and each layer's own.
REGISTER_BASE = {
    "category": "administrative",
    "licence": "CC0",
    "data_sources": ["national building and address register"],
}
LAYER_DESCRIPTORS = {
    "bag.pand": {"name": "bag.pand", "subcategory": "buildings", "rdf_type": "bag:Pand",
                 "title": "Buildings"},
    "bag.vbo": {"name": "bag.vbo", "subcategory": "addresses", "rdf_type": "bag:Verblijfsobject",
                "title": "Addressable units"},
    "bag.ligplaats": {"name": "bag.ligplaats", "subcategory": "buildings",
                      "rdf_type": "bag:Ligplaats", "title": "Berths"},
    "bag.standplaats": {"name": "bag.standplaats", "subcategory": "buildings",
                        "rdf_type": "bag:Standplaats", "title": "Caravan sites"},
    "bag.pc4": {"name": "bag.pc4", "subcategory": "postcodes", "rdf_type": "dbpedia:Location",
                "title": "Postcode areas (4)"},
    "bag.pc5": {"name": "bag.pc5", "subcategory": "postcodes", "rdf_type": "dbpedia:Location",
                "title": "Postcode areas (5)"},
    "bag.pc6": {"name": "bag.pc6", "subcategory": "postcodes", "rdf_type": "dbpedia:Location",
                "title": "Postcodes"},
}

ADDRESS_FIELDS = ["straat", "huisnummer", "huisletter", "toevoeging", "postcode",
                  "postcode_huisnummer", "woonplaats"]


def rd_lon_lat(df: DataFrame, wkt: str) -> DataFrame:
    """Add ``lon`` and ``lat``: a POINT text in RD converted to WGS84, Z dropped."""
    p = "__pt"
    df = df.withColumn(p, G.point_xy(F.col(wkt)))
    lon, lat = G.rd_to_wgs84(F.col(p)["x"], F.col(p)["y"])
    return df.withColumns({"lon": lon, "lat": lat}).drop(p)


def rd_geojson(df: DataFrame, wkt: str, out: str = "geometry") -> DataFrame:
    """Replace WKT column ``wkt`` by ``out``: GeoJSON text of the geometry in WGS84."""
    df = G.with_wkt_geometry(df, wkt, "__geom", 28992, wgs84=True)
    return df.withColumn(out, G.to_geojson(F.col("__geom"))).drop("__geom")


def resolve_addresses(addresses: DataFrame, streets: DataFrame, towns: DataFrame) -> DataFrame:
    """Each address with its street name and the street's town name (inner chain).

    Columns: adres_id, huisnummer, huisletter, toevoeging, postcode, straat,
    woonplaats, postcode_huisnummer.  A broken street or town link drops the
    address.  The town table is a fixed list, so it is broadcast; the street
    join is left to adaptive execution, which also splits skewed streets.
    """
    a = addresses.select(
        F.col("identificatie").alias("adres_id"), "huisnummer", "huisletter",
        F.col("huisnummertoevoeging").alias("toevoeging"), "postcode",
        F.col("gerelateerdeopenbareruimte").alias("street_id"))
    s = streets.select(F.col("identificatie").alias("street_id"),
                       F.col("openbareruimtenaam").alias("straat"),
                       F.col("gerelateerdewoonplaats").alias("town_id"))
    t = towns.select(F.col("identificatie").alias("town_id"),
                     F.col("woonplaatsnaam").alias("woonplaats"))
    chain = a.join(s, "street_id").join(F.broadcast(t), "town_id")
    return chain.withColumn("postcode_huisnummer", K.postcode_house_key(
        "postcode", "huisnummer", "huisletter", "toevoeging")).drop("street_id", "town_id")


def join_purposes(units: DataFrame, purposes: DataFrame) -> DataFrame:
    """Units that have at least one purpose, with one of them (the smallest) as gebruiksdoel."""
    p = purposes.groupBy("identificatie").agg(
        F.min("gebruiksdoelverblijfsobject").alias("gebruiksdoel"))
    return units.join(p, "identificatie")


def attach_building_ids(units: DataFrame, links: DataFrame, buildings: DataFrame) -> DataFrame:
    """Add ``pand_ids``: the unit's linked building ids that exist, comma-joined in
    numeric order, one entry per (link row, building row) pair; NULL when none.
    """
    pairs = links.join(buildings.select(F.col("identificatie").alias("gerelateerdpand")), "gerelateerdpand")
    ids = collect_ids(pairs, "identificatie", "gerelateerdpand", "pand_ids")
    return units.join(ids, "identificatie", "left")


def buildings_layer(buildings: DataFrame) -> DataFrame:
    """One object per building id: status, construction year and WGS84 footprint.

    Columns: id BIGINT, status, bouwjaar, geometry (GeoJSON).  An id with
    several rows keeps one whole row; a NULL or malformed footprint gives a
    NULL geometry and the building stays.
    """
    b = buildings.select("identificatie", F.col("pandstatus").alias("status"), "bouwjaar", "geovlak")
    b = distinct_on(b, ["identificatie"])
    b = rd_geojson(b, "geovlak")
    return b.select(digits_to_bigint("identificatie").alias("id"), "status", "bouwjaar", "geometry")


def units_layer(units: DataFrame, purposes: DataFrame, links: DataFrame, buildings: DataFrame,
                addresses: DataFrame, streets: DataFrame, towns: DataFrame) -> DataFrame:
    """One object per addressable unit with a purpose and a resolvable address.

    Columns: id, pand_ids, status, gebruiksdoel, oppervlakte, the seven
    address fields, lon, lat (WGS84).
    """
    chain = resolve_addresses(addresses, streets, towns)
    u = units.select("identificatie", "hoofdadres", F.col("verblijfsobjectstatus").alias("status"),
                     F.col("oppervlakteverblijfsobject").alias("oppervlakte"), "geopunt")
    u = u.join(chain, u["hoofdadres"] == chain["adres_id"]).drop("adres_id")
    u = distinct_on(u, ["identificatie"])
    u = join_purposes(u, purposes)
    u = attach_building_ids(u, links, buildings)
    u = rd_lon_lat(u, "geopunt")
    return u.select(digits_to_bigint("identificatie").alias("id"), "pand_ids", "status",
                    "gebruiksdoel", F.col("oppervlakte").cast("int").alias("oppervlakte"),
                    *ADDRESS_FIELDS, "lon", "lat")


def plots_layer(moorings: DataFrame, kind: str, addresses: DataFrame, streets: DataFrame,
                towns: DataFrame) -> DataFrame:
    """Berths (``ligplaats``) or caravan sites (``standplaats``) with resolved address.

    Columns: id, status, the seven address fields, geometry (GeoJSON, WGS84).
    """
    chain = resolve_addresses(addresses, streets, towns)
    m = moorings.where(F.col("soort") == kind).select("identificatie", "hoofdadres", "status",
                                                      "geovlak")
    m = m.join(chain, m["hoofdadres"] == chain["adres_id"]).drop("adres_id", "hoofdadres")
    m = distinct_on(m, ["identificatie"])
    m = rd_geojson(m, "geovlak")
    return m.select(digits_to_bigint("identificatie").alias("id"), "status", *ADDRESS_FIELDS,
                    "geometry")


def berths_layer(moorings, addresses, streets, towns) -> DataFrame:
    """The berths layer (``bag.ligplaats``)."""
    return plots_layer(moorings, "ligplaats", addresses, streets, towns)


def sites_layer(moorings, addresses, streets, towns) -> DataFrame:
    """The caravan sites layer (``bag.standplaats``)."""
    return plots_layer(moorings, "standplaats", addresses, streets, towns)


def postcode_points(units: DataFrame, addresses: DataFrame) -> DataFrame:
    """One WGS84 point per (unit row, main address) pair with a postcode.

    Columns: pc4, pc5, pc6, lon, lat.  Repeated unit rows repeat; a NULL or
    malformed point keeps its row with NULL coordinates.
    """
    a = require_fields(addresses, ["postcode"]).select(
        F.col("identificatie").alias("hoofdadres"), "postcode")
    u = units.select("hoofdadres", "geopunt").join(a, "hoofdadres")
    u = rd_lon_lat(u, "geopunt")
    return u.select(*[v.alias(k) for k, v in K.postcode_prefixes("postcode").items()], "lon", "lat")


def postcode_centroids(points: DataFrame) -> DataFrame:
    """Centroids per 4-character, 5-character and full postcode.

    Columns: level ('pc4', 'pc5', 'pc6'), code, lon, lat, n_points.  One pass:
    points are summed per full postcode, each postcode row then contributes
    its sums and counts to its three levels, which gives the same means as
    averaging the points of each level directly.
    """
    ok = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    pc6 = points.groupBy("pc6").agg(
        F.sum(F.when(ok, F.col("lon"))).alias("sx"), F.sum(F.when(ok, F.col("lat"))).alias("sy"),
        F.count(F.when(ok, F.lit(1))).alias("n"))
    levels = F.array(
        F.struct(F.lit("pc4").alias("level"), F.substring("pc6", 1, 4).alias("code")),
        F.struct(F.lit("pc5").alias("level"), F.substring("pc6", 1, 5).alias("code")),
        F.struct(F.lit("pc6").alias("level"), F.col("pc6").alias("code")))
    per_level = pc6.select(F.inline(levels), "sx", "sy", "n")
    g = per_level.groupBy("level", "code").agg(F.sum("sx").alias("sx"), F.sum("sy").alias("sy"),
                                               F.sum("n").alias("n"))
    return g.select("level", "code", (F.col("sx") / F.col("n")).alias("lon"),
                    (F.col("sy") / F.col("n")).alias("lat"), F.col("n").cast("bigint").alias("n_points"))


POSTCODE_CENTROIDS_SQL = """
WITH pts AS (
  SELECT a.postcode AS pc6, substr(a.postcode, 1, 5) AS pc5, substr(a.postcode, 1, 4) AS pc4,
         CAST(regexp_extract(u.geopunt, '\\(\\s*(-?[0-9.]+)\\s+(-?[0-9.]+)', 1) AS DOUBLE) AS x,
         CAST(regexp_extract(u.geopunt, '\\(\\s*(-?[0-9.]+)\\s+(-?[0-9.]+)', 2) AS DOUBLE) AS y
  FROM units u JOIN addresses a ON u.hoofdadres = a.identificatie
  WHERE a.postcode IS NOT NULL
), conv AS (
  SELECT pc4, pc5, pc6, (x - 155000) / 100000 AS dx, (y - 463000) / 100000 AS dy FROM pts
), ll AS (
  SELECT pc4, pc5, pc6,
    5.38720621 + (5260.52916 * dx + 105.94684 * dx * dy + 2.45656 * dx * dy * dy
      - 0.81885 * dx * dx * dx + 0.05594 * dx * dy * dy * dy - 0.05607 * dx * dx * dx * dy
      + 0.01199 * dy - 0.00256 * dx * dx * dx * dy * dy + 0.00128 * dx * dy * dy * dy * dy
      + 0.00022 * dy * dy - 0.00022 * dx * dx + 0.00026 * dx * dx * dx * dx * dx) / 3600 AS lon,
    52.15517440 + (3235.65389 * dy - 32.58297 * dx * dx - 0.24750 * dy * dy
      - 0.84978 * dx * dx * dy - 0.06550 * dy * dy * dy - 0.01709 * dx * dx * dy * dy
      - 0.00738 * dx + 0.00530 * dx * dx * dx * dx - 0.00039 * dx * dx * dy * dy * dy
      + 0.00033 * dx * dx * dx * dx * dy - 0.00012 * dx * dy) / 3600 AS lat
  FROM conv
)
SELECT 'pc4' AS level, pc4 AS code, avg(lon) AS lon, avg(lat) AS lat, count(lon) AS n_points
FROM ll GROUP BY pc4
UNION ALL
SELECT 'pc5', pc5, avg(lon), avg(lat), count(lon) FROM ll GROUP BY pc5
UNION ALL
SELECT 'pc6', pc6, avg(lon), avg(lat), count(lon) FROM ll GROUP BY pc6
"""


# --- jobs over a tables folder ------------------------------------------------

def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def _publish(objects: DataFrame, tables: str, out: str | None, name: str, **how) -> DataFrame:
    root = out or layers_dir(objects.sparkSession, tables)
    return publish_layer(objects, root, name, LAYER_DESCRIPTORS[name], REGISTER_BASE, **how)


def run_buildings_layer(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Replace the buildings layer and return its objects."""
    return _publish(buildings_layer(*_t(spark, tables, "buildings")), tables, out, "bag.pand")


def run_units_layer(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Replace the units layer and return its objects."""
    units = units_layer(*_t(spark, tables, "units", "unit_purposes", "unit_buildings", "buildings",
                            "addresses", "streets", "towns"))
    return _publish(units, tables, out, "bag.vbo", title="straat")


def run_berths_layer(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Replace the berths layer and return its objects."""
    berths = berths_layer(*_t(spark, tables, "moorings", "addresses", "streets", "towns"))
    return _publish(berths, tables, out, "bag.ligplaats", title="straat")


def run_sites_layer(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Replace the caravan sites layer and return its objects."""
    sites = sites_layer(*_t(spark, tables, "moorings", "addresses", "streets", "towns"))
    return _publish(sites, tables, out, "bag.standplaats", title="straat")


def run_postcode_points(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the postcode point table, clustered by postcode, and return it."""
    points = postcode_points(*_t(spark, tables, "units", "addresses"))
    root = out or layers_dir(spark, tables)
    return materialize(points, f"{root}/postcode_points/{uuid.uuid4().hex}", ["pc6"])


def run_postcode_centroids(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Replace the three postcode layers and return their objects.

    The point table is written once, and rolled up once for all three.
    """
    scratch = Scratch(spark, "centroids")
    centroids = scratch.table(postcode_centroids(run_postcode_points(spark, tables, out)), "levels")
    levels = []
    for level in ("pc4", "pc5", "pc6"):
        objects = centroids.where(F.col("level") == level).drop("level")
        written = _publish(objects, tables, out, f"bag.{level}", id="code", title="code")
        levels.append(written.select(F.lit(level).alias("level"), *written.columns))
    scratch.close()
    return levels[0].unionByName(levels[1]).unionByName(levels[2])
