"""Where the objects of the register are: their addresses, footprints and map tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions.spatial import polygon_distance
from ..operators.fields import drop_missing_geometry, register_sql_functions
from ..operators.ranking import distinct_on
from ..session import layers_dir, read_table
from ..sinks.layers import read_layer, replace_layer
from .register import resolve_addresses


def address_directory(units: DataFrame, moorings: DataFrame, addresses: DataFrame, streets: DataFrame,
                      towns: DataFrame) -> DataFrame:
    """Every unit, berth and caravan site at each of its main addresses.

    Columns: soort, identificatie, hoofdadres, adres (a display line), nummer
    (the house number key), postcode, woonplaats.  An address without a known
    street and town drops the object.  ``adres`` and ``nummer_letter_toevoeging``
    can be called from SQL afterwards.
    """
    register_sql_functions(units.sparkSession)
    keys = ["soort", "identificatie", "hoofdadres"]
    objects = units.withColumn("soort", F.lit("verblijfsobject")).select(*keys).unionByName(moorings.select(*keys))
    chain = resolve_addresses(addresses, streets, towns).withColumnRenamed("adres_id", "hoofdadres")
    return distinct_on(objects.join(chain, "hoofdadres").select(
        *keys, F.expr("adres(straat, huisnummer, huisletter, toevoeging)").alias("adres"),
        F.expr("nummer_letter_toevoeging(huisnummer, huisletter, toevoeging)").alias("nummer"),
        "postcode", "woonplaats"), keys)


ADDRESS_DIRECTORY_SQL = """
SELECT DISTINCT o.soort, o.identificatie, o.hoofdadres,
  concat_ws(' ', s.openbareruimtenaam, CASE WHEN a.huisnummer IS NOT NULL THEN
    concat_ws(' ', a.huisnummer, a.huisletter, a.huisnummertoevoeging) END) AS adres,
  CASE WHEN a.huisnummer IS NOT NULL THEN lower(concat(a.huisnummer, a.huisletter, a.huisnummertoevoeging)) END AS nummer,
  a.postcode, t.woonplaatsnaam AS woonplaats
FROM (SELECT 'verblijfsobject' AS soort, identificatie, hoofdadres FROM units
      UNION ALL SELECT soort, identificatie, hoofdadres FROM moorings) o
JOIN addresses a ON a.identificatie = o.hoofdadres
JOIN streets s ON s.identificatie = a.gerelateerdeopenbareruimte
JOIN towns t ON t.identificatie = s.gerelateerdewoonplaats
"""


def units_outside_buildings(units: DataFrame, links: DataFrame, buildings: DataFrame) -> DataFrame:
    """Links from a unit to a building whose footprint it lies outside of.

    Columns: identificatie, gerelateerdpand, distance_m: the smallest distance
    between any point of the unit and any footprint of the building, in RD metres.
    Links without a readable point and footprint aren't judged.
    """
    points = units.select("identificatie", G.point_xy("geopunt").alias("at")).where(F.col("at").isNotNull()).distinct()
    shapes = buildings.select(F.col("identificatie").alias("gerelateerdpand"), "geovlak").distinct()
    shapes = drop_missing_geometry(G.with_wkt_geometry(shapes, "geovlak", "shape", 28992), "shape").drop("geovlak")
    near = links.select("identificatie", "gerelateerdpand").distinct().join(points, "identificatie").join(
        shapes, "gerelateerdpand")
    distance = polygon_distance(F.col("shape"), F.col("at")["x"], F.col("at")["y"])
    return near.groupBy("identificatie", "gerelateerdpand").agg(F.min(distance).alias("distance_m")).where(
        F.col("distance_m") > 0)


def building_footprints(buildings: DataFrame) -> DataFrame:
    """Readable footprints with the box that they fill in degrees.

    Columns: identificatie, status, bouwjaar, geometry (GeoJSON, WGS84), box.
    """
    b = drop_missing_geometry(G.with_wkt_geometry(buildings, "geovlak", "shape", 28992), "shape")
    b = b.withColumn("shape", G.to_wgs84(F.col("shape")))
    return b.select("identificatie", F.col("pandstatus").alias("status"), "bouwjaar",
                    G.to_geojson(F.col("shape")).alias("geometry"), G.bbox(F.col("shape")).alias("box"))


def tile_x(lon: Column, zoom: Column) -> Column:
    """Column of the web map tile at a longitude."""
    return F.floor(F.pow(F.lit(2.0), zoom) * (lon + 180) / 360).cast("int")


def tile_y(lat: Column, zoom: Column) -> Column:
    """Row of the web map tile at a latitude, counted from the north."""
    angle = F.radians(lat)
    return F.floor(F.pow(F.lit(2.0), zoom) * (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / F.pi()) / 2).cast("int")


def building_map_tiles(footprints: DataFrame, years: DataFrame, lowest: int = 6, highest: int = 16) -> DataFrame:
    """Buildings and their mean construction year per web map tile that their boxes reach.

    ``years`` has the identificatie and bouwjaar of all building rows; the
    smallest year of a building counts.  Columns: zoom, x, y, buildings, mean_bouwjaar.
    """
    zoom, box = F.col("zoom"), F.col("box")
    t = footprints.where(box.isNotNull()).select("identificatie", "box", F.explode(F.lit(
        list(range(lowest, highest + 1)))).alias("zoom"))
    t = t.withColumn("x", F.explode(F.sequence(tile_x(box["minx"], zoom), tile_x(box["maxx"], zoom))))
    t = t.withColumn("y", F.explode(F.sequence(tile_y(box["maxy"], zoom), tile_y(box["miny"], zoom))))
    year = years.groupBy("identificatie").agg(F.min("bouwjaar").alias("bouwjaar"))
    reached = t.select("identificatie", "zoom", "x", "y").distinct()
    return reached.join(year, "identificatie").groupBy("zoom", "x", "y").agg(
        F.count(F.lit(1)).alias("buildings"), F.avg("bouwjaar").alias("mean_bouwjaar"))


# --- jobs over a tables folder ------------------------------------------------

def run_address_directory(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the address directory as a table and return it."""
    root = out or layers_dir(spark, tables)
    names = ("units", "moorings", "addresses", "streets", "towns")
    replace_layer(address_directory(*[read_table(spark, tables, n) for n in names]), root, "address_directory")
    return read_layer(spark, root, "address_directory")


def run_units_outside_buildings(spark: SparkSession, tables: str) -> DataFrame:
    """Units outside the buildings that they are linked to."""
    return units_outside_buildings(*[read_table(spark, tables, n) for n in ("units", "unit_buildings", "buildings")])


def run_building_map_tiles(spark: SparkSession, tables: str, out: str | None = None, lowest: int = 6,
                           highest: int = 16) -> DataFrame:
    """Write all footprints, sorted by their tile, and the tiles; return the tiles."""
    root, buildings = out or layers_dir(spark, tables), read_table(spark, tables, "buildings")
    footprints, zoom = building_footprints(buildings), F.lit(highest)
    footprints = footprints.withColumns({"x": tile_x(F.col("box")["minx"], zoom), "y": tile_y(F.col("box")["maxy"], zoom)})
    replace_layer(footprints.repartitionByRange("x", "y").sortWithinPartitions("x", "y"), root, "footprints")
    tiles = building_map_tiles(read_layer(spark, root, "footprints"), buildings, lowest, highest)
    replace_layer(tiles, root, "building_tiles")
    return read_layer(spark, root, "building_tiles")
