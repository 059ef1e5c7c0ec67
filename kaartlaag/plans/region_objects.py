"""The objects of the map layers that lie in each administrative region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..operators.cover import objects_in_regions
from ..operators.nearest import nearest
from ..session import Scratch, layers_dir, read_table
from ..sinks.layers import read_layer, replace_layer
from .register import rd_lon_lat
from .regions import units_in_neighbourhoods

#: Grid cell edge in RD metres for placing objects in regions.
REGION_CELL_M = 1000.0


def layer_geometry(buildings: DataFrame, units: DataFrame, moorings: DataFrame, segments: DataFrame) -> DataFrame:
    """The geometry of all register and road objects in RD: ``layer, id, shape``; several rows of an object stay."""
    shapes = buildings.select(F.lit("bag.pand").alias("layer"), F.col("identificatie").alias("id"), F.col("geovlak").alias("wkt"))
    plots = moorings.where(F.col("soort").isin("ligplaats", "standplaats")).select(
        F.concat(F.lit("bag."), "soort").alias("layer"), F.col("identificatie").alias("id"), F.col("geovlak").alias("wkt"))
    roads = segments.select(F.lit("nwb").alias("layer"), F.col("wvk_id").cast("string").alias("id"), F.col("geom").alias("wkt"))
    shapes = G.with_wkt_geometry(shapes.unionByName(plots).unionByName(roads), "wkt", "shape", 28992).drop("wkt")
    at = G.point_xy("geopunt")
    points = units.select(F.lit("bag.vbo").alias("layer"), F.col("identificatie").alias("id"), at.alias("at")).select(
        "layer", "id", G.point(F.col("at")["x"], F.col("at")["y"], 28992).alias("shape"))
    return shapes.unionByName(points).where(F.col("shape").isNotNull())


def region_objects(objects: DataFrame, regions: DataFrame, cell_size: float = REGION_CELL_M) -> DataFrame:
    """Every region and object that share a point, each pair once: ``gid, layer, id``.

    Regions of all levels count, each by its own polygons, so an object lies in several.
    """
    polygons = G.with_wkt_geometry(regions.select("gid", "geometrie"), "geometrie", "outline", 28992)
    return objects_in_regions(objects, "shape", polygons.where(F.col("outline").isNotNull()), "gid", "outline", cell_size).select(
        "gid", "layer", "id")


def units_far_from_sensors(units: DataFrame, regions: DataFrame, sites: DataFrame, distance: float = 1000.0) -> DataFrame:
    """Units per neighbourhood, and how many of them are farther than ``distance`` metres from any sensor.

    Columns: gid, buurt_code, units, far_units, far_share (null without
    units).  The sensor nearest to any point of a unit counts, also one
    outside the neighbourhood; without sensors every unit is far.
    """
    scratch = Scratch(units.sparkSession, "far-units")
    placed = scratch.table(units_in_neighbourhoods(units, regions), "placed")
    points = rd_lon_lat(units.select("identificatie", "geopunt"), "geopunt").where(F.col("lon").isNotNull())
    points = points.join(placed, "identificatie", "left_semi")
    # Units of one building share their point, so each place is searched once.
    points = scratch.table(points.groupBy("lon", "lat").agg(F.collect_set("identificatie").alias("at")).withColumn(
        "place", F.monotonically_increasing_id()), "places")
    found = nearest(points.select("place", "lon", "lat"), "place", sites.select("site_id", "lon", "lat"), "site_id")
    close = (points.join(found.where(F.col("distance_m") <= distance), "place").select(F.explode("at").alias("identificatie"))
             .distinct().withColumn("close", F.lit(True)))
    counted = placed.join(close, "identificatie", "left").groupBy("gid").agg(
        F.count(F.lit(1)).alias("units"), F.count(F.when(F.col("close").isNull(), 1)).alias("far_units"))
    b = regions.where(F.col("niveau") == "buurt").select("gid", F.col("BU_CODE").alias("buurt_code"))
    return b.join(counted, "gid", "left").select(
        "gid", "buurt_code", F.coalesce("units", F.lit(0)).alias("units"), F.coalesce("far_units", F.lit(0)).alias("far_units"),
        (F.col("far_units") / F.col("units")).alias("far_share"))


# --- jobs over a tables folder ------------------------------------------------

def run_layer_objects_by_region(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the links between regions and objects as table ``region_objects``, and count them per region and layer."""
    root, regions = out or layers_dir(spark, tables), read_table(spark, tables, "regions")
    objects = layer_geometry(*[read_table(spark, tables, t) for t in ("buildings", "units", "moorings", "road_segments")])
    replace_layer(region_objects(objects, regions), root, "region_objects")
    counted = read_layer(spark, root, "region_objects").groupBy("gid", "layer").agg(F.count(F.lit(1)).alias("objects"))
    return regions.select("gid", "niveau").join(counted, "gid").select("gid", "niveau", "layer", "objects")


def run_units_far_from_sensors(spark: SparkSession, tables: str, distance: float = 1000.0) -> DataFrame:
    """Units far from any air quality sensor, per neighbourhood."""
    return units_far_from_sensors(*[read_table(spark, tables, t) for t in ("units", "regions", "sensor_sites")], distance)
