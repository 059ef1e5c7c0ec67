"""Daily maps of particulate levels between the sensors."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import values as V
from ..operators.nearest import EARTH_RADIUS_M, haversine_m
from ..session import layers_dir, read_table
from ..sinks.layers import read_layer, replace_layer
from .airq import distinct_readings, typed_readings


def cells_around(points: DataFrame, size: float, radius_m: float) -> DataFrame:
    """Grid cells whose centre lies within a distance of each point: ``x, y, distance_m`` beside the point's columns.

    ``points`` has ``lon`` and ``lat`` in degrees.  ``size`` is the edge of a cell in
    degrees and divides 360, so that cells go on across the 180th meridian.
    """
    around = round(360 / size)
    if not math.isclose(around * size, 360):
        raise ValueError(f"cells of {size} degrees don't fill a circle")
    angle = radius_m / EARTH_RADIUS_M
    wide = F.lit(math.sin(angle)) / F.cos(F.radians("lat"))  # from 1 on, a pole lies within the distance
    reach = F.when((wide >= 1) | (wide < 0), F.lit(180.0)).otherwise(F.degrees(F.asin(wide)))
    west = F.floor((F.col("lon") - reach) / size) - 1
    east = F.least(F.floor((F.col("lon") + reach) / size) + 1, west + around - 1)
    south, north = [F.floor((F.col("lat") + sign * math.degrees(angle)) / size) + sign for sign in (-1, 1)]
    half = around // 2
    cells = points.withColumn("y", F.explode(F.sequence(south, north))).withColumn("x", F.explode(F.sequence(west, east)))
    cells = cells.withColumn("x", F.pmod(F.col("x") + half, F.lit(around)) - half)
    lon, lat = (F.col("x") + 0.5) * size, (F.col("y") + 0.5) * size
    return cells.withColumn("distance_m", haversine_m(lon, lat, F.col("lon"), F.col("lat"))).where(
        (F.abs(lat) <= 90) & (F.col("distance_m") <= radius_m))


def air_quality_map(raw: DataFrame, size: float = 0.005, radius_m: float = 2000.0) -> DataFrame:
    """PM10 per grid cell and UTC day, from the sensors around: ``day, x, y, pm10, sensors``.

    Cell (x, y) begins at x and y times ``size`` degrees.  Its value is the mean
    of the daily means of all sensors within ``radius_m`` of its centre, weighted by
    the inverse of the squared distance; a sensor right at the centre counts alone.
    Readings are reduced to sensor-days first, so a busy sensor costs no more than others.
    """
    t = typed_readings(distinct_readings(raw))
    known = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    sensors = t.where(known).groupBy("sensorname").agg(F.avg("lon").alias("lon"), F.avg("lat").alias("lat"))
    days = t.where("srv_ts IS NOT NULL AND pm10 IS NOT NULL").groupBy("sensorname", V.utc_date("srv_ts").alias("day")).agg(
        F.avg("pm10").alias("pm10"))
    near = cells_around(sensors, size, radius_m).select("sensorname", "x", "y", "distance_m")
    here = F.col("distance_m") == 0
    weight = F.when(~here, 1 / (F.col("distance_m") * F.col("distance_m")))
    return days.join(near, "sensorname").groupBy("day", F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y")).agg(
        F.coalesce(F.avg(F.when(here, F.col("pm10"))), F.sum(weight * F.col("pm10")) / F.sum(weight)).alias("pm10"),
        F.count(F.lit(1)).alias("sensors"))


# --- jobs over a tables folder ------------------------------------------------

def run_air_quality_map(spark: SparkSession, tables: str, out: str | None = None, size: float = 0.005,
                        radius_m: float = 2000.0) -> DataFrame:
    """Replace the map by one of the present readings, and return it."""
    root = out or layers_dir(spark, tables)
    replace_layer(air_quality_map(read_table(spark, tables, "air_readings"), size, radius_m), root, "air_quality_map")
    return read_layer(spark, root, "air_quality_map")
