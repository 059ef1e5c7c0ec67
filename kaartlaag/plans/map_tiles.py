"""Vector map tiles of buildings, roads and regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..operators.tiles import tile_pieces
from ..session import Scratch, layers_dir, read_table
from ..sinks.layers import read_layer, replace_layer

#: Layers on the map: the table, its id and its geometry text.
MAP_LAYERS = {"bag.pand": ("buildings", "identificatie", "geovlak"), "nwb": ("road_segments", "wvk_id", "geom"),
              "admr": ("regions", "gid", "geometrie")}


def on_the_map(place: Column, zoom: int) -> Column:
    """A vertex in degrees as a place on the web map, in tiles of a zoom level from the north-west corner."""
    angle, tiles = F.radians(place[1]), F.lit(2.0 ** zoom)
    return F.array(tiles * (place[0] + 180) / 360, tiles * (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / F.pi()) / 2)


def vector_map_tiles(shapes: DataFrame, lowest: int, highest: int, scratch: Scratch) -> DataFrame:
    """Every shape cut into the tiles that it reaches: ``layer, id, zoom, x, y, size, parts``.

    ``shapes`` has ``layer``, ``id`` and ``wkt`` in RD coordinates.  Rows that
    repeat all three count once, and missing or unreadable text gives nothing.
    """
    read = G.with_wkt_geometry(shapes.where("wkt IS NOT NULL").distinct(), "wkt", "shape", 28992, wgs84=True).where("shape IS NOT NULL")
    placed = F.transform(F.col("shape.parts"), lambda p: F.struct(
        p["type"].alias("type"), F.transform(p["rings"], lambda r: F.transform(r, lambda v: on_the_map(v, lowest))).alias("rings")))
    return tile_pieces(read.select("layer", "id", placed.alias("parts")), lowest, highest, scratch)


def tile_summary(pieces: DataFrame) -> DataFrame:
    """Objects and their total size per layer and tile; a low tile holds whole layers, so ids are counted in two steps."""
    tile = ["layer", "zoom", "x", "y"]
    return pieces.groupBy(*tile, "id").agg(F.sum("size").alias("size")).groupBy(*tile).agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").alias("size"))


# --- jobs over a tables folder ------------------------------------------------

def run_vector_map_tiles(spark: SparkSession, tables: str, out: str | None = None, lowest: int = 6, highest: int = 14) -> DataFrame:
    """Replace the map's tiles by those of the present tables, and return what each tile holds."""
    root, scratch = out or layers_dir(spark, tables), Scratch(spark, "map-tiles")
    shapes = [read_table(spark, tables, table).select(F.lit(layer).alias("layer"), F.col(key).cast("string").alias("id"),
                                                      F.col(geometry).alias("wkt"))
              for layer, (table, key, geometry) in MAP_LAYERS.items()]
    pieces = vector_map_tiles(shapes[0].unionByName(shapes[1]).unionByName(shapes[2]), lowest, highest, scratch)
    pieces = pieces.withColumns({"x": F.col("x").cast("int"), "y": F.col("y").cast("int")})
    # The id splits tiles that hold many shapes.
    order = ["zoom", "x", "y", "layer", "id"]
    replace_layer(pieces.repartitionByRange(*order).sortWithinPartitions(*order), root, "vector_tiles")
    scratch.close()
    return tile_summary(read_layer(spark, root, "vector_tiles"))
