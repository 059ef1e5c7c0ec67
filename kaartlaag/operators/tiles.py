"""Cut shapes at the borders of map tiles.

A zoom level has twice as many tile columns and rows as the one before.  So a
shape is cut for the lowest level once, and every further level cuts the
pieces of the one before: an outline with many edges is never compared with
all tiles that it spans.  Shapes that lie in one tile at every level are only moved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..session import Scratch


def _once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """``fn`` of a value that is worked out once, however often ``fn`` refers to it."""
    return F.get(F.transform(F.array(value), fn), F.lit(0))


def _one_side(points: Column, axis: int, border: Column, inside: Callable, is_line: bool) -> Column:
    """The vertices on one side of a border and the crossings; a line has a null after each crossing outwards."""
    nothing = F.array().cast(G.RING)

    def step(a: Column, b: Column) -> Column:
        along = a[1 - axis] + (border - a[axis]) / (b[axis] - a[axis]) * (b[1 - axis] - a[1 - axis])
        crossing = F.array(along, border) if axis else F.array(border, along)
        leaving = F.array(a, crossing, F.lit(None).cast(G.VERTEX)) if is_line else F.array(a, crossing)
        return (F.when(inside(a[axis]) & inside(b[axis]), F.array(a)).when(inside(a[axis]), leaving)
                .when(inside(b[axis]), F.array(crossing)).otherwise(nothing))

    edges = F.greatest(F.size(points) - 1, F.lit(0))
    return F.flatten(F.zip_with(F.slice(points, 1, edges), F.slice(points, 2, edges), step))


def _runs(points: Column) -> Column:
    """The pieces of a line between nulls, without those that are a mere point."""
    gaps = F.filter(F.sequence(F.lit(0), F.size(points)), lambda i: F.get(points, i).isNull())
    runs = _once(gaps, lambda g: F.zip_with(F.concat(F.array(F.lit(-1)), g), g, lambda a, b: F.when(
        b.isNotNull(), F.slice(points, a + 2, b - a - 1))))
    return F.filter(runs, lambda r: F.exists(r, lambda v: v != F.get(r, F.lit(0))))


def _clipped(parts: Column, axis: int, border: Column, inside: Callable) -> Column:
    """Lines and polygons as far as they lie on one side of a border."""
    def polygon(p: Column) -> Column:
        def ring(r: Column) -> Column:
            return _once(_one_side(r, axis, border, inside, False), lambda v: F.concat(v, F.slice(v, 1, 1)))

        return _once(F.transform(p["rings"], ring), lambda rings: F.when(F.size(F.get(rings, F.lit(0))) > 0, F.array(F.struct(
            p["type"].alias("type"), F.filter(rings, lambda r: F.size(r) > 0).alias("rings")))))

    def line(p: Column) -> Column:
        def pieces(r: Column) -> Column:
            last = F.filter(F.slice(r, -1, 1), lambda v: inside(v[axis]))
            return _once(F.concat(_one_side(r, axis, border, inside, True), last), _runs)

        return F.transform(F.flatten(F.transform(p["rings"], pieces)), lambda r: F.struct(
            p["type"].alias("type"), F.array(r).alias("rings")))

    found = F.transform(parts, lambda p: F.when(p["type"] == "Polygon", polygon(p)).otherwise(line(p)))
    return F.flatten(F.filter(found, lambda x: x.isNotNull()))


def _moved(parts: Column, fn: Callable[[Column], Column]) -> Column:
    return F.transform(parts, lambda p: F.struct(
        p["type"].alias("type"), F.transform(p["rings"], lambda r: F.transform(r, fn)).alias("rings")))


def _cut(pieces: DataFrame, axis: int) -> DataFrame:
    """Cut pieces at whole numbers along an axis, and count their coordinates from there."""
    values = F.flatten(F.flatten(F.transform("parts", lambda p: F.transform(p["rings"], lambda r: F.transform(r, lambda v: v[axis])))))
    ends = pieces.withColumn("__ends", _once(values, lambda v: F.array(F.floor(F.array_min(v)), F.floor(F.array_max(v)))))
    cells = ends.withColumn("__cell", F.explode(F.sequence(F.col("__ends")[0], F.col("__ends")[1])))
    low = F.col("__cell").cast("double")
    inner = _clipped(_clipped(F.col("parts"), axis, low, lambda v: v >= low), axis, low + 1, lambda v: v < low + 1)
    parts = F.when(F.col("__ends")[0] == F.col("__ends")[1], F.col("parts")).otherwise(inner)
    tile = "y" if axis else "x"
    return cells.withColumns({
        "parts": _moved(parts, lambda v: F.array(v[0], v[1] - low) if axis else F.array(v[0] - low, v[1])),
        tile: F.col(tile) + F.col("__cell")}).drop("__ends", "__cell")


def tile_pieces(shapes: DataFrame, lowest: int, highest: int, scratch: Scratch) -> DataFrame:
    """The piece of every shape in every tile that it reaches, for all zoom levels.

    ``shapes`` has ``parts`` as in a geometry column, placed in tiles of the
    lowest level, and any columns that name the shape.  Added are ``zoom``,
    ``x``, ``y`` and ``size``: the area of polygons without their holes plus the
    length of lines, the tile's side being 1.  ``parts`` then holds the piece,
    in coordinates of its tile from 0 to 1.  What only touches a tile is left
    out, and so are points.  A line on a border belongs to the tile that begins there.
    """
    lines = F.filter("parts", lambda p: p["type"] == "LineString")
    size = G.planar_area(F.struct(F.col("parts"))) + G.planar_length(F.struct(lines.alias("parts")))
    pieces = shapes.withColumns({"x": F.lit(0).cast("long"), "y": F.lit(0).cast("long"),
                                 "parts": F.filter("parts", lambda p: p["type"] != "Point")})
    # Most shapes lie in one tile at every level, and need no cut.
    pieces = scratch.table(pieces.withColumn("__box", G.bbox(F.struct("parts"))).where("__box IS NOT NULL"), "shapes")
    box, finest = F.col("__box"), 2.0 ** (highest - lowest)
    whole = ((F.floor(box["minx"] * finest) == F.floor(box["maxx"] * finest))
             & (F.floor(box["miny"] * finest) == F.floor(box["maxy"] * finest)))
    tiles = F.array(*[F.struct(F.lit(zoom).alias("zoom"), F.lit(2.0 ** (zoom - lowest)).alias("scale"),
                               *[F.floor(box[f"min{axis}"] * 2.0 ** (zoom - lowest)).alias(axis) for axis in "xy"])
                      for zoom in range(lowest, highest + 1)])
    uncut = pieces.where(whole).drop("x", "y").select("*", F.inline(tiles)).withColumn("parts", _moved(
        F.col("parts"), lambda v: F.array(v[0] * F.col("scale") - F.col("x"), v[1] * F.col("scale") - F.col("y"))))
    every = scratch.table(uncut.withColumn("size", size).drop("__box", "scale"), "uncut").where("size > 0")

    pieces, levels = pieces.where(~whole).drop("__box"), []
    for zoom in range(lowest, highest + 1):
        if levels:
            pieces = levels[-1].withColumns({
                "x": F.col("x") * 2, "y": F.col("y") * 2, "parts": _moved(F.col("parts"), lambda v: F.array(v[0] * 2, v[1] * 2))})
        # The filter works on the written table; on the plan it would cut everything twice.
        found = _cut(_cut(pieces, 0), 1).withColumns({"zoom": F.lit(zoom), "size": size})
        levels.append(scratch.table(found, f"zoom{zoom}").where("size > 0"))
    for level in levels:
        every = every.unionByName(level)
    return every
