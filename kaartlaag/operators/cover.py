"""Which regions objects lie in, for regions of any size.

A region can be a neighbourhood or a whole country, and its outline can have
many thousand edges.  So each polygon is cut into rows of a grid, and a row
keeps the edges that reach into it.  Of the row's cells those on the outline
are known, and of the others whether they lie inside.

An object in one inner cell lies in the region: nothing is left to compute.
Only objects near an outline are compared with edges, and only with those of
their own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions.spatial import edges_cover_point, polygon_covers_point, segments_touch
from ..session import Scratch


def _row(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def _edges(rings: Column) -> Column:
    """The edges of all rings as structs of their ends."""
    def of_ring(ring: Column) -> Column:
        return F.transform(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), lambda v, i: F.struct(
            ring[i][0].alias("ax"), ring[i][1].alias("ay"), v[0].alias("bx"), v[1].alias("by")))

    return F.flatten(F.transform(rings, of_ring))


def outline_rows(polygons: DataFrame, key: str, geom: str, size: float) -> DataFrame:
    """The edges of every polygon by grid row: ``key, part, cy, edges``.

    The parts of a MultiPolygon stay apart, so that they may overlap.
    """
    parts = polygons.select(key, F.posexplode(F.col(geom)["parts"]).alias("part", "__p")).where(F.col("__p")["type"] == "Polygon")
    edges = parts.select(key, "part", F.explode(_edges(F.col("__p")["rings"])).alias("e"))
    low, high = F.least("e.ay", "e.by"), F.greatest("e.ay", "e.by")
    return (edges.withColumn("cy", F.explode(F.sequence(_row(low, size), _row(high, size))))
            .groupBy(key, "part", "cy").agg(F.collect_list("e").alias("edges")))


def cover_cells(rows: DataFrame, key: str, size: float) -> DataFrame:
    """Cells that a polygon reaches: ``key, part, cx, cy, inside``; ``inside`` is false for those on the outline."""
    bottom, top = F.col("cy") * size, (F.col("cy") + 1) * size
    middle = bottom + size / 2

    def x_at(e: Column, y: Column) -> Column:
        return e["ax"] + (e["bx"] - e["ax"]) * (y - e["ay"]) / (e["by"] - e["ay"])

    def reached(e: Column) -> Column:
        """Columns of the part of an edge inside the row, with some room for rounding."""
        flat = e["ay"] == e["by"]
        one = F.when(flat, e["ax"]).otherwise(x_at(e, F.least(F.greatest(e["ay"], bottom), top)))
        other = F.when(flat, e["bx"]).otherwise(x_at(e, F.least(F.greatest(e["by"], bottom), top)))
        room = size * 1e-6
        return F.sequence(_row(F.least(one, other) - room, size), _row(F.greatest(one, other) + room, size))

    def crossed(e: Column) -> Column:
        return (e["ay"] > middle) != (e["by"] > middle)

    outline = F.array_distinct(F.flatten(F.transform("edges", reached)))
    crossings = F.transform(F.filter("edges", crossed), lambda e: x_at(e, middle))
    found = rows.select(key, "part", "cy", outline.alias("outline"), crossings.alias("crossings"))
    between = F.array_except(F.sequence(F.array_min("outline"), F.array_max("outline")), F.col("outline"))
    inner = F.filter(between, lambda c: F.size(F.filter("crossings", lambda x: x < (c + 0.5) * size)) % 2 == 1)
    cells = F.concat(F.transform("outline", lambda c: F.struct(c.alias("cx"), F.lit(False).alias("inside"))),
                     F.transform(inner, lambda c: F.struct(c.alias("cx"), F.lit(True).alias("inside"))))
    return found.select(key, "part", "cy", F.inline(cells))


def _meets_row(geom: Column, edges: Column, cy: Column, size: float) -> Column:
    """Whether a geometry meets a polygon, as far as the polygon's edges in row ``cy`` can tell.

    It does if edges of both touch, or if a line or ring of the geometry begins inside.
    """
    rings = F.flatten(F.transform(geom["parts"], lambda p: p["rings"]))
    box = G.bbox(geom)
    near = F.filter(edges, lambda e: (F.greatest(e["ax"], e["bx"]) >= box["minx"]) & (F.least(e["ax"], e["bx"]) <= box["maxx"])
                    & (F.greatest(e["ay"], e["by"]) >= box["miny"]) & (F.least(e["ay"], e["by"]) <= box["maxy"]))

    def touched(o: Column) -> Column:
        return F.exists(near, lambda e: segments_touch(
            F.array(o["ax"], o["ay"]), F.array(o["bx"], o["by"]), F.array(e["ax"], e["ay"]), F.array(e["bx"], e["by"])))

    def begins_inside(ring: Column) -> Column:
        x, y = F.get(ring, 0)[0], F.get(ring, 0)[1]
        return (_row(y, size) == cy) & edges_cover_point(edges, x, y)

    return F.exists(rings, begins_inside) | F.exists(_edges(rings), touched)


def objects_in_regions(objects: DataFrame, geom: str, regions: DataFrame, key: str, region_geom: str, size: float) -> DataFrame:
    """Pairs of an object and a region that share at least one point, each pair once.

    ``objects`` has points, lines or polygons in ``geom`` (a geometry column);
    its other columns name the object.  ``regions`` has ``key`` and polygons.
    Boundaries belong to a region, its holes don't; null geometry lies nowhere.
    ``size`` is the edge of a grid cell, best a few times that of most objects.
    """
    scratch = Scratch(objects.sparkSession, "regions")
    names = [c for c in objects.columns if c != geom]
    rows = scratch.table(outline_rows(regions, key, region_geom, size), "rows")
    cells = scratch.table(cover_cells(rows, key, size), "cells")

    placed = objects.withColumn("__box", G.bbox(F.col(geom))).where(F.col("__box").isNotNull())
    left, right, low, high = (_row(F.col("__box")[c], size) for c in ("minx", "maxx", "miny", "maxy"))
    placed = placed.select("*", ((left == right) & (low == high)).alias("__small"), F.explode(F.sequence(left, right)).alias("cx"),
                           F.sequence(low, high).alias("__rows"))
    placed = scratch.table(placed.withColumn("cy", F.explode("__rows")).drop("__box", "__rows"), "placed")
    met = placed.join(cells, ["cx", "cy"])
    certain = F.col("__small") & F.col("inside")
    met = scratch.table(met.select(
        *names, key, "part", "cy", certain.alias("__certain"), F.when(~certain, F.col(geom)).alias(geom)), "met")

    # A shared point lies in a cell of both, so the edges in that cell's row tell; no geometry is gathered or compared as a key.
    close = met.where("not __certain").join(rows, [key, "part", "cy"]).where(_meets_row(F.col(geom), F.col("edges"), F.col("cy"), size))

    # What is left: a region that lies wholly inside an object.
    corners = rows.groupBy(key, "part").agg(F.min(F.col("edges")[0]).alias("e")).select(
        key, F.col("e.ax").alias("__x"), F.col("e.ay").alias("__y"))
    corners = corners.withColumns({"cx": _row(F.col("__x"), size), "cy": _row(F.col("__y"), size)})
    polygons = placed.where(F.exists(F.col(geom)["parts"], lambda p: p["type"] == "Polygon"))
    around = polygons.join(corners, ["cx", "cy"]).where(polygon_covers_point(F.col(geom), F.col("__x"), F.col("__y")))

    found = [df.select(*names, key) for df in (met.where("__certain"), close, around)]
    return found[0].unionByName(found[1]).unionByName(found[2]).distinct()
