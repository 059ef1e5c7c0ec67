"""Geometry as native Spark columns.

A geometry value is a struct, so every operator below is a plain Catalyst
expression that runs inside the JVM::

    STRUCT<type STRING, srid INT,
           parts ARRAY<STRUCT<type STRING, rings ARRAY<ARRAY<ARRAY<DOUBLE>>>>>>

Each part is one Point, LineString or Polygon.  A point is one ring holding
one vertex, a line is one ring holding its vertices, a polygon is its shell
followed by its holes.  A vertex is ``[x, y]`` or ``[x, y, z]``.  Nested
geometry collections are flattened on read, since Spark types cannot recurse.

WKT text is parsed in Arrow batches (:mod:`kaartlaag.functions.wkt`).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .wkt import NUM, parse_texts

VERTEX = T.ArrayType(T.DoubleType())
RING = T.ArrayType(VERTEX)
PART = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("rings", T.ArrayType(RING)),
])
GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("srid", T.IntegerType()),
    T.StructField("parts", T.ArrayType(PART)),
])


def with_wkt_geometry(df: DataFrame, src: str, out: str, srid: int | None = None, wgs84: bool = False) -> DataFrame:
    """Parse the WKT or EWKT column ``src`` into the geometry column ``out``.

    Malformed text gives NULL: an unknown type, unbalanced brackets, a vertex
    with fewer than two or more than four numbers, a value that is not a
    number, or an unclosed polygon ring.  Z/M/ZM tags, EMPTY and an
    ``SRID=n;`` prefix are accepted; the prefix wins over ``srid``.

    With ``wgs84`` the geometry is converted like :func:`to_wgs84` does, in the same pass.
    """
    @F.arrow_udf(GEOMETRY)
    def parse(texts: pa.Array) -> pa.Array:
        return parse_texts(texts, srid, rd_to_wgs84 if wgs84 else None)

    # The result leaves a one-element explode: Catalyst keeps a later filter
    # on the geometry above the generator instead of pushing it below with
    # the parse inlined, which would parse every row twice.
    parsed = df.withColumn("__parsed", parse(F.col(src).cast("string")))
    keep = [F.col(f"`{c}`") for c in df.columns if c != out]
    return parsed.select(*keep, F.explode(F.array("__parsed")).alias(out))


def point_xy(text: Column | str) -> Column:
    """Fast path for POINT text: ``struct<x, y>`` of the first two numbers, or NULL.

    Used for unit points, where a geometry struct would only be unpacked
    again.  Validation matches :func:`parse_wkt` for points.
    """
    text = F.col(text) if isinstance(text, str) else text
    pat = rf"(?i)^\s*+(?:SRID\s*=\s*\d+\s*;)?\s*POINT\s*(?:ZM|Z|M)?\s*\(\s*+({NUM})\s++({NUM})(?:\s++{NUM}){{0,2}}+\s*+\)\s*$"
    ok = text.rlike(pat)
    return F.when(ok, F.struct(
        F.regexp_extract(text, pat, 1).cast("double").alias("x"),
        F.regexp_extract(text, pat, 2).cast("double").alias("y")))


# RD (EPSG:28992) to WGS84 approximation polynomials, Schreutelkamp and
# Strang van Hees (2001): (p, q, c) adds c * dx^p * dy^q / 3600 degrees, with
# dx = (x - 155000) / 1e5 and dy = (y - 463000) / 1e5.
RD_X0, RD_Y0 = 155000.0, 463000.0
LAT0 = 52.15517440
LON0 = 5.38720621
LAT_TERMS = [
    (0, 1, 3235.65389), (2, 0, -32.58297), (0, 2, -0.24750), (2, 1, -0.84978),
    (0, 3, -0.06550), (2, 2, -0.01709), (1, 0, -0.00738), (4, 0, 0.00530),
    (2, 3, -0.00039), (4, 1, 0.00033), (1, 1, -0.00012),
]
LON_TERMS = [
    (1, 0, 5260.52916), (1, 1, 105.94684), (1, 2, 2.45656), (3, 0, -0.81885),
    (1, 3, 0.05594), (3, 1, -0.05607), (0, 1, 0.01199), (3, 2, -0.00256),
    (1, 4, 0.00128), (0, 2, 0.00022), (2, 0, -0.00022), (5, 0, 0.00026),
]


def _powers(v, n: int, lit) -> list:
    out = [lit(1.0), v]
    for _ in range(2, n + 1):
        out.append(out[-1] * v)
    return out


def _poly(dxp: list, dyp: list, origin: float, terms, lit):
    acc = None
    for p, q, c in terms:
        t = lit(c) * dxp[p] * dyp[q]
        acc = t if acc is None else acc + t
    return lit(origin) + acc / lit(3600.0)


def rd_to_wgs84(x, y) -> tuple:
    """RD coordinates to (longitude, latitude) in degrees: a pair of columns, or of arrays or numbers."""
    lit = F.lit if isinstance(x, Column) else float
    dx = (x - lit(RD_X0)) / lit(1e5)
    dy = (y - lit(RD_Y0)) / lit(1e5)
    dxp, dyp = _powers(dx, 5, lit), _powers(dy, 4, lit)
    return _poly(dxp, dyp, LON0, LON_TERMS, lit), _poly(dxp, dyp, LAT0, LAT_TERMS, lit)


def _map_vertices(geom: Column, fn) -> Column:
    return F.transform(geom["parts"], lambda p: F.struct(
        p["type"].alias("type"),
        F.transform(p["rings"], lambda r: F.transform(r, fn)).alias("rings")))


def force_2d(geom: Column) -> Column:
    """Drop Z (and M) from every vertex."""
    return F.when(geom.isNotNull(), F.struct(
        geom["type"].alias("type"), geom["srid"].alias("srid"),
        _map_vertices(geom, lambda v: F.slice(v, 1, 2)).alias("parts")))


def to_wgs84(geom: Column) -> Column:
    """Reproject RD geometry to WGS84 longitude/latitude, dropping Z.

    SRID 4326 passes unchanged (Z dropped); a NULL SRID is read as RD;
    any other SRID fails the job rather than produce wrong coordinates.
    """
    def conv(v: Column) -> Column:
        lon, lat = rd_to_wgs84(v[0], v[1])
        return F.array(lon, lat)

    srid = F.coalesce(geom["srid"], F.lit(28992))
    moved = F.struct(geom["type"].alias("type"), F.lit(4326).alias("srid"),
                     _map_vertices(geom, conv).alias("parts"))
    return (F.when(geom.isNull(), F.lit(None).cast(GEOMETRY))
            .when(srid == 28992, moved)
            .when(srid == 4326, force_2d(geom))
            .otherwise(F.raise_error(F.concat(F.lit("unsupported SRID "), srid.cast("string")))
                       .cast(GEOMETRY)))


def homogenize(geom: Column) -> Column:
    """One part becomes its simple type, several of one kind the multi type,
    mixed kinds a collection.  Lines are not merged."""
    kinds = F.array_distinct(F.transform(geom["parts"], lambda p: p["type"]))
    n = F.size(geom["parts"])
    one_kind = F.size(kinds) == 1
    kind = (F.when(n == 1, F.get(kinds, 0))
            .when(one_kind, F.concat(F.lit("Multi"), F.get(kinds, 0)))
            .when(n == 0, geom["type"])
            .otherwise(F.lit("GeometryCollection")))
    return F.when(geom.isNotNull(), F.struct(kind.alias("type"), geom["srid"].alias("srid"),
                                             geom["parts"].alias("parts")))


def keep_polygons(geom: Column) -> Column:
    """A collection becomes a MultiPolygon of the polygons inside it (possibly
    empty); any other geometry passes unchanged."""
    polys = F.filter(geom["parts"], lambda p: p["type"] == "Polygon")
    return (F.when(geom["type"] == "GeometryCollection", F.struct(
        F.lit("MultiPolygon").alias("type"), geom["srid"].alias("srid"), polys.alias("parts")))
        .otherwise(geom))


def _coords_json(kind: str, parts: Column) -> Column:
    first = F.get(parts, 0)
    if kind == "Point":
        return F.coalesce(F.to_json(F.get(F.get(first["rings"], 0), 0)), F.lit("[]"))
    if kind == "LineString":
        return F.coalesce(F.to_json(F.get(first["rings"], 0)), F.lit("[]"))
    if kind == "Polygon":
        return F.coalesce(F.to_json(first["rings"]), F.lit("[]"))
    if kind == "MultiPoint":
        return F.to_json(F.transform(parts, lambda p: F.get(F.get(p["rings"], 0), 0)))
    if kind == "MultiLineString":
        return F.to_json(F.transform(parts, lambda p: F.get(p["rings"], 0)))
    return F.to_json(F.transform(parts, lambda p: p["rings"]))


def _part_geojson(p: Column) -> Column:
    rings = p["rings"]
    coords = (F.when(p["type"] == "Point", F.to_json(F.get(F.get(rings, 0), 0)))
              .when(p["type"] == "LineString", F.to_json(F.get(rings, 0)))
              .otherwise(F.to_json(rings)))
    return F.concat(F.lit('{"type":"'), p["type"], F.lit('","coordinates":'), coords, F.lit("}"))


def to_geojson(geom: Column) -> Column:
    """GeoJSON geometry text; NULL stays NULL."""
    t = geom["type"]
    out = None
    for kind in ["Point", "LineString", "Polygon", "MultiPoint", "MultiLineString", "MultiPolygon"]:
        txt = F.concat(F.lit('{"type":"%s","coordinates":' % kind),
                       _coords_json(kind, geom["parts"]), F.lit("}"))
        out = F.when(t == kind, txt) if out is None else out.when(t == kind, txt)
    coll = F.concat(F.lit('{"type":"GeometryCollection","geometries":['),
                    F.array_join(F.transform(geom["parts"], _part_geojson), ","), F.lit("]}"))
    return out.when(t == "GeometryCollection", coll)


def _segment_sum(ring: Column, fn) -> Column:
    n = F.size(ring)
    return F.when(n < 2, F.lit(0.0)).otherwise(F.aggregate(
        F.sequence(F.lit(1), n - 1), F.lit(0.0),
        lambda acc, i: acc + fn(ring[i - 1], ring[i])))


def planar_length(geom: Column) -> Column:
    """Sum of Euclidean vertex-to-vertex distances over every line and ring;
    0 for NULL geometry."""
    def seg(a, b):
        return F.sqrt((b[0] - a[0]) * (b[0] - a[0]) + (b[1] - a[1]) * (b[1] - a[1]))

    total = F.aggregate(geom["parts"], F.lit(0.0), lambda acc, p: acc + F.aggregate(
        p["rings"], F.lit(0.0), lambda a2, r: a2 + _segment_sum(r, seg)))
    return F.coalesce(total, F.lit(0.0))


def _ring_area(ring: Column) -> Column:
    """Absolute shoelace area of one closed ring (planar units squared)."""
    twice = _segment_sum(ring, lambda a, b: a[0] * b[1] - b[0] * a[1])
    return F.abs(twice) / 2


def planar_area(geom: Column) -> Column:
    """Planar area of the polygon parts: each shell less its holes, summed.

    Points and lines add nothing; NULL geometry gives NULL.  Meant for
    projected coordinates such as RD metres.
    """
    def part_area(p):
        rings = p["rings"]
        shell = F.when(F.size(rings) > 0, _ring_area(F.get(rings, 0))).otherwise(F.lit(0.0))
        holes = F.aggregate(F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0))),
                            F.lit(0.0), lambda acc, r: acc + _ring_area(r))
        return F.when(p["type"] == "Polygon", shell - holes).otherwise(F.lit(0.0))

    return F.when(geom.isNotNull(), F.aggregate(geom["parts"], F.lit(0.0),
                                                lambda acc, p: acc + part_area(p)))


def line_endpoints(geom: Column) -> Column:
    """First and last vertex (x, y) of every line of the geometry."""
    lines = F.flatten(F.transform(geom["parts"], lambda p: p["rings"]))
    ends = F.transform(lines, lambda ln: F.array(
        F.struct(F.get(ln, 0)[0].alias("x"), F.get(ln, 0)[1].alias("y")),
        F.struct(F.get(ln, F.size(ln) - 1)[0].alias("x"), F.get(ln, F.size(ln) - 1)[1].alias("y"))))
    return F.flatten(ends)


def bbox(geom: Column) -> Column:
    """``struct<minx, miny, maxx, maxy>`` over all vertices; NULL when there are none."""
    verts = F.flatten(F.flatten(F.transform(geom["parts"], lambda p: p["rings"])))
    xs = F.transform(verts, lambda v: v[0])
    ys = F.transform(verts, lambda v: v[1])
    return F.when(F.size(verts) > 0, F.struct(
        F.array_min(xs).alias("minx"), F.array_min(ys).alias("miny"),
        F.array_max(xs).alias("maxx"), F.array_max(ys).alias("maxy")))


def point(x: Column, y: Column, srid: int = 4326) -> Column:
    """A Point geometry from coordinate columns; NULL when either is NULL."""
    return F.when(x.isNotNull() & y.isNotNull(), F.struct(
        F.lit("Point").alias("type"), F.lit(srid).alias("srid"),
        F.array(F.struct(F.lit("Point").alias("type"), F.array(F.array(F.array(x.cast("double"), y.cast("double")))).alias("rings"))
                ).alias("parts")))
