"""Zipped ESRI shapefiles: attributes plus geometry, decoded on the executors.

Archives are read with the ``binaryFile`` source, one row per archive, and
decoded in ``mapInPandas``; a zip cannot be split, so parallelism is one task
per archive, and the decoded rows can be repartitioned afterwards.

Geometry is returned as WKT text with the stated SRID, so it feeds the same
parser as every other source.  Polygon rings are grouped into shells
(clockwise) and holes (counter-clockwise), each hole going to the shell that
contains it.
"""

from __future__ import annotations

import io
import struct
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("record", T.IntegerType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("wkt", T.StringType()),
])


def _fmt(v: float) -> str:
    return repr(float(v))


def _signed_area(ring) -> float:
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(ring, ring[1:]))


def _inside(pt, ring) -> bool:
    x, y = pt
    hit = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            hit = not hit
    return hit


def _ring_text(ring) -> str:
    return "(" + ", ".join(f"{_fmt(x)} {_fmt(y)}" for x, y in ring) + ")"


def _polygon_wkt(rings) -> str | None:
    shells, holes = [], []
    for r in rings:
        (shells if _signed_area(r) <= 0 else holes).append(r)
    if not shells:
        shells, holes = holes, []
    groups = [[s] for s in shells]
    for h in holes:
        target = next((g for g in groups if _inside(h[0], g[0])), groups[0])
        target.append(h)
    polys = ["(" + ", ".join(_ring_text(r) for r in g) + ")" for g in groups]
    if len(polys) == 1:
        return "POLYGON " + polys[0]
    return "MULTIPOLYGON (" + ", ".join(polys) + ")"


def decode_shp(data: bytes) -> list[str | None]:
    """WKT text of every record of a .shp file, in record order (None for null shapes)."""
    out = []
    pos = 100
    while pos + 8 <= len(data):
        _, words = struct.unpack(">ii", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + words * 2]
        pos += 8 + words * 2
        kind = struct.unpack("<i", body[:4])[0]
        if kind == 0:
            out.append(None)
        elif kind in (1, 11, 21):
            x, y = struct.unpack("<2d", body[4:20])
            out.append(f"POINT ({_fmt(x)} {_fmt(y)})")
        elif kind in (8, 18, 28):
            n = struct.unpack("<i", body[36:40])[0]
            pts = struct.unpack(f"<{2 * n}d", body[40:40 + 16 * n])
            out.append("MULTIPOINT (" + ", ".join(
                f"({_fmt(pts[2 * i])} {_fmt(pts[2 * i + 1])})" for i in range(n)) + ")")
        elif kind in (3, 5, 13, 15, 23, 25):
            nparts, npts = struct.unpack("<2i", body[36:44])
            starts = list(struct.unpack(f"<{nparts}i", body[44:44 + 4 * nparts]))
            off = 44 + 4 * nparts
            flat = struct.unpack(f"<{2 * npts}d", body[off:off + 16 * npts])
            pts = [(flat[2 * i], flat[2 * i + 1]) for i in range(npts)]
            rings = [pts[s:e] for s, e in zip(starts, starts[1:] + [npts])]
            if kind in (5, 15, 25):
                out.append(_polygon_wkt(rings))
            elif len(rings) == 1:
                out.append("LINESTRING " + _ring_text(rings[0]))
            else:
                out.append("MULTILINESTRING (" + ", ".join(_ring_text(r) for r in rings) + ")")
        else:
            out.append(None)
    return out


def decode_dbf(data: bytes, encoding: str = "latin-1") -> list[dict[str, str | None]]:
    """Attribute records of a .dbf file as text, trimmed; deleted records are skipped."""
    count, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields = []
    pos = 32
    while data[pos] != 0x0D:
        name = data[pos:pos + 11].split(b"\x00")[0].decode(encoding)
        fields.append((name, chr(data[pos + 11]), data[pos + 16]))
        pos += 32
    out = []
    for i in range(count):
        start = header_len + i * record_len
        rec = data[start:start + record_len]
        if rec[:1] == b"*":
            out.append(None)
            continue
        row, p = {}, 1
        for name, _kind, width in fields:
            text = rec[p:p + width].decode(encoding, errors="replace").strip()
            row[name] = text if text != "" else None
            p += width
        out.append(row)
    return out


def _decode_archives(batches: Iterator[pd.DataFrame], geometry: bool, encoding: str
                     ) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                names = z.namelist()
                for dbf in [n for n in names if n.lower().endswith(".dbf")]:
                    stem = dbf[:-4]
                    attrs = decode_dbf(z.read(dbf), encoding)
                    shp = next((n for n in names if n.lower() == (stem + ".shp").lower()), None)
                    wkts = decode_shp(z.read(shp)) if geometry and shp else [None] * len(attrs)
                    rows = [(path, stem.rsplit("/", 1)[-1], i, a, w)
                            for i, (a, w) in enumerate(zip(attrs, wkts)) if a is not None]
                    yield pd.DataFrame(rows, columns=[f.name for f in RECORD_SCHEMA.fields])


def read_shapefile(spark: SparkSession, path: str, srid: int, encoding: str = "latin-1",
                   geometry: bool = True) -> DataFrame:
    """Records of every zipped shapefile at ``path`` (a glob of .zip archives).

    Columns: archive, layer (the member name), record, attributes (text by
    field name), wkt, srid.  With ``geometry=False`` only the .dbf members are
    decoded and ``wkt`` is NULL.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")

    def decode(it):
        return _decode_archives(it, geometry, encoding)

    recs = archives.mapInPandas(decode, RECORD_SCHEMA)
    return recs.withColumn("srid", F.lit(srid))


def read_shapefile_attributes(spark: SparkSession, path: str, encoding: str = "latin-1"
                              ) -> DataFrame:
    """Attribute records only: geometry, title and id are not decoded."""
    return read_shapefile(spark, path, 0, encoding, geometry=False).drop("wkt", "srid")


def attribute_columns(records: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Typed columns from the attribute map: ``fields`` maps a field name to a SQL type."""
    return records.withColumns({n: F.col("attributes")[n].try_cast(t) for n, t in fields.items()})
