"""Sources: CSV, GeoJSON, Atom/OData feeds, row XML and database tables.

Every reader returns a DataFrame whose scan runs on the executors; many
input files are read in parallel, one task per file or split.
"""

from __future__ import annotations

from collections.abc import Sequence
from io import BytesIO
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import geometry as G
from ..session import qualified


def read_csv_features(spark: SparkSession, path: str, schema: T.StructType | str | None = None
                      ) -> DataFrame:
    """A CSV with a header row and double-quoted values; every value text unless ``schema``.

    Field names such as ``pm2.5`` are kept; refer to them with backticks.
    """
    r = spark.read.option("header", "true").option("quote", '"').option("escape", '"') \
        .option("mode", "PERMISSIVE")
    if schema is not None:
        r = r.schema(schema)
    return r.csv(path)


GEOJSON_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.StringType()),
        ])),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    ]))),
])


def geojson_geometry(gtype, coords) -> "F.Column":
    """GeoJSON type and coordinate text to a geometry struct (WGS84); NULL if unreadable."""
    def js(depth):
        return F.from_json(coords, "array<" * depth + "double" + ">" * depth)

    def part(kind, rings):
        return F.struct(F.lit(kind).alias("type"), rings.alias("rings"))

    parts = (F.when(gtype == "Point", F.array(part("Point", F.array(F.array(js(1))))))
             .when(gtype == "LineString", F.array(part("LineString", F.array(js(2)))))
             .when(gtype == "Polygon", F.array(part("Polygon", js(3))))
             .when(gtype == "MultiPoint", F.transform(js(2), lambda v: part("Point", F.array(F.array(v)))))
             .when(gtype == "MultiLineString", F.transform(js(3), lambda ln: part("LineString", F.array(ln))))
             .when(gtype == "MultiPolygon", F.transform(js(4), lambda p: part("Polygon", p))))
    return F.when(parts.isNotNull(), F.struct(gtype.alias("type"), F.lit(4326).alias("srid"),
                                              parts.alias("parts")))


def geojson_features(collections: DataFrame) -> DataFrame:
    """One row per feature of FeatureCollection rows: properties map, geometry type and text."""
    f = collections.select(F.inline("features"))
    return f.select(F.col("id").alias("feature_id"), "properties",
                    F.col("geometry")["type"].alias("geometry_type"),
                    F.col("geometry")["coordinates"].alias("coordinates"))


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON FeatureCollection files: one row per feature.

    Coordinates are read as JSON text and parsed by geometry type, since
    their nesting depth differs per type.  Each file is one JSON document.
    """
    docs = spark.read.schema(GEOJSON_SCHEMA).option("multiLine", "true").json(path)
    return geojson_features(docs)


# OData primitive types and the Spark types they become.
EDM_TYPES = {
    "Edm.Int16": "smallint", "Edm.Int32": "int", "Edm.Int64": "bigint", "Edm.Decimal": "decimal(38,9)",
    "Edm.Double": "double", "Edm.Boolean": "boolean", "Edm.DateTime": "timestamp_ntz",
    "Edm.String": "string",
}


def read_odata_feed(spark: SparkSession, path: str, typed: bool = False,
                    types: dict[str, str] | None = None) -> DataFrame:
    """Atom/OData feed pages: one row per entry, one column per ``d:`` property.

    ``m:null="true"`` gives NULL and an empty element ``''``; the ``d:``
    prefix is removed; values stay text unless ``typed``, in which case each
    property is cast per its ``m:type`` (``types`` maps property names to
    ``Edm.*`` names; without it the type is read from the feed).  A glob
    reads many pages at once.
    """
    raw = spark.read.format("xml").option("rowTag", "m:properties").option("inferSchema", "false") \
        .load(path)
    cols, declared = [], dict(types or {})
    for f in raw.schema.fields:
        if ":" not in f.name:
            continue
        name = f.name.split(":", 1)[-1]
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StructType):
            sub = {s.name for s in f.dataType.fields}
            val = c["_VALUE"] if "_VALUE" in sub else F.lit(None).cast("string")
            if "_m:null" in sub:
                val = F.when(c["_m:null"] == "true", F.lit(None).cast("string")).otherwise(
                    F.coalesce(val, F.lit("")))
            else:
                val = F.coalesce(val, F.lit(""))
            if typed and name not in declared and "_m:type" in sub:
                row = raw.select(c["_m:type"].alias("t")).where(F.col("t").isNotNull()).first()
                if row is not None:
                    declared[name] = row.t
        else:
            val = c
        cols.append((name, val))
    out = raw.select(*[v.alias(n) for n, v in cols])
    if typed:
        casts = {}
        for n, edm in declared.items():
            if n in out.columns and edm in EDM_TYPES and EDM_TYPES[edm] != "string":
                casts[n] = F.col(n).try_cast(EDM_TYPES[edm])
        out = out.withColumns(casts)
    return out


#: Records of an XML file that are passed on at a time.
XML_BATCH = 5000


def read_row_xml(spark: SparkSession, path: str, fields: Sequence[str], row_tag: str = "row",
                 file_col: str = "bronbestand", position_col: str = "rijnummer") -> DataFrame:
    """Row-XML files in a folder, at any depth: one row per ``row_tag`` element, one text column per child in ``fields``.

    ``file_col`` is the file's path below the folder and ``position_col`` the
    element's place in its file, from 0, so later steps can follow input order.
    Text comes back exactly as an XML parser gives it, white space included.
    An absent child gives NULL, an empty one an empty text; of a repeated child
    the last counts.  A file that isn't well-formed fails the job.

    A task reads a file whole (2 GB at most) and passes its records on in batches.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    root = qualified(spark, path).rstrip("/") + "/"
    schema = pa.schema([(file_col, pa.string()), (position_col, pa.int64()), *((f, pa.string()) for f in fields)])

    def records(content: bytes):
        top = None
        for event, element in ElementTree.iterparse(BytesIO(content), ("start", "end")):
            top = element if top is None else top
            if event == "end" and element.tag == row_tag:
                children = {c.tag: c.text or "" for c in element}
                yield [children.get(f) for f in fields]
                if element is not top:
                    top.clear()

    def run(batches):
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, at = records(content.as_py()), 0
                while some := list(islice(rows, XML_BATCH)):
                    places = [[name.removeprefix(root)] * len(some), range(at, at + len(some))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, f.type) for x, f in zip([*places, *zip(*some)], schema)], schema=schema)
                    at += len(some)

    kinds = {file_col: T.StringType(), position_col: T.LongType()} | dict.fromkeys(fields, T.StringType())
    return files.mapInArrow(run, T.StructType([T.StructField(n, t) for n, t in kinds.items()]))


def read_database(spark: SparkSession, url: str, table_or_query: str,
                  partition_column: str | None = None, lower: int | None = None,
                  upper: int | None = None, num_partitions: int = 64, fetchsize: int = 10000,
                  properties: dict | None = None) -> DataFrame:
    """A database table or SQL text through JDBC, read in ``num_partitions`` range slices.

    Pass a query (``SELECT ...``) to compute at the source, for instance to
    return geometry as WKT text.  Without a partition column the read is one
    task, which suits only small tables.
    """
    props = {"fetchsize": str(fetchsize), **(properties or {})}
    src = table_or_query
    if table_or_query.lstrip().lower().startswith("select"):
        src = f"({table_or_query}) AS q"
    if partition_column is not None:
        return spark.read.jdbc(url, src, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, src, properties=props)


def with_geojson_geometry(df: DataFrame, gtype: str, coords: str, out: str = "geometry") -> DataFrame:
    """Add ``out``: GeoJSON text rebuilt from a feature's geometry type and coordinates."""
    df = df.withColumn("__gg", geojson_geometry(F.col(gtype), F.col(coords)))
    return df.withColumn(out, G.to_geojson(F.col("__gg"))).drop("__gg")
