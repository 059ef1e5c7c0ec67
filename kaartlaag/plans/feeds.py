"""Layers built from published files: tree CSVs, a garage GeoJSON feed and
paged Atom/OData parking feeds.

Each builder takes the DataFrame its source reader returns, so the same code
serves one file or a folder of thousands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..operators.fields import ci_col, conform_to_descriptor
from ..session import job_dir
from ..sources import files as S
from ..streaming.live import latest_per_key, publish_complete

# Declared fields of the elm trees layer.
ELMS_DESCRIPTOR = {
    "name": "amsterdam.iepen", "title": "Elm trees", "category": "natural", "subcategory": "trees",
    "rdf_type": "dbpedia:Elm",
    "fields": [
        {"name": "objectnummer", "type": "rdfs:label"},
        {"name": "monumentaal", "type": "rdfs:label"},
        {"name": "leeftijd", "type": "rdfs:label", "unit": "cdk:unitYear", "lang": "@en"},
        {"name": "soort", "type": "rdfs:label", "lang": "@en"},
        {"name": "plantjaar", "type": "xsd:date", "lang": "@en"},
        {"name": "stamdiameter", "type": "xsd:integer", "unit": "cdk:unitCentimeter"},
        {"name": "hoogte", "type": "xsd:integer", "unit": "cdk:unitMeter"},
        {"name": "beplantingssituatie", "type": "rdfs:label"},
        {"name": "locatie", "type": "rdfs:label"},
        {"name": "eigenaar", "type": "rdfs:label"},
        {"name": "stadsdeel", "type": "rdfs:label"},
    ],
}
# Declared fields of the monumental trees layer.
MONUMENTAL_TREES_DESCRIPTOR = {
    "name": "amsterdam.monumental.trees", "title": "Monumental trees", "category": "natural",
    "subcategory": "trees", "rdf_type": "dbpedia:Elm",
    "fields": [
        {"name": "objectnummer", "type": "rdfs:label"},
        {"name": "boomsoort", "type": "rdfs:label", "lang": "@en"},
        {"name": "wetenschappelijke_naam", "type": "rdfs:label", "lang": "@en"},
        {"name": "plantjaar", "type": "xsd:date", "lang": "@en"},
        {"name": "stamdiameter", "type": "xsd:integer", "unit": "cdk:unitCentimeter"},
        {"name": "stamomtrek", "type": "xsd:integer", "unit": "cdk:unitCentimeter"},
        {"name": "beschermwaarde", "type": "rdfs:label"},
        {"name": "toelichting", "type": "rdfs:label"},
        {"name": "referentienummer_stadsdeel", "type": "rdfs:label"},
        {"name": "volgnummer", "type": "rdfs:label"},
        {"name": "groep", "type": "rdfs:label"},
    ],
}
# Declared fields of the garages layer.
GARAGES_DESCRIPTOR = {
    "name": "parking.garage", "title": "Parking garages", "category": "mobility",
    "subcategory": "parking", "rdf_type": "dbpedia:Multi-storey_car_park", "update_rate": 300,
    "fields": [
        {"name": "Name", "type": "rdfs:label", "lang": "@nl"},
        {"name": "PubDate", "type": "rdfs:date", "lang": "@nl"},
        {"name": "Type", "type": "rdfs:label", "lang": "@nl"},
        {"name": "State", "type": "rdfs:label", "lang": "@nl"},
        {"name": "FreeSpaceShort", "type": "rdfs:integer", "unit": "cdk:unitScalar"},
        {"name": "FreeSpaceLong", "type": "rdfs:integer", "unit": "cdk:unitScalar"},
        {"name": "ShortCapacity", "type": "rdfs:integer", "unit": "cdk:unitScalar"},
        {"name": "LongCapacity", "type": "rdfs:integer", "unit": "cdk:unitScalar"},
    ],
}


def trees_layer(trees: DataFrame, descriptor: dict, title: str, id: str = "objectnummer",
                lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Tree objects: the declared fields typed, ``title`` as title, a point from the
    coordinate columns.  Columns: id, title, the declared fields, geometry."""
    names = [f["name"] for f in descriptor["fields"]]
    src = trees.select(*[ci_col(trees, n).alias(n) for n in names],
                       ci_col(trees, lon).cast("double").alias("__lon"),
                       ci_col(trees, lat).cast("double").alias("__lat"))
    typed = conform_to_descriptor(src, descriptor["fields"])
    typed = typed.withColumn("__pt", G.point(F.col("__lon"), F.col("__lat")))
    typed = typed.withColumn("geometry", G.to_geojson(F.col("__pt")))
    return typed.select(F.col(id).cast("string").alias("id"), F.col(title).alias("title"), *names,
                        "geometry")


def elms_layer(trees: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """The elm trees layer; species (``soort``) is the title."""
    return trees_layer(trees, ELMS_DESCRIPTOR, "soort", lon=lon, lat=lat)


def monumental_trees_layer(trees: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """The monumental trees layer; species (``boomsoort``) is the title."""
    return trees_layer(trees, MONUMENTAL_TREES_DESCRIPTOR, "boomsoort", lon=lon, lat=lat)


GARAGE_FIELDS = [f["name"] for f in GARAGES_DESCRIPTOR["fields"]]


def garage_rows(features: DataFrame) -> DataFrame:
    """Garage features typed by the descriptor, with their GeoJSON geometry."""
    props = features.select(
        *[F.col("properties")[n].alias(n) for n in GARAGE_FIELDS], "geometry_type", "coordinates")
    typed = conform_to_descriptor(props, GARAGES_DESCRIPTOR["fields"])
    return S.with_geojson_geometry(typed, "geometry_type", "coordinates").drop(
        "geometry_type", "coordinates")


def garages_layer(features: DataFrame) -> DataFrame:
    """One object per garage, with its newest state, free spaces and capacities; title Name."""
    g = latest_per_key(garage_rows(features), "Name", ["PubDate", "State"], GARAGE_FIELDS[1:] + ["geometry"])
    return g.select(F.col("Name").alias("id"), F.col("Name").alias("title"), *GARAGE_FIELDS,
                    "geometry")


def garage_stream(spark: SparkSession, path: str, one_per_line: bool = True) -> DataFrame:
    """A stream of garage features from GeoJSON feed files arriving in a folder."""
    r = spark.readStream.schema(S.GEOJSON_SCHEMA)
    if not one_per_line:
        r = r.option("multiLine", "true")
    return garage_rows(S.geojson_features(r.json(path)))


def live_garages(stream: DataFrame) -> DataFrame:
    """Newest state per garage by publication time (ties by the state text)."""
    return latest_per_key(stream, "Name", ["PubDate", "State"], GARAGE_FIELDS[1:] + ["geometry"])


def run_garage_live_refresh(spark: SparkSession, feed: str, out: str | None = None,
                            available_now: bool = True) -> DataFrame:
    """Keep the live garage layer current from feed files at ``feed``."""
    base = out or job_dir(spark, "garage_live_refresh", feed)
    publish_complete(live_garages(garage_stream(spark, feed)), f"{base}/layer",
                     f"{base}/checkpoint", available_now, interval="300 seconds")
    return spark.read.parquet(f"{base}/layer")


FEED_GEOMETRY_TEXT = "AreaGeometryTxt"
FEED_GEOMETRY_GML = "AreaGeometryGml"


def parking_feed_layer(entries: DataFrame, id: str = "AREAGEOMETRY_ID", title: str = "AreaId"
                       ) -> DataFrame:
    """Parking areas from feed entries: id from ``id`` (removed from the data), title
    ``AreaId``, geometry from the WKT text (GML skipped); NULL geometry is kept."""
    e = G.with_wkt_geometry(entries, FEED_GEOMETRY_TEXT, "__g", 4326)
    e = e.withColumn("geometry", G.to_geojson(F.col("__g")))
    data = [c for c in entries.columns if c not in (id, FEED_GEOMETRY_TEXT, FEED_GEOMETRY_GML)]
    return e.select(F.col(id).cast("string").alias("id"), F.col(title).alias("title"), *data,
                    "geometry")
