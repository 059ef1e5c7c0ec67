"""Search the attributes of all map layers at once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import fold_name, fold_text
from ..session import read_table
from .airq import air_quality_layer
from .linked_data import layer_versions
from .parking import parking_rows_layer
from .regions import regions_layer
from .roads import roads_layer

#: Columns that aren't attributes.
LEFT_OUT = ("id", "pand_ids", "geometry")


def attribute_values(layers: Mapping[str, DataFrame], keys: Mapping[str, str] | None = None) -> DataFrame:
    """Every text and whole number in the layers' attributes: ``layer, id, field, value``.

    Layers may have different columns.  ``keys`` names the id column of those
    that don't call it ``id``; null values are left out.
    """
    found = None
    for layer, objects in layers.items():
        key = (keys or {}).get(layer, "id")
        fields = [f.name for f in objects.schema if isinstance(f.dataType, (T.StringType, T.IntegerType, T.LongType))
                  and f.name not in (key, *LEFT_OUT)]
        entries = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
        own = objects.select(F.lit(layer).alias("layer"), F.col(key).cast("string").alias("id"), F.inline(entries))
        found = own if found is None else found.unionByName(own)
    return found.where(F.col("value").isNotNull())


def search_values(values: DataFrame, text: str) -> DataFrame:
    """The distinct attribute values that hold ``text``, whatever its case, accents and extra white space.

    A text without letters, digits or signs finds nothing.  Each distinct
    value is compared once, however many objects have it.
    """
    wanted = fold_text(text)
    if not wanted:
        return values.where("false")
    hits = values.select("value").distinct().where(fold_name(F.col("value")).contains(wanted))
    return values.join(hits, "value", "left_semi").select("layer", "id", "field", "value").distinct()


# --- jobs over a tables folder ------------------------------------------------

def run_layer_object_search(spark: SparkSession, tables: str, text: str = "dam") -> DataFrame:
    """Objects of all layers that carry a text in any attribute."""
    def table(name: str) -> DataFrame:
        return read_table(spark, tables, name)

    register = ("buildings", "units", "unit_purposes", "addresses", "streets", "towns", "moorings")
    layers = {"admr": regions_layer(table("regions")), **layer_versions(*map(table, register)),
              "nwb": roads_layer(table("road_segments")), "parking.areas": parking_rows_layer(table("parking_rows")),
              "airq": air_quality_layer(table("air_readings"))}
    return search_values(attribute_values(layers, {"nwb": "wegvak_id"}), text)
