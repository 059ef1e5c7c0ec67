"""Check delivered values against the field types that the map layers declare."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import values as V
from ..session import layers_dir, read_table
from ..sinks.layers import replace_layer
from .airq import AIRQ_DESCRIPTOR, MEASUREMENTS, distinct_readings
from .feeds import GARAGES_DESCRIPTOR
from .regions import regions_layer
from .roads import roads_layer

# Declared fields of the layers whose descriptors carry none.
REGION_FIELDS = [{"name": "admn_level", "type": "xsd:integer"}] + [
    {"name": n, "type": "xsd:string"} for n in ("gemeente_code", "wijk_code", "buurt_code", "gemeentenaam", "wijknaam",
                                                "buurtnaam", "provincienaam", "landsnaam")]
ROAD_FIELDS = [{"name": n, "type": "xsd:string"} for n in ("wegvak_id", "straatnaam", "gemeente_id")]

# How values of the declared number types are written.
NUMBER_PATTERNS = {
    "xsd:integer": r"\A[+-]?[0-9]+\z", "rdfs:integer": r"\A[+-]?[0-9]+\z", "xsd:long": r"\A[+-]?[0-9]+\z",
    "xsd:unsignedLong": r"\A[0-9]+\z", "xsd:decimal": V.DECIMAL_PATTERN, "xsd:double": V.DECIMAL_PATTERN,
}
TIME_TYPES = ("xsd:dateTime", "rdfs:date")


@dataclass(frozen=True)
class Delivery:
    """Delivered objects of a layer: their values under declared names, the column that names an
    object, the declared fields, and how the layer writes a moment."""

    layer: str
    objects: DataFrame
    key: str
    fields: Sequence[Mapping]
    moment: Callable[[Column], Column] = V.sensor_timestamp

    def problems(self) -> dict[str, tuple[Column, Column]]:
        """Per declared field, whether its value is missing (NULL or empty), and whether it is invalid."""
        found = {}
        for field in self.fields:
            text, kind = F.col(field["name"]).cast("string"), field["type"]
            missing = V.is_missing(text)
            valid = (text.rlike(NUMBER_PATTERNS[kind]) if kind in NUMBER_PATTERNS
                     else self.moment(text).isNotNull() if kind in TIME_TYPES else F.lit(True))
            found[field["name"]] = missing, ~missing & ~valid
        return found


def count_problems(delivery: Delivery) -> DataFrame:
    """One row per declared field: ``layer, field, objects, missing, invalid``.

    All fields are counted in one pass, also when there are no objects.
    """
    problems = delivery.problems()
    counts = [F.struct(F.lit(delivery.layer).alias("layer"), F.lit(name).alias("field"), F.count(F.lit(1)).alias("objects"),
                       F.count_if(missing).alias("missing"), F.count_if(invalid).alias("invalid"))
              for name, (missing, invalid) in problems.items()]
    return delivery.objects.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def invalid_values(delivery: Delivery) -> DataFrame:
    """The invalid values themselves: ``layer, object, field, value``."""
    bad = [F.when(invalid, F.struct(F.lit(name).alias("field"), F.col(name).cast("string").alias("value")))
           for name, (_, invalid) in delivery.problems().items()]
    return delivery.objects.select(F.lit(delivery.layer).alias("layer"), F.col(delivery.key).cast("string").alias("object"),
                                   F.inline(F.array_compact(F.array(*bad))))


def layer_deliveries(regions: DataFrame, roads: DataFrame, readings: DataFrame, garages: DataFrame) -> list[Delivery]:
    """The layers with declared fields, each with its objects' values as they were delivered.

    Shapes have no declared type, so they are neither read nor parsed.
    """
    no_shape = F.lit(None).cast("string")
    declared = {new: F.col(old) for old, new in MEASUREMENTS.items()}
    reading = distinct_readings(readings)
    names = [f["name"] for f in AIRQ_DESCRIPTOR["fields"]]
    return [
        Delivery("admr", regions_layer(regions.withColumn("geometrie", no_shape)), "id", REGION_FIELDS),
        Delivery("nwb", roads_layer(roads.withColumn("geom", no_shape)), "wegvak_id", ROAD_FIELDS),
        Delivery("airq", reading.select(*[declared.get(n, F.col(n)).alias(n) for n in names]), "id",
                 AIRQ_DESCRIPTOR["fields"]),
        Delivery("parking.garage", garages, "melding_id", GARAGES_DESCRIPTOR["fields"], V.utc_timestamp),
    ]


# --- jobs over a tables folder ------------------------------------------------

def run_layer_field_conformance(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Count missing and invalid values per declared field of all layers.

    The invalid values are written below ``out`` as ``invalid_values``, with
    the layer, object and field that they belong to.
    """
    deliveries = layer_deliveries(*[read_table(spark, tables, t) for t in
                                    ("regions", "road_segments", "air_readings", "garage_states")])
    invalid, counts = invalid_values(deliveries[0]), count_problems(deliveries[0])
    for delivery in deliveries[1:]:
        invalid = invalid.unionByName(invalid_values(delivery))
        counts = counts.unionByName(count_problems(delivery))
    replace_layer(invalid, out or layers_dir(spark, tables), "invalid_values")
    return counts
