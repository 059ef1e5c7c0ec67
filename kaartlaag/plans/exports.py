"""Publishing jobs: the imports that replace many layers at once, and GeoJSON export of a layer.

Layers are written below an output root: the ``out`` argument, or a folder
below the session's shared folder when none is given.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_dir, layers_dir, read_table
from ..sinks.layers import count_objects, read_descriptor, read_layer, replace_layer, to_features, write_geojson
from . import airq, parking, regions, roads
from . import register as R

#: Imports of the register, with the layers that each one replaces.
REGISTER_IMPORTS = {
    ("bag.pand",): R.run_buildings_layer,
    ("bag.vbo",): R.run_units_layer,
    ("bag.ligplaats",): R.run_berths_layer,
    ("bag.standplaats",): R.run_sites_layer,
    ("bag.pc4", "bag.pc5", "bag.pc6"): R.run_postcode_centroids,
}
#: Every import, with the layers that each one replaces.
ALL_IMPORTS = {
    ("admr",): regions.run_regions_layer,
    ("cbs",): partial(regions.run_statistics_layer, replace=True),
    **REGISTER_IMPORTS,
    ("nwb",): roads.run_roads_layer,
    ("parking.areas",): parking.run_parking_rows_layer,
    ("airq",): airq.run_air_quality_layer,
}


def import_layers(spark: SparkSession, tables: str, root: str, imports: Mapping[Sequence[str], Callable]) -> list[str]:
    """Run imports into ``root`` and return the names of their layers.

    A failing import leaves its old layers and all others intact; failures
    are raised after every other import has run.
    """
    failures = []
    for names, run in imports.items():
        try:
            run(spark, tables, root)
        except Exception as exc:
            failures.append((names, exc))
    if failures:
        raise RuntimeError(f"imports failed: {[n for n, _ in failures]}") from failures[0][1]
    return [name for names in imports for name in names]


def register_import(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Build and replace the seven register layers; one row per layer with its object count."""
    root = out or layers_dir(spark, tables)
    names = import_layers(spark, tables, root, REGISTER_IMPORTS)
    return spark.createDataFrame([(n, count_objects(spark, root, n)) for n in names], "layer string, objects bigint")


def all_layers_import(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Replace every map layer, and write and return a catalogue of them.

    Columns: layer, category, subcategory, licence (from the layer's
    descriptor; NULL where it says nothing) and objects.
    """
    root = out or layers_dir(spark, tables)
    rows = []
    for name in import_layers(spark, tables, root, ALL_IMPORTS):
        about = read_descriptor(spark, root, name)
        rows.append((name, about.get("category"), about.get("subcategory"), about.get("licence"),
                     count_objects(spark, root, name)))
    catalogue = spark.createDataFrame(
        rows, "layer string, category string, subcategory string, licence string, objects bigint")
    replace_layer(catalogue, root, "catalogue")
    return read_layer(spark, root, "catalogue")


def geojson_export(spark: SparkSession, tables: str, out: str | None = None, batch_size: int = 25
                   ) -> DataFrame:
    """Export the buildings layer as GeoJSON Feature files of at most ``batch_size`` features.

    Returns one row per feature: id and the Feature text, as in the files.
    """
    path = out or job_dir(spark, "geojson_export", tables) + "/features"
    feats = to_features(R.buildings_layer(read_table(spark, tables, "buildings")), "bag.pand",
                        ["id", "status", "bouwjaar"], id="id", geometry="geometry")
    written = write_geojson(feats, path, batch_size)
    return written.select(F.col("id").cast("bigint").alias("id"), F.col("value").alias("feature"))


def run_register_import(spark, tables):
    """The whole register import."""
    return register_import(spark, tables)


def run_geojson_export(spark, tables):
    """GeoJSON export of the buildings layer."""
    return geojson_export(spark, tables)


def run_all_layers_import(spark, tables):
    """The import of every layer."""
    return all_layers_import(spark, tables)
