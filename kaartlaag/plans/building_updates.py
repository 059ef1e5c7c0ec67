"""Bring the buildings layer up to date from a delivery of mutations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import layers_dir, read_table
from ..sinks.layers import publish_layer, read_layer, replace_layer
from .register import LAYER_DESCRIPTORS, REGISTER_BASE, buildings_layer

#: What a mutation says about a building.
STATE = ["bouwjaar", "geovlak", "pandstatus"]


def last_mutations(messages: DataFrame) -> DataFrame:
    """The last mutation of each building: ``identificatie``, ``removed`` and the new state.

    Mutations happened in the order of ``bericht_id``.  Requests for an
    address, and messages that name no building, aren't mutations.
    """
    mutations = messages.where(F.col("identificatie").isNotNull() & (F.col("soort") != "adresvraag"))
    last = mutations.groupBy("identificatie").agg(F.max(F.struct("bericht_id", "soort", *STATE)).alias("last"))
    return last.select("identificatie", (F.col("last.soort") == "verwijderd").alias("removed"),
                       *[F.col(f"last.{c}") for c in STATE])


def apply_mutations(buildings: DataFrame, mutations: DataFrame) -> DataFrame:
    """The building rows after the mutations: a mutated building has one row, or none once removed."""
    same = buildings.join(mutations, "identificatie", "left_anti").select("identificatie", *STATE)
    return same.unionByName(mutations.where(~F.col("removed")).drop("removed"))


def building_changes(buildings: DataFrame, mutations: DataFrame) -> DataFrame:
    """One row per building that the mutations add, remove or change.

    Columns: identificatie, change (added, removed or changed), fields (those
    that changed, joined by commas), and the new pandstatus and bouwjaar.  A
    building may have had several rows; it has changed if any of them differs
    from the new state, NULL being equal to NULL.
    """
    old = buildings.select("identificatie", F.lit(True).alias("known"), *[F.col(c).alias(f"old_{c}") for c in STATE])
    differs = [F.bool_or(~F.col(f"old_{c}").eqNullSafe(F.col(c))).alias(f"new_{c}") for c in STATE]
    seen = mutations.join(old, "identificatie", "left").groupBy("identificatie").agg(
        F.bool_or("known").alias("known"), F.first("removed").alias("removed"), F.first("pandstatus").alias("pandstatus"),
        F.first("bouwjaar").alias("bouwjaar"), *differs)
    fields = F.concat_ws(",", *[F.when(F.col(f"new_{c}"), F.lit(c)) for c in STATE])
    change = (F.when(F.col("known").isNull(), F.when(~F.col("removed"), F.lit("added")))
              .when(F.col("removed"), F.lit("removed")).when(fields != "", F.lit("changed")))
    kept = [F.when(~F.col("removed"), F.col(c)).alias(c) for c in ("pandstatus", "bouwjaar")]
    return seen.select("identificatie", change.alias("change"), F.when(change == "changed", fields).alias("fields"),
                       *kept).where(F.col("change").isNotNull())


BUILDING_CHANGES_SQL = """
WITH m AS (
  SELECT * FROM register_messages WHERE identificatie IS NOT NULL AND soort <> 'adresvraag'
  QUALIFY row_number() OVER (PARTITION BY identificatie ORDER BY bericht_id DESC) = 1),
before AS (SELECT DISTINCT identificatie, pandstatus, bouwjaar, geovlak FROM buildings),
after AS (
  SELECT * FROM before WHERE identificatie NOT IN (SELECT identificatie FROM m)
  UNION ALL SELECT identificatie, pandstatus, bouwjaar, geovlak FROM m WHERE soort <> 'verwijderd'),
b AS (
  SELECT identificatie, list_sort(list(DISTINCT coalesce(CAST(bouwjaar AS VARCHAR), '-'))) AS years,
         list_sort(list(DISTINCT coalesce(geovlak, '-'))) AS shapes,
         list_sort(list(DISTINCT coalesce(pandstatus, '-'))) AS statuses FROM before GROUP BY 1),
a AS (
  SELECT identificatie, list_sort(list(DISTINCT coalesce(CAST(bouwjaar AS VARCHAR), '-'))) AS years,
         list_sort(list(DISTINCT coalesce(geovlak, '-'))) AS shapes,
         list_sort(list(DISTINCT coalesce(pandstatus, '-'))) AS statuses FROM after GROUP BY 1),
d AS (
  SELECT identificatie,
         CASE WHEN b.years IS NULL THEN 'added' WHEN a.years IS NULL THEN 'removed' ELSE 'changed' END AS change,
         concat_ws(',', CASE WHEN a.years <> b.years THEN 'bouwjaar' END, CASE WHEN a.shapes <> b.shapes THEN 'geovlak' END,
                   CASE WHEN a.statuses <> b.statuses THEN 'pandstatus' END) AS fields
  FROM b FULL JOIN a USING (identificatie))
SELECT d.identificatie, change, CASE WHEN change = 'changed' THEN fields END AS fields, m.pandstatus, m.bouwjaar
FROM d JOIN m USING (identificatie) WHERE change <> 'changed' OR fields <> ''
"""


# --- jobs over a tables folder ------------------------------------------------

def run_building_updates_import(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Publish the buildings layer with the delivered mutations applied, and return what they changed.

    The changes are written beside the layer, as ``bag.pand.changes``.  The
    layer before the import stays readable: ``read_layer(..., back=1)``.
    Applying a delivery again gives the same layer and the same changes.
    """
    root = out or layers_dir(spark, tables)
    buildings = read_table(spark, tables, "buildings")
    mutations = last_mutations(read_table(spark, tables, "register_messages"))
    publish_layer(buildings_layer(apply_mutations(buildings, mutations)), root, "bag.pand",
                  LAYER_DESCRIPTORS["bag.pand"], REGISTER_BASE)
    replace_layer(building_changes(buildings, mutations), root, "bag.pand.changes")
    return read_layer(spark, root, "bag.pand.changes")
