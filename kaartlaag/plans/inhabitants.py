"""Inhabitants of postcode areas, estimated from those of neighbourhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .regions import units_in_neighbourhoods


def inhabitants_per_postcode(regions: DataFrame, units: DataFrame, purposes: DataFrame, addresses: DataFrame) -> DataFrame:
    """Spread the inhabitants of each neighbourhood evenly over its dwellings, and add them up per postcode area.

    Columns: pc4, dwellings, inhabitants.  Neighbourhoods whose count is NULL
    or secret take no part.  A dwelling in several neighbourhoods gets a part of
    each, and one with several postcodes is divided among them.  The row
    without a postcode holds the other dwellings and the neighbourhoods without
    any, so nobody is lost.
    """
    counted = regions.where((F.col("niveau") == "buurt") & (F.col("AANT_INW") >= 0))
    dwellings = units.join(purposes.where(F.col("gebruiksdoelverblijfsobject") == "woonfunctie"), "identificatie", "left_semi")
    placed = units_in_neighbourhoods(dwellings, counted).select("identificatie", "gid")
    homes = placed.groupBy("gid").agg(F.count(F.lit(1)).alias("homes"))
    people = counted.select("gid", "AANT_INW").distinct().join(homes, "gid", "left")
    per_home = people.where(F.col("homes").isNotNull()).select("gid", (F.col("AANT_INW") / F.col("homes")).alias("share"))
    living = placed.join(per_home, "gid").groupBy("identificatie").agg(F.sum("share").alias("people"))

    at = addresses.where(F.col("postcode").isNotNull()).select(
        F.col("identificatie").alias("hoofdadres"), F.substring("postcode", 1, 4).alias("pc4"))
    codes = dwellings.join(at, "hoofdadres").groupBy("identificatie").agg(F.collect_set("pc4").alias("codes"))
    spread = living.join(codes, "identificatie", "left").select(
        F.explode_outer("codes").alias("pc4"), F.lit(1).alias("dwellings"),
        (F.col("people") / F.greatest(F.size(F.coalesce("codes", F.array())), F.lit(1))).alias("inhabitants"))
    # One row, also when every neighbourhood has dwellings.
    elsewhere = people.where(F.col("homes").isNull()).agg(
        F.coalesce(F.sum("AANT_INW"), F.lit(0)).cast("double").alias("inhabitants")).select(
        F.lit(None).cast("string").alias("pc4"), F.lit(0).alias("dwellings"), "inhabitants")
    return spread.unionByName(elsewhere).groupBy("pc4").agg(
        F.sum("dwellings").alias("dwellings"), F.sum("inhabitants").alias("inhabitants"))


# --- jobs over a tables folder ------------------------------------------------

def run_inhabitants_per_postcode(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated inhabitants per 4-character postcode area."""
    return inhabitants_per_postcode(*[read_table(spark, tables, t) for t in ("regions", "units", "unit_purposes", "addresses")])
