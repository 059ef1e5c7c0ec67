"""Find the addresses that people mean, however they spelled them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import bare_text
from ..operators.similar import similar_texts
from ..session import Scratch, read_table


def _split(df: DataFrame, line: Column, postcode: Column, town: Column) -> DataFrame:
    """Add the street (``head``) and number (``tail``) of an address line, and the postcode and town to look in."""
    bare = df.select("*", bare_text(line).alias("__line"), bare_text(postcode).alias("postcode_norm"), bare_text(town).alias("__town"))
    head = F.regexp_extract("__line", "^[^0-9]*", 0)
    places = F.array(F.concat(F.lit("p:"), F.nullif("postcode_norm", F.lit(""))), F.concat(F.lit("t:"), F.nullif("__town", F.lit(""))))
    return bare.where("__line <> ''").select(
        *df.columns, "postcode_norm", head.alias("head"), F.expr("substr(__line, length(regexp_extract(__line, '^[^0-9]*', 0)) + 1)").alias("tail"),
        F.filter(places, lambda p: p.isNotNull()).alias("places"))


def _lines(known: DataFrame) -> DataFrame:
    """Addresses that read the same in a place, as one row: ``place, other, tail, again, matches, identificatie``.

    An id with several lines in places of a kind stays apart in ``again``, so that a request counts it once.
    """
    kind = F.substring("place", 1, 1)
    again = known.groupBy("identificatie", kind).count().where("count > 1").select(F.struct("identificatie").alias("again")).distinct()
    marked = known.join(again, known["identificatie"].eqNullSafe(again["again"]["identificatie"]), "left")
    return marked.groupBy("place", "other", "tail", "again").agg(F.count(F.lit(1)).alias("matches"), F.min("identificatie").alias("identificatie"))


def match_addresses(requests: DataFrame, addresses: DataFrame, streets: DataFrame, towns: DataFrame, scratch: Scratch,
                    edits: int = 2) -> DataFrame:
    """The address that each request means: ``bericht_id, matches, identificatie, edits``.

    Case, accents, white space and punctuation don't matter.  House number,
    letter and addition must agree, and the postcode or the town; the street
    may be up to ``edits`` characters off.  The fewest edits win, then equal
    postcodes.  ``matches`` counts the addresses that are equally good, and
    ``identificatie`` is the first of them.  A request without a match, or
    without an address line, has 0 matches and nulls.
    """
    street = streets.join(towns, streets["gerelateerdewoonplaats"] == towns["identificatie"], "left").select(
        streets["identificatie"].alias("gerelateerdeopenbareruimte"), "openbareruimtenaam", "woonplaatsnaam")
    line = F.concat_ws(" ", "openbareruimtenaam", F.col("huisnummer").cast("string"), "huisletter", "huisnummertoevoeging")
    # Files of addresses are many times smaller than their rows, so these joins are merged rather than broadcast.
    known = _split(addresses.join(street.hint("merge"), "gerelateerdeopenbareruimte"), line, F.col("postcode"), F.col("woonplaatsnaam"))
    known = known.select("identificatie", F.col("head").alias("other"), "tail", F.explode("places").alias("place")).distinct()
    known = scratch.table(_lines(scratch.table(known, "known")), "lines")
    asked = _split(requests.select("bericht_id", "adresregel", "postcode", "plaats"), F.col("adresregel"), F.col("postcode"), F.col("plaats"))
    asked = scratch.table(asked.select("bericht_id", "head", "tail", F.explode("places").alias("place")), "asked")

    alike = similar_texts(asked.select("place", "head"), known.select("place", F.col("other").alias("head")), "place", "head", edits)
    met = asked.join(alike.hint("merge"), ["place", "head"]).join(known.hint("merge"), ["place", "other", "tail"])
    # An address with the request's postcode is found by it, whether or not the town leads there too.
    elsewhere = F.col("place").startswith("t:")
    best = ["bericht_id", "edits", "elsewhere"]
    found = (met.select("bericht_id", "edits", elsewhere.alias("elsewhere"), "place", "other", "tail", "again", "matches", "identificatie").distinct()
             .groupBy(*best, "again").agg(F.sum("matches").alias("matches"), F.min("identificatie").alias("identificatie"))
             .groupBy(*best).agg(F.sum(F.when(F.col("again").isNull(), F.col("matches")).otherwise(1)).alias("matches"),
                                 F.min("identificatie").alias("identificatie"))
             .groupBy("bericht_id").agg(F.min(F.struct("edits", "elsewhere", "matches", "identificatie")).alias("best")))
    return requests.select("bericht_id").join(found, "bericht_id", "left").select(
        "bericht_id", F.coalesce("best.matches", F.lit(0)).alias("matches"), "best.identificatie", "best.edits")


# --- jobs over a tables folder ------------------------------------------------

def run_address_list_matching(spark: SparkSession, tables: str) -> DataFrame:
    """Match all addresses that were asked for to the register."""
    messages, *register = [read_table(spark, tables, n) for n in ("register_messages", "addresses", "streets", "towns")]
    requests = messages.where("soort = 'adresvraag'").dropDuplicates(["bericht_id"])
    return match_addresses(requests, *register, Scratch(spark, "address-matching"))
