"""The building and address register as linked data: each field under the term that its layer declares."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys as K
from ..operators.fields import digits_to_bigint
from ..session import layers_dir, read_table
from ..sinks.layers import json_literal, read_layer, replace_layer
from .register import ADDRESS_FIELDS, LAYER_DESCRIPTORS, resolve_addresses

# Vocabularies, by the prefix under which terms name them.
VOCABULARIES = {"bag": "http://lod.geodan.nl/vocab/bag#", "rdfs": "http://www.w3.org/2000/01/rdf-schema#"}

ADDRESS_TERMS = {
    "straat": "bag:openbareruimtenaam", "huisnummer": "bag:huisnummer", "huisletter": "bag:huisletter",
    "toevoeging": "bag:huisnummertoevoeging", "postcode": "bag:postcode", "postcode_huisnummer": "rdfs:label",
    "woonplaats": "bag:woonplaatsnaam"}
PLOT_TERMS = {"id": "bag:identificatie", "status": "bag:plaatsstatus", **ADDRESS_TERMS}
# The term of each field, by layer; fields without one aren't published.
TERMS = {
    "bag.pand": {"id": "bag:identificatie", "status": "bag:pandstatus", "bouwjaar": "bag:bouwjaar"},
    "bag.vbo": {"id": "bag:identificatie", "status": "bag:verblijfsobjectstatus", "gebruiksdoel": "bag:gebruiksdoel",
                "oppervlakte": "bag:oppervlakte", **ADDRESS_TERMS},
    "bag.ligplaats": PLOT_TERMS,
    "bag.standplaats": PLOT_TERMS,
}
TYPE = "rdf:type"


def layer_versions(buildings: DataFrame, units: DataFrame, purposes: DataFrame, addresses: DataFrame, streets: DataFrame,
                   towns: DataFrame, moorings: DataFrame) -> dict[str, DataFrame]:
    """All rows that describe an object of a register layer, with the layer's fields.

    A layer keeps one of an object's rows; linked data has them all, since a
    term may have several values.
    """
    chain = resolve_addresses(addresses, streets, towns).withColumnRenamed("adres_id", "hoofdadres")
    number = digits_to_bigint("identificatie").alias("id")
    used = purposes.select("identificatie", F.col("gebruiksdoelverblijfsobject").alias("gebruiksdoel")).distinct()
    plots = moorings.join(chain, "hoofdadres")
    return {
        "bag.pand": buildings.select(number, F.col("pandstatus").alias("status"), "bouwjaar"),
        "bag.vbo": units.join(chain, "hoofdadres").join(used, "identificatie").select(
            number, F.col("verblijfsobjectstatus").alias("status"), "gebruiksdoel",
            F.col("oppervlakteverblijfsobject").alias("oppervlakte"), *ADDRESS_FIELDS),
        **{f"bag.{kind}": plots.where(F.col("soort") == kind).select(number, "status", *ADDRESS_FIELDS)
           for kind in ("ligplaats", "standplaats")}}


def to_triples(rows: DataFrame, layer: str, terms: Mapping[str, str], rdf_type: str) -> DataFrame:
    """Distinct triples of typed rows: ``subject, predicate, object``.

    A subject is the layer's name and the object's ``id``.  Every field of
    ``terms`` that isn't null gives its value as text, and every object its type.
    """
    given = {TYPE: F.lit(rdf_type), **{term: F.col(field).cast("string") for field, term in terms.items()}}
    values = [F.struct(F.lit(term).alias("predicate"), value.alias("object")) for term, value in given.items()]
    return (rows.select(K.object_id(layer, F.col("id")).alias("subject"), F.inline(F.array(*values)))
            .where(F.col("object").isNotNull()).distinct())


def to_documents(triples: DataFrame, terms: Mapping[str, str], base_uri: str) -> DataFrame:
    """One JSON-LD document per object: ``id, doc``.

    The context maps the layer's fields to their terms; a field is a list of
    its values in order, as an object may have several.
    """
    field = F.create_map(*[F.lit(x) for name, term in terms.items() for x in (term, name)])
    values = triples.groupBy("subject", "predicate").agg(F.sort_array(F.collect_list("object")).alias("values"))

    def member(entry: Column) -> Column:
        return F.concat(json_literal(entry["name"]), F.lit(":"), F.to_json(entry["values"]))

    name = F.when(F.col("predicate") == TYPE, "@type").otherwise(field[F.col("predicate")])
    entries = values.groupBy("subject").agg(F.sort_array(F.collect_list(F.struct(name.alias("name"), "values"))).alias("entries"))
    head = F.concat(F.lit('{"@context":' + json.dumps({**VOCABULARIES, **terms}) + ',"@id":'),
                    json_literal(F.concat(F.lit(f"{base_uri.rstrip('/')}/objects/"), F.col("subject"))), F.lit(","))
    return entries.select(F.col("subject").alias("id"), F.concat(
        head, F.array_join(F.transform("entries", member), ","), F.lit("}")).alias("doc"))


# --- jobs over a tables folder ------------------------------------------------

def run_register_linked_data(spark: SparkSession, tables: str, out: str | None = None,
                             base_uri: str = "https://data.example.org") -> DataFrame:
    """Write the register's triples and, beside each layer's name, its JSON-LD documents; return the triples."""
    root = out or layers_dir(spark, tables)
    names = ("buildings", "units", "unit_purposes", "addresses", "streets", "towns", "moorings")
    found = []
    for layer, rows in layer_versions(*[read_table(spark, tables, n) for n in names]).items():
        replace_layer(to_triples(rows, layer, TERMS[layer], LAYER_DESCRIPTORS[layer]["rdf_type"]), root, f"{layer}.triples")
        found.append(read_layer(spark, root, f"{layer}.triples"))
        replace_layer(to_documents(found[-1], TERMS[layer], base_uri), root, f"{layer}.jsonld")
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])
