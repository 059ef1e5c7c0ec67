"""The register's triples and documents on made-up rows with conflicting versions."""

from __future__ import annotations

import json

from kaartlaag.plans.linked_data import TERMS, VOCABULARIES, layer_versions, to_documents, to_triples


def register(spark):
    table = spark.createDataFrame
    return (
        table([("0007", "in gebruik", 1990, "x"), ("0007", "gesloopt", None, None), ("0008", "", 2000, None)],
              "identificatie string, pandstatus string, bouwjaar int, geovlak string"),
        table([("0101", "a1", "in gebruik", 50), ("0101", "a2", "in gebruik", 60), ("0102", "a1", "nieuw", 1), ("0103", "gone", "x", 1)],
              "identificatie string, hoofdadres string, verblijfsobjectstatus string, oppervlakteverblijfsobject long"),
        table([("0101", "woonfunctie"), ("0101", "kantoorfunctie"), ("0101", "woonfunctie"), ("0103", "woonfunctie")],
              "identificatie string, gebruiksdoelverblijfsobject string"),
        table([("a1", 1, "A", None, "1000AA", "s1"), ("a2", 2, None, "-1", None, "s1")],
              "identificatie string, huisnummer int, huisletter string, huisnummertoevoeging string, postcode string, "
              "gerelateerdeopenbareruimte string"),
        table([("s1", 'De "Dam" & é ', "t1")], "identificatie string, openbareruimtenaam string, gerelateerdewoonplaats string"),
        table([("t1", "Ergens")], "identificatie string, woonplaatsnaam string"),
        table([("0201", "ligplaats", "a2", "ok"), ("0301", "standplaats", "a1", "ok"), ("0302", "Ligplaats", "a1", "ok")],
              "identificatie string, soort string, hoofdadres string, status string"))


def test_triples_have_every_value_of_every_version(spark):
    found = layer_versions(*register(spark))
    pand = {tuple(r) for r in to_triples(found["bag.pand"], "bag.pand", TERMS["bag.pand"], "bag:Pand").collect()}
    assert pand == {
        ("bag.pand.7", "rdf:type", "bag:Pand"), ("bag.pand.7", "bag:identificatie", "7"), ("bag.pand.7", "bag:bouwjaar", "1990"),
        ("bag.pand.7", "bag:pandstatus", "in gebruik"), ("bag.pand.7", "bag:pandstatus", "gesloopt"),
        ("bag.pand.8", "rdf:type", "bag:Pand"), ("bag.pand.8", "bag:identificatie", "8"), ("bag.pand.8", "bag:pandstatus", ""),
        ("bag.pand.8", "bag:bouwjaar", "2000")}
    vbo = to_triples(found["bag.vbo"], "bag.vbo", TERMS["bag.vbo"], "bag:Verblijfsobject").collect()
    values = {}
    for r in vbo:
        values.setdefault(r.predicate, []).append(r.object)
    assert {r.subject for r in vbo} == {"bag.vbo.101"}
    assert {k: sorted(v) for k, v in values.items()} == {
        "rdf:type": ["bag:Verblijfsobject"], "bag:identificatie": ["101"], "bag:verblijfsobjectstatus": ["in gebruik"],
        "bag:gebruiksdoel": ["kantoorfunctie", "woonfunctie"], "bag:oppervlakte": ["50", "60"], "bag:huisnummer": ["1", "2"],
        "bag:huisletter": ["A"], "bag:huisnummertoevoeging": ["-1"], "bag:postcode": ["1000AA"], "rdfs:label": ["1000aa1a"],
        "bag:openbareruimtenaam": ['De "Dam" & é '], "bag:woonplaatsnaam": ["Ergens"]}
    assert found["bag.ligplaats"].count() == found["bag.standplaats"].count() == 1


def test_documents_map_fields_to_terms(spark):
    rows = layer_versions(*register(spark))["bag.vbo"]
    triples = to_triples(rows, "bag.vbo", TERMS["bag.vbo"], "bag:Verblijfsobject")
    (row,) = to_documents(triples, TERMS["bag.vbo"], "https://data.example.org/").collect()
    doc = json.loads(row.doc)
    assert (row.id, doc.pop("@id"), doc.pop("@type")) == ("bag.vbo.101", "https://data.example.org/objects/bag.vbo.101",
                                                          ["bag:Verblijfsobject"])
    context = doc.pop("@context")
    assert context == {**VOCABULARIES, **TERMS["bag.vbo"]}
    assert {(context[f], v) for f, values in doc.items() for v in values} == {
        (r.predicate, r.object) for r in triples.where("predicate <> 'rdf:type'").collect()}
