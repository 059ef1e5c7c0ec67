"""Round trips for sources and sinks, on small rows written by the tests."""

from __future__ import annotations

import json
import os
from xml.sax.saxutils import escape

from kaartlaag.plans import airq as A
from kaartlaag.sources import files as S
from tests.oracle import rows_of


def test_csv_readings_give_the_same_layer(spark, small, scratch):
    raw = spark.read.parquet(os.path.join(small, "air_readings.parquet"))
    raw.withColumnRenamed("pm2_5", "pm2.5").write.option("header", "true") \
        .option("quoteAll", "true").csv(f"{scratch}/csv")
    csv = S.read_csv_features(spark, f"{scratch}/csv")
    assert rows_of(A.air_quality_layer(csv)) == rows_of(A.air_quality_layer(raw))
    meta = A.air_quality_layer(csv).schema["temp"].metadata
    assert meta["unit"] == "cdk:unitDegreeCelsius"


def test_geojson_source(spark, scratch):
    # Made-up feed for the test.
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "geometry": {"type": "Point", "coordinates": [4.9, 52.3]},
         "properties": {"Name": "P1", "FreeSpaceShort": 12}},
        {"type": "Feature", "geometry": {"type": "Polygon",
                                         "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]},
         "properties": {"Name": "P2"}}]}
    os.makedirs(f"{scratch}/gj")
    with open(f"{scratch}/gj/feed.json", "w") as fh:
        json.dump(fc, fh, indent=2)
    f = S.read_geojson(spark, f"{scratch}/gj")
    f = S.with_geojson_geometry(f, "geometry_type", "coordinates")
    rows = {r.properties["Name"]: r for r in f.collect()}
    assert rows["P1"].properties["FreeSpaceShort"] == "12"
    assert json.loads(rows["P1"].geometry) == {"type": "Point", "coordinates": [4.9, 52.3]}
    assert json.loads(rows["P2"].geometry)["type"] == "Polygon"


def test_odata_nulls_and_types(spark, scratch):
    # Made-up feed page for the test.
    page = ('<?xml version="1.0"?><feed xmlns="http://www.w3.org/2005/Atom" '
            'xmlns:m="http://schemas.microsoft.com/ado/2007/08/dataservices/metadata" '
            'xmlns:d="http://schemas.microsoft.com/ado/2007/08/dataservices">'
            '<entry><content><m:properties><d:ID m:type="Edm.Int32">007</d:ID><d:AreaId>A</d:AreaId>'
            '<d:End m:type="Edm.DateTime" m:null="true"/><d:Txt></d:Txt></m:properties></content></entry>'
            '<entry><content><m:properties><d:ID m:type="Edm.Int32">8</d:ID><d:AreaId>B</d:AreaId>'
            '<d:End m:type="Edm.DateTime">2020-01-02T03:04:05</d:End><d:Txt>x</d:Txt>'
            '</m:properties></content></entry></feed>')
    os.makedirs(f"{scratch}/feed")
    with open(f"{scratch}/feed/p1.xml", "w") as fh:
        fh.write(page)
    text = {r.AreaId: r for r in S.read_odata_feed(spark, f"{scratch}/feed").collect()}
    assert text["A"].ID == "007" and text["A"].End is None and text["A"].Txt == ""
    typed = {r.AreaId: r for r in S.read_odata_feed(spark, f"{scratch}/feed", typed=True).collect()}
    assert typed["A"].ID == 7 and typed["B"].End.year == 2020


def test_row_xml_keeps_file_and_position(spark, scratch):
    os.makedirs(f"{scratch}/rows")
    with open(f"{scratch}/rows/a.xml", "w") as fh:
        fh.write("<rows>\n<row><areaid>A</areaid><x>1</x></row>\n<row><areaid>B</areaid></row>\n</rows>")
    got = S.read_row_xml(spark, f"{scratch}/rows", ["areaid", "x"]).collect()
    assert [(r.rijnummer, r.areaid, r.x) for r in got] == [(0, "A", "1"), (1, "B", None)]
    assert got[0].bronbestand == "a.xml"


def test_row_xml_gives_text_back_unchanged(spark, scratch):
    # Made-up records; the second has an empty and an absent element after those of the first.
    os.makedirs(f"{scratch}/rows/b c/d")
    texts = [" x ", "a\nb\t", "R&D <é> \r", "007", "]]>"]
    rows = "".join(f"<row><v>{escape(t, {chr(13): '&#13;'})}</v></row>" for t in texts)
    with open(f"{scratch}/rows/b c/d/e%20.xml", "w", encoding="utf-8") as fh:
        fh.write(f"<?xml version='1.0'?><top><row><v>1</v><w>2</w></row><row><v/></row>{rows}<row/><!-- <row/> --></top>")
    got = S.read_row_xml(spark, f"{scratch}/rows/", ["v", "w"]).collect()
    assert [(r.rijnummer, r.v, r.w) for r in got] == [
        (0, "1", "2"), (1, "", None), *((i, t, None) for i, t in enumerate(texts, 2)), (7, None, None)]
    assert {r.bronbestand for r in got} == {"b c/d/e%20.xml"}
