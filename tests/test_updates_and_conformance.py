"""Building mutations against SQL, and declared field types against a check value by value."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from kaartlaag.plans import building_updates as B
from kaartlaag.plans import conformance as C
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small", "odd"])
def test_changes_match_sql(spark, request, which, scratch):
    folder = request.getfixturevalue(which)
    assert_same(B.run_building_updates_import(spark, folder, scratch), folder, B.BUILDING_CHANGES_SQL)


def _valid(kind: str, text: str, layer: str) -> bool:
    if kind in ("xsd:dateTime", "rdfs:date"):
        form = "%Y-%m-%dT%H:%M:%SZ" if layer == "parking.garage" else "%Y-%m-%d %H:%M:%S.%f%z"
        try:
            datetime.strptime(text if layer == "parking.garage" else text + "00", form)
        except ValueError:
            return False
        return len(text) in (20, 26)
    patterns = {"xsd:unsignedLong": r"[0-9]+", "xsd:decimal": r"[+-]?[0-9]+(\.[0-9]+)?", "xsd:integer": r"[+-]?[0-9]+",
                "xsd:long": r"[+-]?[0-9]+", "rdfs:integer": r"[+-]?[0-9]+"}
    return re.fullmatch(patterns.get(kind, r"(?s).*"), text) is not None


def test_white_space_signs_and_days_that_do_not_exist(spark):
    # Garage states made up for this test.
    fields = [{"name": "n", "type": "rdfs:integer"}, {"name": "at", "type": "rdfs:date"}]
    rows = [(1, "+5", "2026-02-28T10:00:00Z"), (2, " 5", "2026-02-30T10:00:00Z"), (3, "5\n", "2026-02-28"), (4, "", None)]
    states = spark.createDataFrame(rows, "id int, n string, at string")
    d = C.Delivery("g", states, "id", fields, C.V.utc_timestamp)
    assert sorted(map(tuple, C.count_problems(d).collect())) == [("g", "at", 4, 1, 2), ("g", "n", 4, 1, 2)]
    nothing = C.Delivery("g", states.where("false"), "id", fields, C.V.utc_timestamp)
    assert sorted(map(tuple, C.count_problems(nothing).collect())) == [("g", "at", 0, 0, 0), ("g", "n", 0, 0, 0)]
