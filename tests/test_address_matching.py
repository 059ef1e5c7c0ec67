"""Address matching against a comparison of every request with every address."""

from __future__ import annotations

import itertools
import random

import pytest

from kaartlaag.functions.text import letters_and_digits
from kaartlaag.operators.similar import similar_texts
from kaartlaag.plans.address_matching import match_addresses, run_address_list_matching
from kaartlaag.session import Scratch, read_table


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_texts_finds_every_pair(spark):
    rng = random.Random(5)
    left, right = ({("".join(rng.choice("ab") for _ in range(rng.randrange(9)))) for _ in range(150)} for _ in "lr")
    a, b = (spark.createDataFrame([(g, t) for t in texts for g in (1, None)] + [(1, None)], "g int, t string") for texts in (left, right))
    for edits in (0, 1, 2):
        got = sorted(tuple(r) for r in similar_texts(a, b, "g", "t", edits).collect())
        assert got == sorted((1, x, y, distance(x, y)) for x, y in itertools.product(left, right) if distance(x, y) <= edits)


def by_comparing_all(requests, addresses, streets, towns):
    names = {t.identificatie: t.woonplaatsnaam for t in towns}
    street = {s.identificatie: (s.openbareruimtenaam, names.get(s.gerelateerdewoonplaats)) for s in streets}

    def parts(line):
        bare = letters_and_digits(line or "")
        at = next((i for i, c in enumerate(bare) if c in "0123456789"), len(bare))
        return bare[:at], bare[at:]

    def agree(a, b):
        return bool(a and b) and letters_and_digits(a) == letters_and_digits(b) != ""

    known = {}
    for a in addresses:
        if a.gerelateerdeopenbareruimte in street:
            name, town = street[a.gerelateerdeopenbareruimte]
            head, tail = parts(" ".join(str(x) for x in (name, a.huisnummer, a.huisletter, a.huisnummertoevoeging) if x is not None))
            if head or tail:
                known.setdefault(tail, []).append((head, town, a.postcode, a.identificatie))
    result = set()
    for r in requests:
        head, tail = parts(r.adresregel)
        found = [(distance(head, h), not agree(r.postcode, p), i) for h, t, p, i in known.get(tail, ())
                 if (head or tail) and (agree(r.plaats, t) or agree(r.postcode, p)) and distance(head, h) <= 2]
        best = {i for e, far, i in found if (e, far) == min(found)[:2]}
        result.add((r.bericht_id, len(best), min(best, default=None), min(found)[0] if found else None))
    return result


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_agree_with_comparing_all(spark, request, which):
    folder = request.getfixturevalue(which)
    tables = [read_table(spark, folder, n).collect() for n in ("register_messages", "addresses", "streets", "towns")]
    requests = [r for r in tables[0] if r.soort == "adresvraag"]
    got = run_address_list_matching(spark, folder).collect()
    assert {tuple(r) for r in got} == by_comparing_all(requests, *tables[1:]) and len(got) == len({r.bericht_id for r in requests})
    assert sum(r.matches > 0 for r in got) > len(got) / 3 and any(r.edits for r in got)


def test_odd_requests(spark):
    # Addresses and requests made up for this test.
    towns = spark.createDataFrame([("t", "Ede")], "identificatie string, woonplaatsnaam string")
    streets = spark.createDataFrame([("s", "Plein 1944", "t"), ("q", "Één-straat", "gone"), ("n", "A", "t")],
                                    "identificatie string, openbareruimtenaam string, gerelateerdewoonplaats string")
    addresses = spark.createDataFrame(
        [("1", 4, None, None, None, "s"), ("2", 4, None, None, "1000AA", "s"), ("3", 5, "b", "-1", "1000aa", "q"), ("4", 1, None, None, None, "x"),
         ("5", 7, None, None, None, "n")],
        "identificatie string, huisnummer int, huisletter string, huisnummertoevoeging string, postcode string, gerelateerdeopenbareruimte string")
    asked = [("pleim 1944 4", None, "EDE"), ("Plein 19444", "1000 AA", "ede"), ("eenstraat 5B1", "1000AA", None), ("eenstraat 5B1", None, "ede"),
             (None, "1000AA", "ede"), ("?!", "1000AA", "ede"), ("7", None, "ede"), ("Plein 1944 4", "", "")]
    requests = spark.createDataFrame([(i, *a) for i, a in enumerate(asked)], "bericht_id long, adresregel string, postcode string, plaats string")
    got = match_addresses(requests, addresses, streets, towns, Scratch(spark, "test"))
    nothing = (0, None, None)
    assert [tuple(r)[1:] for r in got.orderBy("bericht_id").collect()] == [
        (2, "1", 1), (1, "2", 0), (1, "3", 0), nothing, nothing, nothing, (1, "5", 1), nothing]
    assert match_addresses(requests, addresses.where("false"), streets, towns, Scratch(spark, "test")).where("matches > 0").count() == 0


def test_addresses_and_requests_that_read_the_same(spark):
    # Addresses and requests made up for this test; address 7 has two lines that a request may mean.
    towns = spark.createDataFrame([("t", "Ede")], "identificatie string, woonplaatsnaam string")
    streets = spark.createDataFrame([("s", "Dorpsweg", "t"), ("q", "Dorpswal", "t")],
                                    "identificatie string, openbareruimtenaam string, gerelateerdewoonplaats string")
    addresses = spark.createDataFrame([(str(1000 + i), 4, None, None, "1000AA" if i % 2 else None, "s") for i in range(300)] + [
        ("7", 5, None, None, None, "s"), ("7", 5, None, None, None, "q"), ("8", 5, None, None, None, "q")],
        "identificatie string, huisnummer int, huisletter string, huisnummertoevoeging string, postcode string, gerelateerdeopenbareruimte string")
    asked = [("Dorpsweg 4", None, "Ede"), ("Dorpsweg 4", "1000 aa", "Ede"), ("Dorpswe 5", None, "Ede"), ("Dorpswxx 5", None, "Ede")]
    requests = spark.createDataFrame([(i, *asked[i % 4]) for i in range(400)], "bericht_id long, adresregel string, postcode string, plaats string")
    scratch = Scratch(spark, "test")
    got = match_addresses(requests, addresses, streets, towns, scratch)
    expected = [(300, "1000", 0), (150, "1001", 0), (1, "7", 1), (2, "7", 2)]
    assert [tuple(r)[1:] for r in got.orderBy("bericht_id").collect()] == expected * 100
    # Equal lines meet a request as one row, and no side of a join passes through the driver.
    assert spark.read.parquet(f"{scratch.root}/lines").where("tail = '4'").count() == 2
    assert "BroadcastHashJoin" not in got._jdf.queryExecution().executedPlan().toString()
