"""WKT and EWKT text as geometry values, a whole Arrow batch at a time.

Texts of one of the six simple types are checked by one pattern and taken apart
together, by the places of their brackets, commas and numbers.  Collections,
EMPTY members, an ``SRID=n;`` prefix and malformed texts are rarer, and are read
one by one.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# WKT type keywords and the GeoJSON type names they map to.
WKT_TYPES = {
    "POINT": "Point",
    "LINESTRING": "LineString",
    "POLYGON": "Polygon",
    "MULTIPOINT": "MultiPoint",
    "MULTILINESTRING": "MultiLineString",
    "MULTIPOLYGON": "MultiPolygon",
    "GEOMETRYCOLLECTION": "GeometryCollection",
}

# A WKT number: optional sign, digits or a fraction or both, optional exponent.
NUM = r"[-+]?(?:\d++(?:\.\d++)?+|\.\d++)(?:[eE][-+]?\d++)?+"
COORD = rf"{NUM}(?:\s++{NUM}){{1,3}}+"
POINT_BODY = rf"\(\s*+{COORD}\s*+\)"


def _listed(item: str) -> str:
    return rf"\(\s*+{item}(?:\s*+,\s*+{item})*+\s*+\)"


BODY_PATTERNS = {
    "POINT": POINT_BODY,
    "LINESTRING": _listed(COORD),
    "POLYGON": _listed(_listed(COORD)),
    "MULTIPOINT": _listed(f"(?:{POINT_BODY}|{COORD})"),
    "MULTILINESTRING": _listed(_listed(COORD)),
    "MULTIPOLYGON": _listed(_listed(_listed(COORD))),
}
BODIES = {kind: re.compile(body, re.A) for kind, body in BODY_PATTERNS.items()}

# Arrow's patterns never go back, and have no sign for it.
SIMPLE_TEXT = re.sub(r"([+*?}])\+", r"\1", r"(?i)^\s*(?:" + "|".join(
    rf"{kind}\s*(?:ZM|Z|M)?\s*{body}" for kind, body in BODY_PATTERNS.items()) + r")\s*$")
SIMPLE_KIND = r"(?i)^\s*(?P<kind>(?:MULTI)?(?:POINT|LINESTRING|POLYGON))"

HEADER = re.compile(
    r"^\s*(?:SRID\s*=\s*(\d+)\s*;)?\s*"
    r"(GEOMETRYCOLLECTION|MULTIPOLYGON|MULTILINESTRING|MULTIPOINT|POLYGON|LINESTRING|POINT)"
    r"\s*(ZM|Z|M)?\s*(.*?)\s*$", re.I | re.S | re.A)

# Replacements that leave only those members of a Multi geometry that aren't EMPTY.
EMPTY_MEMBERS = [(r"(?i)EMPTY\s*,\s*|\s*,\s*EMPTY", ""), (r"(?i)^\(\s*EMPTY\s*\)$", "EMPTY")]

RINGS = pa.list_(pa.list_(pa.list_(pa.float64())))
GEOMETRY = pa.struct([("type", pa.string()), ("srid", pa.int32()),
                      ("parts", pa.list_(pa.struct([("type", pa.string()), ("rings", RINGS)])))])

#: Bytes of text that are taken apart at once.
TEXT_BYTES = 1 << 22


class _Malformed(Exception):
    pass


def _members(body: str) -> list[str]:
    """The texts between the outermost commas of a bracketed list."""
    if not (body.startswith("(") and body.endswith(")")):
        raise _Malformed
    depth, begin, found = 0, 1, []
    for m in re.finditer(r"[(),]", body):
        depth += {"(": 1, ")": -1, ",": 0}[m.group()]
        if depth == 0 and m.end() < len(body):
            raise _Malformed
        if depth == 0 or depth == 1 and m.group() == ",":
            found.append(body[begin:m.start()])
            begin = m.end()
    if depth:
        raise _Malformed
    return found


def _collect(text: str, parts: list[dict]) -> tuple[str, str]:
    """Add the parts of one geometry and return its keyword and the number before it, if any."""
    head = HEADER.match(text)
    if not head:
        raise _Malformed
    kind, body = head.group(2).upper(), head.group(4)
    if kind.startswith("MULTI"):
        for pattern, rest in EMPTY_MEMBERS:
            body = re.sub(pattern, rest, body)
    if body.upper() == "EMPTY":
        return kind, head.group(1)
    if kind == "GEOMETRYCOLLECTION":
        for member in _members(body):
            _collect(member, parts)
    else:
        found = BODIES[kind].fullmatch(body) and _simple_texts(pa.array([kind + body]), None, None)[0].as_py()
        if not found:
            raise _Malformed
        parts.extend(found["parts"])
    return kind, head.group(1)


def parse_text(text: str, srid: int | None = None, to_degrees: Callable | None = None) -> dict | None:
    """One WKT text of any type as a geometry value, or None if malformed; see :func:`parse_texts`."""
    parts: list[dict] = []
    try:
        kind, own = _collect(text, parts)
    except _Malformed:
        return None
    srid = int(own) if own else srid
    if to_degrees:
        move = _mover(srid, to_degrees)
        for p in parts:
            p["rings"] = [[[float(c) for c in move(*v[:2])] for v in r] for r in p["rings"]]
        srid = 4326
    return {"type": WKT_TYPES[kind], "srid": srid, "parts": parts}


def _mover(srid: int | None, to_degrees: Callable) -> Callable:
    if srid not in (None, 28992, 4326):
        raise ValueError(f"unsupported SRID {srid}")
    return (lambda x, y: (x, y)) if srid == 4326 else to_degrees


def _offsets(starts: np.ndarray, end: int) -> pa.Array:
    return pa.array(np.append(starts, end).astype(np.int32))


def _simple_texts(texts: pa.Array, srid: int | None, to_degrees: Callable | None) -> pa.Array:
    """Geometry values of texts that fit the pattern of their type; those with an open polygon are null."""
    keywords = list(BODY_PATTERNS)
    kinds = pc.ascii_upper(pc.struct_field(pc.extract_regex(texts, SIMPLE_KIND), "kind"))
    kind = pc.index_in(kinds, value_set=pa.array(keywords, kinds.type)).to_numpy(zero_copy_only=False)
    text = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    row_at = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])

    # Numbers: runs of digits, signs, dots, and an e that follows a digit.
    in_number = np.isin(text, np.frombuffer(b"0123456789+-.", np.uint8))
    exponent = np.flatnonzero((text | 32) == ord("e"))
    in_number[exponent] = in_number[exponent - 1]
    at = np.flatnonzero(in_number[1:] & ~in_number[:-1]) + 1
    values = np.fromstring(np.where(in_number, text, 32).astype(np.uint8).tobytes(), sep=" ")

    # Vertices begin after a bracket or comma, rings after a bracket, polygons after two.
    opened = np.cumsum(text == ord("("), dtype=np.int32)[at]
    parted = np.cumsum(text == ord(","), dtype=np.int32)[at] + opened
    vertex = np.flatnonzero(np.diff(parted, prepend=0))
    row = np.searchsorted(row_at, at[vertex], "right") - 1
    opened = np.diff(opened[vertex], prepend=0)
    first, of = np.diff(row, prepend=-1) > 0, kind[row]

    def is_a(name: str) -> np.ndarray:
        return of == keywords.index(name)

    new_ring = (opened > 0) | is_a("MULTIPOINT")
    new_part = first | is_a("MULTIPOINT") | is_a("MULTILINESTRING") & new_ring | is_a("MULTIPOLYGON") & (opened > 1)
    ring = np.flatnonzero(new_ring)
    part = np.flatnonzero(new_part[ring])

    x, y = values[vertex], values[vertex + 1]
    last = np.append(ring[1:], len(vertex)) - 1
    is_open = (is_a("POLYGON") | is_a("MULTIPOLYGON"))[ring] & ((x[ring] != x[last]) | (y[ring] != y[last]))
    wrong = np.zeros(len(texts), bool)
    wrong[row[ring][is_open]] = True

    if to_degrees:
        x, y = _mover(srid, to_degrees)(x, y)
        values, ends, srid = np.column_stack([x, y]).ravel(), np.arange(len(x)) * 2, 4326
    else:
        # A fourth number is left out.
        size = np.diff(vertex, append=len(values))
        values = np.delete(values, vertex[size == 4] + 3)
        size = np.minimum(size, 3)
        ends = np.cumsum(size) - size
    vertices = pa.ListArray.from_arrays(_offsets(ends, len(values)), pa.array(values))
    rings = pa.ListArray.from_arrays(_offsets(ring, len(vertex)), vertices)
    rings = pa.ListArray.from_arrays(_offsets(part, len(ring)), rings)
    names = pa.array([WKT_TYPES[k] for k in keywords])
    part_row = row[ring][part]
    parts = pa.StructArray.from_arrays([names.take(pa.array(kind[part_row] % 3)), rings], fields=list(GEOMETRY.field("parts").type.value_type))
    parts = pa.ListArray.from_arrays(_offsets(np.searchsorted(part_row, np.arange(len(texts))), len(part)), parts)
    return pa.StructArray.from_arrays([names.take(pa.array(kind)), pa.array([srid] * len(texts), pa.int32()), parts],
                                      fields=list(GEOMETRY), mask=pa.array(wrong))


def parse_texts(texts: pa.Array, srid: int | None = None, to_degrees: Callable | None = None) -> pa.Array:
    """Geometry values of WKT texts; null for missing and malformed ones.

    ``srid`` holds for texts that don't name their own.  With ``to_degrees``,
    which turns RD x and y into longitude and latitude, the values are in WGS84
    without heights; an SRID that is neither of these two fails.
    """
    if texts.nbytes > TEXT_BYTES and len(texts) > 1:
        half = len(texts) // 2
        return pa.concat_arrays([parse_texts(texts.slice(*some), srid, to_degrees) for some in ((0, half), (half,))])
    simple = pc.fill_null(pc.match_substring_regex(texts, SIMPLE_TEXT), False)
    found = texts.filter(simple)
    together = _simple_texts(found, srid, to_degrees) if len(found) else pa.array([], GEOMETRY)
    if len(found) == len(texts):
        return together
    simple = simple.to_numpy(zero_copy_only=False)
    others = [None if t is None else parse_text(t, srid, to_degrees) for t in texts.filter(pa.array(~simple)).to_pylist()]
    place = np.where(simple, np.cumsum(simple) - 1, len(found) + np.cumsum(~simple) - 1)
    return pa.concat_arrays([together, pa.array(others, GEOMETRY)]).take(pa.array(place))
