"""Attribute reshaping: renaming, constants, types and filters.

All of these are single projections or filters, so Catalyst prunes and
pushes them into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def resolve(df: DataFrame, name: str) -> str:
    """The actual column name matching ``name`` case-insensitively."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise KeyError(f"no column {name!r} in {df.columns}")


def ci_col(df: DataFrame, name: str) -> Column:
    """Column by case-insensitive name; backticks protect names such as ``pm2.5``."""
    return F.col(f"`{resolve(df, name)}`")


def rename_fields(df: DataFrame, mapping: Mapping[str, str | None]) -> DataFrame:
    """Rename fields; renaming to None drops the field.  Unknown names are ignored."""
    keep = {}
    drop = []
    for old, new in mapping.items():
        try:
            actual = resolve(df, old)
        except KeyError:
            continue
        if new is None:
            drop.append(actual)
        elif new != actual:
            keep[actual] = new
    return df.drop(*drop).withColumnsRenamed(keep)


def remap_fields(df: DataFrame, dictionary: Mapping[str, str], unmapped: str = "drop") -> DataFrame:
    """Rename every field through a dictionary, in one projection.

    ``unmapped`` decides fields missing from the dictionary: ``drop`` them,
    ``keep`` them under their own name, or raise an ``error``.
    """
    lookup = {k.lower(): v for k, v in dictionary.items()}
    cols = []
    for c in df.columns:
        target = lookup.get(c.lower())
        if target is not None:
            cols.append(F.col(f"`{c}`").alias(target))
        elif unmapped == "keep":
            cols.append(F.col(f"`{c}`"))
        elif unmapped == "error":
            raise KeyError(f"field {c!r} is not in the dictionary")
    return df.select(*cols)


def with_constants(df: DataFrame, **values) -> DataFrame:
    """Tag every row with literal values, such as an administrative level."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def digits_to_bigint(c: Column | str, what: str = "id") -> Column:
    """Digit text to BIGINT (leading zeros vanish); other text, or a number beyond BIGINT, fails the job."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit(None).cast("bigint")).when(
        c.rlike(r"\A[0-9]+\z"), F.regexp_replace(c, r"\A0+(?=[0-9])", "").cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not a number: "), c)).cast("bigint"))


def strip_null_attributes(df: DataFrame, fields: Iterable[str], out: str = "data") -> DataFrame:
    """Pack attribute columns into a JSON object text with NULL members omitted.

    Empty strings stay.  ``to_json`` leaves out NULL struct fields by default.
    """
    fields = list(fields)
    return df.withColumn(out, F.to_json(F.struct(*[F.col(f) for f in fields])))


def conform_to_descriptor(df: DataFrame, fields: list[Mapping]) -> DataFrame:
    """Type columns from declared layer fields and carry unit and description.

    Each field descriptor has ``name`` and ``type`` and optionally ``unit``,
    ``lang`` and ``description``.  Values that fail to convert become NULL,
    and a ``<name>_invalid`` flag is not added; use
    :func:`kaartlaag.plans.airq.reading_conformance` to count failures.
    """
    kinds = {
        "xsd:string": "string", "rdfs:label": "string", "xsd:integer": "bigint",
        "rdfs:integer": "bigint", "xsd:long": "bigint", "xsd:unsignedLong": "decimal(20,0)",
        "xsd:decimal": "double", "xsd:double": "double", "xsd:dateTime": "timestamp",
        "rdfs:date": "timestamp", "xsd:date": "date",
    }
    cols = []
    declared = {f["name"].lower(): f for f in fields}
    for c in df.columns:
        f = declared.get(c.lower())
        if f is None:
            cols.append(F.col(f"`{c}`"))
            continue
        typ = kinds.get(f.get("type", "xsd:string"), "string")
        src = F.col(f"`{c}`")
        if typ == "date":
            txt = src.cast("string")
            val = F.coalesce(
                F.when(txt.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                       F.try_to_timestamp(txt, F.lit("yyyy-MM-dd")).cast("date")),
                F.when(txt.rlike(r"^\d{4}$"),
                       F.try_to_timestamp(F.concat(txt, F.lit("-01-01")), F.lit("yyyy-MM-dd"))
                       .cast("date")))
        elif typ == "timestamp":
            val = F.try_to_timestamp(src.cast("string"))
        else:
            val = src.try_cast(typ)
        meta = {k: f[k] for k in ("unit", "lang", "description", "type") if k in f}
        cols.append(val.alias(f["name"], metadata=meta))
    return df.select(*cols)


def drop_keyless(df: DataFrame, key: str) -> DataFrame:
    """Skip rows whose derived key is NULL or empty."""
    return df.where(F.col(key).isNotNull() & (F.col(key) != ""))


def require_fields(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep rows where every named field is non-NULL."""
    cond = None
    for n in names:
        c = F.col(n).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def drop_missing_geometry(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Drop rows with absent or unparsable geometry (NULL after parsing)."""
    return df.where(F.col(geometry).isNotNull())


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union inputs by column name; missing columns become NULL; no deduplication."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def register_sql_functions(spark: SparkSession) -> None:
    """Let SQL text call the address functions ``adres`` and ``nummer_letter_toevoeging``.

    ``adres`` is a display line such as ``Dam 1 A HS``; ``nummer_letter_toevoeging``
    the key of a house number, such as ``1ahs``.
    """
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION nummer_letter_toevoeging(nummer INT, letter STRING, toevoeging STRING)
        RETURNS STRING
        RETURN lower(concat(CAST(nummer AS STRING), coalesce(letter, ''), coalesce(toevoeging, '')))
    """)
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION adres(straat STRING, nummer INT, letter STRING, toevoeging STRING)
        RETURNS STRING
        RETURN CASE WHEN straat IS NULL OR nummer IS NULL THEN straat
                    ELSE concat_ws(' ', straat, CAST(nummer AS STRING), letter, toevoeging)
               END
    """)
