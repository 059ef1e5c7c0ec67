"""Output schemas of functions over Arrow batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

LONG, TEXT, BYTES, INTS = T.LongType(), T.StringType(), T.BinaryType(), T.ArrayType(T.IntegerType())
DOUBLE, BOOLEAN = T.DoubleType(), T.BooleanType()


def extended(df: DataFrame, **added: T.DataType) -> T.StructType:
    """The schema of ``df`` with further columns at its end."""
    return T.StructType([*df.schema.fields, *(T.StructField(name, kind) for name, kind in added.items())])


def free_name(name: str, *used: DataFrame) -> str:
    """A column name that none of the tables has, whatever its case."""
    taken = {c.lower() for df in used for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
