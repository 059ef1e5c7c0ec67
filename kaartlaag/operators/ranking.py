"""Row choice and numbering that stay balanced when one key holds many rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.
The operators here split a key's rows into blocks (a file, a day, an id
range), work within blocks, and stitch blocks together through a small table
with one row per (key, block).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def distinct_on(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] | None = None
                ) -> DataFrame:
    """One whole row per key: the first in ``order_by`` (default: all columns).

    Written as the smallest struct, which combines map-side, so a key with
    millions of rows never gathers in one task.  Ordering compares
    struct fields left to right with NULLs first; pass a total order for a
    deterministic choice.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(list(keys))
    row = F.struct(*[F.col(c) for c in others])
    first = F.min(F.struct(F.struct(*_cols(order_by)), row))["col2"] if order_by else F.min(row)
    picked = df.groupBy(*keys).agg(first.alias("__row"))
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in others])


def position_within_key(df: DataFrame, key: str, block: str, order_by: Sequence[str], out: str
                        ) -> DataFrame:
    """0-based position of each row within its key, ordered by ``block`` then ``order_by``.

    Rows are numbered within (key, block); a block's offset is the number of
    rows of the key in earlier blocks, computed on the (key, block) counts.
    """
    counts = df.groupBy(key, block).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, block, F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    inner = Window.partitionBy(key, block).orderBy(*_cols(order_by))
    numbered = df.withColumn("__pos", F.row_number().over(inner) - 1)
    o = offsets.alias("__o")
    joined = numbered.join(o, _null_safe_on(numbered, offsets, [key, block]), "inner")
    return joined.select(numbered["*"], (F.col("__pos") + F.col("__off")).alias(out)).drop("__pos")


def suffix_duplicate_ids(df: DataFrame, id: str, block: str, order_by: Sequence[str], out: str = "id"
                         ) -> DataFrame:
    """In input order the repeats of ``k`` become ``k``, ``k.1``, ``k.2`` ...

    Input order is ``block`` (for instance the source file) then
    ``order_by`` (the position in the file).  Numbers are not checked
    against ids that already carry a suffix.
    """
    pos = position_within_key(df, id, block, order_by, "__k")
    return pos.withColumn(out, F.when(F.col("__k") == 0, F.col(id)).otherwise(
        F.concat(F.col(id), F.lit("."), F.col("__k").cast("string")))).drop("__k")


def previous_in_order(df: DataFrame, key: str, block: str, order_by: Sequence[str],
                      values: Sequence[str], prefix: str = "prev_",
                      tails: DataFrame | None = None) -> DataFrame:
    """Attach the values of the previous row of the same key in (block, order_by) order.

    ``block`` must be a function of the order (such as the day of a
    timestamp that leads ``order_by``).  Within a block a lag window does
    the work; a block's first row takes the last row of the key's previous
    non-empty block, found on a table with one row per (key, block).

    ``tails`` supplies that table when ``df`` holds only some blocks of a
    longer history: columns ``key``, ``block`` and ``__prev``, a struct of
    ``values`` from the last row before the block (NULL if none).
    """
    order = _cols(order_by)
    inner = Window.partitionBy(key, block).orderBy(*order)
    lagged = df.withColumns({f"{prefix}{v}": F.lag(v).over(inner) for v in values})
    lagged = lagged.withColumn("__first", F.row_number().over(inner) == 1)
    if tails is not None:
        tail = tails.select(key, block, "__prev")
    else:
        last = df.groupBy(key, block).agg(
            F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order)).alias("__last"))
        wb = Window.partitionBy(key).orderBy(block)
        tail = last.select(key, block, F.lag("__last").over(wb).alias("__prev"))
    joined = lagged.join(tail, _null_safe_on(lagged, tail, [key, block]), "left")
    fixed = {f"{prefix}{v}": F.when(F.col("__first"), F.col("__prev")[v]).otherwise(
        F.col(f"{prefix}{v}")) for v in values}
    return joined.select(lagged["*"], F.col("__prev")).withColumns(fixed).drop("__first", "__prev")


def running_max_before(df: DataFrame, key: str, block: str, order_by: str, value: str, out: str
                       ) -> DataFrame:
    """Greatest ``value`` among earlier rows of the same key in ``order_by`` order.

    ``block`` must be monotone in ``order_by`` (for instance an id range).
    NULL for a key's first row.
    """
    per_block = df.groupBy(key, block).agg(F.max(value).alias("__bmax"))
    wb = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.select(key, block, F.max("__bmax").over(wb).alias("__prior"))
    wi = Window.partitionBy(key, block).orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.withColumn("__run", F.max(value).over(wi))
    joined = inner.join(prior, _null_safe_on(inner, prior, [key, block]), "inner")
    return joined.select(inner["*"], F.col("__prior")).withColumn(
        out, F.greatest(F.col("__run"), F.col("__prior"))).drop("__run", "__prior")
