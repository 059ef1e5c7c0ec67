"""Aggregations: id lists and exact medians.

Every aggregate here combines map-side or works on a histogram, so a group
holding a third of all rows still leaves the map tasks as a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def collect_ids(df: DataFrame, key: str, value: str, out: str, sep: str = ",") -> DataFrame:
    """Per key, the integer values joined by ``sep`` in numeric order, duplicates kept."""
    return df.groupBy(key).agg(F.array_join(
        F.sort_array(F.collect_list(F.col(value).cast("bigint"))), sep).alias(out))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str,
                 bucket: Column | None = None) -> DataFrame:
    """Exact median per group, the mean of the two middle values for an even count.

    Works on a histogram of (group, value) counts, whose size is bounded by
    the number of distinct values, instead of gathering every value of a
    group.  Groups with no non-NULL value are absent.

    For values with many distinct members (areas, lengths) pass ``bucket``,
    an expression of ``value`` that never decreases as it grows, such as
    ``floor(value)``.  The middle ranks are then first placed in a bucket on
    the (group, bucket) histogram, and only the rows of those one or two
    buckets per group are looked at value by value, so even a group with a
    third of all rows is never sorted in one task.
    """
    keys = list(keys)
    v = df.where(F.col(value).isNotNull())
    if bucket is None:
        return _median_of_histogram(v, keys, value, out)
    v = v.select(*keys, value, bucket.alias("__b"))
    hist = v.groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select(*keys, "__b", "__c", F.sum("__c").over(w).alias("__cum"),
                      F.sum("__c").over(Window.partitionBy(*keys)).alias("__n"))
    ranks = F.array(F.floor((F.col("__n") + 1) / 2), F.floor(F.col("__n") / 2) + 1)
    start = F.col("__cum") - F.col("__c")
    # One row per (group, middle rank): its bucket and its rank inside the bucket.
    targets = (cum.select(*keys, "__b", start.alias("__start"), "__cum",
                          F.explode(F.array_distinct(ranks)).alias("__r"))
               .where((F.col("__r") > F.col("__start")) & (F.col("__r") <= F.col("__cum")))
               .select(*keys, "__b", (F.col("__r") - F.col("__start")).alias("__k"), "__r"))
    inner = _join_null_safe(v, targets.select(*keys, "__b").distinct(), [*keys, "__b"])
    vh = inner.groupBy(*keys, "__b", value).agg(F.count(F.lit(1)).alias("__c"))
    wv = Window.partitionBy(*keys, "__b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    vc = vh.select(*keys, "__b", value, F.sum("__c").over(wv).alias("__cum"))
    picked = (_join_null_safe(vc, targets, [*keys, "__b"]).where(F.col("__cum") >= F.col("__k"))
              .groupBy(*keys, "__r").agg(F.min(value).alias("__v")))
    return picked.groupBy(*keys).agg(F.avg(F.col("__v").cast("double")).alias(out))


def _join_null_safe(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join on ``on`` where NULL matches NULL; the key columns appear once."""
    r = right.select(*[F.col(c).alias(f"__r{c}") for c in on],
                     *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        e = left[c].eqNullSafe(r[f"__r{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond).drop(*[f"__r{c}" for c in on])


def _median_of_histogram(v: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    hist = v.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy(*keys)
    ranked = hist.select(*keys, value, F.sum("__c").over(w).alias("__cum"),
                         F.sum("__c").over(wall).alias("__n"))
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor(F.col("__n") / 2) + 1
    return ranked.groupBy(*keys).agg(
        ((F.min(F.when(F.col("__cum") >= lo, F.col(value))).cast("double")
          + F.min(F.when(F.col("__cum") >= hi, F.col(value))).cast("double")) / 2).alias(out))
