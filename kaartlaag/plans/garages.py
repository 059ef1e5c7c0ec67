"""Reports over the archived states of parking garages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import values as V
from ..operators.ranking import previous_in_order
from ..session import read_table

HOUR_S = 3600


def published_states(states: DataFrame) -> DataFrame:
    """One state per garage and valid publication time, that of the last message: ``garage, at, free, capacity``.

    Both numbers are NULL unless they are plain digits and the capacity is above 0.
    """
    free, capacity = [F.when(F.col(c).rlike(r"\A[0-9]{1,9}\z"), F.col(c).cast("int"))
                      for c in ("FreeSpaceShort", "ShortCapacity")]
    known = free.isNotNull() & (capacity > 0)
    typed = states.select("garage", V.utc_timestamp("PubDate").alias("at"), "melding_id",
                          F.when(known, free).alias("free"), F.when(known, capacity).alias("capacity"))
    return (typed.where(F.col("at").isNotNull()).groupBy("garage", "at")
            .agg(F.max(F.struct("melding_id", "free", "capacity")).alias("last"))
            .select("garage", "at", "last.free", "last.capacity"))


def occupancy_profile(states: DataFrame, hold_hours: float = 1.0) -> DataFrame:
    """How full each garage is per weekday (1: Monday) and hour, in UTC, over all weeks.

    A state holds until the garage's next one, but at most ``hold_hours``.
    Means are weighted by time, so a garage that publishes more often in busy
    hours isn't shown fuller than it is.  States are compared within days, and
    days through one row each, so a busy garage is spread over tasks.
    """
    published = published_states(states).withColumn("day", V.utc_date("at"))
    steps = previous_in_order(published, "garage", "day", ["at"], ["at", "free", "capacity"])
    ended = steps.where(F.col("prev_at").isNotNull()).select(
        "garage", F.col("prev_at").alias("at"), F.col("prev_free").alias("free"), F.col("prev_capacity").alias("capacity"),
        F.unix_seconds("at").alias("next"))
    newest = published.groupBy("garage").agg(F.max(F.struct("at", "free", "capacity")).alias("last")).select(
        "garage", "last.*", F.lit(None).cast("bigint").alias("next"))
    start = F.unix_seconds("at")
    held = ended.unionByName(newest).where(F.col("capacity").isNotNull()).select(
        "garage", "free", "capacity", start.alias("start"),
        F.least("next", start + F.lit(round(hold_hours * HOUR_S))).alias("end"))
    hours = F.sequence(F.floor(F.col("start") / HOUR_S), F.floor((F.col("end") - 1) / HOUR_S))
    parts = held.select("*", F.explode(hours).alias("n")).withColumn(
        "s", F.least("end", (F.col("n") + 1) * HOUR_S) - F.greatest("start", F.col("n") * HOUR_S))
    # Day 0 of the count of hours was a Thursday.
    weekday = F.pmod(F.floor(F.col("n") / 24) + 3, F.lit(7)) + 1
    total = F.sum("s")
    return parts.groupBy("garage", weekday.cast("int").alias("weekday"), F.pmod("n", F.lit(24)).cast("int").alias("hour")).agg(
        total.alias("known_s"), (F.sum(F.col("s") * (1 - F.col("free") / F.col("capacity"))) / total).alias("occupancy"),
        (F.sum(F.when(F.col("free") == 0, F.col("s")).otherwise(0)) / total).alias("full_share"))


GARAGE_OCCUPANCY_PROFILE_SQL = r"""
WITH s AS (
  SELECT garage, epoch(try_strptime(PubDate, '%Y-%m-%dT%H:%M:%SZ')) AS a, FreeSpaceShort AS f, ShortCapacity AS c
  FROM garage_states WHERE regexp_full_match(PubDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
  QUALIFY row_number() OVER (PARTITION BY garage, PubDate ORDER BY melding_id DESC) = 1),
t AS (SELECT *, least(lead(a) OVER (PARTITION BY garage ORDER BY a), a + 3600) AS b FROM s WHERE a IS NOT NULL),
k AS (
  SELECT garage, a, b, CAST(f AS DOUBLE) AS f, CAST(c AS DOUBLE) AS c
  FROM t WHERE regexp_full_match(f, '[0-9]{1,9}') AND regexp_full_match(c, '[0-9]{1,9}') AND try_cast(c AS BIGINT) > 0),
p AS (SELECT *, unnest(range(CAST(floor(a / 3600) AS BIGINT), CAST(ceil(b / 3600) AS BIGINT))) AS n FROM k),
w AS (SELECT *, least(b, (n + 1) * 3600) - greatest(a, n * 3600) AS s, make_timestamp(n * 3600000000) AS moment FROM p)
SELECT garage, CAST(isodow(moment) AS INT) AS weekday, CAST(hour(moment) AS INT) AS hour, CAST(sum(s) AS BIGINT) AS known_s,
       sum(s * (1 - f / c)) / sum(s) AS occupancy, coalesce(sum(s) FILTER (WHERE f = 0), 0) / sum(s) AS full_share
FROM w GROUP BY 1, 2, 3
"""


# --- jobs over a tables folder ------------------------------------------------

def run_garage_occupancy_profile(spark: SparkSession, tables: str, hold_hours: float = 1.0) -> DataFrame:
    """How full each garage is through the week."""
    return occupancy_profile(read_table(spark, tables, "garage_states"), hold_hours)
