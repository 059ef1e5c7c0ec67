"""Free spaces of parking garages in the next 24 hours, learned from their past states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import layers_dir, read_table
from ..sinks.layers import replace_layer
from .garages import HOUR_S, published_states

#: Hours that are forecast.
STEPS = 24
#: How much of today's difference from the usual is left after each hour.
FADING = 0.5
#: Working days, Saturdays and Sundays have a profile each; this one is of all days.
ANY_DAY = 3


def _kind_of_day(seconds: Column) -> Column:
    """0: Monday to Friday, 1: Saturday, 2: Sunday, in UTC."""
    weekday = F.pmod(F.floor(seconds / 86400) + 3, F.lit(7))  # 1 January 1970 was a Thursday
    return F.greatest(weekday - 4, F.lit(0)).cast("int")


def _profiles(past: DataFrame) -> DataFrame:
    """The usual free share of each garage by kind of day and hours after the cutoff's time of day, as one map."""
    hours = F.round((F.col("s") - F.col("cutoff")) / HOUR_S).cast("int")
    step = F.pmod(hours - 1, F.lit(STEPS)) + 1
    sums = past.groupBy("garage", step.alias("step"), _kind_of_day(F.col("s")).alias("kind")).agg(
        F.sum(F.col("free") / F.col("capacity")).alias("share"), F.count(F.lit(1)).alias("n"))
    usual = sums.select("garage", "step", F.explode(F.array("kind", F.lit(ANY_DAY))).alias("kind"), "share", "n").groupBy(
        "garage", "step", "kind").agg((F.sum("share") / F.sum("n")).alias("share"))
    return usual.groupBy("garage").agg(F.map_from_entries(F.collect_list(F.struct(
        (F.col("kind") * 100 + F.col("step")).alias("key"), "share"))).alias("usual"))


def valid_states(states: DataFrame) -> DataFrame:
    """Usable states with their time in seconds (``s``) and the garage's cutoff, 24 hours before its newest one."""
    valid = published_states(states).where("capacity IS NOT NULL").select("garage", F.unix_seconds("at").alias("s"), "free", "capacity")
    newest = valid.groupBy("garage").agg((F.max("s") - STEPS * HOUR_S).alias("cutoff"))
    return valid.join(newest, "garage")


def forecast_free_spaces(valid: DataFrame) -> DataFrame:
    """Free spaces 1 to 24 hours after each garage's cutoff: ``garage, step, at, free, last_free``.

    Only states up to the cutoff are used.  The forecast is the usual share of
    free spaces at that time on that kind of day, plus what is left of the
    garage's present difference from the usual.  Hours without a past take the
    last value.  Garages without a state by their cutoff have no rows.
    """
    past = valid.where("s <= cutoff")
    last = past.groupBy("garage", "cutoff").agg(F.max(F.struct("s", "free", "capacity")).alias("last"))
    steps = last.join(_profiles(past), "garage").withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(STEPS))))

    def usual(at: Column, step: Column) -> Column:
        return F.coalesce(*[F.try_element_at("usual", kind * 100 + step) for kind in (_kind_of_day(at), F.lit(ANY_DAY))])

    at = F.col("cutoff") + F.col("step") * HOUR_S
    now = F.col("last.free") / F.col("last.capacity")
    share = usual(at, F.col("step")) + (now - usual(F.col("cutoff"), F.lit(STEPS))) * F.pow(F.lit(FADING), F.col("step"))
    free = F.least(F.greatest(F.coalesce(share, now), F.lit(0.0)), F.lit(1.0)) * F.col("last.capacity")
    return steps.select("garage", "step", F.timestamp_seconds(at).alias("at"), free.alias("free"), F.col("last.free").alias("last_free"))


def forecast_errors(valid: DataFrame, forecast: DataFrame) -> DataFrame:
    """Mean absolute error per garage, beside that of repeating its last value: ``garage, days, hours, error, error_of_last``.

    An hour counts if its newest state is at most an hour old; ``days`` is the length of the garage's past.
    """
    hours = (F.col("s") - F.col("cutoff")) / HOUR_S
    steps = F.explode(F.array_distinct(F.array(F.ceil(hours), F.floor(hours) + 1)).cast("array<int>"))
    actual = valid.where("s >= cutoff").select("garage", steps.alias("step"), "s", "free").groupBy("garage", "step").agg(
        F.max_by("free", "s").alias("actual"))
    past = valid.groupBy("garage").agg(((F.first("cutoff") - F.min("s")) / 86400).alias("days"))
    return forecast.join(actual, ["garage", "step"]).join(past, "garage").groupBy("garage", "days").agg(
        F.count(F.lit(1)).alias("hours"), F.avg(F.abs(F.col("free") - F.col("actual"))).alias("error"),
        F.avg(F.abs(F.col("last_free") - F.col("actual"))).alias("error_of_last"))


# --- jobs over a tables folder ------------------------------------------------

def run_garage_space_forecast(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The forecast of every garage; its errors are written beside it as ``garage_forecast_errors``."""
    valid = valid_states(read_table(spark, tables, "garage_states"))
    forecast = forecast_free_spaces(valid)
    replace_layer(forecast_errors(valid, forecast), out or layers_dir(spark, tables), "garage_forecast_errors")
    return forecast.drop("last_free")
