"""Structured Streaming jobs that keep live layers and reports current.

Readings arrive as files in a folder.  Every job keeps its progress and
state in a checkpoint below the shared folder (``spark.checkpoint.dir``), so
a restart after a stop resumes without loss or double counting, and the
final result does not depend on arrival order or batching.

In production the jobs run on a fixed interval (``processingTime``); the
``run_*`` entry points use ``availableNow`` to process what is there and stop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import previous_in_order
from ..plans import airq
from ..functions import values as V
from ..session import stream_dir, table_path
from ..sinks.layers import read_layer, replace_layer

LIVE_INTERVAL = "60 seconds"


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a single file can feed a file stream."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_files(spark: SparkSession, path: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the files at ``path`` (a folder, a glob or one file).

    The schema is taken from the files present now, so it is fixed for the
    life of the stream.
    """
    schema = spark.read.format(fmt).load(path).schema
    src = path if any(ch in path for ch in "*?[") else exact_glob(path)
    r = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(src)


def latest_per_key(stream: DataFrame, key: str, order: Sequence[str], values: Sequence[str]
                   ) -> DataFrame:
    """The row with the greatest ``order`` per key, as a streaming aggregate.

    ``max_by`` makes the state one row per key: an older late row never
    replaces a newer one, and a repeat changes nothing.
    """
    pick = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return stream.groupBy(key).agg(pick.alias("__r")).select(
        key, *[F.col("__r")[v].alias(v) for v in values])


def publish_complete(agg: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                 interval: str = LIVE_INTERVAL):
    """Run a streaming aggregate in complete mode, replacing ``out`` after every batch.

    Each batch writes the whole current result, so a replayed batch after a
    failure writes the same folder again.
    """
    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    w = (agg.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def live_air_quality(stream: DataFrame) -> DataFrame:
    """Newest valid reading per sensor, greatest srv_ts then greatest id."""
    t = airq.typed_readings(stream).where(F.col("srv_ts").isNotNull())
    return latest_per_key(t, "sensorname", ["srv_ts", "id"], ["id", "srv_ts", "pm10", "pm25", "no2a"])


def hourly_stream(stream: DataFrame) -> DataFrame:
    """Hourly sensor means over a stream; a repeated id counts once, however late."""
    t = airq.typed_readings(stream.dropDuplicates([airq.resolve(stream, "id")]))
    return airq.hourly_means(t.where(F.col("srv_ts").isNotNull()))


DEDUP_COLUMNS = ["id", "sensorname", "srv_ts", "rssi", "lat", "lon"]


def dedup_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append each reading id to a Parquet folder exactly once.

    The file sink commits files through its own log in the checkpoint, and
    streaming deduplication keeps seen ids in the state store, so neither a
    replay nor a repeated delivery writes an id twice.
    """
    d = stream.select(*DEDUP_COLUMNS).dropDuplicates(["id"])
    w = (d.writeStream.format("parquet").outputMode("append").option("path", out)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=LIVE_INTERVAL)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def pm10_alerts(readings: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Readings whose pm10 rises above ``threshold`` from at or below it (or from none).

    The batch form of :func:`alert_stream`, over raw readings.
    """
    t = airq.typed_readings(readings).where(F.col("srv_ts").isNotNull() & F.col("pm10").isNotNull())
    return pm10_alerts_typed(t.select("id", "sensorname", "srv_ts", "pm10"), threshold)


ALERT_COLUMNS = ["sensorname", "id", "srv_ts", "pm10"]


def _overwrite_days(df: DataFrame, path: str, *partitions: str) -> None:
    """Replace exactly the partitions present in ``df``; others stay as they are."""
    (df.write.partitionBy(*partitions).option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").parquet(path))


def _read_days(spark: SparkSession, path: str, days, epoch: int | None = None) -> DataFrame:
    """The given UTC-day partitions of a day-partitioned folder, listing only those folders."""
    tail = f"/epoch={epoch}" if epoch is not None else ""
    return spark.read.option("basePath", path).parquet(*[f"{path}/day={d}{tail}" for d in days])


def alert_stream(stream: DataFrame, store: str, out: str, checkpoint: str, threshold: float = 50.0,
                 available_now: bool = True):
    """Keep the alert set current from a stream of readings.

    The work per batch follows the days the batch touches, not the length of
    the history:

    * valid readings go to ``store/readings/day=D/epoch=E`` (a replayed
      batch rewrites its own partitions);
    * ``store/days`` keeps the last reading per (sensor, UTC day), rebuilt
      for the touched days;
    * alerts are recomputed for the touched days and, per sensor, the next
      day holding its readings (whose first reading may have a new
      predecessor); the last reading before each recomputed day comes from
      ``store/days``.

    ``out`` is partitioned by day; every recomputed day is replaced whole and
    carries one marker row with a NULL id, so a day left without alerts is
    replaced too.  Read it with :func:`read_alerts`.  Late readings move
    alerts to where they belong and no alert is ever repeated.
    """
    spark = stream.sparkSession
    readings, per_day = f"{store}/readings", f"{store}/days"
    key, order = "sensorname", ["srv_ts", "id"]

    def step(batch: DataFrame, epoch: int) -> None:
        t = airq.typed_readings(batch).where(F.col("srv_ts").isNotNull() & F.col("pm10").isNotNull())
        t = t.select("id", key, "srv_ts", "pm10").withColumn("day", V.utc_date("srv_ts"))
        # The distinct UTC days of one batch: a handful of partition values.
        touched = [r.day for r in t.select("day").distinct().collect()]
        if not touched:
            return
        _overwrite_days(t.withColumn("epoch", F.lit(epoch)), readings, "day", "epoch")
        new = _read_days(spark, readings, touched, epoch)
        last = _read_days(spark, readings, touched).groupBy(key, "day").agg(
            F.max_by(F.struct("srv_ts", "id", "pm10"), F.struct(*order)).alias("last"))
        _overwrite_days(last, per_day, "day")
        # Each sensor's stored days in a row: what follows a day, and the last reading before it.
        row = Window.partitionBy(key).orderBy("day")
        days = spark.read.parquet(per_day).select(
            key, "day", F.lead("day").over(row).alias("next_day"),
            F.lag(F.struct(F.col("last")["pm10"].alias("pm10"))).over(row).alias("__prev"))
        pairs = new.select(F.col(key).alias("__key"), F.col("day").alias("__day")).distinct()
        nxt = days.join(pairs, F.col(key).eqNullSafe(F.col("__key")) & (F.col("day") == F.col("__day")), "left_semi").where(
            F.col("next_day").isNotNull())
        # Touched days plus each touched sensor's next stored day: partition values again.
        affected = sorted(set(touched) | {r.next_day for r in nxt.select("next_day").distinct().collect()})
        r = _read_days(spark, readings, affected).drop("epoch").dropDuplicates(["id"])
        tails = days.where(F.col("day").isin(affected) & F.col("__prev").isNotNull())
        alerts = _alerts_over(r, threshold, tails).select(*ALERT_COLUMNS, "day")
        markers = spark.createDataFrame([(d,) for d in affected], "day date").select(
            *[F.lit(None).cast(alerts.schema[c].dataType).alias(c) for c in ALERT_COLUMNS], "day")
        _overwrite_days(alerts.unionByName(markers), out, "day")

    w = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=LIVE_INTERVAL)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def pm10_alerts_typed(t: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Alerts over typed readings (id, sensorname, srv_ts, pm10).

    Per sensor the distinct readings are ordered by srv_ts then id.  The
    predecessor is found per (sensor, UTC day) and stitched across days, so
    a busy sensor's history is never sorted in one task.
    """
    t = t.dropDuplicates(["id"]).withColumn("day", V.utc_date("srv_ts"))
    return _alerts_over(t, threshold).select(*ALERT_COLUMNS)


def _alerts_over(t: DataFrame, threshold: float, tails: DataFrame | None = None) -> DataFrame:
    """Rows of ``t`` (with its UTC ``day``) whose pm10 rises above ``threshold``."""
    p = previous_in_order(t, "sensorname", "day", ["srv_ts", "id"], ["pm10"], tails=tails)
    lim = F.lit(threshold)
    rise = (F.col("pm10") > lim) & (F.col("prev_pm10").isNull() | (F.col("prev_pm10") <= lim))
    return p.where(rise)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alert set kept by :func:`alert_stream`, without its day markers."""
    return spark.read.parquet(out).where(F.col("id").isNotNull()).select(*ALERT_COLUMNS)


def outage_stream(stream: DataFrame, root: str, checkpoint: str, gap_hours: float = 6.0, available_now: bool = True):
    """Keep the layer ``sensor_outages`` below ``root`` current: the periods in which a sensor is or was silent.

    The state is one session per unbroken run of readings, so it grows with
    the outages and not with the readings.  A reading joins the sessions that
    it connects, however late it arrives, which shortens, splits or withdraws
    the outage between them.  A sensor whose last session ended more than the
    gap before the newest reading of all sensors is silent now: ``back_at`` is
    NULL.  Readers see the previous result until a batch's own is complete.
    """
    readings = airq.typed_readings(stream).where(F.col("srv_ts").isNotNull())
    run = F.session_window("srv_ts", f"{round(gap_hours * 3.6e9)} microseconds")
    runs = readings.groupBy("sensorname", run).agg(F.min("srv_ts").alias("first"), F.max("srv_ts").alias("last_seen"))

    def publish(batch: DataFrame, _epoch: int) -> None:
        known = batch.select("sensorname", "first", "last_seen").persist()
        replace_layer(outages_between(known, gap_hours), root, "sensor_outages")
        known.unpersist()

    w = runs.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=LIVE_INTERVAL)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def outages_between(runs: DataFrame, gap_hours: float) -> DataFrame:
    """The outages between runs of readings (``sensorname, first, last_seen``) and after each sensor's last run."""
    following = Window.partitionBy("sensorname").orderBy("first")
    ends = runs.select("sensorname", "last_seen", F.lead("first").over(following).alias("back_at"))
    until = F.unix_micros(F.coalesce("back_at", runs.agg(F.max("last_seen")).scalar()))
    return ends.withColumn("hours", (until - F.unix_micros("last_seen")) / F.lit(3.6e9)).where(F.col("hours") > gap_hours)


# --- jobs over a tables folder ------------------------------------------------

def _source(tables: str) -> str:
    return table_path(tables, "air_readings")


def run_air_quality_live_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Run the live air quality refresh over the readings and return the live layer."""
    base = stream_dir(spark, "air_quality_live_refresh", _source(tables))
    agg = live_air_quality(stream_files(spark, _source(tables)))
    publish_complete(agg, f"{base}/layer", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/layer")


def run_air_quality_hourly_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run the hourly means stream over the readings and return its result."""
    base = stream_dir(spark, "air_quality_hourly_stream", _source(tables))
    agg = hourly_stream(stream_files(spark, _source(tables)))
    publish_complete(agg, f"{base}/result", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/result")


def run_reading_dedup_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Pass the readings through the exactly-once stream and return the written set."""
    base = stream_dir(spark, "reading_dedup_stream", _source(tables))
    dedup_stream(stream_files(spark, _source(tables)), f"{base}/readings", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/readings")


def run_sensor_alert_stream(spark: SparkSession, tables: str, threshold: float = 50.0
                            ) -> DataFrame:
    """Run the pm10 alert stream over the readings and return the alerts."""
    base = stream_dir(spark, "sensor_alert_stream", _source(tables))
    alert_stream(stream_files(spark, _source(tables)), f"{base}/store", f"{base}/alerts",
                 f"{base}/checkpoint", threshold)
    return read_alerts(spark, f"{base}/alerts")


def run_sensor_outage_stream(spark: SparkSession, tables: str, gap_hours: float = 6.0) -> DataFrame:
    """Run the outage alarms over the readings and return the outages known so far."""
    base = stream_dir(spark, f"sensor_outage_stream_{gap_hours}", _source(tables))
    outage_stream(stream_files(spark, _source(tables)), base, f"{base}/checkpoint", gap_hours)
    return read_layer(spark, base, "sensor_outages")
