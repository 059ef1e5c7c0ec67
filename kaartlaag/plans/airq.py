"""Air quality sensor readings: the layer, validation and time-series reports.

Readings arrive as text.  Timestamps and measurements are validated by
pattern and typed with ``try_`` casts, so malformed values become NULL.  Rows
with the same id are copies of one reading and count once.  A hot sensor
(one that sends a large share of all lines) never gathers in one task: the
reports group by (sensor, hour/day) or work in id blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import values as V
from ..operators.fields import ci_col, resolve
from ..operators.ranking import previous_in_order, running_max_before
from ..session import layers_dir, read_table
from ..sinks.layers import publish_layer, replace_layer

# Declared fields of the air quality layer: name, type and unit.
AIRQ_DESCRIPTOR = {
    "name": "airq",
    "title": "Air quality measurements",
    "category": "environment",
    "subcategory": "airquality",
    "licence": "CC0",
    "rdf_type": "dbpedia:Measurement",
    "update_rate": 60,
    "fields": [
        {"name": "id", "type": "xsd:unsignedLong", "unit": "cdk:unitNone"},
        {"name": "sensorname", "type": "xsd:string", "unit": "cdk:unitNone"},
        {"name": "srv_ts", "type": "xsd:dateTime", "unit": "cdk:unitNone"},
        {"name": "rssi", "type": "xsd:long", "unit": "cdk:unitNone"},
        {"name": "temp", "type": "xsd:decimal", "unit": "cdk:unitDegreeCelsius"},
        {"name": "pm10", "type": "xsd:decimal", "unit": "cdk:unitNone"},
        {"name": "pm25", "type": "xsd:decimal", "unit": "cdk:unitNone"},
        {"name": "no2a", "type": "xsd:decimal", "unit": "cdk:unitNone"},
        {"name": "humidity", "type": "xsd:decimal", "unit": "cdk:unitNone"},
    ],
}

# Delivered measurement fields and the declared names they become.
MEASUREMENTS = {"temp": "temp", "pm10": "pm10", "pm2_5": "pm25", "no2": "no2a", "humidity": "humidity"}
# Alternative spellings of delivered field names.
ALIASES = {"pm2.5": "pm2_5"}

# Block of reading ids used to split a sensor's history; ids grow in arrival order.
ID_BLOCK = 1_000_000


def _source(df: DataFrame, name: str):
    try:
        return ci_col(df, name)
    except KeyError:
        for alias, canon in ALIASES.items():
            if canon == name:
                return ci_col(df, alias)
        raise


def typed_readings(raw: DataFrame) -> DataFrame:
    """Readings typed by the rules: id, sensorname, srv_ts, rssi, five measurements,
    lon, lat.  Field names of the input match case-insensitively."""
    meta = {f["name"]: f for f in AIRQ_DESCRIPTOR["fields"]}
    cols = [_source(raw, "id").cast("bigint").alias("id"),
            _source(raw, "sensorname").alias("sensorname"),
            V.sensor_timestamp(_source(raw, "srv_ts")).alias("srv_ts", metadata=meta["srv_ts"]),
            _source(raw, "rssi").cast("bigint").alias("rssi", metadata=meta["rssi"])]
    for src, name in MEASUREMENTS.items():
        cols.append(V.decimal_value(_source(raw, src).cast("string")).alias(name, metadata=meta[name]))
    lon, lat = _source(raw, "lon").cast("double"), _source(raw, "lat").cast("double")
    both = lon.isNotNull() & lat.isNotNull()
    cols += [F.when(both, lon).alias("lon"), F.when(both, lat).alias("lat")]
    return raw.select(*cols)


def distinct_readings(raw: DataFrame) -> DataFrame:
    """One row per reading id (rows with the same id are copies)."""
    return raw.dropDuplicates([resolve(raw, "id")])


def air_quality_layer(raw: DataFrame) -> DataFrame:
    """One point object per reading: typed fields under their declared names.

    Columns: id, title (the sensor name), srv_ts, rssi, temp, pm10, pm25,
    no2a, humidity, lon, lat.  Declared types and units ride along as
    column metadata.
    """
    t = typed_readings(distinct_readings(raw))
    return t.select("id", F.col("sensorname").alias("title"), "srv_ts", "rssi", "temp", "pm10",
                    "pm25", "no2a", "humidity", "lon", "lat")


CONFORMANCE_FIELDS = ["srv_ts", "temp", "pm10", "pm2_5", "no2", "humidity"]


def reading_conformance(raw: DataFrame) -> DataFrame:
    """Per delivered field: rows where it is missing (NULL or '') and rows where it is
    present but invalid.  All rows count, repeats included."""
    aggs = []
    for f in CONFORMANCE_FIELDS:
        text = _source(raw, f).cast("string")
        valid = V.sensor_timestamp(text) if f == "srv_ts" else V.decimal_value(text)
        missing = V.is_missing(text)
        aggs += [F.count(F.when(missing, F.lit(1))).alias(f"{f}__m"),
                 F.count(F.when(~missing & valid.isNull(), F.lit(1))).alias(f"{f}__i")]
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__m`, `{f}__i`" for f in CONFORMANCE_FIELDS)
    return wide.selectExpr(f"stack({len(CONFORMANCE_FIELDS)}, {stack}) AS (field, missing, invalid)")


def invalid_readings(raw: DataFrame) -> DataFrame:
    """The delivered rows holding at least one invalid (present but malformed) value."""
    bad = None
    for f in CONFORMANCE_FIELDS:
        text = _source(raw, f).cast("string")
        valid = V.sensor_timestamp(text) if f == "srv_ts" else V.decimal_value(text)
        b = ~V.is_missing(text) & valid.isNull()
        bad = b if bad is None else bad | b
    return raw.where(bad)


def sensor_latest_reading(raw: DataFrame) -> DataFrame:
    """Newest valid reading per sensor: greatest srv_ts, ties by greatest id.

    ``max_by`` combines map-side, so a sensor with millions of readings
    leaves each task as one row.
    """
    t = typed_readings(raw).where(F.col("srv_ts").isNotNull())
    pick = F.max_by(F.struct("id", "srv_ts", "pm10", "pm25", "no2a"), F.struct("srv_ts", "id"))
    return t.groupBy("sensorname").agg(pick.alias("r")).select(
        "sensorname", "r.id", "r.srv_ts", "r.pm10", "r.pm25", "r.no2a")


def air_quality_hourly(raw: DataFrame) -> DataFrame:
    """Per (sensor, UTC hour): distinct readings and mean pm10, pm25, no2a of valid values."""
    t = typed_readings(distinct_readings(raw)).where(F.col("srv_ts").isNotNull())
    return hourly_means(t)


def hourly_means(t: DataFrame) -> DataFrame:
    """Hourly means of typed, de-duplicated readings."""
    return t.groupBy("sensorname", V.utc_hour("srv_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("pm10").alias("pm10"),
        F.avg("pm25").alias("pm25"), F.avg("no2a").alias("no2a"))


def air_quality_daily_exceedance(raw: DataFrame, limit: float = 50.0) -> DataFrame:
    """Sensor-days (UTC) whose mean of valid pm10 over distinct readings exceeds ``limit``."""
    t = typed_readings(distinct_readings(raw)).where(F.col("pm10").isNotNull())
    d = t.groupBy("sensorname", V.utc_date("srv_ts").alias("day")).agg(
        F.avg("pm10").alias("mean_pm10"), F.count(F.lit(1)).alias("readings"))
    return d.where(F.col("mean_pm10") > F.lit(limit))


def late_reading_report(raw: DataFrame, id_block: int = ID_BLOCK) -> DataFrame:
    """Per sensor: readings, late readings (older than some earlier-arrived reading of
    the same sensor) and the largest delay in seconds.

    Arrival order is the reading id.  The running maximum of srv_ts is taken
    within blocks of ``id_block`` ids and stitched across blocks, so a sensor's
    whole history is never sorted in one task.
    """
    t = (typed_readings(distinct_readings(raw)).where(F.col("srv_ts").isNotNull())
         .select("sensorname", "id", "srv_ts", F.floor(F.col("id") / id_block).alias("__blk")))
    r = running_max_before(t, "sensorname", "__blk", "id", "srv_ts", "__prev")
    late = F.col("srv_ts") < F.col("__prev")
    delay = F.unix_micros(F.col("__prev")) - F.unix_micros(F.col("srv_ts"))
    return r.groupBy("sensorname").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.coalesce(F.max(F.when(late, delay)) / F.lit(1e6), F.lit(0.0)).alias("max_delay_s"))


def approx_distinct_sensors_per_hour(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting sensors per UTC hour (HyperLogLog++)."""
    ts = V.sensor_timestamp(_source(raw, "srv_ts"))
    t = raw.select(_source(raw, "sensorname").alias("sensorname"), ts.alias("srv_ts")).where(
        F.col("srv_ts").isNotNull())
    return t.groupBy(V.utc_hour("srv_ts").alias("hour")).agg(
        F.approx_count_distinct("sensorname", rsd).alias("sensors"))


def approx_pm10_quantiles_per_sensor(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid pm10 per sensor.

    ``percentile_approx`` keeps a mergeable sketch per sensor; each result
    is an actual value whose rank is within ``n / accuracy`` of the exact rank.
    """
    t = typed_readings(distinct_readings(raw)).where(F.col("pm10").isNotNull())
    q = F.percentile_approx("pm10", [0.5, 0.9, 0.99], accuracy)
    return t.groupBy("sensorname").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "sensorname", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def sensor_positions(raw: DataFrame) -> DataFrame:
    """Per sensor: mean lat and mean lon of its rows with both coordinates."""
    lat, lon = _source(raw, "lat").cast("double"), _source(raw, "lon").cast("double")
    ok = lat.isNotNull() & lon.isNotNull()
    return raw.where(ok).groupBy(_source(raw, "sensorname").alias("sensorname")).agg(
        F.avg(lat).alias("lat"), F.avg(lon).alias("lon"))


def sensor_outages(raw: DataFrame, gap_hours: float = 6.0) -> DataFrame:
    """Periods in which a sensor was silent for more than ``gap_hours``.

    Columns: sensorname, last_seen, back_at (NULL: still silent at the newest
    reading of all sensors) and hours, up to then.  A sensor's readings are
    compared within days, and days through one row each.
    """
    seen = typed_readings(raw).where(F.col("srv_ts").isNotNull()).select("sensorname", "srv_ts").distinct()
    newest = seen.agg(F.max("srv_ts")).scalar()
    steps = previous_in_order(seen.withColumn("day", V.utc_date("srv_ts")), "sensorname", "day", ["srv_ts"], ["srv_ts"])
    silent = steps.select("sensorname", F.col("prev_srv_ts").alias("last_seen"), F.col("srv_ts").alias("back_at"))
    last = seen.groupBy("sensorname").agg(F.max("srv_ts").alias("last_seen"))
    every = silent.unionByName(last.withColumn("back_at", F.lit(None).cast("timestamp")))
    until = F.unix_micros(F.coalesce("back_at", newest))
    return every.withColumn("hours", (until - F.unix_micros("last_seen")) / F.lit(3.6e9)).where(
        F.col("hours") > gap_hours)


SENSOR_OUTAGES_SQL = r"""
WITH t AS (
  SELECT DISTINCT sensorname, try_strptime(srv_ts || '00', '%Y-%m-%d %H:%M:%S.%g%z') AS ts FROM air_readings
  WHERE regexp_full_match(srv_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{2}')),
s AS (
  SELECT sensorname, ts, lead(ts) OVER (PARTITION BY sensorname ORDER BY ts) AS back, max(ts) OVER () AS newest
  FROM t WHERE ts IS NOT NULL)
SELECT sensorname, CAST(timezone('UTC', ts) AS TIMESTAMP) AS last_seen,
       CAST(timezone('UTC', back) AS TIMESTAMP) AS back_at,
       (epoch_us(coalesce(back, newest)) - epoch_us(ts)) / 3.6e9 AS hours
FROM s WHERE epoch_us(coalesce(back, newest)) - epoch_us(ts) > 6 * 3600000000
"""


# --- reference SQL --------------------------------------------------------------

_TYPED_SQL = r"""
WITH d AS (SELECT DISTINCT ON (id) * FROM air_readings ORDER BY id),
t AS (
  SELECT id, sensorname,
    CASE WHEN regexp_full_match(srv_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{2}')
         THEN try_strptime(srv_ts || '00', '%Y-%m-%d %H:%M:%S.%g%z') END AS ts,
    CASE WHEN regexp_full_match(pm10, '[+-]?\d+(\.\d+)?') THEN CAST(pm10 AS DOUBLE) END AS pm10,
    CASE WHEN regexp_full_match(pm2_5, '[+-]?\d+(\.\d+)?') THEN CAST(pm2_5 AS DOUBLE) END AS pm25,
    CASE WHEN regexp_full_match(no2, '[+-]?\d+(\.\d+)?') THEN CAST(no2 AS DOUBLE) END AS no2a
  FROM d)
"""

AIR_QUALITY_HOURLY_SQL = _TYPED_SQL + """
SELECT sensorname, CAST(date_trunc('hour', timezone('UTC', ts)) AS TIMESTAMP) AS hour,
       count(*) AS readings, avg(pm10) AS pm10, avg(pm25) AS pm25, avg(no2a) AS no2a
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
"""

AIR_QUALITY_DAILY_EXCEEDANCE_SQL = _TYPED_SQL + """
SELECT sensorname, CAST(timezone('UTC', ts) AS DATE) AS day, avg(pm10) AS mean_pm10,
       count(*) AS readings
FROM t WHERE pm10 IS NOT NULL GROUP BY 1, 2 HAVING avg(pm10) > 50
"""

SENSOR_LATEST_READING_SQL = _TYPED_SQL + """
SELECT sensorname, id, CAST(timezone('UTC', ts) AS TIMESTAMP) AS srv_ts, pm10, pm25, no2a
FROM t WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensorname ORDER BY ts DESC, id DESC) = 1
"""

LATE_READING_REPORT_SQL = _TYPED_SQL + """
, w AS (SELECT sensorname, id, ts,
          max(ts) OVER (PARTITION BY sensorname ORDER BY id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
        FROM t WHERE ts IS NOT NULL)
SELECT sensorname, count(*) AS readings, count(*) FILTER (WHERE ts < prev) AS late,
       coalesce(max(CASE WHEN ts < prev THEN epoch_us(prev) - epoch_us(ts) END) / 1e6, 0.0)
         AS max_delay_s
FROM w GROUP BY sensorname
"""

READING_CONFORMANCE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field,
  count(*) FILTER (WHERE {f} IS NULL OR {f} = '') AS missing,
  count(*) FILTER (WHERE {f} <> '' AND NOT regexp_full_match({f}, '{pat}')) AS invalid
FROM air_readings"""
    for f, pat in [("srv_ts", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{2}")]
    + [(m, r"[+-]?\d+(\.\d+)?") for m in ["temp", "pm10", "pm2_5", "no2", "humidity"]])


# --- jobs over a tables folder ------------------------------------------------

def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "air_readings")


def run_air_quality_layer(spark, tables, out: str | None = None):
    """Replace the air quality layer, in files of 100 objects, and return its objects."""
    return publish_layer(air_quality_layer(_raw(spark, tables)), out or layers_dir(spark, tables), "airq",
                         AIRQ_DESCRIPTOR, per_file=100)


def run_reading_conformance(spark, tables, out: str | None = None):
    """Set rows with an invalid value aside, and count missing and invalid values per delivered field."""
    raw = _raw(spark, tables)
    replace_layer(invalid_readings(raw), out or layers_dir(spark, tables), "airq.quarantine")
    return reading_conformance(raw)


def run_sensor_latest_reading(spark, tables):
    """Newest reading per sensor."""
    return sensor_latest_reading(_raw(spark, tables))


def run_air_quality_hourly(spark, tables):
    """Hourly sensor means."""
    return air_quality_hourly(_raw(spark, tables))


def run_air_quality_daily_exceedance(spark, tables, limit: float = 50.0):
    """Sensor-days above the daily pm10 limit."""
    return air_quality_daily_exceedance(_raw(spark, tables), limit)


def run_late_reading_report(spark, tables):
    """Late arrivals per sensor."""
    return late_reading_report(_raw(spark, tables))


def run_approx_distinct_sensors_per_hour(spark, tables):
    """Approximate reporting sensors per hour."""
    return approx_distinct_sensors_per_hour(_raw(spark, tables))


def run_approx_pm10_quantiles_per_sensor(spark, tables):
    """Approximate pm10 quantiles per sensor."""
    return approx_pm10_quantiles_per_sensor(_raw(spark, tables))


def nearest_sensor_per_postcode(pc4_centroids: DataFrame, raw: DataFrame) -> DataFrame:
    """Each 4-character postcode centroid with its nearest sensor (great circle)."""
    from ..operators.nearest import nearest
    sensors = sensor_positions(raw)
    c = pc4_centroids.where(F.col("level") == "pc4").select(F.col("code").alias("pc4"), "lon", "lat")
    return nearest(c, "pc4", sensors, "sensorname")


def run_nearest_sensor_per_postcode(spark, tables):
    """Nearest sensor per postcode area."""
    from .register import postcode_centroids, postcode_points
    points = postcode_points(read_table(spark, tables, "units"), read_table(spark, tables, "addresses"))
    return nearest_sensor_per_postcode(postcode_centroids(points), _raw(spark, tables))


def run_sensor_outages(spark, tables):
    """Periods in which a sensor was silent."""
    return sensor_outages(_raw(spark, tables))
