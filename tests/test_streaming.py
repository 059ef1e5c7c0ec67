"""Streaming jobs: any arrival order and batching, and restarts, give the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kaartlaag.plans import airq as A
from kaartlaag.streaming import live as L
from tests.oracle import rows_of


def _split(spark, small, folder, parts=4, seed=7):
    """Write the readings as several files in a shuffled arrival order."""
    raw = spark.read.parquet(os.path.join(small, "air_readings.parquet"))
    shuffled = raw.withColumn("__part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"part{p}"))
    return raw


def _files(folder):
    return os.path.join(folder, "part*")


def test_live_refresh_equals_latest_reading(spark, small, scratch):
    raw = _split(spark, small, f"{scratch}/in")
    agg = L.live_air_quality(L.stream_files(spark, _files(f"{scratch}/in"), max_files_per_trigger=1))
    L.publish_complete(agg, f"{scratch}/layer", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/layer")
    assert rows_of(got) == rows_of(A.sensor_latest_reading(raw))


def test_hourly_stream_survives_restart(spark, small, scratch):
    raw = _split(spark, small, f"{scratch}/all")
    src = f"{scratch}/in"
    os.makedirs(src)
    parts = sorted(os.listdir(f"{scratch}/all"))
    for i, p in enumerate(parts):
        os.rename(f"{scratch}/all/{p}", f"{src}/{p}")
        agg = L.hourly_stream(L.stream_files(spark, _files(src)))
        L.publish_complete(agg, f"{scratch}/out", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/out")
    assert rows_of(got) == rows_of(A.air_quality_hourly(raw))


def test_dedup_stream_writes_each_id_once(spark, small, scratch):
    raw = _split(spark, small, f"{scratch}/in")
    for _ in range(2):
        L.dedup_stream(L.stream_files(spark, _files(f"{scratch}/in"), max_files_per_trigger=2),
                       f"{scratch}/out", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == raw.select("id").distinct().count() == got.select("id").distinct().count()


def test_alert_stream_equals_batch_alerts(spark, small, scratch):
    raw = _split(spark, small, f"{scratch}/in")
    L.alert_stream(L.stream_files(spark, _files(f"{scratch}/in"), max_files_per_trigger=1),
                   f"{scratch}/store", f"{scratch}/alerts", f"{scratch}/ck")
    got = L.read_alerts(spark, f"{scratch}/alerts")
    assert rows_of(got) == rows_of(L.pm10_alerts(raw))


def test_alerts_follow_time_order_not_arrival(spark):
    rows = [(1, "s", "2026-03-01 10:00:00.000+00", "60"), (2, "s", "2026-03-01 09:00:00.000+00", "10"),
            (3, "s", "2026-03-02 08:00:00.000+00", "70"), (4, "s", "2026-03-01 23:00:00.000+00", "40"),
            (5, "t", "2026-03-01 10:00:00.000+00", "NaN")]
    raw = spark.createDataFrame(rows, "id bigint, sensorname string, srv_ts string, pm10 string") \
        .withColumns({c: F.lit(None).cast("string") for c in ["temp", "pm2_5", "no2", "humidity"]}) \
        .withColumns({"rssi": F.lit(None).cast("bigint"), "lat": F.lit(None).cast("double"),
                      "lon": F.lit(None).cast("double")})
    assert sorted(r.id for r in L.pm10_alerts(raw).collect()) == [1, 3]


def _readings(spark, rows):
    """Made-up readings (id, sensorname, srv_ts, pm10) with the other columns empty."""
    return spark.createDataFrame(rows, "id bigint, sensorname string, srv_ts string, pm10 string") \
        .withColumns({c: F.lit(None).cast("string") for c in ["temp", "pm2_5", "no2", "humidity"]}) \
        .withColumns({"rssi": F.lit(None).cast("bigint"), "lat": F.lit(None).cast("double"),
                      "lon": F.lit(None).cast("double")})


def test_alert_stream_late_day_reaches_next_stored_day(spark, scratch):
    batches = [
        [(1, "s", "2026-03-01 09:00:00.000+00", "10"), (3, "s", "2026-03-03 08:00:00.000+00", "60"),
         (6, "t", "2026-03-03 10:00:00.000+00", "80"), (7, None, "2026-03-01 10:00:00.000+00", "90")],
        # Late: the last reading of 1 March now precedes 3 March's first, which stops being an alert
        # and leaves 3 March with only sensor t's alert.
        [(4, "s", "2026-03-01 23:00:00.000+00", "70"), (8, "u", "2026-03-05 10:00:00.000+00", "55")],
        # Later still: a quiet 2 March reading makes 3 March's first reading an alert again; a copy
        # of reading 1 changes nothing.
        [(5, "s", "2026-03-02 12:00:00.000+00", "20"), (1, "s", "2026-03-01 09:00:00.000+00", "10"),
         (9, "u", "2026-03-05 09:00:00.000+00", "51")],
    ]
    src = f"{scratch}/in"
    seen = []
    expected_ids = [[3, 6, 7], [4, 6, 7, 8], [3, 4, 6, 7, 9]]
    for i, rows in enumerate(batches):
        _readings(spark, rows).coalesce(1).write.parquet(f"{src}/part{i}")
        seen += rows
        L.alert_stream(L.stream_files(spark, _files(src)), f"{scratch}/store", f"{scratch}/alerts",
                       f"{scratch}/ck")
        got = L.read_alerts(spark, f"{scratch}/alerts")
        assert rows_of(got) == rows_of(L.pm10_alerts(_readings(spark, seen)))
        assert sorted(r.id for r in got.collect()) == expected_ids[i]


def test_a_replaced_file_is_read_again_and_an_added_one_goes_on(spark, small, scratch):
    readings = spark.read.parquet(os.path.join(small, "air_readings.parquet"))
    table = f"{scratch}/air_readings.parquet"
    readings.where("id % 2 = 0").coalesce(1).write.parquet(table)

    def same():
        now = spark.read.parquet(table)
        return rows_of(L.run_air_quality_hourly_stream(spark, scratch)) == rows_of(A.air_quality_hourly(now))

    assert same()
    readings.where("id % 2 = 1").coalesce(1).write.mode("append").parquet(table)
    assert same()
    readings.where("id % 3 = 0").coalesce(1).write.mode("overwrite").parquet(table)
    assert same()


def test_outages_follow_what_has_arrived(spark, scratch):
    # Readings made up for this test; each step arrives after the one before.
    def at(hour, day=1):
        return f"2026-03-{day:02d} {hour:02d}:00:00.000+00"

    steps = [
        [(1, "s", at(0), "1"), (2, "t", at(0), "1"), (3, "t", at(6), "1")],
        [(4, "t", at(12), "1"), (5, "t", at(20), "1")],                       # s has been silent for 20 hours
        [(6, "s", at(18), "1"), (7, None, at(1), "1"), (8, "s", "", "1")],      # s is back
        [(9, "s", at(9), "1"), (1, "s", at(0), "1")],                          # late: splits the outage
        [(10, "s", at(5), "1"), (11, "s", at(13), "1"), (12, "t", at(16), "1")],  # later still: withdraws it
    ]
    seen, open_alarms = [], []
    for i, rows in enumerate(steps):
        _readings(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/part{i}")
        seen += rows
        L.outage_stream(L.stream_files(spark, _files(f"{scratch}/in")), f"{scratch}/out", f"{scratch}/ck")
        got = L.read_layer(spark, f"{scratch}/out", "sensor_outages")
        assert rows_of(got) == rows_of(A.sensor_outages(_readings(spark, seen)))
        open_alarms.append(sorted((r.sensorname or "") for r in got.collect() if r.back_at is None))
    assert open_alarms == [[], ["s"], [""], [""], [""]]
    assert [r.sensorname for r in got.collect()] == [None]


def test_outage_stream_equals_batch_outages(spark, small, scratch):
    raw = _split(spark, small, f"{scratch}/in")
    L.outage_stream(L.stream_files(spark, _files(f"{scratch}/in"), max_files_per_trigger=1), f"{scratch}/out",
                    f"{scratch}/ck", gap_hours=2)
    expected = rows_of(A.sensor_outages(raw, 2))
    assert expected and rows_of(L.read_layer(spark, f"{scratch}/out", "sensor_outages")) == expected
