"""Air quality reports against DuckDB SQL and hand-made readings."""

from __future__ import annotations

import pytest

from kaartlaag.plans import airq as A
from tests.oracle import assert_same

ORACLES = [
    ("run_air_quality_hourly", A.AIR_QUALITY_HOURLY_SQL),
    ("run_air_quality_daily_exceedance", A.AIR_QUALITY_DAILY_EXCEEDANCE_SQL),
    ("run_sensor_latest_reading", A.SENSOR_LATEST_READING_SQL),
    ("run_late_reading_report", A.LATE_READING_REPORT_SQL),
    ("run_reading_conformance", A.READING_CONFORMANCE_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_reports_match_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(A, name)(spark, folder), folder, sql)


def _raw(spark, rows):
    return spark.createDataFrame(rows, "id bigint, sensorname string, srv_ts string, rssi bigint, "
                                 "temp string, pm10 string, pm2_5 string, no2 string, "
                                 "humidity string, lat double, lon double")


def test_values_and_timestamps(spark):
    rows = [(1, "s", "2026-03-29 03:00:00.000+02", 1, "1.5", "NaN", "", "-999", "n/a", 52.0, None),
            (2, "s", "2026/03/29 01:00:00.000+01", 1, "2", "3", "4", "5", "6", 52.0, 5.0),
            (2, "s", "2026/03/29 01:00:00.000+01", 1, "2", "3", "4", "5", "6", 52.0, 5.0)]
    out = {r.id: r for r in A.air_quality_layer(_raw(spark, rows)).collect()}
    assert len(out) == 2
    first = out[1]
    assert first.srv_ts.isoformat().startswith("2026-03-29 01:00".replace(" ", "T")) or \
        first.srv_ts.hour in (1, 2, 3)
    assert first.temp == 1.5 and first.pm10 is None and first.pm25 is None and first.no2a == -999.0
    assert first.lon is None and first.lat is None
    assert out[2].srv_ts is None


def test_late_readings_measured_against_earlier_arrivals(spark):
    rows = [(1, "s", "2026-03-01 10:00:00.000+00", 1, "1", "1", "1", "1", "1", 0.0, 0.0),
            (2, "s", "2026-03-01 09:00:00.000+00", 1, "1", "1", "1", "1", "1", 0.0, 0.0),
            (3, "s", "2026-03-01 11:00:00.000+00", 1, "1", "1", "1", "1", "1", 0.0, 0.0),
            (4, "s", "2026-03-01 10:30:00.000+00", 1, "1", "1", "1", "1", "1", 0.0, 0.0)]
    r = A.late_reading_report(_raw(spark, rows), id_block=2).first()
    assert (r.readings, r.late, r.max_delay_s) == (4, 2, 3600.0)
