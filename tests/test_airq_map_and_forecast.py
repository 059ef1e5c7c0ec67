"""The air quality map against every cell of the grid, and garage forecasts on made-up weeks."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from kaartlaag.operators.nearest import EARTH_RADIUS_M
from kaartlaag.plans import airq_map as A
from kaartlaag.plans import garage_forecast as G
from kaartlaag.session import read_table

READING = "id long, sensorname string, srv_ts string, rssi long, temp string, pm10 string, pm2_5 string, no2 string, humidity string, lat double, lon double"


def test_map_agrees_with_all_cells(spark):
    # Sensors made up for this test: two near each other, one beyond the date line, one by a pole, one in the centre of a cell.
    places = {"a": (52.1, 4.3), "b": (52.9, 5.1), "c": (-17.0, 179.9), "d": (89.6, 20.0), "e": (52.5, 4.5), "off": (95.0, 4.0)}
    size, radius, rows = 1.0, 150_000.0, []
    for i, (name, (lat, lon)) in enumerate(places.items()):
        for k, pm10 in enumerate([str(10.0 + i), str(20.0 + i), "NaN", None]):
            rows.append((10 * i + k, name, "2026-03-02 00:30:00.000+01" if k else "2026-03-02 12:00:00.000+01", 1, "", pm10, "", "", "", lat, lon))
    rows += [rows[0], (99, "a", "2026-03-02", 1, "", "900", "", "", "", None, 4.0)]
    got = {(r.day, r.x, r.y): (r.pm10, r.sensors) for r in A.air_quality_map(spark.createDataFrame(rows, READING), size, radius).collect()}

    y, x = np.mgrid[-90:90, -180:180]
    lat, lon = np.radians(y + 0.5), np.radians(x + 0.5)
    expected = {}
    for k, day in ((0, date(2026, 3, 2)), (1, date(2026, 3, 1))):
        total, weights, n, exact = np.zeros((4, *y.shape))
        for i, (name, (a, b)) in enumerate(places.items()):
            if name != "off":
                a, b = math.radians(a), math.radians(b)
                h = np.sin((lat - a) / 2) ** 2 + np.cos(lat) * math.cos(a) * np.sin((lon - b) / 2) ** 2
                d = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(h))
                near = d <= radius
                w = np.where(near, 1 / np.maximum(d, 1e-6) ** 2, 0)
                total, weights, n = total + w * (10.0 + 10 * k + i), weights + w, n + near
        for j, i in zip(*np.nonzero(n)):
            expected[day, int(x[j, i]), int(y[j, i])] = pytest.approx(total[j, i] / weights[j, i]), int(n[j, i])
    assert got == expected and {-180, 179} <= {k[1] for k in got if k[2] < 0} and len({k[1] for k in got if k[2] == 89}) == 360


def test_map_job_replaces_its_layer(spark, odd, scratch):
    first = A.run_air_quality_map(spark, odd, scratch).count()
    assert first and A.run_air_quality_map(spark, odd, scratch).count() == first
    with pytest.raises(ValueError):
        A.air_quality_map(read_table(spark, odd, "air_readings"), 0.7)


STATE = "melding_id long, garage string, PubDate string, FreeSpaceShort string, ShortCapacity string"


def weeks(days, usual):
    """Half-hourly states of a garage made up for the tests, from Monday 2 March 2026 on."""
    start = datetime(2026, 3, 2)
    times = [start + timedelta(minutes=30 * i) for i in range(48 * days + 1)]
    return [(i, "g", t.strftime("%Y-%m-%dT%H:%M:%SZ"), str(usual(t)), "100") for i, t in enumerate(times)]


def test_forecast_follows_the_kind_of_day(spark):
    # The day to forecast is a Saturday, when the garage is nearly empty.
    states = weeks(20, lambda t: 90 if t.weekday() == 5 else 10 + 2 * t.hour)
    valid = G.valid_states(spark.createDataFrame(states, STATE))
    rows = G.forecast_free_spaces(valid).orderBy("step").collect()
    assert [r.step for r in rows] == list(range(1, 25))
    errors = G.forecast_errors(valid, G.forecast_free_spaces(valid)).collect()
    assert len(errors) == 1 and errors[0].hours == 24 and errors[0].error < errors[0].error_of_last / 3


def test_forecast_ignores_what_comes_after_the_cutoff(spark):
    states = weeks(10, lambda t: 10 + 2 * t.hour)
    later = [(i, g, at, "77" if i > 48 * 9 else free, c) for i, g, at, free, c in states]
    odd = [(1, "new", "2026-03-02T10:00:00Z", "5", "10"), (2, "none", None, "5", "10"), (3, "bad", "2026-03-02T10:00:00Z", "onbekend", "10")]
    one, other = (G.forecast_free_spaces(G.valid_states(spark.createDataFrame(s + odd, STATE))).collect() for s in (states, later))
    assert len(one) == 24 and sorted(one) == sorted(other)


def test_forecast_beats_the_last_value(spark, data_root):
    valid = G.valid_states(read_table(spark, f"{data_root}/sf0.1", "garage_states"))
    forecast = G.forecast_free_spaces(valid)
    assert forecast.where("free IS NULL OR free < 0").count() == 0
    total = G.forecast_errors(valid, forecast).where("days >= 7").selectExpr(
        "sum(error * hours) as ours", "sum(error_of_last * hours) as last").first()
    assert total.ours < total.last / 2
