"""Layer jobs replace their layer, and return what is in it."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from kaartlaag.operators.ranking import distinct_on
from kaartlaag.plans import airq
from kaartlaag.session import read_table
from tests.oracle import rows_of

TABLES = ["addresses", "air_readings", "buildings", "moorings", "parking_rows", "regions", "road_segments",
          "streets", "towns", "unit_buildings", "unit_purposes", "units"]


@pytest.fixture(scope="module")
def empty(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        read_table(spark, small, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_field_metadata_survives_publishing(spark, odd, scratch):
    assert airq.run_air_quality_layer(spark, odd, scratch).schema["temp"].metadata["unit"] == "cdk:unitDegreeCelsius"


def test_one_whole_row_per_key_in_the_given_order(spark):
    rows = spark.createDataFrame([(1, 2, "a"), (1, 1, "b"), (1, 1, "c"), (None, None, "d")], "k int, n int, s string")
    assert rows_of(distinct_on(rows, ["k"])) == rows_of(rows.where("s in ('b', 'd')"))
    assert rows_of(distinct_on(rows, ["k"], [-F.col("n")])) == rows_of(rows.where("s in ('a', 'd')"))
