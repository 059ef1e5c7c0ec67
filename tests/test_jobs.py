"""Publishing jobs, quarantine, models: the steps they must do."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from kaartlaag.plans import airq as A
from kaartlaag.plans import exports as E
from kaartlaag.plans import models as M


def test_geojson_export_batches(spark, small, scratch):
    out = E.geojson_export(spark, small, out=f"{scratch}/gj", batch_size=25)
    feats = out.collect()
    assert len(feats) == spark.read.parquet(os.path.join(small, "buildings.parquet")) \
        .select("identificatie").distinct().count()
    f = json.loads(feats[0].feature)
    assert f["type"] == "Feature" and set(f["properties"]) == {"id", "title", "data"}
    for name in os.listdir(f"{scratch}/gj"):
        if name.endswith(".txt"):
            assert sum(1 for _ in open(f"{scratch}/gj/{name}")) <= 25


def test_purpose_model_beats_nothing_and_fills_every_gap(spark, medium):
    t = {n: spark.read.parquet(os.path.join(medium, f"{n}.parquet"))
         for n in ("units", "unit_purposes", "unit_buildings", "buildings")}
    filled, accuracy = M.unit_purpose_prediction(t["units"], t["unit_purposes"], t["unit_buildings"],
                                                 t["buildings"])
    missing = t["units"].select("identificatie").distinct().join(
        t["unit_purposes"].select("identificatie"), "identificatie", "left_anti").count()
    assert filled.count() == missing
    assert filled.where(F.col("gebruiksdoel").isNull()).count() == 0
    labels = t["unit_purposes"].groupBy("identificatie").agg(
        F.min("gebruiksdoelverblijfsobject").alias("p")).groupBy("p").count()
    majority = labels.agg(F.max("count") / F.sum("count")).first()[0]
    assert accuracy >= majority - 0.05


def test_anomalies_are_far_from_their_hour(spark, odd):
    out = M.run_reading_anomaly_model(spark, odd).collect()
    assert all(abs(r.z) > 3 for r in out)
