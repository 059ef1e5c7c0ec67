"""Learned models over the register and the sensor readings.

Training and scoring run as Spark ML stages and aggregates on the
executors; no table passes through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..session import read_table
from . import airq

FEATURES = ["oppervlakte", "x", "y", "bouwjaar"]


def unit_features(units: DataFrame, links: DataFrame, buildings: DataFrame) -> DataFrame:
    """Per distinct unit: floor area, RD location and the oldest linked building year.

    Missing values become -1, a value no real feature takes, so the trees
    can split on absence.
    """
    u = units.select("identificatie", F.col("oppervlakteverblijfsobject").alias("oppervlakte"),
                     G.point_xy(F.col("geopunt")).alias("__p"))
    u = u.groupBy("identificatie").agg(F.min("oppervlakte").alias("oppervlakte"),
                                       F.min(F.col("__p")["x"]).alias("x"),
                                       F.min(F.col("__p")["y"]).alias("y"))
    years = buildings.groupBy(F.col("identificatie").alias("gerelateerdpand")).agg(
        F.min("bouwjaar").alias("bouwjaar"))
    y = links.join(years, "gerelateerdpand").groupBy("identificatie").agg(
        F.min("bouwjaar").alias("bouwjaar"))
    f = u.join(y, "identificatie", "left")
    return f.select("identificatie", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c)
                                       for c in FEATURES])


def unit_purpose_prediction(units, purposes, links, buildings, seed: int = 7,
                            test_fraction: float = 0.2):
    """Train a random forest on units with a purpose and fill in the others.

    Returns ``(filled, accuracy)``: ``filled`` has identificatie and the
    predicted gebruiksdoel for every unit without a purpose row; accuracy is
    measured on a held-out share of the labelled units.  A unit with several
    purposes is labelled with the smallest.
    """
    feats = unit_features(units, links, buildings)
    label = purposes.groupBy("identificatie").agg(F.min("gebruiksdoelverblijfsobject").alias("purpose"))
    known = feats.join(label, "identificatie")
    unknown = feats.join(label, "identificatie", "left_anti")
    indexer = StringIndexer(inputCol="purpose", outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, seed=seed)
    train, test = known.randomSplit([1 - test_fraction, test_fraction], seed)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    scored = model.transform(test)
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    back = IndexToString(inputCol="prediction", outputCol="gebruiksdoel",
                         labels=model.stages[0].labelsArray[0])
    filled = back.transform(model.transform(unknown.withColumn("purpose", F.lit(None).cast("string"))))
    return filled.select("identificatie", "gebruiksdoel"), accuracy


def reading_anomalies(raw: DataFrame, z: float = 3.0) -> DataFrame:
    """Readings far outside their sensor's normal daily pattern.

    The pattern is the mean and standard deviation of valid pm10 per
    (sensor, UTC hour of day) over distinct readings; a reading is flagged
    when it lies more than ``z`` deviations from its hour's mean.
    """
    t = airq.typed_readings(airq.distinct_readings(raw)).where(
        F.col("srv_ts").isNotNull() & F.col("pm10").isNotNull())
    t = t.withColumn("hour_of_day", (F.floor(F.unix_seconds("srv_ts") / 3600) % 24).cast("int"))
    profile = t.groupBy("sensorname", "hour_of_day").agg(
        F.avg("pm10").alias("mean_pm10"), F.stddev_samp("pm10").alias("std_pm10"),
        F.count(F.lit(1)).alias("n"))
    j = t.join(profile, ["sensorname", "hour_of_day"])
    score = (F.col("pm10") - F.col("mean_pm10")) / F.col("std_pm10")
    j = j.withColumn("z", F.when(F.col("std_pm10") > 0, score))
    return j.where(F.abs(F.col("z")) > F.lit(z)).select(
        "sensorname", "id", "srv_ts", "pm10", "hour_of_day", "mean_pm10", "std_pm10", "z")


def run_unit_purpose_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted purposes for units without a purpose row."""
    t = {n: read_table(spark, tables, n) for n in ("units", "unit_purposes", "unit_buildings",
                                                   "buildings")}
    filled, _ = unit_purpose_prediction(t["units"], t["unit_purposes"], t["unit_buildings"],
                                        t["buildings"])
    return filled


def run_reading_anomaly_model(spark: SparkSession, tables: str) -> DataFrame:
    """Readings flagged against their sensor's daily pattern."""
    return reading_anomalies(read_table(spark, tables, "air_readings"))
