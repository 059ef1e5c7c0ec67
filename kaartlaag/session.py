"""Session helpers: the shared folder for checkpoints and job state."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Streaming checkpoints, materialized intermediates and default job
    outputs live below it, so they survive the loss of any executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by the cluster")
    return d.rstrip("/")


def job_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable folder for one job over one input, below the shared folder.

    The input's path is hashed into the name, so runs over different inputs
    never share state, while a rerun over the same input resumes it.
    """
    tag = hashlib.sha1("|".join(keys).encode()).hexdigest()[:12] if keys else "default"
    return f"{shared_dir(spark)}/kaartlaag/{job}/{tag}"


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a streaming job's state over the files at ``source``.

    A stream takes a file that it has read for done, whatever is in it later.
    So the state goes on while files are only added; once a known file has
    changed or gone, the job gets a new folder and starts afresh.
    """
    root = job_dir(spark, job, source)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
             .select("path", "modificationTime", "length"))
    past = f"{root}/runs"
    schema = files.withColumn("run", F.lit("")).withColumn("at", F.current_timestamp()).schema
    exists = path_exists(spark, past)
    last = spark.read.schema(schema).parquet(past).orderBy(F.desc("at")).select("run").first() if exists else None
    run = last.run if last else None
    if run:
        known = spark.read.schema(schema).parquet(past).where(F.col("run") == run).select(*files.columns).distinct()
        if known.join(files, files.columns, "left_anti").limit(1).count():
            run = None
    run = run or uuid.uuid4().hex
    files.withColumn("run", F.lit(run)).withColumn("at", F.current_timestamp()).write.mode("append").parquet(past)
    return f"{root}/{run}"


def layers_dir(spark: SparkSession, tables: str) -> str:
    """The folder that holds the map layers built from the tables in ``tables``."""
    return job_dir(spark, "layers", tables)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any store that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def qualified(spark: SparkSession, path: str) -> str:
    """A path with its store and without detours, as Spark names the files that it reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a tables folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str):
    """Read one named table of a tables folder."""
    return spark.read.parquet(table_path(folder, name))


class Scratch:
    """Intermediate tables of one run, written below the shared folder.

    A written table cuts lineage like a checkpoint but computes its plan
    once.  ``close`` removes exactly the folders this object wrote.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/kaartlaag/scratch/{job}-{uuid.uuid4().hex}"
        self._written: list[str] = []

    def table(self, df, name: str):
        path = f"{self.root}/{name}"
        df.write.mode("overwrite").parquet(path)
        self._written.append(path)
        return self.spark.read.parquet(path)

    def close(self) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(conf)
        for p in self._written:
            fs.delete(jvm.org.apache.hadoop.fs.Path(p), True)
        fs.delete(root, False)
