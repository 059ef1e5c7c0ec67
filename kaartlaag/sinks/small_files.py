"""Output in very many small files.

On a disk, Hadoop starts a process or two for every file that it makes, to set
permissions, and that takes longer than all the rest.  There the tasks write
their files themselves; any other store goes through Spark's writers.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import qualified


def write_small_files(rows: DataFrame, path: str, per_file: int, text: bool = False) -> int:
    """Add ``rows`` to the folder ``path``, at most ``per_file`` of them a file, and return their number.

    The files are Parquet or, with ``text``, hold the only column as lines.  ``rows`` must be worked out from a written
    table, so that a task that runs again makes the same files again.  A file gets its name once it is complete.
    """
    place = qualified(rows.sparkSession, path)
    # The name of a run keeps what it adds apart from what is there.
    folder, run = "/" + place.removeprefix("file:").lstrip("/"), uuid.uuid4().hex

    def save(batches):
        os.makedirs(folder, exist_ok=True)
        task, files, written = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, per_file):
                some = batch.slice(at, per_file)
                name = f"part-{task:05d}-{run}-{files:07d}.{'txt' if text else 'parquet'}"
                unfinished = f"{folder}/_{name}-{uuid.uuid4().hex}"
                if text:
                    with open(unfinished, "w", encoding="utf-8", newline="\n") as f:
                        f.writelines(f"{line or ''}\n" for line in some.column(0).to_pylist())
                else:
                    pq.write_table(pa.Table.from_batches([some]), unfinished, store_schema=False)
                os.replace(unfinished, f"{folder}/{name}")
                files += 1
            written += batch.num_rows
        yield pa.RecordBatch.from_pydict({"written": [written]})

    if place.startswith("file:"):
        written = rows.mapInArrow(save, "written long").agg(F.sum("written")).first()[0]
        if written:
            return written
    # Spark's writers also give a table without rows a file with its columns.
    seen = Observation()
    writer = rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").option("maxRecordsPerFile", per_file)
    writer.text(path) if text else writer.parquet(path)
    return int(seen.get.get("rows", 0))
