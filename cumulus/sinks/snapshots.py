"""Keyed tables maintained by streaming or incremental jobs, stored as snapshots.

Each micro-batch (or load) writes the table's full current content to a new
folder ``<root>/batch_id=<n>/attempt=<id>/<part>`` and then a ``_COMMITTED``
marker; readers take the highest batch id with a committed attempt. A retried
batch writes a new attempt, so retries are harmless and nothing is ever
overwritten or deleted. A snapshot may hold several parts (for example a
table and the log of loads merged into it) that become visible together.
The tables kept this way are per-(country, date) or per-country results,
whose size is bounded by countries x calendar days, not by the data volume.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER = "_COMMITTED"


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    hadoop_path = _path(spark, path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def write_snapshot(
    parts: DataFrame | Mapping[str, DataFrame],
    root: str,
    batch_id: int,
    notes: Mapping[str, str] | None = None,
) -> str:
    """Write the table's content after batch `batch_id` (a DataFrame, or named parts)
    and commit it; returns the snapshot folder.

    `notes` are small text files (such as a log of merged load ids) written
    into the snapshot before it is committed, so they become visible with it.
    """
    if isinstance(parts, DataFrame):
        parts = {"data": parts}
    spark = next(iter(parts.values())).sparkSession
    folder = f"{root}/batch_id={batch_id:012d}/attempt={uuid.uuid4().hex}"
    for name, frame in parts.items():
        frame.write.mode("errorifexists").parquet(f"{folder}/{name}")
    for name, text in (notes or {}).items():
        fs, path = _fs(spark, f"{folder}/{name}")
        stream = fs.create(path, False)
        stream.write(bytearray(text.encode("utf-8")))
        stream.close()
    fs, marker = _fs(spark, f"{folder}/{MARKER}")
    fs.create(marker, False).close()
    return folder


def read_note(spark: SparkSession, folder: str, name: str) -> str:
    """A small text file written with :func:`write_snapshot`'s `notes` ('' if absent)."""
    fs, path = _fs(spark, f"{folder}/{name}")
    if not fs.exists(path):
        return ""
    stream = fs.open(path)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def latest_snapshot(spark: SparkSession, root: str) -> tuple[str, int] | None:
    """(folder, batch id) of the newest committed snapshot under `root`, or None."""
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        return None
    batches = sorted(
        (s.getPath().getName() for s in fs.listStatus(base) if s.getPath().getName().startswith("batch_id=")),
        reverse=True,
    )
    for batch in batches:
        for attempt in fs.listStatus(_path(spark, f"{root}/{batch}")):
            folder = attempt.getPath().toString()
            if fs.exists(_path(spark, f"{folder}/{MARKER}")):
                return folder, int(batch.split("=", 1)[1])
    return None


def latest_snapshot_folder(spark: SparkSession, root: str) -> str | None:
    found = latest_snapshot(spark, root)
    return None if found is None else found[0]


def read_snapshot(spark: SparkSession, root: str, schema: T.StructType, part: str = "data") -> DataFrame:
    """One part of the table's current content (empty with `schema` before the first batch)."""
    folder = latest_snapshot_folder(spark, root)
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{part}")
