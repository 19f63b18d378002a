"""JSON Lines export with NULL members kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def export_json(frame: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write `frame` as JSON Lines under `path`: one object per row, one member per
    column, NULL values written as null rather than dropped, dates as
    'yyyy-MM-dd' text. Each task writes its own file; nothing is gathered."""
    (
        frame.write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines written by :func:`export_json` with an explicit schema (no inference)."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
