"""Caller SQL over DataFrames with bound parameter values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, sql: str, args: Mapping[str, object] | None = None, **frames: DataFrame) -> DataFrame:
    """Run `sql` with named parameters bound from `args` (``:name`` in the text).

    DataFrames passed as keywords are referenced in the text as ``{name}``, so
    no temporary view is registered in the session. Values are bound by Spark,
    never pasted into the text; Python lists bind as arrays.
    """
    return spark.sql(sql, args=dict(args or {}), **frames)
