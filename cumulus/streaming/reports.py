"""Keep daily totals, latest summaries and evolution current as case reports arrive.

Case reports land as Parquet files in a folder, in load order. One streaming
aggregation keeps per-(country, date) sums and row counts as state; Spark's
checkpoint (source offsets plus state store) makes a restart resume exactly
where it stopped, so no row is counted twice and late rows, however late,
update their day. No watermark is set on purpose: a row may arrive months
after its date and must still count. The state holds one entry per
(country, date), a number bounded by the calendar, not by the data volume.

Each micro-batch hands the complete state to ``foreachBatch``, which derives
the keyed result with the same batch functions the reports use and writes it
as a new snapshot (see :mod:`cumulus.sinks.snapshots`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cumulus.operators import COUNTRY, DATE
from cumulus.plans.reports import evolution_from_daily, summary_from_daily
from cumulus.sinks.snapshots import read_snapshot, write_snapshot
from cumulus.sources import CASE_REPORTS_SCHEMA

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("country_region", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("total_confirmed", T.LongType()),
        T.StructField("total_dead", T.LongType()),
        T.StructField("reports", T.LongType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("country_region", T.StringType()),
        T.StructField("latest", T.StringType()),
        T.StructField("total_confirmed", T.LongType()),
        T.StructField("total_dead", T.LongType()),
        T.StructField("drate", T.DoubleType()),
    ]
)

EVOLUTION_SCHEMA = T.StructType(
    [
        T.StructField("country_region", T.StringType()),
        T.StructField("latest_date", T.StringType()),
        T.StructField("total_confirmed", T.LongType()),
        T.StructField("total_dead", T.LongType()),
        T.StructField("drate", T.DoubleType()),
        T.StructField("inc_m_confirmed", T.LongType()),
        T.StructField("inc_m_dead", T.LongType()),
        T.StructField("rate_inc_c_m2", T.DoubleType()),
        T.StructField("rate_inc_d_m2", T.DoubleType()),
    ]
)


def read_report_stream(spark: SparkSession, landing: str, files_per_trigger: int = 8) -> DataFrame:
    """Case-report files landing in `landing`, read as a stream in arrival order."""
    return (
        spark.readStream.schema(CASE_REPORTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def streaming_daily_totals(reports: DataFrame) -> DataFrame:
    """Running per-(country, date) totals of a report stream (streaming aggregation)."""
    return (
        reports.where(F.col(COUNTRY).isNotNull() & F.col(DATE).isNotNull())
        .groupBy(COUNTRY, DATE)
        .agg(
            F.sum("confirmed").alias("total_confirmed"),
            F.sum("deaths").alias("total_dead"),
            F.count(F.lit(1)).alias("reports"),
        )
    )


def _start(
    reports: DataFrame,
    derive: Callable[[DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    available_now: bool,
    name: str,
) -> StreamingQuery:
    def publish(state: DataFrame, batch_id: int) -> None:
        write_snapshot(derive(state), table, batch_id)

    writer = (
        streaming_daily_totals(reports)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_daily_country_totals(
    reports: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the per-(country, date) totals table at `table` from a report stream."""
    return _start(reports, lambda state: state, table, checkpoint, available_now, "daily_country_totals")


def start_latest_totals(reports: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain each country's latest totals and death rate at `table` from a report stream."""
    return _start(reports, summary_from_daily, table, checkpoint, available_now, "latest_totals")


def start_evolution(reports: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain each country's month-over-month evolution at `table` from a report stream.

    A late row for an old date changes that day's totals in the state, so a
    comparison month that moves is reflected in the next snapshot.
    """
    return _start(reports, evolution_from_daily, table, checkpoint, available_now, "evolution")


def read_daily_country_totals(spark: SparkSession, table: str) -> DataFrame:
    return read_snapshot(spark, table, DAILY_SCHEMA)


def read_latest_totals(spark: SparkSession, table: str) -> DataFrame:
    return read_snapshot(spark, table, SUMMARY_SCHEMA)


def read_evolution(spark: SparkSession, table: str) -> DataFrame:
    return read_snapshot(spark, table, EVOLUTION_SCHEMA)
