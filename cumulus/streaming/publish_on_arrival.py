"""Republish the datasets a new batch of case reports affects, as soon as it arrives.

Every content is a function of the per-(country, territory, date) sums of the
panel, so the stream keeps exactly those sums as streaming state (update
mode: each micro-batch emits only the groups it changed, with their full
sums). ``foreachBatch`` folds the changed groups into a snapshot of all sums,
finds the countries that received rows, and republishes the datasets that
depend on them: those naming such a country, those whose list includes one,
and the contents over all countries. Publication writes new versions and
records them only after their data is written (see :mod:`cumulus.sinks.publish`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cumulus.functions import today_utc
from cumulus.operators import COUNTRY, DATE, TERRITORY
from cumulus.sinks.publish import publish_datasets
from cumulus.sinks.snapshots import latest_snapshot, read_snapshot, write_snapshot

KEYS = [COUNTRY, TERRITORY, DATE]
SUMS_SCHEMA = T.StructType(
    [
        T.StructField(COUNTRY, T.StringType()),
        T.StructField(TERRITORY, T.StringType()),
        T.StructField(DATE, T.DateType()),
        T.StructField("confirmed", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("reports", T.LongType()),
    ]
)


def streaming_territory_sums(reports: DataFrame) -> DataFrame:
    """Running sums per (country, territory, date) of a report stream; NULL keys are groups."""
    return reports.groupBy(*KEYS).agg(
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
        F.count(F.lit(1)).alias("reports"),
    )


def fold_changes(state: DataFrame, changed: DataFrame) -> DataFrame:
    """Replace the groups of `state` that `changed` carries (NULL-safe keys), add new ones."""
    on = [state[k].eqNullSafe(changed[k]) for k in KEYS]
    return state.join(changed, on, "left_anti").unionByName(changed.select(*state.columns))


def affected_datasets(datasets: DataFrame, countries: DataFrame) -> DataFrame:
    """Datasets depending on any of `countries`: by country, by list item, or over all."""
    names = countries.select(F.col(COUNTRY).alias("_c")).distinct()
    by_country = datasets.join(names, datasets["country"] == names["_c"], "left_semi")
    listed = datasets.where(F.col("country_list").isNotNull()).select(
        "dataset_key", F.explode("country_list").alias("_c")
    )
    by_list = datasets.join(listed.join(names, "_c", "left_semi").select("dataset_key").distinct(), "dataset_key", "left_semi")
    everywhere = datasets.where(F.col("country").isNull() & F.col("country_list").isNull())
    return by_country.unionByName(by_list).unionByName(everywhere).dropDuplicates(["dataset_key"])


def start_publish_on_arrival(
    reports: DataFrame,
    datasets: DataFrame,
    root: str,
    state_table: str,
    checkpoint: str,
    run_date: _dt.date | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the `datasets` published under `root` current while `reports` arrive.

    `datasets` lists dataset_key, content_key, title and canonical parameters
    (as :func:`cumulus.sinks.publish.requested_datasets` gives). Each
    republication is for `run_date` (default: the UTC day it runs).
    """
    spark = reports.sparkSession
    wanted = datasets.select("content_key", "dataset_key", "title", "country", "country_list", "start_date")

    def publish(changed: DataFrame, batch_id: int) -> None:
        done = latest_snapshot(spark, state_table)
        if done is None or done[1] < batch_id:
            # A retried batch finds its sums already folded and only publishes again.
            state = read_snapshot(spark, state_table, SUMS_SCHEMA)
            write_snapshot(fold_changes(state, changed), state_table, batch_id)
        panel = read_snapshot(spark, state_table, SUMS_SCHEMA).select(*KEYS, "confirmed", "deaths")
        day = run_date or today_utc()
        touched = affected_datasets(wanted, changed.where(F.col(COUNTRY).isNotNull()))
        publish_datasets(spark, panel, touched.withColumn("run_date", F.lit(day)), root, republish=True)

    writer = (
        streaming_territory_sums(reports)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .queryName("publish_on_arrival")
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_state(spark: SparkSession, state_table: str) -> DataFrame:
    """The per-(country, territory, date) sums the stream has folded so far."""
    return read_snapshot(spark, state_table, SUMS_SCHEMA)
