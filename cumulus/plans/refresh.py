"""The refresh-attempt log: which version to serve and what still needs a run.

Each record is one attempt to (re)compute a dataset for a day. A record can
arrive twice; copies share their `run_id` and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions import utc_date
from cumulus.operators.joins import join_reduced
from cumulus.plans.requests import STATUS_OK, dataset_identity, dataset_parameters, validation_status, with_catalog

IDENTITY = ["content_key", "country", "country_list", "start_date"]


def _attempts(runs: DataFrame) -> DataFrame:
    """Attempts with duplicate records removed and the list parameter in canonical form
    (sorted distinct items; NULL stays NULL)."""
    return runs.dropDuplicates(["run_id"]).withColumn(
        "country_list", F.array_sort(F.array_distinct(F.col("country_list")))
    )


def _failed_or_unfinished() -> Column:
    return F.col("outcome").isNull() | (F.col("outcome") == "failed")


def publish_keep_last_good(runs: DataFrame) -> DataFrame:
    """For every dataset, the version to serve: its newest successful attempt (by start
    time, then run id) up to the last run date, even when that day's refresh
    failed; `fresh` tells whether that version is from the last run date."""
    return _served(runs).drop("computed_at")


def _served(runs: DataFrame) -> DataFrame:
    """The version to serve per dataset, with `computed_at`, when its attempt started.

    The newest success is a maximum over (started_at, run_id, ...) structs,
    combined map-side, so one busy dataset is never gathered in one task.
    """
    attempts = _attempts(runs)
    last_day = attempts.select(F.max("run_date")).scalar()
    succeeded = F.col("outcome") == "succeeded"
    newest = F.max(
        F.when(succeeded, F.struct("started_at", "run_id", "version", "run_date"))
    ).alias("_served")
    served = attempts.where(F.col("run_date") <= last_day).groupBy(*IDENTITY).agg(newest)
    return served.select(
        *IDENTITY,
        F.col("_served.version").alias("served_version"),
        F.col("_served.run_date").alias("served_run_date"),
        F.coalesce(F.col("_served.run_date") == last_day, F.lit(False)).alias("fresh"),
        F.col("_served.started_at").alias("computed_at"),
    )


EVERY_ROW = "*"


def _scope(country: Column) -> Column:
    """Text key for the rows of one country; cannot equal EVERY_ROW."""
    return F.concat(F.lit("="), country)


def reports_loaded_after(reports: DataFrame, moments: DataFrame) -> DataFrame:
    """For distinct (scope, computed_at) pairs, `new_reports`: how many rows of the scope
    were loaded after that moment. Pairs without any are absent.

    A scope is one country's rows or EVERY_ROW. Rows are counted per country and load
    day, and summed over later days by a running window bounded by the calendar. Only
    rows loaded on the very day of a moment are compared with it in time, again by a
    running count, so moments and rows are never paired.
    """
    moments = moments.select("scope", "computed_at", utc_date(F.col("computed_at")).alias("day")).distinct()
    rows = reports.select(F.col("country_region"), "loaded_at", utc_date(F.col("loaded_at")).alias("day"))

    def with_scopes(frame: DataFrame) -> DataFrame:
        scopes = F.array_compact(F.array(_scope(F.col("country_region")), F.lit(EVERY_ROW)))
        return frame.withColumn("scope", F.explode(scopes)).drop("country_region")

    def running(counts: DataFrame, at: str, keys: list[str]) -> DataFrame:
        """Rows of `counts` strictly after each moment, going back in time."""
        backwards = Window.partitionBy(*keys).orderBy(F.desc(at), "loaded").rowsBetween(Window.unboundedPreceding, 0)
        events = moments.withColumn("loaded", F.lit(0)).unionByName(counts.withColumn("loaded", F.lit(1)), allowMissingColumns=True)
        counted = events.withColumn("later", F.sum("n").over(backwards))
        return counted.where((F.col("loaded") == 0) & F.col("later").isNotNull()).select("scope", "computed_at", "later")

    per_day = with_scopes(rows.groupBy("country_region", "day").agg(F.count(F.lit(1)).alias("n")))
    later_days = running(per_day.groupBy("scope", "day").agg(F.sum("n").alias("n")), "day", ["scope"])
    that_day = join_reduced(with_scopes(rows), moments.select("scope", "day").distinct(), ["scope", "day"], "left_semi")
    times = that_day.groupBy("scope", "day", F.col("loaded_at").alias("computed_at")).agg(F.count(F.lit(1)).alias("n"))
    later_that_day = running(times, "computed_at", ["scope", "day"])
    return later_days.unionByName(later_that_day).groupBy("scope", "computed_at").agg(F.sum("later").alias("new_reports"))


def outdated_datasets(runs: DataFrame, reports: DataFrame) -> DataFrame:
    """Stored datasets with reports loaded since the attempt that gave their served version.

    A dataset covers the rows of its country, of the countries it lists, or of both at
    once if both are given; without either it covers every row.
    """
    stored = _served(runs).where(F.col("served_version").isNotNull())
    country, items = F.col("country"), F.array_compact("country_list")
    scopes = (
        F.when(country.isNull() & F.col("country_list").isNull(), F.array(F.lit(EVERY_ROW)))
        .when(F.col("country_list").isNull(), F.array(_scope(country)))
        .when(country.isNull(), F.transform(items, _scope))
        .otherwise(F.transform(F.filter(items, lambda item: item == country), _scope))
    )
    covered = stored.withColumn("scope", F.explode(scopes))
    new = reports_loaded_after(reports, covered)
    kept = [*IDENTITY, "served_version", "computed_at"]
    return covered.join(new, ["scope", "computed_at"]).groupBy(*kept).agg(F.sum("new_reports").alias("new_reports"))


def dataset_text_key(frame: DataFrame) -> Column:
    """One text for a dataset of the refresh log, with all parameters as logged."""
    return F.sha2(F.to_json(F.struct(*[frame[c] for c in IDENTITY]), {"ignoreNullFields": "false"}), 256)


def due_datasets(runs: DataFrame, reports: DataFrame) -> DataFrame:
    """Datasets to run again: never succeeded, not refreshed on the last run date, or
    outdated by newer reports; with the run date of the version they still serve."""
    served, outdated = publish_keep_last_good(runs), outdated_datasets(runs, reports)
    served = served.withColumn("dataset", dataset_text_key(served))
    newer = outdated.select(dataset_text_key(outdated).alias("dataset"), F.lit(True).alias("outdated"))
    due = served.join(newer, "dataset", "left").where(~F.col("fresh") | F.col("outdated"))
    return due.select("dataset", *IDENTITY, "served_run_date")


def resume_interrupted_refresh(runs: DataFrame) -> DataFrame:
    """Per run date, the datasets whose attempts that day include a failure or a stop
    and no success: exactly what a rerun must compute."""
    attempts = _attempts(runs)
    per_day = attempts.groupBy("run_date", *IDENTITY).agg(
        F.count_distinct("run_id").alias("attempts"),
        F.max("started_at").alias("last_started_at"),
        F.coalesce(F.bool_or(F.col("outcome") == "succeeded"), F.lit(False)).alias("_ok"),
        F.coalesce(F.bool_or(_failed_or_unfinished()), F.lit(False)).alias("_bad"),
    )
    return per_day.where(~F.col("_ok") & F.col("_bad")).select(
        "run_date", *IDENTITY, "attempts", "last_started_at"
    )


def runnable_datasets(listed: DataFrame, catalog: DataFrame) -> DataFrame:
    """The valid ones of logged datasets, in the form publication takes: content key,
    identity, title, canonical parameters and the columns of `listed` beyond them."""
    checked = with_catalog(listed, catalog)
    valid = checked.where(validation_status(checked) == STATUS_OK)
    others = [c for c in listed.columns if c not in IDENTITY]
    return valid.select("content_key", dataset_identity(valid).alias("dataset_key"), "title", *dataset_parameters(valid), *others)


def interrupted_datasets(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """The datasets :func:`resume_interrupted_refresh` lists, in the form publication takes."""
    return runnable_datasets(resume_interrupted_refresh(runs), catalog).drop("attempts", "last_started_at")
