"""Incremental maintenance of derived tables as new case reports are loaded.

Two jobs keep tables current without recomputing from the whole panel:

* :func:`merge_load` folds one load of new rows into a per-(country, date)
  totals table and records the load's id in the same snapshot, so merging the
  same load again changes nothing.
* :func:`upsert_latest_summary` keeps a country-keyed table of latest totals.
  It replays every pending load day in load order, computing the table as it
  stands after each day in one set-at-a-time job, upserts the countries each
  day touched, and records the last completed day, so a stopped run resumes
  from there.

Both keep their state as snapshots (see :mod:`cumulus.sinks.snapshots`); the
state is per (country, date), bounded by the calendar rather than the data.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.functions import date_text, percent_rate, utc_date
from cumulus.operators import COUNTRY, DATE, daily_totals
from cumulus.sinks.snapshots import latest_snapshot, read_note, read_snapshot, write_snapshot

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
UPSERTS_SCHEMA = T.StructType([T.StructField("load_day", T.DateType())] + list(SUMMARY_SCHEMA.fields))


def add_totals(left: Column, right: Column) -> Column:
    """Sum of two partial sums that are NULL when nothing was added."""
    return F.when(left.isNull() & right.isNull(), F.lit(None).cast("long")).otherwise(
        F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
    )


def merge_totals(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Per-(country, date) totals of `current` and `delta` combined: keys in both are
    updated, keys in one are kept or inserted."""
    a, b = current.alias("a"), delta.alias("b")
    joined = a.join(b, [COUNTRY, DATE], "full_outer")
    return joined.select(
        COUNTRY,
        DATE,
        add_totals(F.col("a.total_confirmed"), F.col("b.total_confirmed")).alias("total_confirmed"),
        add_totals(F.col("a.total_dead"), F.col("b.total_dead")).alias("total_dead"),
        (F.coalesce(F.col("a.reports"), F.lit(0)) + F.coalesce(F.col("b.reports"), F.lit(0))).alias("reports"),
    )


def read_daily_table(spark: SparkSession, table: str) -> DataFrame:
    """Current content of an incrementally maintained daily totals table."""
    return read_snapshot(spark, table, DAILY_SCHEMA)


LOAD_LOG = "_LOADS"


def merged_loads(spark: SparkSession, table: str) -> list[str]:
    """Ids of the loads already merged into the daily totals table, oldest first."""
    current = latest_snapshot(spark, table)
    if current is None:
        return []
    return [line for line in read_note(spark, current[0], LOAD_LOG).splitlines() if line]


def merge_load(spark: SparkSession, table: str, rows: DataFrame, load_id: str) -> bool:
    """Merge the panel rows of one load into the daily totals table at `table`.

    Returns False, changing nothing, when `load_id` was merged before. The new
    totals and the updated load log are committed together in one snapshot;
    the log is a small text file, so checking it needs no Spark job.
    """
    if "\n" in load_id or not load_id:
        raise ValueError("a load id is one non-empty line of text")
    current = latest_snapshot(spark, table)
    loads = merged_loads(spark, table)
    if load_id in loads:
        return False
    state = read_daily_table(spark, table)
    merged = merge_totals(state, daily_totals(rows).select(COUNTRY, DATE, "total_confirmed", "total_dead", "reports"))
    batch = 0 if current is None else current[1] + 1
    write_snapshot({"data": merged}, table, batch, notes={LOAD_LOG: "\n".join(loads + [load_id]) + "\n"})
    return True


def refresh_daily_totals(spark: SparkSession, table: str, loads: Iterable[tuple[str, DataFrame]]) -> list[str]:
    """Merge each (load_id, rows) in order; returns the ids actually merged."""
    return [load_id for load_id, rows in loads if merge_load(spark, table, rows, load_id)]


def _utc_midnight(day: _dt.date) -> _dt.datetime:
    return _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)


def loaded_between(reports: DataFrame, start: _dt.datetime | None, end: _dt.datetime | None) -> DataFrame:
    """Rows with `start` <= loaded_at < `end` (either bound may be open).

    Plain comparisons on the column reach the Parquet scan, so when files are
    written in load order whole row groups outside the range are skipped.
    """
    if start is not None:
        reports = reports.where(F.col("loaded_at") >= F.lit(start))
    if end is not None:
        reports = reports.where(F.col("loaded_at") < F.lit(end))
    return reports


def monthly_loads(reports: DataFrame, since: _dt.datetime) -> list[tuple[str, DataFrame]]:
    """Rows loaded at or after `since`, as one load per UTC month of loaded_at, oldest first."""
    later = loaded_between(reports, since, None)
    months = sorted(
        r["m"] for r in later.select(F.trunc(utc_date(F.col("loaded_at")), "month").alias("m")).distinct().collect()
    )
    loads = []
    for month in months:
        following = _dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
        start = max(since, _utc_midnight(month))
        loads.append((f"loaded-{month:%Y-%m}", loaded_between(reports, start, _utc_midnight(following))))
    return loads


# ---------------------------------------------------------------------------
# Latest summary, upserted day by day


PROGRESS = "_LAST_LOAD_DAY"


def _progress(spark: SparkSession, table: str) -> _dt.date | None:
    current = latest_snapshot(spark, table)
    if current is None:
        return None
    text = read_note(spark, current[0], PROGRESS).strip()
    return _dt.date.fromisoformat(text) if text else None


def read_summary_table(spark: SparkSession, table: str) -> DataFrame:
    """Current content of the country-keyed latest summary table."""
    return read_snapshot(spark, table, SUMMARY_SCHEMA, part="summary")


def read_upserts(spark: SparkSession, table: str) -> DataFrame:
    """Every upsert applied so far: load day, country and the row written for it."""
    return read_snapshot(spark, table, UPSERTS_SCHEMA, part="upserts")


def day_by_day_upserts(state: DataFrame, pending: DataFrame) -> DataFrame:
    """The row each touched country gets after each pending load day.

    `state` holds per-(country, date) totals before the pending days;
    `pending` holds panel rows with a `load_day`. For a country touched on
    load day t, its latest date is the greatest date among the state and the
    rows loaded up to t (a late row for an older date leaves it unchanged),
    and its totals are the state's plus every pending row on that date
    loaded up to t. All days are computed at once with windows over
    (country) and (country, date) ordered by load day, tables bounded by the
    calendar, instead of one job per day.
    """
    deltas = (
        pending.where(F.col(COUNTRY).isNotNull() & F.col(DATE).isNotNull())
        .groupBy(COUNTRY, DATE, "load_day")
        .agg(F.sum("confirmed").alias("dc"), F.sum("deaths").alias("dd"))
    )
    by_date = Window.partitionBy(COUNTRY, DATE).orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
    running = deltas.select(
        COUNTRY,
        DATE,
        "load_day",
        F.sum("dc").over(by_date).alias("cc"),
        F.sum("dd").over(by_date).alias("cd"),
    )
    state_latest = state.groupBy(COUNTRY).agg(F.max(DATE).alias("_state_latest"))
    touched = deltas.groupBy(COUNTRY, "load_day").agg(F.max(DATE).alias("_day_latest"))
    by_day = Window.partitionBy(COUNTRY).orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
    latest = (
        touched.join(state_latest, COUNTRY, "left")
        .withColumn("_new_latest", F.max("_day_latest").over(by_day))
        .select(COUNTRY, "load_day", F.greatest("_new_latest", "_state_latest").alias(DATE))
    )
    # As-of lookup of the running sums on (country, latest date) at each touched day:
    # sums sort before lookups on the same day, so a lookup sees that day's rows.
    events = running.select(
        COUNTRY, DATE, "load_day", "cc", "cd", F.lit(0).alias("_side")
    ).unionByName(
        latest.select(
            COUNTRY, DATE, "load_day",
            F.lit(None).cast("long").alias("cc"), F.lit(None).cast("long").alias("cd"), F.lit(1).alias("_side"),
        )
    )
    seen = Window.partitionBy(COUNTRY, DATE).orderBy("load_day", "_side").rowsBetween(Window.unboundedPreceding, 0)
    looked_up = (
        events.withColumn("_cc", F.last("cc", ignorenulls=True).over(seen))
        .withColumn("_cd", F.last("cd", ignorenulls=True).over(seen))
        .where(F.col("_side") == 1)
        .select(COUNTRY, DATE, "load_day", "_cc", "_cd")
    )
    totals = looked_up.join(
        state.select(COUNTRY, DATE, F.col("total_confirmed").alias("_sc"), F.col("total_dead").alias("_sd")),
        [COUNTRY, DATE],
        "left",
    )
    confirmed = add_totals(F.col("_sc"), F.col("_cc"))
    dead = add_totals(F.col("_sd"), F.col("_cd"))
    return totals.select(
        "load_day",
        COUNTRY,
        date_text(F.col(DATE)).alias("latest"),
        confirmed.alias("total_confirmed"),
        dead.alias("total_dead"),
        percent_rate(dead, confirmed).alias("drate"),
    )


def _pending(spark: SparkSession, table: str, reports: DataFrame, through: _dt.date | None) -> DataFrame:
    """Reports of the load days after the last completed one, with their ``load_day``."""
    done = _progress(spark, table)
    start = None if done is None else _utc_midnight(done + _dt.timedelta(days=1))
    end = None if through is None else _utc_midnight(through + _dt.timedelta(days=1))
    return loaded_between(reports, start, end).withColumn("load_day", utc_date(F.col("loaded_at")))


def upsert_latest_summary(
    spark: SparkSession, table: str, reports: DataFrame, through: _dt.date | None = None, days_per_commit: int = 365
) -> _dt.date | None:
    """Process every load day after the last completed one (up to `through`), oldest
    first, upserting each day's touched countries into the summary table.

    `reports` holds the panel columns and loaded_at. After every
    `days_per_commit` load days the daily state, the summary table, the upsert
    log and the last completed day are committed together, so a stop leaves the
    last complete state and the next run resumes after its last day. Returns
    the last completed load day.
    """
    days = _pending(spark, table, reports, through).where("load_day is not null").select("load_day").distinct()
    days = sorted(row.load_day for row in days.collect())
    for day in days[days_per_commit - 1:-1:days_per_commit]:
        _upsert_through(spark, table, reports, day)
    return _upsert_through(spark, table, reports, through)


def _upsert_through(spark: SparkSession, table: str, reports: DataFrame, through: _dt.date | None) -> _dt.date | None:
    """Upsert all pending load days up to `through` and commit once."""
    current = latest_snapshot(spark, table)
    rows = _pending(spark, table, reports, through)
    last = rows.select(F.max("load_day")).first()[0]
    if last is None:
        return _progress(spark, table)
    state = read_snapshot(spark, table, DAILY_SCHEMA, part="daily")
    upserts = day_by_day_upserts(state, rows)
    final = Window.partitionBy(COUNTRY).orderBy(F.desc("load_day"))
    newest = upserts.withColumn("_k", F.row_number().over(final)).where(F.col("_k") == 1).drop("_k", "load_day")
    summary = read_summary_table(spark, table)
    summary = summary.join(newest.select(COUNTRY), COUNTRY, "left_anti").unionByName(newest)
    daily = merge_totals(state, daily_totals(rows).select(COUNTRY, DATE, "total_confirmed", "total_dead", "reports"))
    log = read_upserts(spark, table).unionByName(upserts)
    batch = 0 if current is None else current[1] + 1
    write_snapshot({"daily": daily, "summary": summary, "upserts": log}, table, batch, notes={PROGRESS: last.isoformat()})
    return last
