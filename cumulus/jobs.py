"""Runnable jobs: each reads the tables stored under a root folder and returns a DataFrame.

A root folder holds one Parquet dataset per table (``case_reports.parquet``,
``content_requests.parquet``, ``refresh_runs.parquet``,
``content_catalog.parquet``). Every job takes the session and that folder,
plus keyword parameters; the defaults are the sample request shown in the
README. Jobs that must write (exports, publication, quarantine tables) write
to a new folder under the session's ``spark.checkpoint.dir`` unless a target
is given, and return the rows read back.

Run one from the command line::

    python -m cumulus.jobs evolution_all_countries /data/panel --show 20
    python -m cumulus.jobs run_content /data/panel --key country_summary --country Belmora
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.functions import (
    date_text,
    increase_contrast,
    months_before,
    parse_date_argument,
    percent_rate,
    request_date,
    safe_divide,
    today_utc,
)
from cumulus.operators import rows_on_country_latest, rows_on_table_latest
from cumulus.plans import batch, forecast, history, incremental, quality, refresh, reports, revisions
from cumulus.plans import requests as calls
from cumulus.plans import contents
from cumulus.plans.contents import answer_records
from cumulus.plans.missing_answers import explain_missing_answers as explain_missing
from cumulus.session import materialize, work_folder
from cumulus.sinks import busiest_request_day, export_json, publish_daily, read_json_records, rerun_due, rerun_interrupted
from cumulus.sources import (
    load_panel,
    read_case_reports,
    read_catalog,
    read_panel,
    read_refresh_runs,
    read_requests,
    table_path,
)

SAMPLE_COUNTRY = "Arvenland"
SAMPLE_START_DATE = "2023-01-15"
SAMPLE_TODAY = "2023-03-10"
SAMPLE_COUNTRY_LIST = ("Arvenland", "Belmora", "Nyx", "Nowhereland", "Arvenland", "belmora")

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

SNAPSHOT_ROW_COLUMNS = ["country_region", "province_state", "combined_key", "date", "confirmed", "deaths"]


# --- inputs -----------------------------------------------------------------


def load_panel_job(spark: SparkSession, root: str) -> DataFrame:
    """The five panel columns of the case-report table, read with the declared schema."""
    return load_panel(spark, table_path(root, "case_reports"))


# --- one country ------------------------------------------------------------


def countries_ranking(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top `n` countries by cases, then deaths, on the table-wide latest date."""
    return reports.countries_ranking(read_panel(spark, root), n)


def country_summary(spark: SparkSession, root: str, country: str = SAMPLE_COUNTRY) -> DataFrame:
    """One country's totals and death rate on its own latest date."""
    return reports.country_summary(read_panel(spark, root), country)


def country_evolution(spark: SparkSession, root: str, country: str = SAMPLE_COUNTRY) -> DataFrame:
    """One country's month-over-month evolution."""
    return reports.country_evolution(read_panel(spark, root), country)


def countries(spark: SparkSession, root: str, today: str | _dt.date | None = SAMPLE_TODAY) -> DataFrame:
    """Countries reporting in today's calendar year or later, ascending."""
    return reports.countries(read_panel(spark, root), today)


def country_latest_date(spark: SparkSession, root: str, country: str = SAMPLE_COUNTRY) -> DataFrame:
    """One country's latest report date (always one row)."""
    return reports.country_latest_date(read_panel(spark, root), country)


def country_latest_date_total_confirmed(spark: SparkSession, root: str, country: str = SAMPLE_COUNTRY) -> DataFrame:
    """One country's latest date and cases on it (always one row)."""
    return reports.country_latest_date_total_confirmed(read_panel(spark, root), country)


def country_latest_date_total_dead(spark: SparkSession, root: str, country: str = SAMPLE_COUNTRY) -> DataFrame:
    """One country's latest date and deaths on it (always one row)."""
    return reports.country_latest_date_total_dead(read_panel(spark, root), country)


def country_latest_date_total(spark: SparkSession, root: str, country: str = SAMPLE_COUNTRY) -> DataFrame:
    """One country's latest date and both totals on it."""
    return reports.country_latest_date_total(read_panel(spark, root), country)


def country_latest_date_total_by_territory(spark: SparkSession, root: str, country: str = SAMPLE_COUNTRY) -> DataFrame:
    """Per-territory totals on one country's latest date."""
    return reports.country_latest_date_total_by_territory(read_panel(spark, root), country)


def country_territories(spark: SparkSession, root: str, country: str = SAMPLE_COUNTRY) -> DataFrame:
    """Named territories one country has ever reported."""
    return reports.country_territories(read_panel(spark, root), country)


def country_closest_date(
    spark: SparkSession, root: str, country: str = SAMPLE_COUNTRY, start_date: str = SAMPLE_START_DATE
) -> DataFrame:
    """One country's latest report date on or before `start_date`."""
    return reports.country_closest_date(read_panel(spark, root), country, start_date)


def country_closest_date_total(
    spark: SparkSession,
    root: str,
    country: str = SAMPLE_COUNTRY,
    start_date: str = SAMPLE_START_DATE,
    baseline: str = "latest",
) -> DataFrame:
    """Evolution with current totals on an as-of date (see `baseline`)."""
    return reports.country_closest_date_total(read_panel(spark, root), country, start_date, baseline)


def country_closest_date_total_as_of(
    spark: SparkSession, root: str, country: str = SAMPLE_COUNTRY, start_date: str = SAMPLE_START_DATE
) -> DataFrame:
    """Evolution of one country as it stood on an as-of date."""
    return reports.country_closest_date_total_as_of(read_panel(spark, root), country, start_date)


def country_closest_date_total_by_territory(
    spark: SparkSession, root: str, country: str = SAMPLE_COUNTRY, start_date: str = SAMPLE_START_DATE
) -> DataFrame:
    """Per-territory totals on one country's as-of date."""
    return reports.country_closest_date_total_by_territory(read_panel(spark, root), country, start_date)


def country_list_summary(
    spark: SparkSession, root: str, country_list: Sequence[str] = SAMPLE_COUNTRY_LIST
) -> DataFrame:
    """Totals of each listed country on its own latest date."""
    return reports.country_list_summary(read_panel(spark, root), country_list)


def countries_all_time(spark: SparkSession, root: str) -> DataFrame:
    """Every country text ever reported, ascending."""
    return reports.countries_all_time(read_panel(spark, root))


SAMPLE_CONTENT = {
    "key": "country_closest_date_total_by_territory",
    "country": "Lunmark",
    "start_date": "2022-12-31T08:30:00",
}


def run_content(
    spark: SparkSession,
    root: str,
    key: str | None = None,
    country: str | None = None,
    country_list: Sequence[str] | None = None,
    start_date: str | None = None,
    today: str | None = None,
) -> DataFrame:
    """Any one content of the catalog with the caller's own parameters (without any, a sample call)."""
    given = {"key": key, "country": country, "country_list": country_list, "start_date": start_date, "today": today}
    if all(value is None for value in given.values()):
        given |= SAMPLE_CONTENT
    if given["key"] is None:
        raise ValueError("a content key is required")
    return contents.run_content(read_panel(spark, root), read_catalog(spark, root), given.pop("key"), **given)


# --- every country at once --------------------------------------------------


def summary_all_countries(spark: SparkSession, root: str) -> DataFrame:
    """Every country's latest totals and death rate, in one job."""
    return reports.summary_all_countries(read_panel(spark, root))


def evolution_all_countries(spark: SparkSession, root: str) -> DataFrame:
    """Every country's month-over-month evolution, in one job."""
    return reports.evolution_all_countries(read_panel(spark, root))


def latest_date_all_countries(spark: SparkSession, root: str) -> DataFrame:
    """Every country's latest report date."""
    return reports.latest_date_all_countries(read_panel(spark, root))


def territory_totals_all_countries(spark: SparkSession, root: str) -> DataFrame:
    """Per-territory totals on each country's latest date."""
    return reports.territory_totals_all_countries(read_panel(spark, root))


def territories_all_countries(spark: SparkSession, root: str) -> DataFrame:
    """Every (country, named territory) pair ever reported."""
    return reports.territories_all_countries(read_panel(spark, root))


def period_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Totals on each country's latest date and one and two months before."""
    return reports.period_snapshot_table(read_panel(spark, root))


def latest_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Case-report rows on their own country's latest date, repeats kept."""
    rows = read_case_reports(spark, root).select(*SNAPSHOT_ROW_COLUMNS)
    return rows_on_country_latest(rows.where(F.col("country_region").isNotNull() & F.col("date").isNotNull()))


def table_latest_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Case-report rows on the table-wide latest date."""
    return rows_on_table_latest(read_case_reports(spark, root).select(*SNAPSHOT_ROW_COLUMNS))


def daily_country_totals(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes the daily country totals as a date-partitioned table and returns it read back."""
    target = target or work_folder(spark, "daily-country-totals")
    history.write_daily_country_totals(read_panel(spark, root), target)
    return spark.read.schema(incremental.DAILY_SCHEMA).parquet(target).select(*incremental.DAILY_SCHEMA.names)


def daily_territory_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per country, territory and report date."""
    return history.daily_territory_totals(read_panel(spark, root))


def daily_totals_versions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes the revision history of the daily country totals as a table and returns it read back."""
    target = target or work_folder(spark, "daily-totals-versions")
    versions = revisions.daily_totals_versions(read_case_reports(spark, root))
    versions.write.mode("errorifexists").parquet(target)
    return spark.read.schema(versions.schema).parquet(target)


def evolution_as_served(spark: SparkSession, root: str) -> DataFrame:
    """The evolution figures each logged call was given, from the reports loaded by then."""
    return revisions.evolution_as_served(read_case_reports(spark, root), read_requests(spark, root))


def evolution_history(spark: SparkSession, root: str) -> DataFrame:
    """Evolution of every country on each of its report dates."""
    return reports.evolution_history(read_panel(spark, root))


def ranking_history(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top `n` countries on every report date."""
    return history.ranking_history(read_panel(spark, root), n)


def month_end_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals on the last report date of each country and month."""
    return history.month_end_totals(read_panel(spark, root))


def daily_new_counts(spark: SparkSession, root: str) -> DataFrame:
    """Increase since each country's previous report date."""
    return history.daily_new_counts(read_panel(spark, root))


def fill_forward_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day of each country's span with its latest totals."""
    return history.fill_forward_calendar(read_panel(spark, root))


def weekly_new_counts(spark: SparkSession, root: str) -> DataFrame:
    """Totals on each country's last report of every ISO week, and the increase."""
    return history.weekly_new_counts(read_panel(spark, root))


def territory_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month evolution of every territory on its country's latest date."""
    return history.territory_evolution(read_panel(spark, root))


def downward_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Report dates where a cumulative total fell."""
    return history.downward_corrections(read_panel(spark, root))


def forecast_location_cases(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes every location's expected cases for the four weeks after the last report date, and
    returns the same forecast made four weeks earlier beside what was reported since."""
    target = target or work_folder(spark, "location-forecast")
    reports = read_case_reports(spark, root)
    last_date = F.lit(reports.agg(F.max("date")).first()[0]).cast("date")
    values = materialize(forecast.location_values(reports))
    forecast.forecast_next_weeks(values, last_date).write.mode("errorifexists").parquet(target)
    return forecast.held_back_forecast(values, last_date)


def reporting_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days each country's latest report trails the table-wide latest date."""
    return history.reporting_lag(read_panel(spark, root))


def missing_report_dates(spark: SparkSession, root: str) -> DataFrame:
    """Days inside each country's span with no report."""
    return history.missing_report_dates(read_panel(spark, root))


def stopped_territories(spark: SparkSession, root: str) -> DataFrame:
    """Territories that stopped before their country's latest date."""
    return history.stopped_territories(read_panel(spark, root))


def approx_daily_increase_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of each country's increases."""
    return history.approx_daily_increase_quantiles(read_panel(spark, root))


# --- data quality -----------------------------------------------------------


def identical_row_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of case-report rows equal in every column."""
    return quality.identical_row_groups(read_case_reports(spark, root))


def country_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Country texts differing only in case or surrounding spaces."""
    return quality.country_name_variants(read_case_reports(spark, root))


def panel_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the case-report table."""
    return quality.panel_profile(read_case_reports(spark, root))


def restated_reports(spark: SparkSession, root: str) -> DataFrame:
    """Location-days reported with differing figures."""
    return quality.restated_reports(read_case_reports(spark, root))


def late_reports(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded after a later-dated row of the same country."""
    return quality.late_reports(read_case_reports(spark, root))


def approx_distinct_locations(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct locations per country."""
    return quality.approx_distinct_locations(read_case_reports(spark, root))


def quarantine_unusable_reports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes the clean and quarantine tables under `target` and returns the quarantine rows."""
    target = target or work_folder(spark, "quarantine")
    quality.split_unusable_reports(read_case_reports(spark, root), f"{target}/clean", f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")


# --- calls to the service ---------------------------------------------------


def validate_requests(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes rejected calls with their reason under `target`; returns every call's status."""
    target = target or work_folder(spark, "rejected-requests")
    requests, catalog = read_requests(spark, root), read_catalog(spark, root)
    calls.write_rejected_requests(requests, catalog, target)
    return calls.validate_requests(requests, catalog)


def request_dataset_keys(spark: SparkSession, root: str) -> DataFrame:
    """Identity of the dataset answering each valid call."""
    return calls.request_dataset_keys(read_requests(spark, root), read_catalog(spark, root))


def explain_missing_answers(spark: SparkSession, root: str) -> DataFrame:
    """Valid calls for a country that got no figures, with the reason and the country meant."""
    return explain_missing(read_requests(spark, root), read_catalog(spark, root), read_panel(spark, root))


def replay_request_cache(spark: SparkSession, root: str) -> DataFrame:
    """Once-a-day cache hits and misses over the call log."""
    return calls.replay_request_cache(read_requests(spark, root), read_catalog(spark, root))


def daily_cache_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day: valid calls, fresh computations and rejected calls."""
    return calls.daily_cache_summary(read_requests(spark, root), read_catalog(spark, root))


def totals_as_of_batch(spark: SparkSession, root: str) -> DataFrame:
    """As-of totals for every call with a country and a valid date."""
    return batch.totals_as_of_batch(read_panel(spark, root), read_requests(spark, root))


def closest_date_batch(spark: SparkSession, root: str) -> DataFrame:
    """As-of date for every call with a country and a valid date."""
    return batch.closest_date_batch(read_panel(spark, root), read_requests(spark, root))


def as_of_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows on the as-of date of every requested (country, date), repeats kept."""
    rows = read_case_reports(spark, root).select(*SNAPSHOT_ROW_COLUMNS)
    return batch.as_of_snapshot_rows(rows, read_requests(spark, root))


def evolution_as_of_batch(spark: SparkSession, root: str) -> DataFrame:
    """As-of evolution of every logged as-of call, both baselines."""
    return batch.evolution_as_of_batch(read_panel(spark, root), read_requests(spark, root))


def territory_as_of_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per-territory as-of totals of every logged territory call."""
    return batch.territory_as_of_batch(read_panel(spark, root), read_requests(spark, root))


def country_list_summary_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every logged list-summary call answered."""
    return batch.country_list_summary_batch(read_panel(spark, root), read_requests(spark, root))


def serve_evolution_route(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publishes the route's answers as JSON records (NULL members kept) and returns them read back."""
    target = target or work_folder(spark, "evolution-route")
    answers = batch.serve_evolution_route(read_panel(spark, root), read_requests(spark, root))
    export_json(answers, target)
    return read_json_records(spark, target, EVOLUTION_SCHEMA)


def serve_countries_route(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publishes each day's country list once (one partition per day) and returns it read back."""
    target = target or work_folder(spark, "countries-route")
    lists = batch.serve_countries_route(read_panel(spark, root), read_requests(spark, root))
    lists.write.mode("errorifexists").partitionBy("request_day").parquet(target)
    return spark.read.schema("request_day date, country_region string").parquet(target).select("request_day", "country_region")


def answer_logged_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every valid logged call with the rows its content and parameters produce, one JSON
    record per row (contents that depend on the day use the call's UTC day)."""
    requests, catalog = read_requests(spark, root), read_catalog(spark, root)
    checked = calls.checked_requests(requests, catalog).where(F.col("status") == calls.STATUS_OK)
    datasets = checked.select(
        "content_key", "dataset_key", F.col("request_day").alias("run_date"), *calls.dataset_parameters(checked)
    ).dropDuplicates(["dataset_key", "run_date"])
    records = answer_records(read_panel(spark, root), datasets)
    asked = checked.select("request_id", "content_key", "dataset_key", F.col("request_day").alias("run_date"))
    # One dataset is called on many days, so its rows are matched by day as well. The few
    # rows that serve every day have no day and go to all calls of their content.
    undated = F.col("content_key").isin(*contents.SAME_EVERY_DAY)
    c, r = asked.where(~undated).alias("c"), records.where(~undated).alias("r")
    dated = c.join(r, (F.col("c.dataset_key") == F.col("r.dataset_key")) & F.col("c.run_date").eqNullSafe(F.col("r.run_date")))
    answers = dated.select("c.request_id", "c.content_key", "c.dataset_key", "c.run_date", "r.record")
    shared = F.broadcast(records.where(undated).select("dataset_key", "record"))
    return answers.unionByName(asked.where(undated).join(shared, "dataset_key"))


# --- output -----------------------------------------------------------------


def export_json_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes the all-country evolution as JSON Lines and returns the files read back."""
    target = target or work_folder(spark, "evolution-json")
    export_json(reports.evolution_all_countries(read_panel(spark, root)), target)
    return read_json_records(spark, target, EVOLUTION_SCHEMA)


SAMPLE_SQL = """
SELECT country_region, CAST(MAX(date) AS STRING) AS latest, COUNT(*) AS reports
FROM {panel}
WHERE array_contains(:countries, country_region) AND date <= :until
GROUP BY country_region
"""


def sql_query(
    spark: SparkSession,
    root: str,
    sql: str = SAMPLE_SQL,
    args: dict | None = None,
) -> DataFrame:
    """Run caller SQL over the panel, referenced as ``{panel}``, with bound parameters.

    Values are bound, never pasted into the text, so quotes in a country name
    are harmless. A list binds as an array: use ``array_contains(:name, col)``.
    """
    from cumulus.sources.sql import run_sql

    if args is None:
        args = {"countries": list(SAMPLE_COUNTRY_LIST), "until": _dt.date.fromisoformat(SAMPLE_START_DATE)}
    return run_sql(spark, sql, args, panel=read_panel(spark, root))


def publish_daily_contents(spark: SparkSession, root: str, target: str | None = None, day: _dt.date | None = None) -> DataFrame:
    """Publishes every dataset requested on `day` (by default the busiest request day)
    under `target` and returns the day's manifest."""
    requests, catalog = read_requests(spark, root), read_catalog(spark, root)
    day = day or busiest_request_day(requests, catalog)
    if day is None:
        raise ValueError("no valid calls to publish")
    target = target or work_folder(spark, "publication")
    return publish_daily(spark, read_panel(spark, root), requests, catalog, target, day)


def publish_keep_last_good(spark: SparkSession, root: str) -> DataFrame:
    """Version to serve per dataset, from the refresh log."""
    return refresh.publish_keep_last_good(read_refresh_runs(spark, root))


def resume_interrupted_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Datasets whose refresh failed or stopped, each run again for its day and stored under `target`."""
    runs, target = read_refresh_runs(spark, root), target or work_folder(spark, "publication")
    rerun_interrupted(spark, read_panel(spark, root), runs, read_catalog(spark, root), target)
    return refresh.resume_interrupted_refresh(runs)


def outdated_datasets(spark: SparkSession, root: str, queue: str | None = None) -> DataFrame:
    """Writes the datasets outdated by newer reports to a refresh queue and returns it read back."""
    queue = queue or work_folder(spark, "refresh-queue")
    outdated = refresh.outdated_datasets(read_refresh_runs(spark, root), read_case_reports(spark, root))
    outdated.write.mode("errorifexists").parquet(queue)
    return spark.read.schema(outdated.schema).parquet(queue)


def rerun_due_datasets(spark: SparkSession, root: str, target: str | None = None, day: _dt.date | None = None) -> DataFrame:
    """Runs every stale, failed or outdated dataset again for `day` (by default the last run date)
    and returns the attempts. Results and the log of attempts are kept under `target`."""
    runs, target = read_refresh_runs(spark, root), target or work_folder(spark, "publication")
    day = day or runs.agg(F.max("run_date")).first()[0] or today_utc()
    due = refresh.due_datasets(runs, read_case_reports(spark, root))
    attempts = rerun_due(spark, read_panel(spark, root), due, read_catalog(spark, root), target, day)
    return attempts.select("content_key", "country", "country_list", "start_date", "outcome", "row_count", "served_run_date")


# --- building blocks, each shown on the stored tables ------------------------


def project_derive(spark: SparkSession, root: str) -> DataFrame:
    """Every panel row with renamed and derived columns: territory, report date text and
    the row's own death rate."""
    panel = read_panel(spark, root)
    return panel.select(
        "country_region",
        F.col("province_state").alias("territory"),
        date_text(F.col("date")).alias("report_date"),
        "confirmed",
        "deaths",
        percent_rate(F.col("deaths"), F.col("confirmed")).alias("drate"),
    )


def filter_country(spark: SparkSession, root: str, country: str = SAMPLE_COUNTRY) -> DataFrame:
    """Panel rows of one country (exact, case-sensitive text)."""
    return read_panel(spark, root).where(F.col("country_region") == F.lit(country))


def filter_country_list(spark: SparkSession, root: str, country_list: Sequence[str] = SAMPLE_COUNTRY_LIST) -> DataFrame:
    """Panel rows of the listed countries; repeated items do not repeat rows."""
    items = sorted({c for c in country_list if c is not None})
    panel = read_panel(spark, root)
    return panel.where(F.col("country_region").isin(items)) if items else panel.where(F.lit(False))


def filter_has_territory(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with a named territory."""
    return read_panel(spark, root).where(F.col("province_state").isNotNull())


def filter_country_date(
    spark: SparkSession, root: str, country: str = SAMPLE_COUNTRY, day: str = SAMPLE_START_DATE
) -> DataFrame:
    """Panel rows of one country on one date."""
    when = parse_date_argument(day)
    return read_panel(spark, root).where((F.col("country_region") == F.lit(country)) & (F.col("date") == F.lit(when)))


def filter_on_or_before(spark: SparkSession, root: str, day: str = SAMPLE_START_DATE) -> DataFrame:
    """Panel rows dated on or before a date (the bound reaches the scan)."""
    return read_panel(spark, root).where(F.col("date") <= F.lit(parse_date_argument(day)))


def filter_current_year(spark: SparkSession, root: str, today: str = SAMPLE_TODAY) -> DataFrame:
    """Panel rows dated on or after 1 January of today's year, later dates included."""
    day = parse_date_argument(today)
    return read_panel(spark, root).where(F.col("date") >= F.lit(_dt.date(day.year, 1, 1)))


def agg_max_date(spark: SparkSession, root: str) -> DataFrame:
    """One row: the greatest report date of the table (NULL for an empty table)."""
    return read_panel(spark, root).agg(F.max("date").alias("max_date"))


def agg_max_date_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Greatest report date per country (NULL country is a group)."""
    return read_panel(spark, root).groupBy("country_region").agg(F.max("date").alias("max_date"))


def agg_total(spark: SparkSession, root: str) -> DataFrame:
    """One row: total cases and deaths over the table-wide latest snapshot."""
    snapshot = rows_on_table_latest(read_panel(spark, root))
    return snapshot.agg(F.sum("confirmed").alias("total_confirmed"), F.sum("deaths").alias("total_dead"))


def agg_totals_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Totals per territory (NULL is a group) over the table-wide latest snapshot."""
    snapshot = rows_on_table_latest(read_panel(spark, root))
    return snapshot.groupBy(F.col("province_state").alias("territory")).agg(
        date_text(F.max("date")).alias("latest"),
        F.sum("confirmed").alias("total_confirmed"),
        F.sum("deaths").alias("total_dead"),
    )


def agg_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals and row counts per country and report date."""
    return history.daily_country_totals(read_panel(spark, root))


def agg_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct territory values, NULL included."""
    return read_panel(spark, root).select(F.col("province_state").alias("territory")).distinct()


def sort_ascending(spark: SparkSession, root: str) -> DataFrame:
    """Distinct territory values in ascending order, NULL first."""
    return agg_distinct(spark, root).orderBy(F.asc_nulls_first("territory"))


def sort_date_territory(spark: SparkSession, root: str, country: str = SAMPLE_COUNTRY) -> DataFrame:
    """One country's daily territory totals, newest date first, then territory ascending."""
    rows = history.daily_territory_totals(read_panel(spark, root).where(F.col("country_region") == F.lit(country)))
    return rows.orderBy(F.desc("date"), F.asc_nulls_first("territory"))


def fn_safe_divide(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per case for every country and report date; NULL for a zero or NULL divisor."""
    daily = history.daily_country_totals(read_panel(spark, root))
    return daily.select("country_region", "date", safe_divide(F.col("total_dead"), F.col("total_confirmed")).alias("ratio"))


def fn_percent_rate(spark: SparkSession, root: str) -> DataFrame:
    """Death rate in percent for every country and report date."""
    daily = history.daily_country_totals(read_panel(spark, root))
    return daily.select("country_region", "date", percent_rate(F.col("total_dead"), F.col("total_confirmed")).alias("drate"))


def fn_increase_contrast(spark: SparkSession, root: str) -> DataFrame:
    """How each increase in cases compares with the one before it: (a - b) / (a + b)."""
    increases = history.daily_new_counts(read_panel(spark, root))
    before = F.lag("new_confirmed").over(Window.partitionBy("country_region").orderBy("date"))
    return increases.select(
        "country_region", "date", "new_confirmed", before.alias("previous_new_confirmed")
    ).select(
        "country_region", "date", increase_contrast(F.col("new_confirmed"), F.col("previous_new_confirmed")).alias("contrast")
    )


def fn_months_before(spark: SparkSession, root: str) -> DataFrame:
    """Every report date with the dates one and two calendar months before (clamped to month end)."""
    dates = read_panel(spark, root).where(F.col("date").isNotNull()).select("date").distinct()
    return dates.select(
        "date", months_before(F.col("date"), 1).alias("one_month_before"), months_before(F.col("date"), 2).alias("two_months_before")
    )


def fn_year_diff(spark: SparkSession, root: str, today: str = SAMPLE_TODAY) -> DataFrame:
    """Calendar-year boundaries between each country's latest report and today."""
    day = parse_date_argument(today)
    latest = read_panel(spark, root).where(F.col("country_region").isNotNull()).groupBy("country_region").agg(
        F.max("date").alias("latest_date")
    )
    return latest.select("country_region", "latest_date", (F.lit(day.year) - F.year("latest_date")).alias("years_behind"))


def fn_datetime_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Every call's start_date text with its date part, NULL when the text is not a valid date."""
    return read_requests(spark, root).select("request_id", "start_date", request_date(F.col("start_date")).alias("start_day"))


SAMPLE_LOAD_CUTOFF = _dt.datetime(2022, 6, 1, tzinfo=_dt.timezone.utc)


def incremental_refresh_daily_totals(
    spark: SparkSession, root: str, since: _dt.datetime = SAMPLE_LOAD_CUTOFF, target: str | None = None
) -> DataFrame:
    """Builds the daily totals table from rows loaded before `since`, merges the later
    rows one monthly load at a time, merges the last load again (a no-op), and
    returns the final table."""
    target = target or work_folder(spark, "daily-totals-table")
    reports = read_case_reports(spark, root)
    initial = reports.where(F.col("loaded_at") < F.lit(since))
    loads = [("initial", initial)] + incremental.monthly_loads(reports, since)
    incremental.refresh_daily_totals(spark, target, loads)
    incremental.refresh_daily_totals(spark, target, loads[-1:])
    return incremental.read_daily_table(spark, target)


def upsert_latest_summary(
    spark: SparkSession, root: str, stop_after: _dt.date | None = None, target: str | None = None
) -> DataFrame:
    """Upserts the latest summary table load day by load day: a first run stops after
    `stop_after` (by default the day before the sample cutoff), a second run resumes
    from there to the end. Returns the final table."""
    target = target or work_folder(spark, "latest-summary-table")
    reports = read_case_reports(spark, root)
    stop_after = stop_after or (SAMPLE_LOAD_CUTOFF.date() - _dt.timedelta(days=1))
    incremental.upsert_latest_summary(spark, target, reports, through=stop_after)
    incremental.upsert_latest_summary(spark, target, reports)
    return incremental.read_summary_table(spark, target)


JOBS = {
    "load_panel": load_panel_job,
    "countries_ranking": countries_ranking,
    "country_summary": country_summary,
    "country_evolution": country_evolution,
    "countries": countries,
    "country_latest_date": country_latest_date,
    "country_latest_date_total_confirmed": country_latest_date_total_confirmed,
    "country_latest_date_total_dead": country_latest_date_total_dead,
    "country_latest_date_total": country_latest_date_total,
    "country_latest_date_total_by_territory": country_latest_date_total_by_territory,
    "country_territories": country_territories,
    "country_closest_date": country_closest_date,
    "country_closest_date_total": country_closest_date_total,
    "country_closest_date_total_as_of": country_closest_date_total_as_of,
    "country_closest_date_total_by_territory": country_closest_date_total_by_territory,
    "country_list_summary": country_list_summary,
    "countries_all_time": countries_all_time,
    "summary_all_countries": summary_all_countries,
    "evolution_all_countries": evolution_all_countries,
    "latest_date_all_countries": latest_date_all_countries,
    "territory_totals_all_countries": territory_totals_all_countries,
    "territories_all_countries": territories_all_countries,
    "period_snapshots": period_snapshots,
    "latest_snapshot_rows": latest_snapshot_rows,
    "table_latest_snapshot_rows": table_latest_snapshot_rows,
    "daily_country_totals": daily_country_totals,
    "daily_territory_totals": daily_territory_totals,
    "daily_totals_versions": daily_totals_versions,
    "evolution_as_served": evolution_as_served,
    "evolution_history": evolution_history,
    "ranking_history": ranking_history,
    "month_end_totals": month_end_totals,
    "daily_new_counts": daily_new_counts,
    "fill_forward_calendar": fill_forward_calendar,
    "downward_corrections": downward_corrections,
    "weekly_new_counts": weekly_new_counts,
    "territory_evolution": territory_evolution,
    "run_content": run_content,
    "forecast_location_cases": forecast_location_cases,
    "explain_missing_answers": explain_missing_answers,
    "reporting_lag": reporting_lag,
    "missing_report_dates": missing_report_dates,
    "stopped_territories": stopped_territories,
    "approx_daily_increase_quantiles": approx_daily_increase_quantiles,
    "identical_row_groups": identical_row_groups,
    "country_name_variants": country_name_variants,
    "panel_profile": panel_profile,
    "restated_reports": restated_reports,
    "late_reports": late_reports,
    "approx_distinct_locations": approx_distinct_locations,
    "quarantine_unusable_reports": quarantine_unusable_reports,
    "validate_requests": validate_requests,
    "request_dataset_keys": request_dataset_keys,
    "replay_request_cache": replay_request_cache,
    "daily_cache_summary": daily_cache_summary,
    "totals_as_of_batch": totals_as_of_batch,
    "closest_date_batch": closest_date_batch,
    "as_of_snapshot_rows": as_of_snapshot_rows,
    "evolution_as_of_batch": evolution_as_of_batch,
    "territory_as_of_batch": territory_as_of_batch,
    "country_list_summary_batch": country_list_summary_batch,
    "serve_evolution_route": serve_evolution_route,
    "serve_countries_route": serve_countries_route,
    "answer_logged_requests": answer_logged_requests,
    "export_json": export_json_job,
    "sql_query": sql_query,
    "publish_daily_contents": publish_daily_contents,
    "publish_keep_last_good": publish_keep_last_good,
    "resume_interrupted_refresh": resume_interrupted_refresh,
    "outdated_datasets": outdated_datasets,
    "rerun_due_datasets": rerun_due_datasets,
    "incremental_refresh_daily_totals": incremental_refresh_daily_totals,
    "upsert_latest_summary": upsert_latest_summary,
    "project_derive": project_derive,
    "filter_country": filter_country,
    "filter_country_list": filter_country_list,
    "filter_has_territory": filter_has_territory,
    "filter_country_date": filter_country_date,
    "filter_on_or_before": filter_on_or_before,
    "filter_current_year": filter_current_year,
    "agg_max_date": agg_max_date,
    "agg_max_date_by_country": agg_max_date_by_country,
    "agg_total": agg_total,
    "agg_totals_by_key": agg_totals_by_key,
    "agg_daily_totals": agg_daily_totals,
    "agg_distinct": agg_distinct,
    "sort_ascending": sort_ascending,
    "sort_date_territory": sort_date_territory,
    "fn_safe_divide": fn_safe_divide,
    "fn_percent_rate": fn_percent_rate,
    "fn_increase_contrast": fn_increase_contrast,
    "fn_months_before": fn_months_before,
    "fn_year_diff": fn_year_diff,
    "fn_datetime_to_date": fn_datetime_to_date,
    "scan_panel": load_panel_job,
    "join_latest_snapshot": table_latest_snapshot_rows,
    "join_latest_per_country": latest_snapshot_rows,
    "join_period_snapshots": period_snapshots,
    "join_as_of": as_of_snapshot_rows,
    "top_k": countries_ranking,
    "fn_period_increase": daily_new_counts,
    "fn_day_diff": reporting_lag,
    "fn_date_to_string": latest_date_all_countries,
    "publish_daily": publish_daily_contents,
}


#: Parameters that the command line can pass to a job.
PARAMETERS = ("key", "country", "country_list", "start_date", "today", "baseline", "n")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one cumulus job over the tables under a folder.")
    parser.add_argument("--list", action="store_true", help="list the jobs with what each does, and exit")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet to this new folder instead of printing")
    asked = parser.add_argument_group("parameters", "for the jobs that take them; --list names them")
    asked.add_argument("--key", help="content to run")
    asked.add_argument("--country", help="exact text of a country")
    asked.add_argument("--country-list", nargs="*", metavar="COUNTRY", help="any number of countries")
    asked.add_argument("--start-date", help="YYYY-MM-DD, optionally with a time")
    asked.add_argument("--today", help="YYYY-MM-DD")
    asked.add_argument("--baseline", choices=reports.BASELINES, help="where the comparison months are counted from")
    asked.add_argument("--n", type=int, help="rows of a ranking")
    options = parser.parse_args(argv)
    if options.list:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            taken = [p.replace("_", "-") for p in inspect.signature(JOBS[name]).parameters if p in PARAMETERS]
            print(f"{name:42s} {doc[0] if doc else ''}{' [--' + ', --'.join(taken) + ']' if taken else ''}")
        return
    if not options.job or not options.root:
        parser.error("a job and a root folder are required")
    given = {name: getattr(options, name) for name in PARAMETERS if getattr(options, name) is not None}
    unknown = sorted(set(given) - set(inspect.signature(JOBS[options.job]).parameters))
    if unknown:
        parser.error(f"{options.job} does not take {', '.join(unknown)}")
    from cumulus.session import build_session

    spark = build_session()
    result = JOBS[options.job](spark, options.root, **given)
    if options.output:
        result.write.mode("errorifexists").parquet(options.output)
    else:
        result.show(options.show, truncate=False)


if __name__ == "__main__":
    main()
