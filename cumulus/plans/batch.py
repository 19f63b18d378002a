"""Set-at-a-time answers to logged calls.

The service answers one parameter set per call. Here every logged call of a
kind is answered in one job: the distinct (country, date) pairs are resolved
once, and the answers are joined back to the calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions import date_text, percent_rate, utc_date
from cumulus.operators import COUNTRY, DATE, TERRITORY, as_of_dates, compact_panel, daily_totals
from cumulus.operators.joins import join_reduced
from cumulus.plans.contents import countries_by_day, evolution_as_of_frames, territory_as_of_frames
from cumulus.plans.reports import BASELINES, evolution_all_countries, summary_all_countries
from cumulus.plans.requests import dated_requests
from cumulus.session import materialize


def _resolved(daily: DataFrame, calls: DataFrame) -> DataFrame:
    """Distinct (country, as_of) pairs of `calls` with `found_date`, the as-of report date."""
    pairs = calls.select(COUNTRY, "as_of")
    return as_of_dates(daily, pairs, at="as_of", found="found_date")


def closest_date_batch(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """For every call with a country and a valid date: the country's latest report date
    on or before it, NULL when there is none."""
    calls = dated_requests(requests)
    resolved = _resolved(daily_totals(panel), calls)
    return join_reduced(calls, resolved, [COUNTRY, "as_of"], "left").select(
        "request_id",
        F.col(COUNTRY).alias("country"),
        F.col("as_of").alias("start_date"),
        date_text(F.col("found_date")).alias("closest_available_date"),
    )


def totals_as_of_batch(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """For every call with a country and a valid date: totals and death rate on the
    country's latest report on or before the date; one row per call, NULLs when
    nothing matches."""
    calls = dated_requests(requests)
    daily = materialize(daily_totals(panel))
    resolved = _resolved(daily, calls)
    totals = resolved.join(
        daily.select(COUNTRY, F.col(DATE).alias("found_date"), "total_confirmed", "total_dead"),
        [COUNTRY, "found_date"],
        "left",
    )
    return join_reduced(calls, totals, [COUNTRY, "as_of"], "left").select(
        "request_id",
        F.col(COUNTRY).alias("country"),
        F.col("as_of").alias("start_date"),
        date_text(F.col("found_date")).alias("latest_date"),
        "total_confirmed",
        "total_dead",
        percent_rate(F.col("total_dead"), F.col("total_confirmed")).alias("drate"),
    )


def as_of_snapshot_rows(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """For every distinct requested (country, date): the country's rows on its latest
    report on or before the date, each occurrence kept."""
    calls = dated_requests(requests)
    resolved = _resolved(reports, calls).where(F.col("found_date").isNotNull())
    rows = reports.where(F.col(COUNTRY).isNotNull() & F.col(DATE).isNotNull()).select(
        COUNTRY, TERRITORY, "combined_key", DATE, "confirmed", "deaths"
    )
    matched = join_reduced(rows, resolved.withColumnRenamed("found_date", DATE), [COUNTRY, DATE])
    return matched.select(
        F.col(COUNTRY).alias("country"),
        "as_of",
        TERRITORY,
        "combined_key",
        DATE,
        "confirmed",
        "deaths",
    )


def evolution_as_of_batch(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """As-of evolution for every logged as-of evolution call, under both baselines.

    For each call and baseline: current totals on the as-of date A, comparison
    months counted back from the country's latest date ('latest') or from A
    ('as_of'). No row where a comparison date has no rows.
    """
    calls = dated_requests(requests).where(F.col("content_key") == "country_closest_date_total")
    figures = evolution_as_of_frames(materialize(daily_totals(panel)), calls, BASELINES)
    asked = calls.select("request_id", COUNTRY, "as_of")
    return join_reduced(asked, figures, [COUNTRY, "as_of"]).select(
        "request_id",
        "baseline",
        COUNTRY,
        "latest_date",
        "total_confirmed",
        "total_dead",
        "drate",
        "inc_m_confirmed",
        "inc_m_dead",
        "rate_inc_c_m2",
        "rate_inc_d_m2",
    )


def territory_as_of_batch(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """Per-territory as-of totals for every logged territory as-of call."""
    calls = dated_requests(requests).where(F.col("content_key") == "country_closest_date_total_by_territory")
    rows = territory_as_of_frames(materialize(compact_panel(panel)), calls)
    asked = calls.select("request_id", COUNTRY, "as_of")
    return join_reduced(asked, rows, [COUNTRY, "as_of"]).select(
        "request_id", "latest_date", "territory", "total_confirmed", "total_dead", "drate"
    )


def country_list_summary_batch(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """Every logged list-summary call answered: each distinct listed country's totals on
    its own latest date (unknown items give nothing)."""
    calls = requests.where(
        (F.col("content_key") == "country_list_summary") & F.col("country_list").isNotNull()
    ).select("request_id", F.explode(F.array_distinct("country_list")).alias(COUNTRY))
    summary = summary_all_countries(panel)
    return join_reduced(calls, summary, [COUNTRY]).select(
        "request_id", "latest", F.col(COUNTRY).alias("country"), "total_confirmed", "total_dead"
    )


def serve_evolution_route(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """Evolution of every country text asked for on the web evolution route, matched exactly."""
    asked = (
        requests.where(
            (F.col("content_key") == "country_evolution")
            & (F.col("channel") == "http")
            & F.col("country").isNotNull()
        )
        .select(F.col("country").alias(COUNTRY))
        .distinct()
    )
    return evolution_all_countries(panel).join(asked, COUNTRY, "left_semi")


def serve_countries_route(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """For each UTC day the country-list route was called: the countries with a report
    dated in that day's calendar year or later."""
    days = (
        requests.where(F.col("content_key") == "countries")
        .select(utc_date(F.col("requested_at")).alias("request_day"))
        .distinct()
    )
    return countries_by_day(panel, days, day="request_day").select("request_day", COUNTRY)
