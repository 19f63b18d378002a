"""Named snapshot analytics over the panel.

Each function takes the five-column panel (see :func:`cumulus.sources.load_panel`)
and typed arguments, and returns a lazy DataFrame. Three meanings of "latest"
occur and are kept apart:

* table-wide: the greatest date of the whole table (``countries_ranking``);
* per country: each country's own greatest date (summaries, evolution);
* as-of: a country's greatest date on or before a given date.

Single-country reports filter the panel by exact country text first (the
equality reaches the Parquet scan) and then run the same plan as the
all-country form, so both always agree.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions import date_text, months_before, parse_date_argument, percent_rate, today_utc
from cumulus.session import materialize
from cumulus.operators import (
    COUNTRY,
    DATE,
    TERRITORY,
    attach_totals,
    daily_totals,
    evolution_figures,
    latest_totals,
    period_snapshots,
    table_latest_date,
    territories_up_to_date,
)

BASELINES = ("latest", "as_of")


def _of_country(panel: DataFrame, country: str) -> DataFrame:
    if not isinstance(country, str):
        raise TypeError("country must be a string")
    return panel.where(F.col(COUNTRY) == F.lit(country))


# ---------------------------------------------------------------------------
# Table-wide snapshot


def countries_ranking(panel: DataFrame, n: int = 5) -> DataFrame:
    """Top `n` countries by total cases, then deaths, on the table-wide latest date.

    A country without a row on that date is left out. Full ties are broken by
    country text so the result is deterministic. The sort and limit plan as a
    top-k (each partition keeps its own best `n`).
    """
    snapshot = panel.where(F.col(DATE) == table_latest_date(panel))
    totals = snapshot.groupBy(COUNTRY).agg(
        date_text(F.max(DATE)).alias("latest"),
        F.sum("confirmed").alias("total_confirmed"),
        F.sum("deaths").alias("total_dead"),
    )
    return (
        totals.select(
            COUNTRY, "latest", "total_confirmed", "total_dead",
            percent_rate(F.col("total_dead"), F.col("total_confirmed")).alias("drate"),
        )
        .orderBy(
            F.desc_nulls_last("total_confirmed"),
            F.desc_nulls_last("total_dead"),
            F.asc_nulls_first(COUNTRY),
        )
        .limit(n)
    )


# ---------------------------------------------------------------------------
# Latest snapshot per country


def summary_all_countries(panel: DataFrame) -> DataFrame:
    """Every country's totals and death rate on its own latest report date, in one job."""
    return summary_from_daily(daily_totals(panel))


def summary_from_daily(daily: DataFrame) -> DataFrame:
    """Latest totals and death rate per country from per-(country, date) totals."""
    latest = latest_totals(daily)
    return latest.select(
        COUNTRY,
        date_text(F.col(DATE)).alias("latest"),
        "total_confirmed",
        "total_dead",
        percent_rate(F.col("total_dead"), F.col("total_confirmed")).alias("drate"),
    )


def country_summary(panel: DataFrame, country: str) -> DataFrame:
    """One country's totals and death rate on its latest date; no rows when unknown."""
    return summary_all_countries(_of_country(panel, country))


def latest_date_all_countries(panel: DataFrame) -> DataFrame:
    """The latest report date of every country."""
    return (
        panel.where(F.col(COUNTRY).isNotNull() & F.col(DATE).isNotNull())
        .groupBy(COUNTRY)
        .agg(date_text(F.max(DATE)).alias("latest_date"))
    )


def country_latest_date(panel: DataFrame, country: str) -> DataFrame:
    """Always one row: the country's latest report date, NULL when it has none."""
    return _of_country(panel, country).agg(date_text(F.max(DATE)).alias("latest_date"))


def _latest_one_measure(panel: DataFrame, country: str, measure: str, name: str) -> DataFrame:
    daily = daily_totals(_of_country(panel, country))
    best = F.max(F.struct(DATE, measure)).alias("_best")
    return daily.agg(best).select(
        date_text(F.col("_best.date")).alias("latest"), F.col(f"_best.{measure}").alias(name)
    )


def country_latest_date_total_confirmed(panel: DataFrame, country: str) -> DataFrame:
    """Always one row: latest date and total cases on it (both NULL when unknown)."""
    return _latest_one_measure(panel, country, "total_confirmed", "total_confirmed")


def country_latest_date_total_dead(panel: DataFrame, country: str) -> DataFrame:
    """Always one row: latest date and total deaths on it (both NULL when unknown)."""
    return _latest_one_measure(panel, country, "total_dead", "total_dead")


def country_latest_date_total(panel: DataFrame, country: str) -> DataFrame:
    """Latest date and both totals of one country; no rows when unknown."""
    return summary_all_countries(_of_country(panel, country)).select(
        F.col("latest").alias("latest_date"), "total_confirmed", "total_dead"
    )


def territory_totals_all_countries(panel: DataFrame) -> DataFrame:
    """For every country, per-territory totals on the country's latest date.

    Territories that stopped reporting before that date are absent; a NULL
    territory is its own row.
    """
    territory = (COUNTRY, TERRITORY)
    latest = latest_totals(daily_totals(panel, by=territory), by=territory)
    return territories_up_to_date(latest).select(
        COUNTRY,
        F.col(TERRITORY).alias("territory"),
        date_text(F.col(DATE)).alias("latest"),
        "total_confirmed",
        "total_dead",
    )


def country_latest_date_total_by_territory(panel: DataFrame, country: str) -> DataFrame:
    """Per-territory totals on the country's latest date, by territory ascending (NULL first)."""
    return (
        territory_totals_all_countries(_of_country(panel, country))
        .select("territory", "latest", "total_confirmed", "total_dead")
        .orderBy(F.asc_nulls_first("territory"))
    )


def territories_all_countries(panel: DataFrame) -> DataFrame:
    """Every distinct (country, named territory) pair ever reported."""
    return (
        panel.where(F.col(COUNTRY).isNotNull() & F.col(TERRITORY).isNotNull())
        .select(COUNTRY, F.col(TERRITORY).alias("territory"))
        .distinct()
    )


def country_territories(panel: DataFrame, country: str) -> DataFrame:
    """Distinct named territories a country has ever reported, in no particular order."""
    return (
        _of_country(panel, country)
        .where(F.col(TERRITORY).isNotNull())
        .select(F.col(TERRITORY).alias("territory"))
        .distinct()
    )


def country_list_summary(panel: DataFrame, country_list: Sequence[str]) -> DataFrame:
    """Totals of each listed country on its own latest date.

    Repeated items give one row, unknown items none, an empty list no rows.
    """
    items = sorted({c for c in country_list if c is not None})
    if not items:
        chosen = panel.where(F.lit(False))
    else:
        chosen = panel.where(F.col(COUNTRY).isin(items))
    return summary_all_countries(chosen).select(
        "latest", F.col(COUNTRY).alias("country"), "total_confirmed", "total_dead"
    )


# ---------------------------------------------------------------------------
# Listings


def countries(panel: DataFrame, today: _dt.date | str | None = None) -> DataFrame:
    """Countries with a report dated on or after 1 January of today's year, ascending.

    `today` defaults to the current UTC date. Later dates count too; a NULL
    country with such a row is one row, sorted first.
    """
    day = today_utc() if today is None else parse_date_argument(today)
    year_start = _dt.date(day.year, 1, 1)
    return (
        panel.where(F.col(DATE) >= F.lit(year_start))
        .select(COUNTRY)
        .distinct()
        .orderBy(F.asc_nulls_first(COUNTRY))
    )


def countries_all_time(panel: DataFrame) -> DataFrame:
    """Every country text ever reported, ascending in code-point order, NULL first."""
    return panel.select(COUNTRY).distinct().orderBy(F.asc_nulls_first(COUNTRY))


# ---------------------------------------------------------------------------
# Month-over-month evolution


def evolution_all_countries(panel: DataFrame) -> DataFrame:
    """Month-over-month evolution of every country in one job.

    For each country: totals on its latest date L, the increase since L minus
    one month, and how that increase compares with the month before (L minus
    two months). A country appears only when it has rows on all three dates.
    Plan: one scan, a map-side-combined aggregate shuffled by (country, date),
    then one small shuffle by country for the window and conditional aggregate.
    """
    return evolution_from_daily(daily_totals(panel))


def evolution_from_daily(daily: DataFrame) -> DataFrame:
    """Month-over-month evolution per country from per-(country, date) totals."""
    periods = period_snapshots(daily)
    present = periods.where(F.col("has_m1") & F.col("has_m2"))
    return evolution_figures(present, "latest")


def country_evolution(panel: DataFrame, country: str) -> DataFrame:
    """Month-over-month evolution of one country; no rows unless all three dates have rows."""
    return evolution_all_countries(_of_country(panel, country))


def period_snapshot_table(panel: DataFrame) -> DataFrame:
    """Per country, totals on its latest date and one and two months before, side by side."""
    periods = period_snapshots(daily_totals(panel))
    return periods.select(
        COUNTRY,
        date_text(F.col("latest")).alias("latest_date"),
        date_text(F.col("m1")).alias("m1_date"),
        date_text(F.col("m2")).alias("m2_date"),
        F.col("c0").alias("confirmed_0"),
        F.col("d0").alias("dead_0"),
        F.col("c1").alias("confirmed_1"),
        F.col("d1").alias("dead_1"),
        F.col("c2").alias("confirmed_2"),
        F.col("d2").alias("dead_2"),
        "has_m1",
        "has_m2",
    )


def evolution_history(panel: DataFrame) -> DataFrame:
    """Month-over-month evolution of every country as it stood on each of its report dates.

    Each (country, date) of the daily totals is joined to the same country's
    totals one and two months earlier; the daily totals have one row per key,
    so the joins never multiply rows.
    """
    daily = materialize(daily_totals(panel))
    frame = daily.select(
        COUNTRY,
        DATE,
        F.col("total_confirmed").alias("c0"),
        F.col("total_dead").alias("d0"),
        months_before(F.col(DATE), 1).alias("m1"),
        months_before(F.col(DATE), 2).alias("m2"),
    )
    frame = attach_totals(frame, daily, "m1", "1")
    frame = attach_totals(frame, daily, "m2", "2")
    return evolution_figures(frame.where(F.col("has1") & F.col("has2")), DATE)


# ---------------------------------------------------------------------------
# As-of reports for one country


def country_closest_date(panel: DataFrame, country: str, start_date: str | _dt.date) -> DataFrame:
    """Always one row: the country's latest report date on or before `start_date`.

    It looks backward only; a later, nearer date is never chosen.
    """
    day = parse_date_argument(start_date)
    return (
        _of_country(panel, country)
        .where(F.col(DATE) <= F.lit(day))
        .agg(date_text(F.max(DATE)).alias("closest_available_date"))
    )


def evolution_as_of(daily: DataFrame, day: _dt.date, baseline: str = "latest") -> DataFrame:
    """Evolution of each country in `daily` with current totals taken on its as-of date A.

    A is the country's greatest date on or before `day`. With
    ``baseline="latest"`` the comparison months count back from the country's
    overall latest date (the service's historical behaviour, which compares an
    old snapshot with later ones, so increases can be negative). Prefer
    ``baseline="as_of"``, which counts both months back from A.
    """
    if baseline not in BASELINES:
        raise ValueError(f"baseline must be one of {BASELINES}")
    by_country = Window.partitionBy(COUNTRY)
    anchored = daily.withColumn("as_of", F.max(F.when(F.col(DATE) <= F.lit(day), F.col(DATE))).over(by_country))
    origin = F.max(DATE).over(by_country) if baseline == "latest" else F.col("as_of")
    anchored = anchored.withColumn("origin", origin)
    anchored = anchored.withColumn("m1", months_before(F.col("origin"), 1)).withColumn(
        "m2", months_before(F.col("origin"), 2)
    )

    def on(anchor: str, measure: str):
        return F.max(F.when(F.col(DATE) == F.col(anchor), F.col(measure)))

    grouped = anchored.groupBy(COUNTRY, "as_of", "m1", "m2").agg(
        on("as_of", "total_confirmed").alias("c0"),
        on("as_of", "total_dead").alias("d0"),
        on("m1", "total_confirmed").alias("c1"),
        on("m1", "total_dead").alias("d1"),
        on("m2", "total_confirmed").alias("c2"),
        on("m2", "total_dead").alias("d2"),
        F.bool_or(F.col(DATE) == F.col("m1")).alias("has1"),
        F.bool_or(F.col(DATE) == F.col("m2")).alias("has2"),
    )
    present = grouped.where(F.col("as_of").isNotNull() & F.col("has1") & F.col("has2"))
    return evolution_figures(present, "as_of")


def country_closest_date_total(
    panel: DataFrame, country: str, start_date: str | _dt.date, baseline: str = "latest"
) -> DataFrame:
    """Evolution figures of one country with current totals taken on its as-of date.

    See :func:`evolution_as_of` for the two baselines; the default keeps the
    service's historical behaviour.
    """
    day = parse_date_argument(start_date)
    return evolution_as_of(daily_totals(_of_country(panel, country)), day, baseline)


def country_closest_date_total_as_of(panel: DataFrame, country: str, start_date: str | _dt.date) -> DataFrame:
    """Evolution figures of one country as they stood on its as-of date (all months from A)."""
    return country_closest_date_total(panel, country, start_date, baseline="as_of")


def country_closest_date_total_by_territory(panel: DataFrame, country: str, start_date: str | _dt.date) -> DataFrame:
    """Per-territory totals and death rate on the country's latest date on or before `start_date`.

    Ordered by date descending, then territory ascending with NULL first.
    """
    day = parse_date_argument(start_date)
    before = _of_country(panel, country).where(F.col(DATE) <= F.lit(day))
    territory = (COUNTRY, TERRITORY)
    latest = latest_totals(daily_totals(before, by=territory), by=territory)
    return territories_up_to_date(latest).select(
        date_text(F.col(DATE)).alias("latest_date"),
        F.col(TERRITORY).alias("territory"),
        "total_confirmed",
        "total_dead",
        percent_rate(F.col("total_dead"), F.col("total_confirmed")).alias("drate"),
    ).orderBy(F.desc("latest_date"), F.asc_nulls_first("territory"))
