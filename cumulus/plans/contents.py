"""Answer the service's contents for a whole table of datasets at once.

A dataset is a content key with the parameters that content takes. Instead of
running one query per dataset, every content is computed in its all-country
form once and joined to the datasets that ask for it, so the work per content
is one job however many datasets are requested.

`datasets` frames carry `dataset_key`, `run_date` (the day the result is
for, which is "today" for the contents that depend on it), `content_key` and
the canonical parameters `country`, `country_list` (sorted distinct items) and
`start_date` (a date). Results carry `dataset_key` and `run_date`; contents
that take no parameters and do not depend on the day are computed once, keyed
by their identity, with a NULL `run_date` that stands for every day.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions import date_text, months_before, parse_date_argument, percent_rate
from cumulus.operators import (
    COUNTRY,
    DATE,
    TERRITORY,
    as_of_dates,
    attach_totals,
    compact_panel,
    daily_totals,
    evolution_figures,
    latest_totals,
)
from cumulus.plans import reports
from cumulus.plans.requests import content_identity
from cumulus.session import materialize

KEYS = ["dataset_key", "run_date"]
# Contents that take no parameters and do not depend on the day.
SAME_EVERY_DAY = ("countries_ranking", "countries_all_time")


def _by_country(datasets: DataFrame) -> DataFrame:
    return datasets.select(*KEYS, F.col("country").alias(COUNTRY))


def _by_country_date(datasets: DataFrame) -> DataFrame:
    return datasets.select(*KEYS, F.col("country").alias(COUNTRY), F.col("start_date").alias("as_of"))


def _for_every_day(content_key: str, rows: DataFrame) -> DataFrame:
    return rows.select(
        content_identity(content_key).alias("dataset_key"), F.lit(None).cast("date").alias("run_date"), "*"
    )


def _countries_ranking(panel: DataFrame, datasets: DataFrame) -> DataFrame:
    return _for_every_day("countries_ranking", reports.countries_ranking(panel))


def _country_summary(panel: DataFrame, datasets: DataFrame) -> DataFrame:
    return _by_country(datasets).join(reports.summary_all_countries(panel), COUNTRY, "inner")


def _country_evolution(panel: DataFrame, datasets: DataFrame) -> DataFrame:
    return _by_country(datasets).join(reports.evolution_all_countries(panel), COUNTRY, "inner")


def countries_by_day(panel: DataFrame, days: DataFrame, day: str = "run_date") -> DataFrame:
    """For each day in `days`, the countries with a report dated in that day's calendar
    year or later.

    A country qualifies for year Y when its greatest report date falls in Y or
    later, so each country is expanded to the years from the first asked year
    to its own last year and matched to the days by year: an equi-join over
    tables bounded by the calendar, never a day-by-country product.
    """
    asked = days.withColumn("_year", F.year(day))
    first_year = asked.select(F.min("_year")).scalar()
    last_year = panel.where(F.col(DATE).isNotNull()).groupBy(COUNTRY).agg(F.year(F.max(DATE)).alias("_last"))
    years = last_year.where(F.col("_last") >= first_year).select(
        COUNTRY, F.explode(F.sequence(first_year, F.col("_last"))).alias("_year")
    )
    return asked.join(years, "_year", "inner").drop("_year")


def _countries(panel: DataFrame, datasets: DataFrame) -> DataFrame:
    return countries_by_day(panel, datasets.select(*KEYS))


def _countries_all_time(panel: DataFrame, datasets: DataFrame) -> DataFrame:
    return _for_every_day("countries_all_time", panel.select(COUNTRY).distinct())


def _country_latest_date(panel: DataFrame, datasets: DataFrame) -> DataFrame:
    latest = reports.latest_date_all_countries(panel)
    return _by_country(datasets).join(latest, COUNTRY, "left").select(*KEYS, "latest_date")


def _latest_measure(measure: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    def build(panel: DataFrame, datasets: DataFrame) -> DataFrame:
        daily = daily_totals(panel).select(COUNTRY, DATE, F.col(measure).alias("_m"))
        best = daily.groupBy(COUNTRY).agg(F.max(F.struct(DATE, "_m")).alias("_b"))
        return _by_country(datasets).join(best, COUNTRY, "left").select(
            *KEYS, date_text(F.col("_b.date")).alias("latest"), F.col("_b._m").alias(measure)
        )

    return build


def _country_latest_date_total(panel: DataFrame, datasets: DataFrame) -> DataFrame:
    summary = reports.summary_all_countries(panel)
    return _by_country(datasets).join(summary, COUNTRY, "inner").select(
        *KEYS, F.col("latest").alias("latest_date"), "total_confirmed", "total_dead"
    )


def _country_latest_date_total_by_territory(panel: DataFrame, datasets: DataFrame) -> DataFrame:
    rows = reports.territory_totals_all_countries(panel)
    return _by_country(datasets).join(rows, COUNTRY, "inner").select(
        *KEYS, "territory", "latest", "total_confirmed", "total_dead"
    )


def _country_territories(panel: DataFrame, datasets: DataFrame) -> DataFrame:
    rows = reports.territories_all_countries(panel)
    return _by_country(datasets).join(rows, COUNTRY, "inner").select(*KEYS, "territory")


def _country_closest_date(panel: DataFrame, datasets: DataFrame) -> DataFrame:
    asked = _by_country_date(datasets)
    found = as_of_dates(daily_totals(panel), asked, at="as_of", found="found_date")
    return asked.join(found, [COUNTRY, "as_of"], "left").select(
        *KEYS, date_text(F.col("found_date")).alias("closest_available_date")
    )


def evolution_as_of_frames(daily: DataFrame, asked: DataFrame, baselines: tuple[str, ...]) -> DataFrame:
    """As-of evolution for distinct (country, as_of) pairs of `asked`, one row per pair
    and baseline that has rows on all three dates; columns: country, as_of,
    baseline and the evolution figures."""
    anchored = as_of_dates(daily, asked, at="as_of", found="found_date", latest="latest").where(
        F.col("found_date").isNotNull()
    )
    frames = []
    for baseline in baselines:
        origin = F.col("latest") if baseline == "latest" else F.col("found_date")
        frames.append(
            anchored.select(
                COUNTRY,
                "as_of",
                "found_date",
                F.lit(baseline).alias("baseline"),
                months_before(origin, 1).alias("m1"),
                months_before(origin, 2).alias("m2"),
            )
        )
    anchors = frames[0]
    for frame in frames[1:]:
        anchors = anchors.unionByName(frame)
    valued = attach_totals(anchors, daily, "found_date", "0")
    valued = attach_totals(valued, daily, "m1", "1")
    valued = attach_totals(valued, daily, "m2", "2")
    return evolution_figures(
        valued.where(F.col("has1") & F.col("has2")), "found_date", keys=(COUNTRY, "as_of", "baseline")
    )


def _country_closest_date_total(panel: DataFrame, datasets: DataFrame) -> DataFrame:
    asked = _by_country_date(datasets)
    figures = evolution_as_of_frames(daily_totals(panel), asked, ("latest",)).drop("baseline")
    return asked.join(figures, [COUNTRY, "as_of"], "inner").drop("as_of")


def territory_as_of_frames(panel: DataFrame, asked: DataFrame) -> DataFrame:
    """Per-territory totals on the as-of date of each distinct (country, as_of) pair."""
    by_territory = daily_totals(panel, by=(COUNTRY, TERRITORY))
    found = as_of_dates(by_territory, asked, at="as_of", found="found_date").where(F.col("found_date").isNotNull())
    rows = by_territory.withColumnRenamed(DATE, "found_date").join(found, [COUNTRY, "found_date"], "inner")
    return rows.select(
        COUNTRY,
        "as_of",
        date_text(F.col("found_date")).alias("latest_date"),
        F.col(TERRITORY).alias("territory"),
        "total_confirmed",
        "total_dead",
        percent_rate(F.col("total_dead"), F.col("total_confirmed")).alias("drate"),
    )


def _country_closest_date_total_by_territory(panel: DataFrame, datasets: DataFrame) -> DataFrame:
    asked = _by_country_date(datasets)
    rows = territory_as_of_frames(panel, asked)
    return asked.join(rows, [COUNTRY, "as_of"], "inner").drop(COUNTRY, "as_of")


def _country_list_summary(panel: DataFrame, datasets: DataFrame) -> DataFrame:
    items = datasets.select(*KEYS, F.explode(F.array_distinct("country_list")).alias(COUNTRY))
    latest = latest_totals(daily_totals(panel))
    return items.join(latest, COUNTRY, "inner").select(
        *KEYS,
        date_text(F.col(DATE)).alias("latest"),
        F.col(COUNTRY).alias("country"),
        "total_confirmed",
        "total_dead",
    )


CONTENTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "countries_ranking": _countries_ranking,
    "country_summary": _country_summary,
    "country_evolution": _country_evolution,
    "countries": _countries,
    "country_latest_date": _country_latest_date,
    "country_latest_date_total_confirmed": _latest_measure("total_confirmed"),
    "country_latest_date_total_dead": _latest_measure("total_dead"),
    "country_latest_date_total": _country_latest_date_total,
    "country_latest_date_total_by_territory": _country_latest_date_total_by_territory,
    "country_territories": _country_territories,
    "country_closest_date": _country_closest_date,
    "country_closest_date_total": _country_closest_date_total,
    "country_closest_date_total_by_territory": _country_closest_date_total_by_territory,
    "country_list_summary": _country_list_summary,
    "countries_all_time": _countries_all_time,
}


def content_rows(panel: DataFrame, content_key: str, datasets: DataFrame) -> DataFrame:
    """Rows of `content_key` for every dataset in `datasets` (those of other contents
    are ignored), keyed by `dataset_key` and `run_date`."""
    if content_key not in CONTENTS:
        raise KeyError(f"unknown content {content_key!r}")
    own = datasets.where(F.col("content_key") == content_key)
    return CONTENTS[content_key](panel, own)


def answer_records(panel: DataFrame, datasets: DataFrame) -> DataFrame:
    """Rows of every content for every dataset, each row as a JSON record with NULL
    members kept: dataset_key, run_date, content_key, record.

    The raw panel is scanned once: it is reduced to per-(country, territory,
    date) sums, which every content depends on, and that small table feeds
    all fifteen contents.
    """
    panel = materialize(compact_panel(panel))
    datasets = materialize(datasets)
    frames = []
    for key in CONTENTS:
        rows = content_rows(panel, key, datasets)
        body = [c for c in rows.columns if c not in KEYS]
        frames.append(
            rows.select(
                *KEYS,
                F.lit(key).alias("content_key"),
                F.to_json(F.struct(*body), {"ignoreNullFields": "false"}).alias("record"),
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def content_parameters(catalog: DataFrame, content_key: str, **given: object) -> tuple[str | None, dict[str, object]]:
    """A content's title, and the given parameters that it takes, checked.

    An unknown key raises KeyError; a missing parameter or a malformed start_date raises
    ValueError. Parameters that the content does not take are left out.
    """
    entry = catalog.where(F.col("content_key") == content_key).select("title", "parameters").first()
    if entry is None:
        raise KeyError(f"unknown content {content_key!r}")
    taken = {name: given.get(name) for name in entry["parameters"] or []}
    missing = sorted(name for name, value in taken.items() if value is None)
    if missing:
        raise ValueError(f"{content_key} needs {', '.join(missing)}")
    if "start_date" in taken:
        taken["start_date"] = parse_date_argument(taken["start_date"])
    return entry["title"], taken


def run_content(
    panel: DataFrame,
    catalog: DataFrame,
    content_key: str,
    country: str | None = None,
    country_list: Sequence[str] | None = None,
    start_date: str | _dt.date | None = None,
    today: str | _dt.date | None = None,
) -> DataFrame:
    """The rows of one content for the caller's parameters, straight from the panel.

    Parameters are checked against the catalog before anything runs. `today` matters
    only to the list of this year's countries, and is the current UTC date by default.
    """
    _, taken = content_parameters(catalog, content_key, country=country, country_list=country_list, start_date=start_date)
    if content_key not in CONTENTS:
        raise KeyError(f"unknown content {content_key!r}")
    if content_key == "countries":
        taken["today"] = today
    return getattr(reports, content_key)(panel, **taken)
