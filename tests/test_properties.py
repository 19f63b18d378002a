"""Laws the reports must obey on the stored tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panel_support import assert_same_rows, data_root
from cumulus.operators import daily_totals
from cumulus.plans import batch, history, reports
from cumulus.sources import read_panel, read_requests

COUNTRIES = ["Arvenland", "Belmora", "Cruise Vessel Amaranth", "E'sholt", "Nowhere"]


@pytest.fixture(scope="module")
def panel(spark):
    return read_panel(spark, f"{data_root()}/sf0.01")


def rows(frame):
    return [tuple(r) for r in frame.collect()]


@pytest.mark.parametrize("country", COUNTRIES)
def test_single_country_reports_equal_the_all_country_rows(panel, country):
    pick = F.col("country_region") == country
    assert_same_rows(rows(reports.country_summary(panel, country)), rows(reports.summary_all_countries(panel).where(pick)))
    assert_same_rows(rows(reports.country_evolution(panel, country)), rows(reports.evolution_all_countries(panel).where(pick)))


def test_territory_totals_add_up_to_the_country_totals(panel):
    summed = reports.territory_totals_all_countries(panel).groupBy("country_region").agg(
        F.first("latest").alias("latest"), F.sum("total_confirmed").alias("c"), F.sum("total_dead").alias("d")
    )
    summary = reports.summary_all_countries(panel).select("country_region", "latest", "total_confirmed", "total_dead")
    assert_same_rows(rows(summed), rows(summary))


def test_as_of_on_or_after_the_latest_date_equals_evolution(panel):
    far = dt.date(2030, 1, 1)
    expected = rows(reports.country_evolution(panel, "Arvenland"))
    assert expected
    for baseline in ("latest", "as_of"):
        assert_same_rows(rows(reports.country_closest_date_total(panel, "Arvenland", far, baseline)), expected)


def test_evolution_history_on_the_latest_date_equals_evolution(panel):
    latest = reports.latest_date_all_countries(panel)
    history_rows = reports.evolution_history(panel).join(latest, ["country_region", "latest_date"], "left_semi")
    assert_same_rows(rows(history_rows), rows(reports.evolution_all_countries(panel)))


def test_ranking_history_on_the_latest_date_equals_the_ranking(panel):
    top = panel.select(F.max("date")).first()[0]
    ranked = history.ranking_history(panel).where(F.col("date") == top).orderBy("position")
    expected = [(r[0], r[2], r[3], r[4]) for r in rows(reports.countries_ranking(panel))]
    actual = [(r[2], r[3], r[4], r[5]) for r in rows(ranked)]
    assert_same_rows(actual, expected, ordered=True)


def test_splitting_a_row_changes_no_total(panel):
    def half(column, first):
        value = F.col(column)
        return F.when(value.isNull(), value).otherwise(F.floor(value / 2) if first else value - F.floor(value / 2))

    first = panel.select("country_region", "province_state", "date", half("confirmed", True).alias("confirmed"), half("deaths", True).alias("deaths"))
    second = panel.select("country_region", "province_state", "date", half("confirmed", False).alias("confirmed"), half("deaths", False).alias("deaths"))
    split = first.unionByName(second)
    assert_same_rows(rows(reports.summary_all_countries(split)), rows(reports.summary_all_countries(panel)))
    assert_same_rows(rows(reports.evolution_all_countries(split)), rows(reports.evolution_all_countries(panel)))


def test_batch_as_of_dates_equal_the_single_country_report(spark, panel):
    requests = read_requests(spark, f"{data_root()}/sf0.01")
    answered = batch.closest_date_batch(panel, requests).where(F.col("country") == "Arvenland").limit(5).collect()
    assert answered
    for row in answered:
        single = reports.country_closest_date(panel, row["country"], row["start_date"]).first()[0]
        assert single == row["closest_available_date"]


def test_daily_totals_never_lose_a_row(panel):
    counted = daily_totals(panel).agg(F.sum("reports")).first()[0]
    dated = panel.where(F.col("country_region").isNotNull() & F.col("date").isNotNull()).count()
    assert counted == dated


def test_batch_as_of_totals_use_the_single_country_as_of_date(spark, panel):
    requests = read_requests(spark, f"{data_root()}/sf0.01")
    answered = batch.totals_as_of_batch(panel, requests).where(F.col("latest_date").isNotNull()).limit(5).collect()
    assert answered
    for row in answered:
        single = reports.country_closest_date(panel, row["country"], row["start_date"]).first()[0]
        assert single == row["latest_date"]
        by_territory = reports.country_closest_date_total_by_territory(panel, row["country"], row["start_date"])
        summed = by_territory.agg(F.sum("total_confirmed")).first()[0]
        assert summed == row["total_confirmed"]
