"""Figures by report date and load time, against replaying the rows. Rows are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from panel_support import assert_same_rows
from cumulus.plans import history, reports, revisions
from cumulus.sources import CASE_REPORTS_SCHEMA, CONTENT_REQUESTS_SCHEMA
from test_streaming import report

UTC = dt.timezone.utc
FIRST = dt.date(2021, 1, 25)


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(4)
    found = []
    for country in ("Alba", "Bora"):
        for n in range(0, 75, 1 if country == "Alba" else 2):
            day = FIRST + dt.timedelta(days=n)
            for territory in ("North", "South"):
                delay = dt.timedelta(days=chance.choice([1, 1, 1, 2, 9]), hours=chance.randrange(24))
                loaded = dt.datetime(day.year, day.month, day.day, tzinfo=UTC) + delay
                value = chance.choice([None, n, 2 * n])
                found.append(report(country, territory, day, value, chance.choice([None, 0, n]), loaded))
                if chance.random() < 0.2:  # loaded twice, or taken back
                    found.append(report(country, territory, day, chance.choice([value, -(value or 0)]), None, loaded + dt.timedelta(days=3)))
    return found + [report(None, None, FIRST, 1, 1, dt.datetime(2021, 2, 1, tzinfo=UTC)), report("Alba", None, None, 1, 1, dt.datetime(2021, 2, 1, tzinfo=UTC))]


def test_versions_hold_what_was_known_on_every_load_day(spark, rows):
    table = spark.createDataFrame(rows, CASE_REPORTS_SCHEMA).cache()
    versions = revisions.daily_totals_versions(table).cache()
    columns = ["country_region", "date", "total_confirmed", "total_dead"]
    assert_same_rows(versions.where("valid_to IS NULL").select(columns).collect(), history.daily_country_totals(table).select(columns).collect())
    for day in sorted({r[13].date() for r in rows})[::9]:
        known = table.where(F.col("loaded_at") < F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=UTC) + dt.timedelta(days=1)))
        assert_same_rows(revisions.totals_known_on(versions, day).collect(), history.daily_country_totals(known).select(columns).collect())
    follows = versions.alias("a").join(versions.alias("b"), F.expr("a.country_region = b.country_region AND a.date = b.date AND a.valid_to = b.valid_from"))
    assert follows.where("a.total_confirmed <=> b.total_confirmed AND a.total_dead <=> b.total_dead").count() == 0


def test_calls_get_the_figures_of_the_first_call_of_their_day(spark, rows):
    table = spark.createDataFrame(rows, CASE_REPORTS_SCHEMA).cache()
    chance = random.Random(6)
    calls = []
    for n in range(30):
        at = dt.datetime(2021, 3, 26, tzinfo=UTC) + dt.timedelta(hours=chance.randrange(24 * 16))
        calls.append((n, at, chance.choice(["country_evolution"] * 5 + ["country_summary"]), "http", chance.choice(["Alba", "Bora", "alba", None]), None, None))
    expected, answers = [], {}
    for n, at, key, _, country, _, _ in sorted(calls, key=lambda c: c[1]):
        if key == "country_evolution" and country:
            if (country, at.date()) not in answers:
                found = reports.country_evolution(table.where(F.col("loaded_at") <= F.lit(at)), country).collect()
                answers[country, at.date()] = [(at, *row) for row in found]
            expected += [(n, *row) for row in answers[country, at.date()]]
    assert expected
    served = revisions.evolution_as_served(table, spark.createDataFrame(calls, CONTENT_REQUESTS_SCHEMA))
    assert_same_rows(served.collect(), expected)
