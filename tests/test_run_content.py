"""Any content with the caller's parameters, from Python and from the command line."""

import datetime as dt

import pytest

from panel_support import data_root
from cumulus import jobs
from cumulus.functions import today_utc
from cumulus.plans.contents import CONTENTS
from cumulus.sources import read_catalog, read_panel

GIVEN = {"country": "Arvenland", "country_list": ["Belmora", "Arvenland"], "start_date": "2022-12-31T08:30:00"}


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.01"


@pytest.mark.parametrize("key", sorted(CONTENTS))
def test_equals_the_report_of_that_name(spark, folder, key):
    takes = read_catalog(spark, folder).where(f"content_key = '{key}'").first()["parameters"]
    own = {name: GIVEN[name] for name in takes} | ({"today": "2023-03-10"} if key == "countries" else {})
    expected = jobs.JOBS[key](spark, folder, **own)
    found = jobs.run_content(spark, folder, key, today="2023-03-10", **GIVEN)
    assert found.columns == expected.columns and sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_wrong_calls_fail_before_anything_runs(spark, folder):
    for key, given in [("Country_summary", GIVEN), (None, GIVEN)]:
        with pytest.raises((KeyError, ValueError)):
            jobs.run_content(spark, folder, key, **given)
    for given in [{}, {"country": "Lunmark"}, {"country": "Lunmark", "start_date": "2021-02-30"}, {"country": "Lunmark", "start_date": "2021-03-01 "}]:
        with pytest.raises(ValueError):
            jobs.run_content(spark, folder, "country_closest_date_total", **given)
    assert jobs.run_content(spark, folder, "country_summary", country="Atlantis").collect() == []


def test_this_years_countries_by_default(spark):
    from cumulus.plans.contents import run_content
    from cumulus.sources import CONTENT_CATALOG_SCHEMA
    from test_golden import SCHEMA

    year = dt.date(today_utc().year, 1, 1)
    panel = spark.createDataFrame([("Now", None, year, 1, 1), ("Before", None, year - dt.timedelta(days=1), 1, 1)], SCHEMA)
    catalog = spark.createDataFrame([("countries", None, [], None)], CONTENT_CATALOG_SCHEMA)
    assert [r[0] for r in run_content(panel, catalog, "countries").collect()] == ["Now"]


def test_parameters_from_the_command_line(spark, folder, capsys):
    jobs.main(["run_content", folder, "--key", "country_list_summary", "--country-list", "Belmora", "Lunmark"])
    shown = capsys.readouterr().out
    assert "Belmora" in shown and "Lunmark" in shown and "Arvenland" not in shown
    jobs.main(["country_summary", folder, "--country", "Lunmark"])
    assert "Lunmark" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        jobs.main(["countries_ranking", folder, "--country", "Lunmark"])
