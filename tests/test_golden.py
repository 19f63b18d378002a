"""Reports on a small hand-made panel, checked row by row (order included where the
report defines one). The panel is made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from panel_support import assert_same_rows
from cumulus.plans import reports

D = dt.date
PANEL_ROWS = [
    ("Alba", "North", D(2020, 12, 28), 20, 1),
    ("Alba", "North", D(2021, 1, 28), 30, 1),
    ("Alba", "West", D(2021, 1, 28), 10, 1),
    ("Alba", "North", D(2021, 1, 31), 40, 2),
    ("Alba", "South", D(2021, 1, 31), 10, 1),
    ("Alba", "North", D(2021, 2, 28), 80, 4),
    ("Alba", "South", D(2021, 2, 28), 20, 2),
    ("Alba", "North", D(2021, 3, 31), 75, 3),
    ("Alba", "North", D(2021, 3, 31), 75, 3),
    ("Alba", "South", D(2021, 3, 31), 40, 4),
    ("Alba", None, D(2021, 3, 31), 10, None),
    ("Bora", None, D(2021, 2, 28), 400, 40),
    ("Bora", None, D(2021, 3, 30), 500, 50),
    ("Cyra", None, D(2021, 1, 31), 0, 0),
    ("Cyra", None, D(2021, 2, 28), 0, 0),
    ("Cyra", None, D(2021, 3, 31), 0, 0),
    ("Dune", None, D(2021, 3, 31), 200, 20),
    ("E'ra", None, D(2021, 1, 31), 100, None),
    ("E'ra", None, D(2021, 2, 28), 125, None),
    ("E'ra", None, D(2021, 3, 31), 200, None),
    ("Faro", None, D(2021, 3, 31), 0, 0),
    ("Gala", None, D(2021, 1, 31), 30, 1),
    ("Gala", None, D(2021, 2, 28), 40, 2),
    ("Gala", None, D(2021, 3, 31), 30, 3),
    ("Hale", None, D(2020, 12, 31), 10, 1),
]
SCHEMA = T.StructType(
    [
        T.StructField("country_region", T.StringType()),
        T.StructField("province_state", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("confirmed", T.LongType()),
        T.StructField("deaths", T.LongType()),
    ]
)


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(PANEL_ROWS, SCHEMA)


def rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_ranking_uses_table_latest_date_and_breaks_ties(panel):
    expected = [
        ("Dune", "2021-03-31", 200, 20, 10.0),
        ("Alba", "2021-03-31", 200, 10, 5.0),
        ("E'ra", "2021-03-31", 200, None, None),
        ("Gala", "2021-03-31", 30, 3, 10.0),
        ("Cyra", "2021-03-31", 0, 0, None),
    ]
    assert_same_rows(rows(reports.countries_ranking(panel)), expected, ordered=True)


def test_summary_of_a_country_that_ends_early(panel):
    assert rows(reports.country_summary(panel, "Bora")) == [("Bora", "2021-03-30", 500, 50, 10.0)]


def test_evolution_counts_repeated_rows_and_clamps_month_ends(panel):
    expected = [("Alba", "2021-03-31", 200, 10, 5.0, 100, 4, 1 / 3, 1 / 7)]
    assert_same_rows(rows(reports.country_evolution(panel, "Alba")), expected)


def test_evolution_edge_cases(panel):
    assert rows(reports.country_evolution(panel, "Bora")) == []
    assert_same_rows(
        rows(reports.country_evolution(panel, "Cyra")), [("Cyra", "2021-03-31", 0, 0, None, 0, 0, None, None)]
    )
    assert_same_rows(
        rows(reports.country_evolution(panel, "E'ra")), [("E'ra", "2021-03-31", 200, None, None, 75, None, 0.5, None)]
    )
    assert_same_rows(
        rows(reports.country_evolution(panel, "Gala")), [("Gala", "2021-03-31", 30, 3, 10.0, -10, 1, None, 0.0)]
    )


def test_all_country_evolution_equals_the_single_country_rows(panel):
    expected = []
    for country in ["Alba", "Cyra", "E'ra", "Gala"]:
        expected += rows(reports.country_evolution(panel, country))
    assert_same_rows(rows(reports.evolution_all_countries(panel)), expected)


def test_countries_this_year_and_all_time(panel):
    this_year = [("Alba",), ("Bora",), ("Cyra",), ("Dune",), ("E'ra",), ("Faro",), ("Gala",)]
    assert rows(reports.countries(panel, "2021-04-01")) == this_year
    assert rows(reports.countries_all_time(panel)) == this_year + [("Hale",)]


def test_latest_date_family(panel):
    assert rows(reports.country_latest_date(panel, "Alba")) == [("2021-03-31",)]
    assert rows(reports.country_latest_date_total_confirmed(panel, "Alba")) == [("2021-03-31", 200)]
    assert rows(reports.country_latest_date_total_dead(panel, "Alba")) == [("2021-03-31", 10)]
    assert rows(reports.country_latest_date_total(panel, "Alba")) == [("2021-03-31", 200, 10)]


def test_territories_on_the_country_latest_date(panel):
    expected = [(None, "2021-03-31", 10, None), ("North", "2021-03-31", 150, 6), ("South", "2021-03-31", 40, 4)]
    assert rows(reports.country_latest_date_total_by_territory(panel, "Alba")) == expected
    assert sorted(rows(reports.country_territories(panel, "Alba"))) == [("North",), ("South",), ("West",)]


def test_closest_date_looks_backward_only(panel):
    assert rows(reports.country_closest_date(panel, "Alba", "2021-03-30")) == [("2021-02-28",)]
    assert rows(reports.country_closest_date(panel, "Alba", "2021-03-31")) == [("2021-03-31",)]
    assert rows(reports.country_closest_date(panel, "Alba", "2020-01-01")) == [(None,)]


def test_as_of_evolution_under_both_baselines(panel):
    latest = rows(reports.country_closest_date_total(panel, "Alba", "2021-03-15"))
    assert_same_rows(latest, [("Alba", "2021-02-28", 100, 6, 6.0, 0, 0, -1.0, -1.0)])
    as_of = rows(reports.country_closest_date_total(panel, "Alba", "2021-03-15", baseline="as_of"))
    assert_same_rows(as_of, [("Alba", "2021-02-28", 100, 6, 6.0, 60, 4, 0.5, 0.6)])


def test_territories_on_an_as_of_date(panel):
    expected = [("2021-02-28", "North", 80, 4, 5.0), ("2021-02-28", "South", 20, 2, 10.0)]
    assert_same_rows(rows(reports.country_closest_date_total_by_territory(panel, "Alba", "2021-03-15")), expected, ordered=True)


def test_list_summary_ignores_repeats_and_unknown_items(panel):
    expected = [("2021-03-31", "Alba", 200, 10), ("2021-03-30", "Bora", 500, 50)]
    assert_same_rows(rows(reports.country_list_summary(panel, ["Alba", "Bora", "Alba", "Nowhere"])), expected)
    assert rows(reports.country_list_summary(panel, [])) == []


def test_wrong_case_gives_null_row_or_nothing(panel):
    assert rows(reports.country_latest_date(panel, "alba")) == [(None,)]
    assert rows(reports.country_latest_date_total_confirmed(panel, "alba")) == [(None, None)]
    assert rows(reports.country_latest_date_total_dead(panel, "alba")) == [(None, None)]
    assert rows(reports.country_closest_date(panel, "alba", "2021-03-31")) == [(None,)]
    for report in (reports.country_summary, reports.country_evolution, reports.country_latest_date_total,
                   reports.country_latest_date_total_by_territory, reports.country_territories):
        assert rows(report(panel, "alba")) == []


def test_malformed_date_argument_raises(panel):
    for bad in ("2021-02-30", "2021/03/05", "2021", "2021-03-05 junk", ""):
        with pytest.raises(ValueError):
            reports.country_closest_date(panel, "Alba", bad)
