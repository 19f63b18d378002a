"""Location forecasts: no look ahead, right on steady growth, and better than the last value."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panel_support import data_root
from cumulus.jobs import forecast_location_cases
from cumulus.plans.forecast import forecast_next_weeks, held_back_forecast, location_growth, location_values
from cumulus.sources import CASE_REPORTS_SCHEMA, read_case_reports
from test_streaming import report

UTC = dt.timezone.utc
LAST = dt.date(2021, 6, 30)


def series(territory, values, end=LAST):
    """Made-up rows with one value a day up to `end`."""
    return [report("Alba", territory, end - dt.timedelta(days=len(values) - 1 - n), v, 0, dt.datetime(2021, 7, 1, tzinfo=UTC)) for n, v in enumerate(values)]


@pytest.fixture(scope="module")
def values(spark):
    rows = series("Steady", [10 * n for n in range(120)]) + series("New", [5, 6, 7]) + series("Gone", [n for n in range(90)], dt.date(2021, 5, 1))
    rows += series("Turned", [0] * 60 + [100 * n for n in range(60)]) + series("Unknown", [None, None])
    rows.append(report("Alba", "Steady", LAST, 7, 0, dt.datetime(2021, 6, 30, tzinfo=UTC)))  # replaced by a later load
    return location_values(spark.createDataFrame(rows, CASE_REPORTS_SCHEMA)).cache()


def test_growth_of_made_up_series(values):
    found = {r[0].split(",")[0]: tuple(r)[1:] for r in location_growth(values, F.lit(LAST)).collect()}
    assert found == {"Steady": (1190, 10.0), "New": (7, 0.0), "Gone": (89, 0.0), "Turned": (5900, 100.0)}
    ahead = forecast_next_weeks(values, F.lit(LAST)).where("combined_key LIKE 'Steady%'").orderBy("date").collect()
    assert [(r.date, r.predicted) for r in ahead] == [(LAST + dt.timedelta(days=n), 1190 + 10.0 * n) for n in range(1, 29)]


def test_later_values_do_not_change_the_proof(values):
    cutoff = LAST - dt.timedelta(days=28)
    before = held_back_forecast(values, F.lit(LAST))
    changed = values.withColumn("confirmed", F.when(F.col("date") > F.lit(cutoff), 1).otherwise(F.col("confirmed")))
    after = held_back_forecast(changed, F.lit(LAST))
    columns = ["combined_key", "date", "predicted"]
    assert sorted(before.select(columns).collect()) == sorted(after.select(columns).collect())
    assert {r.combined_key.split(",")[0] for r in before.collect()} == {"Steady", "Turned"}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_error_is_at_most_half_that_of_the_last_value(spark, folder):
    root = f"{data_root()}/{folder}"
    known = location_values(read_case_reports(spark, root))
    cutoff = known.select(F.date_sub(F.max("date"), 28)).first()[0]
    last = known.where(F.col("date") <= F.lit(cutoff)).groupBy("combined_key").agg(F.max_by("confirmed", "date").alias("last"))
    errors = forecast_location_cases(spark, root).join(last, "combined_key").agg(
        F.count("*"), F.sum(F.abs(F.col("predicted") - F.col("actual"))), F.sum(F.abs(F.col("last") - F.col("actual")))).first()
    assert errors[0] > 0 and errors[1] <= 0.5 * errors[2]


def test_an_empty_table_gives_no_forecast(spark):
    empty = location_values(spark.createDataFrame([], CASE_REPORTS_SCHEMA))
    assert held_back_forecast(empty, F.lit(None).cast("date")).collect() == []
