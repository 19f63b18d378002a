"""Restated location-days: each report is shuffled once, and crowded days spread over tasks.
The reports are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cumulus.plans.quality import restated_reports

DAY = dt.date(2021, 3, 1)
SCHEMA = "combined_key string, date date, confirmed bigint, deaths bigint, loaded_at timestamp"


def loaded(hour):
    return dt.datetime(2021, 3, 2, hour)


def shuffles(frame):
    return frame._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture(scope="module")
def reports(spark):
    rows = [
        ("once", DAY, 1, 1, loaded(1)),
        ("copied", DAY, 1, None, loaded(1)),
        ("copied", DAY, 1, None, loaded(2)),
        ("restated", DAY, 5, 1, loaded(3)),
        ("restated", DAY, 4, 1, loaded(1)),
        ("restated", DAY, 5, 1, loaded(9)),
        ("restated", DAY, 5, 2, loaded(4)),
        ("to null", DAY, None, None, loaded(2)),
        ("to null", DAY, None, 0, loaded(1)),
        ("to null", DAY, None, None, loaded(3)),
        (None, DAY, 1, 1, loaded(1)),
        (None, DAY, 2, 1, loaded(2)),
        ("undated", None, 1, 1, loaded(1)),
        ("undated", None, 2, 1, loaded(2)),
        ("", DAY, 1, 1, None),
        ("", DAY, 2, 1, loaded(5)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


EXPECTED = {
    ("restated", DAY, 3, loaded(1), loaded(9)),
    ("to null", DAY, 2, loaded(1), loaded(3)),
    (None, DAY, 2, loaded(1), loaded(2)),
    ("", DAY, 2, loaded(5), loaded(5)),
}


def test_each_report_is_shuffled_once(reports):
    assert shuffles(restated_reports(reports)) == 1


@pytest.mark.parametrize("crowded_day", [10_000, 2, 0])
def test_copies_nulls_and_empty_keys(reports, crowded_day):
    """With low limits, some or all location-days count as crowded; the result is the same."""
    found = [tuple(r) for r in restated_reports(reports, crowded_day).collect()]
    assert len(found) == len(EXPECTED) and set(found) == EXPECTED


def test_no_reports(reports):
    assert restated_reports(reports.where("false")).collect() == []


def test_a_crowded_day_is_grouped_before_it_is_shuffled(spark, reports):
    """Reports of one location-day that fill most of the table are not sorted by one task."""
    crowd = spark.range(3000).select(
        F.lit("crowd").alias("combined_key"),
        F.lit(DAY).alias("date"),
        (F.col("id") % 7).alias("confirmed"),
        F.lit(1).cast("bigint").alias("deaths"),
        F.lit(loaded(6)).alias("loaded_at"),
    )
    frame = restated_reports(reports.unionByName(crowd), crowded_day=1000)
    assert "partial_min(loaded_at" in frame._jdf.queryExecution().executedPlan().toString()
    found = [tuple(r) for r in frame.collect()]
    assert len(found) == len(EXPECTED) + 1
    assert set(found) == EXPECTED | {("crowd", DAY, 7, loaded(6), loaded(6))}
