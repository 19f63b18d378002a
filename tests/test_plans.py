"""Physical plans: filters reach the scan, columns are pruned, no Python in batch
reports, and no plan pairs every row with every other."""

import re

import pytest

from panel_support import data_root
from cumulus.jobs import JOBS

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")
WRITING = {
    "daily_country_totals",
    "quarantine_unusable_reports",
    "validate_requests",
    "serve_evolution_route",
    "serve_countries_route",
    "export_json",
    "publish_daily_contents",
    "publish_daily",
    "forecast_location_cases",
    "resume_interrupted_refresh",
    "outdated_datasets",
    "rerun_due_datasets",
    "daily_totals_versions",
    "incremental_refresh_daily_totals",
    "upsert_latest_summary",
}


def plan_text(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.01"


@pytest.mark.parametrize("name", sorted(set(JOBS) - WRITING))
def test_no_cartesian_product_or_python(spark, folder, name):
    text = plan_text(JOBS[name](spark, folder))
    for word in FORBIDDEN:
        assert word not in text, f"{name} plans {word}"


def test_country_filter_and_columns_reach_the_scan(spark, folder):
    text = plan_text(JOBS["country_evolution"](spark, folder))
    assert "EqualTo(country_region,Arvenland)" in text
    assert "ReadSchema: struct<country_region:string,date:date,confirmed:bigint,deaths:bigint>" in text


def test_flagship_scans_once_and_shuffles_twice(spark, folder):
    frame = JOBS["evolution_all_countries"](spark, folder)
    text = frame._jdf.queryExecution().sparkPlan().toString()
    assert text.count("FileScan parquet") == 1
    executed = plan_text(frame)
    assert executed.count("Exchange hashpartitioning") <= 2


def test_as_of_date_bound_is_pushed(spark, folder):
    text = plan_text(JOBS["country_closest_date"](spark, folder))
    assert "LessThanOrEqual(d" in text


@pytest.mark.parametrize("name", ["territory_totals_all_countries", "territory_evolution", "country_closest_date_total_by_territory"])
def test_no_task_gets_all_days_of_a_countrys_territories(spark, folder, name):
    """Windows by country alone only follow an aggregate to one row per territory."""
    plan = JOBS[name](spark, folder)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    by_country = [k for k, line in enumerate(plan) if "Window [" in line and re.search(r", \[country_region#\d+\]$", line)]
    assert len(by_country) == 1
    grouped_by = next(line for line in plan[by_country[0]:] if "Aggregate [" in line).split("Aggregate [")[1].split("]")[0]
    assert "province_state#" in grouped_by and not re.search(r"\bdate#", grouped_by)


def test_answers_are_matched_to_calls_by_dataset_and_day(spark, folder):
    """By dataset alone, each call would be compared with the dataset's rows of every day."""
    plan = plan_text(JOBS["answer_logged_requests"](spark, folder)).splitlines()
    joins = [line for line in plan if re.search(r"Join \[dataset_key#", line)]
    by_day = [line for line in joins if "coalesce(run_date#" in line]
    assert len(joins) == 2 and len(by_day) == 1
    assert "BroadcastHashJoin" in next(line for line in joins if line not in by_day)
