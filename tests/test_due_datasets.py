"""Finding stale and outdated datasets and running them again. All tables are made up for the test."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from cumulus.plans import refresh, reports
from cumulus.sinks import load_content, read_attempts, read_manifest, rerun_due
from cumulus.sinks.publish import publish_datasets
from cumulus.sources import CASE_REPORTS_SCHEMA, CONTENT_CATALOG_SCHEMA, REFRESH_RUNS_SCHEMA
from test_golden import PANEL_ROWS
from test_publish import failing
from test_streaming import report

UTC = dt.timezone.utc
DAY1, DAY2 = dt.date(2021, 4, 1), dt.date(2021, 4, 2)


def at(day, hour):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def tables(spark):
    # Alba's rows arrive at nine on the second day, all others long before.
    rows = [report(c, p, d, n, dead, at(DAY2, 9) if c == "Alba" else at(dt.date(2021, 3, 31), 23)) for c, p, d, n, dead in PANEL_ROWS]
    catalog = [("country_summary", "Country snapshot", ["country"], None), ("countries_all_time", None, [], None),
               ("country_list_summary", None, ["country_list"], None), ("country_closest_date", None, ["country", "start_date"], None)]
    runs = []

    def run(key, day, hour, outcome, country=None, items=None, start=None):
        n = len(runs) + 1
        runs.append((n, key, country, items, start, day, at(day, hour), None, outcome, None, f"v{n}"))

    run("country_summary", DAY2, 8, "succeeded", "Alba")  # outdated an hour later
    run("country_summary", DAY2, 9, "succeeded", "Dune")  # fresh
    run("country_summary", DAY1, 8, "succeeded", "Bora")  # stale
    run("country_summary", DAY2, 8, "failed", "Bora")
    run("country_summary", DAY2, 8, "failed", "Nowhere")  # never succeeded; its answer is empty
    run("country_summary", DAY2, 8, "failed")  # no country: cannot succeed
    run("countries_all_time", DAY2, 8, "succeeded")  # outdated: covers every row
    run("country_list_summary", DAY2, 8, "succeeded", None, ["Dune", "Alba", "Dune"])  # outdated
    run("country_list_summary", DAY2, 8, "succeeded", None, ["Dune", None])
    run("country_list_summary", DAY2, 8, "succeeded", "Dune", ["Alba"])  # both limits: covers no row
    run("country_closest_date", DAY1, 8, "succeeded", "Bora", None, "2021-02-30")  # stale, not a date
    runs.append(runs[0])
    return (spark.createDataFrame(rows, CASE_REPORTS_SCHEMA).cache(), spark.createDataFrame(catalog, CONTENT_CATALOG_SCHEMA),
            spark.createDataFrame(runs, REFRESH_RUNS_SCHEMA))


def test_outdated_datasets_count_the_rows_they_cover(spark, tables):
    rows, _, runs = tables
    alba = sum(r[0] == "Alba" for r in PANEL_ROWS)
    found = {(r.content_key, r.country, r.country_list and tuple(r.country_list)): r.new_reports for r in refresh.outdated_datasets(runs, rows).collect()}
    # The stale dataset of Bora is from before the last rows of Alba, which it does not cover.
    assert found == {("country_summary", "Alba", None): alba, ("countries_all_time", None, None): alba,
                     ("country_list_summary", None, ("Alba", "Dune")): alba}


def outcomes(frame):
    return {(r.content_key, r.country, r.country_list and tuple(r.country_list)): (r.outcome, r.row_count, r.served_run_date) for r in frame.collect()}


def test_reruns_go_on_after_a_stop_and_keep_the_last_good_result(spark, tables, scratch):
    rows, catalog, runs = tables
    due = refresh.due_datasets(runs, rows)
    expected = {
        ("country_summary", "Alba", None): ("succeeded", 1, DAY2), ("country_summary", "Bora", None): ("succeeded", 1, DAY2),
        ("country_summary", "Nowhere", None): ("succeeded", 0, DAY2), ("country_summary", None, None): ("failed", None, None),
        ("countries_all_time", None, None): ("succeeded", 8, DAY2), ("country_list_summary", None, ("Alba", "Dune")): ("succeeded", 2, DAY2),
        ("country_closest_date", "Bora", None): ("failed", None, DAY1)}
    # The first run stops after one content: only that content's datasets are asked for.
    early = refresh.runnable_datasets(due.where("content_key = 'countries_all_time'"), catalog).withColumn("run_date", F.lit(DAY2))
    publish_datasets(spark, rows, early.drop("dataset", "served_run_date"), scratch)
    stored = read_manifest(spark, scratch).first()
    assert outcomes(rerun_due(spark, rows, due, catalog, scratch, DAY2)) == expected
    assert stored in read_manifest(spark, scratch).collect()
    assert read_manifest(spark, scratch).count() == 5
    # Nothing is due any more for that day, so not even a broken panel is read.
    assert outcomes(rerun_due(spark, failing(rows), due, catalog, scratch, DAY2)) == expected
    # On the next day the panel is broken: every run fails and is recorded, and the results stay.
    failed = outcomes(rerun_due(spark, failing(rows), due, catalog, scratch, dt.date(2021, 4, 3)))
    assert set(failed) == set(expected) and all(f[:2] == ("failed", None) for f in failed.values())
    assert read_attempts(spark, scratch).count() == 3 * len(expected)
    assert read_manifest(spark, scratch).count() == 5


def test_files_are_shared_and_empty_results_are_read_back(spark, tables, scratch):
    rows, catalog, _ = tables
    names = spark.range(300).select(F.lit("country_summary").alias("content_key"), F.concat(F.lit("Land "), "id").alias("country"))
    names = names.unionByName(rows.select(F.lit("country_summary").alias("content_key"), F.col("country_region").alias("country")).distinct())
    listed = names.withColumns({"country_list": F.lit(None).cast("array<string>"), "start_date": F.lit(None).cast("string")})
    wanted = refresh.runnable_datasets(listed, catalog).withColumn("run_date", F.lit(DAY1))
    assert publish_datasets(spark, rows, wanted.unionByName(wanted), scratch).count() == 308
    assert len(glob.glob(f"{scratch}/data/**/*.parquet", recursive=True)) <= 8
    assert load_content(spark, failing(rows), catalog, scratch, "country_summary", today=DAY1, country="Land 7").collect() == []
    found = load_content(spark, failing(rows), catalog, scratch, "country_summary", today=DAY1, country="Alba")
    assert found.collect() == reports.country_summary(rows, "Alba").collect()
    assert load_content(spark, rows, catalog, scratch, "country_summary", today=DAY2, country="Atlantis").columns == found.columns


def test_a_dataset_logged_with_and_without_a_time_runs_once(spark, tables, scratch):
    from cumulus.sinks import rerun_interrupted

    rows, catalog, _ = tables
    runs = [(n, "country_closest_date", "Bora", None, start, DAY1, at(DAY1, 8), None, "failed", None, "v") for n, start in enumerate(["2021-03-01", "2021-03-01T10:00:00"])]
    entries = rerun_interrupted(spark, rows, spark.createDataFrame(runs, REFRESH_RUNS_SCHEMA), catalog, scratch).collect()
    assert [e.row_count for e in entries] == [1]
