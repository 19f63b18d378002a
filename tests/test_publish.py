"""Daily publication: compute once per dataset and day, keep the last good version.
All tables here are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cumulus.sinks import publish_daily, read_dataset, read_manifest, served_entries
from cumulus.sources import CONTENT_CATALOG_SCHEMA, CONTENT_REQUESTS_SCHEMA
from test_golden import PANEL_ROWS, SCHEMA

DAY1, DAY2 = dt.date(2021, 4, 1), dt.date(2021, 4, 2)


def at(day, hour):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark):
    panel = spark.createDataFrame(PANEL_ROWS, SCHEMA)
    catalog = spark.createDataFrame(
        [
            ("country_summary", "Country snapshot", ["country"], None),
            ("countries_ranking", "Leading countries", [], None),
            ("countries", None, [], "/countries/"),
        ],
        CONTENT_CATALOG_SCHEMA,
    )
    calls = [
        (1, at(DAY1, 9), "country_summary", "library", "Alba", None, None),
        (2, at(DAY1, 10), "country_summary", "library", "Alba", None, "ignored"),
        (3, at(DAY1, 11), "countries_ranking", "library", None, None, None),
        (4, at(DAY1, 12), "countries", "http", None, None, None),
        (5, at(DAY1, 13), "country_summary", "library", "alba", None, None),
        (6, at(DAY1, 14), "no_such_content", "library", None, None, None),
        (7, at(DAY2, 9), "country_summary", "library", "Alba", None, None),
        (8, at(DAY2, 10), "countries_ranking", "library", None, None, None),
    ]
    requests = spark.createDataFrame(calls, CONTENT_REQUESTS_SCHEMA)
    return panel, requests, catalog


def failing(panel):
    broken = F.when(F.col("confirmed").isNotNull(), F.raise_error(F.lit("injected failure")))
    return panel.withColumn("confirmed", broken.cast("long"))


def manifest_rows(frame):
    return sorted((r["content_key"], r["country"], r["row_count"]) for r in frame.collect())


def test_publication_lifecycle(spark, tables, scratch):
    panel, requests, catalog = tables
    root = f"{scratch}/published"

    first = publish_daily(spark, panel, requests, catalog, root, DAY1)
    assert manifest_rows(first) == [
        ("countries", None, 7),
        ("countries_ranking", None, 5),
        ("country_summary", "Alba", 1),
        ("country_summary", "alba", 0),
    ]
    versions = read_manifest(spark, root).count()

    again = publish_daily(spark, failing(panel), requests, catalog, root, DAY1)
    assert manifest_rows(again) == manifest_rows(first)
    assert read_manifest(spark, root).count() == versions

    publish_daily(spark, failing(panel), requests, catalog, root, DAY2, on_error="keep")
    served = {(r["content_key"], r["country"]): r for r in served_entries(spark, root, today=DAY2).collect()}
    summary = served[("country_summary", "Alba")]
    assert summary["run_date"] == DAY1 and not summary["fresh"]
    assert [tuple(r) for r in read_dataset(spark, root, summary.asDict()).collect()] == [
        ("Alba", "2021-03-31", 200, 10, 5.0)
    ]

    publish_daily(spark, panel, requests, catalog, root, DAY2)
    served = {(r["content_key"], r["country"]): r for r in served_entries(spark, root, today=DAY2).collect()}
    assert served[("country_summary", "Alba")]["fresh"]
    assert served[("countries_ranking", None)]["fresh"]
    assert served[("countries", None)]["run_date"] == DAY1


def test_failure_with_nothing_stored_raises(spark, tables, scratch):
    panel, requests, catalog = tables
    with pytest.raises(Exception):
        publish_daily(spark, failing(panel), requests, catalog, f"{scratch}/published", DAY1)
    # Only contents that never read the broken column can have been published.
    published = {r["content_key"] for r in read_manifest(spark, f"{scratch}/published").collect()}
    assert published <= {"countries"}


def test_rerun_publishes_only_the_interrupted_datasets(spark, tables, scratch):
    from cumulus.sinks import rerun_interrupted
    from cumulus.sources import REFRESH_RUNS_SCHEMA

    panel, _, catalog = tables
    started = dt.datetime(2021, 4, 1, 8, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame(
        [
            (1, "country_summary", "Alba", None, None, DAY1, started, None, None, None, "v1"),
            (2, "country_summary", "Bora", None, None, DAY1, started, started, "failed", None, "v2"),
            (3, "country_summary", "Bora", None, None, DAY1, started, started, "succeeded", 1, "v3"),
            (4, "countries_ranking", None, None, None, DAY1, started, started, "failed", None, "v4"),
            (4, "countries_ranking", None, None, None, DAY1, started, started, "failed", None, "v4"),
        ],
        REFRESH_RUNS_SCHEMA,
    )
    entries = rerun_interrupted(spark, panel, runs, catalog, f"{scratch}/published")
    assert sorted((r["content_key"], r["country"], r["row_count"]) for r in entries.collect()) == [
        ("countries_ranking", None, 5),
        ("country_summary", "Alba", 1),
    ]
    again = rerun_interrupted(spark, panel, runs, catalog, f"{scratch}/published")
    assert again.count() == 2
    assert read_manifest(spark, f"{scratch}/published").count() == 2


def test_load_content_computes_once_a_day_and_keeps_the_last_good(spark, tables, scratch):
    from cumulus.sinks import load_content

    panel, _, catalog = tables
    root = f"{scratch}/published"
    first = load_content(spark, panel, catalog, root, "countries_ranking", today=DAY1)
    assert [r["country_region"] for r in first.collect()] == ["Dune", "Alba", "E'ra", "Gala", "Cyra"]
    again = load_content(spark, failing(panel), catalog, root, "countries_ranking", today=DAY1)
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in first.collect()]
    kept = load_content(spark, failing(panel), catalog, root, "countries_ranking", today=DAY2, on_error="keep")
    assert kept.count() == 5
    summary = load_content(spark, panel, catalog, root, "country_summary", today=DAY1, country="Bora", start_date="junk")
    assert [tuple(r) for r in summary.collect()] == [("Bora", "2021-03-30", 500, 50, 10.0)]
    with pytest.raises(ValueError):
        load_content(spark, panel, catalog, root, "country_summary", today=DAY1)
    with pytest.raises(KeyError):
        load_content(spark, panel, catalog, root, "no_such_content", today=DAY1)
    with pytest.raises(Exception):
        load_content(spark, failing(panel), catalog, root, "country_summary", today=DAY1, country="Alba")


def test_manifest_folders_of_many_days_are_written_by_several_tasks(spark, scratch):
    import glob

    from cumulus.plans.contents import content_identity
    from cumulus.sinks.publish import publish_datasets

    panel = spark.createDataFrame(
        [("Alba", None, dt.date(2021, 1, 1), 5, 1)],
        "country_region string, province_state string, date date, confirmed long, deaths long",
    )
    none = F.lit(None)
    datasets = spark.range(30).select(
        F.lit("countries_all_time").alias("content_key"), content_identity("countries_all_time").alias("dataset_key"),
        none.cast("string").alias("title"), none.cast("string").alias("country"),
        none.cast("array<string>").alias("country_list"), none.cast("date").alias("start_date"),
        F.date_add(F.lit(dt.date(2021, 1, 1)), F.col("id").cast("int")).alias("run_date"),
    )
    assert publish_datasets(spark, panel, datasets, f"{scratch}/pub").count() == 30
    files = glob.glob(f"{scratch}/pub/manifest/version=*/run_date=*/part-*.parquet")
    assert len(files) == 30
    assert len({f.rsplit("/", 1)[1].split("-")[1] for f in files}) > 1
