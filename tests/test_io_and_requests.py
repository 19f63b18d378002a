"""Readers, SQL binding, JSON export, call validation, dataset identity and the
approximate reports. Call logs here are made up for the test."""

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panel_support import data_root
from cumulus.plans import history, quality
from cumulus.plans.requests import request_dataset_keys, validate_requests
from cumulus.sinks import export_json, read_json_records
from cumulus.sources import (
    CONTENT_CATALOG_SCHEMA,
    CONTENT_REQUESTS_SCHEMA,
    SchemaMismatch,
    load_panel,
    read_case_reports,
    read_panel,
)
from cumulus.sources.sql import run_sql

UTC = dt.timezone.utc


def test_load_panel_maps_names_and_rejects_bad_schemas(spark, scratch):
    source = spark.createDataFrame(
        [("Alba", None, dt.date(2021, 1, 1), 3, 1)],
        "country string, state string, day date, cases bigint, deaths bigint",
    )
    source.write.parquet(f"{scratch}/renamed")
    mapping = {"country_region": "country", "province_state": "state", "date": "day", "confirmed": "cases"}
    panel = load_panel(spark, f"{scratch}/renamed", mapping)
    assert panel.columns == ["country_region", "province_state", "date", "confirmed", "deaths"]
    assert [tuple(r) for r in panel.collect()] == [("Alba", None, dt.date(2021, 1, 1), 3, 1)]
    with pytest.raises(SchemaMismatch):
        load_panel(spark, f"{scratch}/renamed")
    source.withColumn("cases", F.col("cases").cast("string")).write.parquet(f"{scratch}/retyped")
    with pytest.raises(SchemaMismatch):
        load_panel(spark, f"{scratch}/retyped", mapping)


def test_sql_binds_values_instead_of_pasting_them(spark):
    panel = spark.createDataFrame(
        [("E'ra", dt.date(2021, 1, 1), 1), ("Alba", dt.date(2021, 1, 2), 2)], "country_region string, date date, confirmed bigint"
    )
    text = "SELECT country_region FROM {panel} WHERE array_contains(:names, country_region) AND date <= :until"
    got = run_sql(spark, text, {"names": ["E'ra", "x' OR '1'='1"], "until": dt.date(2021, 1, 1)}, panel=panel)
    assert [r[0] for r in got.collect()] == ["E'ra"]


def test_json_export_keeps_null_members(spark, scratch):
    frame = spark.createDataFrame([("Alba", None, dt.date(2021, 1, 1))], "country string, rate double, day date")
    export_json(frame, f"{scratch}/json")
    lines = []
    for name in os.listdir(f"{scratch}/json"):
        if name.startswith("part-"):
            with open(f"{scratch}/json/{name}") as fh:
                lines += [json.loads(line) for line in fh if line.strip()]
    assert lines == [{"country": "Alba", "rate": None, "day": "2021-01-01"}]
    back = read_json_records(spark, f"{scratch}/json", T.StructType.fromJson(frame.schema.jsonValue()))
    assert [tuple(r) for r in back.collect()] == [("Alba", None, dt.date(2021, 1, 1))]


@pytest.fixture(scope="module")
def calls(spark):
    catalog = spark.createDataFrame(
        [
            ("country_summary", "Country snapshot", ["country"], None),
            ("country_closest_date", None, ["country", "start_date"], None),
            ("country_list_summary", "Several countries", ["country_list"], None),
            ("countries", None, [], "/countries/"),
        ],
        CONTENT_CATALOG_SCHEMA,
    )
    t = dt.datetime(2021, 4, 1, 9, tzinfo=UTC)
    rows = [
        (1, t, "country_summary", "http", "Alba", None, None),
        (2, t, "country_summary", "http", "Alba", ["x"], "2021-01-01"),
        (3, t, "country_summary", "http", "alba", None, None),
        (4, t, "country_closest_date", "library", "Alba", None, "2021-03-05"),
        (5, t, "country_closest_date", "library", "Alba", None, "2021-03-05T10:00:00"),
        (6, t, "country_closest_date", "library", "Alba", None, "2021-03-05 23:59:59"),
        (7, t, "country_closest_date", "library", "Alba", None, "2021-02-30"),
        (8, t, "country_closest_date", "library", "Alba", None, "2021/03/05"),
        (9, t, "country_closest_date", "library", "Alba", None, "2021-03-05 junk"),
        (10, t, "country_closest_date", "library", "Alba", None, "2021-03-05T24:00:00"),
        (11, t, "country_closest_date", "library", "Alba", None, None),
        (12, t, "country_list_summary", "library", None, ["b", "a", "b"], None),
        (13, t, "country_list_summary", "library", None, ["a", "b"], None),
        (14, t, "country_list_summary", "library", None, [], None),
        (15, t, "country_list_summary", "library", None, None, None),
        (16, t, "COUNTRIES", "library", None, None, None),
        (17, t, "", "library", None, None, None),
        (18, t, "countries", "http", "ignored", None, "junk"),
        (19, t, "countries", "library", None, None, None),
    ]
    return spark.createDataFrame(rows, CONTENT_REQUESTS_SCHEMA), catalog


def test_validation_statuses(calls):
    requests, catalog = calls
    status = {r["request_id"]: r["status"] for r in validate_requests(requests, catalog).collect()}
    assert status == {
        1: "ok", 2: "ok", 3: "ok", 4: "ok", 5: "ok", 6: "ok", 7: "bad_date", 8: "bad_date", 9: "bad_date",
        10: "bad_date", 11: "missing_parameter", 12: "ok", 13: "ok", 14: "ok", 15: "missing_parameter",
        16: "unknown_key", 17: "unknown_key", 18: "ok", 19: "ok",
    }


def test_dataset_keys_are_equal_exactly_for_equal_datasets(calls):
    requests, catalog = calls
    key = {r["request_id"]: r["dataset_key"] for r in request_dataset_keys(requests, catalog).collect()}
    same = [(1, 2), (4, 5), (4, 6), (12, 13), (18, 19)]
    different = [(1, 3), (1, 4), (12, 14), (4, 18)]
    for a, b in same:
        assert key[a] == key[b], (a, b)
    for a, b in different:
        assert key[a] != key[b], (a, b)
    again = {r["request_id"]: r["dataset_key"] for r in request_dataset_keys(requests, catalog).collect()}
    assert again == key


def test_approximate_distinct_locations_are_close(spark):
    reports_frame = read_case_reports(spark, f"{data_root()}/sf0.01")
    exact = {
        r[0]: r[1]
        for r in reports_frame.where(F.col("country_region").isNotNull())
        .groupBy("country_region").agg(F.count_distinct("combined_key")).collect()
    }
    approx = {r[0]: r[1] for r in quality.approx_distinct_locations(reports_frame).collect()}
    assert approx.keys() == exact.keys()
    for country, count in exact.items():
        if count <= 100:
            assert approx[country] == count, country
        else:
            assert abs(approx[country] - count) <= 0.05 * count, country


def test_approximate_quantiles_fall_within_the_rank_tolerance(spark):
    panel = read_panel(spark, f"{data_root()}/sf0.01")
    values = {}
    for r in history.daily_new_counts(panel).where(F.col("new_confirmed").isNotNull()).select("country_region", "new_confirmed").collect():
        values.setdefault(r[0], []).append(r[1])
    got = {r[0]: r for r in history.approx_daily_increase_quantiles(panel).collect()}
    assert got.keys() == values.keys()
    for country, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[country]["values"] == n
        for q, column in ((0.5, "p50"), (0.9, "p90")):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            allowed = set(xs[max(target - slack, 1) - 1: min(target + slack, n)])
            assert got[country][column] in allowed, (country, column)


def test_load_panel_from_a_catalog_table(spark):
    rows = spark.createDataFrame(
        [("Alba", "North", dt.date(2021, 1, 1), 3, 1)],
        "country_region string, province_state string, date date, confirmed bigint, deaths bigint",
    )
    rows.createOrReplaceTempView("made_up_panel")
    panel = load_panel(spark, "made_up_panel", fmt="table")
    assert [tuple(r) for r in panel.collect()] == [("Alba", "North", dt.date(2021, 1, 1), 3, 1)]
    rows.drop("deaths").createOrReplaceTempView("made_up_panel_without_deaths")
    with pytest.raises(SchemaMismatch):
        load_panel(spark, "made_up_panel_without_deaths", fmt="table")


def test_name_variants_trim_unicode_spaces_and_lower_case(spark):
    from cumulus.sources import CASE_REPORTS_SCHEMA

    # Made-up country texts: padding with ordinary and no-break spaces, other case.
    texts = ["Alba", "Alba", " Alba", "ALBA\u00a0", "Bora", "São Verin", "SÃO VERIN"]
    rows = [(t, None, None, None, "k", dt.date(2021, 1, 1), None, None, None, 1, 0, None, None, dt.datetime(2021, 1, 2, tzinfo=UTC)) for t in texts]
    frame = spark.createDataFrame(rows, CASE_REPORTS_SCHEMA)
    got = sorted(tuple(r) for r in quality.country_name_variants(frame).collect())
    expected = sorted(
        (t, t.strip().lower(), texts.count(t), "Alba" if t.strip().lower() == "alba" else "SÃO VERIN")
        for t in set(texts) if t != "Bora"
    )
    assert got == expected


def test_a_date_with_a_line_break_is_no_date(spark):
    from cumulus.functions.measures import parse_date_argument, request_date

    texts = spark.createDataFrame([("2021-03-05\n",), ("2021-03-05",), ("2021-03-05 10:00:00\n",)], "t string")
    assert [r.d is not None for r in texts.select(request_date(texts.t).alias("d")).collect()] == [False, True, False]
    with pytest.raises(ValueError):
        parse_date_argument("2021-03-05\n")
