"""Set-at-a-time content answers equal the per-dataset report functions."""

import pytest
from pyspark.sql import functions as F

from panel_support import data_root
from cumulus import jobs
from cumulus.plans import reports
from cumulus.sinks import busiest_request_day, publish_daily, read_dataset, served_entries
from cumulus.sources import read_catalog, read_panel, read_requests


def single(panel, key, country, country_list, start_date, today):
    calls = {
        "countries_ranking": lambda: reports.countries_ranking(panel),
        "country_summary": lambda: reports.country_summary(panel, country),
        "country_evolution": lambda: reports.country_evolution(panel, country),
        "countries": lambda: reports.countries(panel, today),
        "country_latest_date": lambda: reports.country_latest_date(panel, country),
        "country_latest_date_total_confirmed": lambda: reports.country_latest_date_total_confirmed(panel, country),
        "country_latest_date_total_dead": lambda: reports.country_latest_date_total_dead(panel, country),
        "country_latest_date_total": lambda: reports.country_latest_date_total(panel, country),
        "country_latest_date_total_by_territory": lambda: reports.country_latest_date_total_by_territory(panel, country),
        "country_territories": lambda: reports.country_territories(panel, country),
        "country_closest_date": lambda: reports.country_closest_date(panel, country, start_date),
        "country_closest_date_total": lambda: reports.country_closest_date_total(panel, country, start_date),
        "country_closest_date_total_by_territory": lambda: reports.country_closest_date_total_by_territory(panel, country, start_date),
        "country_list_summary": lambda: reports.country_list_summary(panel, country_list or []),
        "countries_all_time": lambda: reports.countries_all_time(panel),
    }
    return calls[key]()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def tables(spark, folder):
    return read_panel(spark, folder), read_requests(spark, folder), read_catalog(spark, folder)


def test_published_datasets_equal_the_single_reports(spark, tables, scratch):
    panel, requests, catalog = tables
    day = busiest_request_day(requests, catalog)
    manifest = publish_daily(spark, panel, requests, catalog, f"{scratch}/pub", day).collect()
    assert manifest
    served = {r["dataset_key"]: r.asDict() for r in served_entries(spark, f"{scratch}/pub").collect()}
    for entry in served.values():
        expected = single(panel, entry["content_key"], entry["country"], entry["country_list"], entry["start_date"], day)
        stored = read_dataset(spark, f"{scratch}/pub", entry)
        assert stored.count() == entry["row_count"] == expected.count(), entry["content_key"]
        assert sorted(map(tuple, stored.select(*expected.columns).collect()), key=str) == sorted(
            map(tuple, expected.collect()), key=str
        ), entry["content_key"]


def test_logged_calls_get_their_content_rows(spark, tables, folder):
    panel, requests, catalog = tables
    answered = jobs.answer_logged_requests(spark, folder)
    counts = {r["request_id"]: r["count"] for r in answered.groupBy("request_id").count().collect()}
    sample = (
        requests.join(jobs.validate_requests(spark, folder).where(F.col("status") == "ok").select("request_id"), "request_id")
        .orderBy("request_id")
        .limit(25)
        .collect()
    )
    seen = set()
    for call in sample:
        if call["content_key"] in seen:
            continue
        seen.add(call["content_key"])
        start = call["start_date"][:10] if call["start_date"] else None
        today = call["requested_at"].date()
        expected = single(panel, call["content_key"], call["country"], call["country_list"], start, today).count()
        assert counts.get(call["request_id"], 0) == expected, call["content_key"]
