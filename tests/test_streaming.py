"""Streaming jobs end in the same state as the batch reports, survive a restart from
their checkpoint without counting a row twice, and take late rows into account.
All rows are made up for the test."""

import datetime as dt
import glob
import os
import shutil
import tempfile


from panel_support import assert_same_rows
from cumulus.plans import history, reports
from cumulus.plans.requests import replay_request_cache
from cumulus.sources import CASE_REPORTS_SCHEMA, CONTENT_CATALOG_SCHEMA, CONTENT_REQUESTS_SCHEMA
from cumulus.streaming import reports as stream_reports
from cumulus.streaming import request_cache

UTC = dt.timezone.utc


def report(country, territory, day, confirmed, deaths, loaded):
    return (country, territory, None, None, f"{territory}, {country}", day, None, None, None,
            confirmed, deaths, None, None, loaded)


def land(spark, rows, schema, landing, position):
    """Write `rows` as one Parquet file in `landing`, ordered after earlier files."""
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(f"{staging}/out")
    part = glob.glob(f"{staging}/out/part-*.parquet")[0]
    target = os.path.join(landing, f"load-{position:04d}.parquet")
    shutil.copy(part, target)
    stamp = 1_700_000_000 + position
    os.utime(target, (stamp, stamp))


def loaded(day):
    return dt.datetime(day.year, day.month, day.day, 6, tzinfo=UTC) + dt.timedelta(days=1)


def months_of_reports():
    rows = []
    day = dt.date(2021, 1, 1)
    while day <= dt.date(2021, 3, 31):
        n = (day - dt.date(2021, 1, 1)).days
        rows.append(report("Alba", "North", day, 10 * n, n, loaded(day)))
        rows.append(report("Alba", "South", day, 5 * n, None, loaded(day)))
        rows.append(report("Bora", None, day, 3 * n, n // 2, loaded(day)))
        day += dt.timedelta(days=1)
    return rows


def test_streamed_reports_match_batch_and_restart_cleanly(spark, scratch):
    rows = months_of_reports()
    first, second = rows[: len(rows) // 2], rows[len(rows) // 2:]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    land(spark, first, CASE_REPORTS_SCHEMA, landing, 1)
    land(spark, second, CASE_REPORTS_SCHEMA, landing, 2)

    jobs = {
        "daily": (stream_reports.start_daily_country_totals, stream_reports.read_daily_country_totals,
                  lambda p: history.daily_country_totals(p)),
        "latest": (stream_reports.start_latest_totals, stream_reports.read_latest_totals, reports.summary_all_countries),
        "evolution": (stream_reports.start_evolution, stream_reports.read_evolution, reports.evolution_all_countries),
    }

    def run_all():
        for name, (start, _, _) in jobs.items():
            stream = stream_reports.read_report_stream(spark, landing, files_per_trigger=1)
            start(stream, f"{scratch}/{name}/table", f"{scratch}/{name}/checkpoint").awaitTermination()

    def check(all_rows):
        panel = spark.createDataFrame(all_rows, CASE_REPORTS_SCHEMA).select(
            "country_region", "province_state", "date", "confirmed", "deaths")
        for name, (_, read, batch) in jobs.items():
            got = [tuple(r) for r in read(spark, f"{scratch}/{name}/table").collect()]
            want = [tuple(r) for r in batch(panel).collect()]
            assert_same_rows(got, want)

    run_all()
    check(rows)

    # A late restatement of an old day and a repeated row arrive after a restart.
    late = [report("Alba", "North", dt.date(2021, 2, 28), 1000, 50, dt.datetime(2021, 6, 1, tzinfo=UTC)),
            report("Bora", None, dt.date(2021, 3, 31), 270, 45, dt.datetime(2021, 6, 1, tzinfo=UTC))]
    land(spark, late, CASE_REPORTS_SCHEMA, landing, 3)
    run_all()
    check(rows + late)


def test_streamed_cache_classification_matches_the_replay(spark, scratch):
    catalog = spark.createDataFrame(
        [("country_summary", "Country snapshot", ["country"], None), ("countries", None, [], "/countries/")],
        CONTENT_CATALOG_SCHEMA,
    )
    start = dt.datetime(2021, 4, 1, 8, tzinfo=UTC)
    calls = []
    for i in range(60):
        at = start + dt.timedelta(hours=5 * i)
        key = "countries" if i % 3 == 0 else "country_summary"
        country = None if key == "countries" else ("Alba" if i % 2 else "Bora")
        calls.append((i + 1, at, key, "library", country, None, None))
    calls.append((1000, start + dt.timedelta(hours=5), "country_summary", "library", "Alba", None, None))
    calls.sort(key=lambda c: (c[1], c[0]))
    landing = f"{scratch}/calls"
    os.makedirs(landing)
    for position in range(6):
        land(spark, calls[position * 11:(position + 1) * 11], CONTENT_REQUESTS_SCHEMA, landing, position)
    stream = request_cache.read_request_stream(spark, landing, files_per_trigger=1)
    query = request_cache.start_request_cache(stream, catalog, f"{scratch}/cache", f"{scratch}/cache-checkpoint")
    query.awaitTermination()
    # Each day's entries are dropped once the watermark passes the day.
    keys = {(c[2], c[4] if c[2] != "countries" else None, c[1].date()) for c in calls}
    kept = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p.get("stateOperators")]
    assert kept and max(kept) < len(keys) / 2
    assert sum(p["stateOperators"][0]["numRowsRemoved"] for p in query.recentProgress if p.get("stateOperators")) > 0
    got = [tuple(r) for r in spark.read.schema(request_cache.OUTPUT_SCHEMA).parquet(f"{scratch}/cache").collect()]
    want = replay_request_cache(spark.createDataFrame(calls, CONTENT_REQUESTS_SCHEMA), catalog)
    assert_same_rows(got, [tuple(r) for r in want.collect()])
    assert any(r[2] == "hit" for r in got) and any(r[2] == "miss" for r in got)


def test_cache_state_does_not_grow_with_the_number_of_datasets(spark, scratch):
    catalog = spark.createDataFrame([("country_summary", "Country snapshot", ["country"], None)], CONTENT_CATALOG_SCHEMA)
    start = dt.datetime(2021, 4, 1, 8, tzinfo=UTC)
    calls = [(i, start + dt.timedelta(seconds=i), "country_summary", "library", f"Land {i % 150}", None, None) for i in range(400)]
    landing = f"{scratch}/calls"
    os.makedirs(landing)
    for position in range(2):
        land(spark, calls[position * 200:(position + 1) * 200], CONTENT_REQUESTS_SCHEMA, landing, position)
    stream = request_cache.read_request_stream(spark, landing, files_per_trigger=1)
    query = request_cache.start_request_cache(stream, catalog, f"{scratch}/cache", f"{scratch}/cache-checkpoint")
    query.awaitTermination()
    kept = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p.get("stateOperators")]
    assert 0 < max(kept) <= request_cache.SLOTS_PER_DAY
    got = {r[0]: r[2] for r in spark.read.schema(request_cache.OUTPUT_SCHEMA).parquet(f"{scratch}/cache").collect()}
    assert got == {i: "miss" if i < 150 else "hit" for i in range(400)}


def test_arrivals_republish_only_the_affected_datasets(spark, scratch):
    from pyspark.sql import functions as F

    from cumulus.plans.requests import identity_key
    from cumulus.sinks import read_dataset, read_manifest, served_entries
    from cumulus.streaming import publish_on_arrival

    day = dt.date(2021, 4, 1)
    wanted = spark.createDataFrame(
        [
            ("country_summary", "Alba", None, "Country snapshot"),
            ("country_summary", "Bora", None, "Country snapshot"),
            ("country_list_summary", None, ["Alba"], "Several countries"),
            ("countries_all_time", None, None, "Every country"),
        ],
        "content_key string, country string, country_list array<string>, title string",
    ).select(
        "content_key", "title", "country", "country_list", F.lit(None).cast("date").alias("start_date"),
    )
    wanted = wanted.withColumn(
        "dataset_key", identity_key(F.col("content_key"), F.col("country"), F.col("country_list"), F.col("start_date"))
    )
    rows = months_of_reports()
    alba_and_bora = [r for r in rows if r[5] < dt.date(2021, 3, 1)]
    bora_only = [r for r in rows if r[5] >= dt.date(2021, 3, 1) and r[0] == "Bora"]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    land(spark, alba_and_bora, CASE_REPORTS_SCHEMA, landing, 1)
    land(spark, bora_only, CASE_REPORTS_SCHEMA, landing, 2)
    stream = stream_reports.read_report_stream(spark, landing, files_per_trigger=1)
    publish_on_arrival.start_publish_on_arrival(
        stream, wanted, f"{scratch}/published", f"{scratch}/state", f"{scratch}/checkpoint", run_date=day
    ).awaitTermination()

    versions = {}
    for r in read_manifest(spark, f"{scratch}/published").collect():
        versions[(r["content_key"], r["country"])] = versions.get((r["content_key"], r["country"]), 0) + 1
    assert versions == {
        ("country_summary", "Alba"): 1,
        ("country_summary", "Bora"): 2,
        ("country_list_summary", None): 1,
        ("countries_all_time", None): 2,
    }
    panel = spark.createDataFrame(alba_and_bora + bora_only, CASE_REPORTS_SCHEMA).select(
        "country_region", "province_state", "date", "confirmed", "deaths")
    served = {(r["content_key"], r["country"]): r.asDict() for r in served_entries(spark, f"{scratch}/published").collect()}
    bora = [tuple(r) for r in read_dataset(spark, f"{scratch}/published", served[("country_summary", "Bora")]).collect()]
    assert_same_rows(bora, [tuple(r) for r in reports.country_summary(panel, "Bora").collect()])
