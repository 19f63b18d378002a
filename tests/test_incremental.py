"""Incremental tables: merging loads and upserting day by day give the batch results,
reruns change nothing, and a stopped upsert resumes. Rows are made up for the test."""

import datetime as dt
from collections import defaultdict

import pytest

from panel_support import assert_same_rows
from cumulus.plans import history, incremental, reports
from cumulus.sources import CASE_REPORTS_SCHEMA
from test_streaming import report

UTC = dt.timezone.utc
D = dt.date


def at(day):
    return dt.datetime(day.year, day.month, day.day, 12, tzinfo=UTC)


ROWS = [
    report("Alba", "North", D(2021, 3, 1), 10, 1, at(D(2021, 3, 2))),
    report("Alba", "South", D(2021, 3, 1), 5, None, at(D(2021, 3, 2))),
    report("Bora", None, D(2021, 3, 1), 7, 0, at(D(2021, 3, 2))),
    report("Alba", "North", D(2021, 3, 2), 12, 1, at(D(2021, 3, 3))),
    # South reports 3-2 only two days later: Alba's latest date does not move back.
    report("Alba", "South", D(2021, 3, 2), 6, None, at(D(2021, 3, 5))),
    report("Bora", None, D(2021, 3, 3), 9, None, at(D(2021, 3, 4))),
    # A late row for an old date, and a repeated row on the latest date.
    report("Bora", None, D(2021, 3, 1), 1, 1, at(D(2021, 3, 6))),
    report("Alba", "North", D(2021, 3, 2), 12, 1, at(D(2021, 3, 6))),
    report("Cyra", None, D(2021, 3, 4), None, None, at(D(2021, 3, 6))),
]


def brute_force_upserts():
    """The row each touched country gets after each load day, by direct replay."""
    out = []
    for day in sorted({r[13].date() for r in ROWS}):
        seen = [r for r in ROWS if r[13].date() <= day]
        touched = {r[0] for r in ROWS if r[13].date() == day}
        for country in touched:
            mine = [r for r in seen if r[0] == country]
            latest = max(r[5] for r in mine)
            on = [r for r in mine if r[5] == latest]
            c = [r[9] for r in on if r[9] is not None]
            d = [r[10] for r in on if r[10] is not None]
            c, d = (sum(c) if c else None), (sum(d) if d else None)
            rate = None if c in (None, 0) or d is None else 100.0 * (d / c)
            out.append((day, country, latest.isoformat(), c, d, rate))
    return out


def test_upserts_replay_every_load_day_and_resume(spark, scratch):
    reports_frame = spark.createDataFrame(ROWS, CASE_REPORTS_SCHEMA)
    table = f"{scratch}/summary"
    assert incremental.upsert_latest_summary(spark, table, reports_frame, through=D(2021, 3, 3)) == D(2021, 3, 3)
    assert incremental.upsert_latest_summary(spark, table, reports_frame) == D(2021, 3, 6)
    assert incremental.upsert_latest_summary(spark, table, reports_frame) == D(2021, 3, 6)
    got = [tuple(r) for r in incremental.read_upserts(spark, table).collect()]
    assert_same_rows(got, brute_force_upserts())
    panel = reports_frame.select("country_region", "province_state", "date", "confirmed", "deaths")
    final = [tuple(r) for r in incremental.read_summary_table(spark, table).collect()]
    assert_same_rows(final, [tuple(r) for r in reports.summary_all_countries(panel).collect()])


def test_a_stopped_upsert_keeps_its_finished_groups_of_days(spark, scratch, monkeypatch):
    reports_frame = spark.createDataFrame(ROWS, CASE_REPORTS_SCHEMA)
    table, write, commits = f"{scratch}/summary", incremental.write_snapshot, []

    def stopping(*args, **options):
        if len(commits) == 1:
            raise RuntimeError("stopped")
        commits.append(write(*args, **options))

    monkeypatch.setattr(incremental, "write_snapshot", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.upsert_latest_summary(spark, table, reports_frame, days_per_commit=2)
    assert {r.load_day for r in incremental.read_upserts(spark, table).collect()} == {D(2021, 3, 2), D(2021, 3, 3)}
    monkeypatch.undo()
    assert incremental.upsert_latest_summary(spark, table, reports_frame, days_per_commit=2) == D(2021, 3, 6)
    assert_same_rows([tuple(r) for r in incremental.read_upserts(spark, table).collect()], brute_force_upserts())


def test_merging_loads_is_idempotent(spark, scratch):
    reports_frame = spark.createDataFrame(ROWS, CASE_REPORTS_SCHEMA)
    by_day = defaultdict(list)
    for r in ROWS:
        by_day[r[13].date()].append(r)
    loads = [(f"load-{day}", spark.createDataFrame(rows, CASE_REPORTS_SCHEMA)) for day, rows in sorted(by_day.items())]
    table = f"{scratch}/daily"
    merged = incremental.refresh_daily_totals(spark, table, loads)
    assert merged == [name for name, _ in loads]
    assert incremental.refresh_daily_totals(spark, table, loads) == []
    panel = reports_frame.select("country_region", "province_state", "date", "confirmed", "deaths")
    got = [tuple(r) for r in incremental.read_daily_table(spark, table).collect()]
    assert_same_rows(got, [tuple(r) for r in history.daily_country_totals(panel).collect()])
