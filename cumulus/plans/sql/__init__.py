"""Reference SQL stating what each report returns, in the DuckDB dialect.

Each ``<report>.sql`` file computes the same result as the Spark report of that
name, written independently with plain joins and window functions over the
stored tables (``case_reports``, ``content_requests``, ``refresh_runs``,
``content_catalog``). The tests run both and compare. Parameters appear as
``${name}`` and are filled with SQL literals by :func:`reference_sql`.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Sequence
from importlib import resources

SAMPLE_PARAMETERS = {
    "country": "Arvenland",
    "start_date": _dt.date(2023, 1, 15),
    "today": _dt.date(2023, 3, 10),
    "country_list": ["Arvenland", "Belmora", "Nyx", "Nowhereland", "Arvenland", "belmora"],
    "n": 5,
}


def sql_literal(value: object) -> str:
    """A DuckDB literal for a Python value (text is quoted with doubled apostrophes)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, _dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, Sequence):
        return "[" + ", ".join(sql_literal(v) for v in value) + "]::VARCHAR[]"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


# Reports that are another report under a second name share its reference SQL.
SAME_AS = {
    "scan_panel": "load_panel",
    "join_latest_snapshot": "table_latest_snapshot_rows",
    "join_latest_per_country": "latest_snapshot_rows",
    "join_period_snapshots": "period_snapshots",
    "join_as_of": "as_of_snapshot_rows",
    "top_k": "countries_ranking",
    "fn_period_increase": "daily_new_counts",
    "fn_day_diff": "reporting_lag",
    "fn_date_to_string": "latest_date_all_countries",
}


def names() -> list[str]:
    """Reports that have reference SQL."""
    files = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(files + list(SAME_AS))


def reference_sql(name: str, **parameters: object) -> str:
    """The reference SQL of report `name` with parameters filled in (sample values by default)."""
    text = resources.files(__name__).joinpath(f"{SAME_AS.get(name, name)}.sql").read_text()
    values = {**SAMPLE_PARAMETERS, **parameters}
    return re.sub(r"\$\{(\w+)\}", lambda m: sql_literal(values[m.group(1)]), text)


def reference_queries(**parameters: object) -> dict[str, str]:
    """Reference SQL of every report that has one."""
    return {name: reference_sql(name, **parameters) for name in names()}
