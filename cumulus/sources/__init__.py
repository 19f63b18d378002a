"""Readers for the panel and the service logs, with declared schemas."""

from cumulus.sources.tables import (
    CASE_REPORTS_SCHEMA,
    CONTENT_CATALOG_SCHEMA,
    CONTENT_REQUESTS_SCHEMA,
    PANEL_SCHEMA,
    REFRESH_RUNS_SCHEMA,
    SchemaMismatch,
    check_columns,
    load_panel,
    read_case_reports,
    read_catalog,
    read_checked,
    read_panel,
    read_refresh_runs,
    read_requests,
    table_path,
)

__all__ = [
    "CASE_REPORTS_SCHEMA",
    "CONTENT_CATALOG_SCHEMA",
    "CONTENT_REQUESTS_SCHEMA",
    "PANEL_SCHEMA",
    "REFRESH_RUNS_SCHEMA",
    "SchemaMismatch",
    "check_columns",
    "load_panel",
    "read_case_reports",
    "read_catalog",
    "read_checked",
    "read_panel",
    "read_refresh_runs",
    "read_requests",
    "table_path",
]
