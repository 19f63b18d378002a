"""Relational building blocks: daily totals, latest and as-of snapshots."""

from cumulus.operators.snapshots import (
    COUNTRY,
    DATE,
    TERRITORY,
    as_of_dates,
    attach_totals,
    compact_panel,
    daily_totals,
    evolution_figures,
    latest_dates,
    latest_totals,
    period_snapshots,
    rows_on_country_latest,
    rows_on_table_latest,
    table_latest_date,
    territories_up_to_date,
)

__all__ = [
    "COUNTRY",
    "DATE",
    "TERRITORY",
    "as_of_dates",
    "attach_totals",
    "compact_panel",
    "daily_totals",
    "evolution_figures",
    "latest_dates",
    "latest_totals",
    "period_snapshots",
    "rows_on_country_latest",
    "rows_on_table_latest",
    "table_latest_date",
    "territories_up_to_date",
]
