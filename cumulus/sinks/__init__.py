"""Writers: JSON export and versioned daily publication."""

from cumulus.sinks.json_records import export_json, read_json_records
from cumulus.sinks.publish import (
    busiest_request_day,
    load_content,
    publish_daily,
    publish_datasets,
    read_attempts,
    read_dataset,
    read_manifest,
    requested_datasets,
    rerun_due,
    rerun_interrupted,
    served_entries,
)

__all__ = [
    "busiest_request_day",
    "export_json",
    "load_content",
    "publish_daily",
    "publish_datasets",
    "read_attempts",
    "read_dataset",
    "read_json_records",
    "read_manifest",
    "requested_datasets",
    "rerun_due",
    "rerun_interrupted",
    "served_entries",
]
