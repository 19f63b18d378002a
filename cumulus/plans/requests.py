"""The service's call log: validation, dataset identity and the once-a-day cache.

A call names a content of the catalog and passes parameters. The service keeps
one stored result per dataset and day, where a dataset is a content together
with the parameters that content takes. These jobs replay that logic over the
whole call log at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions import request_date, utc_date

STATUS_OK = "ok"


def _takes(name: str) -> Column:
    return F.coalesce(F.array_contains(F.col("parameters"), F.lit(name)), F.lit(False))


def with_catalog(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach each call's catalog entry (parameters, title; NULL for unknown keys).

    The catalog lists the contents the service offers; it is a fixed, small
    table, so it is broadcast to the call log instead of shuffling the log.
    """
    entries = catalog.select("content_key", "parameters", "title")
    return requests.join(F.broadcast(entries), "content_key", "left")


def validation_status(frame: DataFrame) -> Column:
    """First failing check of a call joined to its catalog entry, else 'ok'.

    Checks in order: the key exists in the catalog (exact text), every
    parameter the content takes is given (an empty list or text counts as
    given), and a required start_date is a valid date or date-time.
    """
    missing = (
        (_takes("country") & F.col("country").isNull())
        | (_takes("country_list") & F.col("country_list").isNull())
        | (_takes("start_date") & F.col("start_date").isNull())
    )
    bad_date = _takes("start_date") & request_date(F.col("start_date")).isNull()
    return (
        F.when(F.col("parameters").isNull(), F.lit("unknown_key"))
        .when(missing, F.lit("missing_parameter"))
        .when(bad_date, F.lit("bad_date"))
        .otherwise(F.lit(STATUS_OK))
    )


def identity_key(content_key: Column, country: Column, country_list: Column, start_date: Column) -> Column:
    """SHA-256 of the canonical JSON form of a dataset's content and parameters.

    `country_list` must already be the sorted set of distinct items and
    `start_date` a date; parameters the content does not take are NULL.
    """
    canonical = F.struct(
        content_key.cast("string").alias("content_key"),
        country.cast("string").alias("country"),
        country_list.cast("array<string>").alias("country_list"),
        start_date.cast("date").alias("start_date"),
    )
    return F.sha2(F.to_json(canonical, {"ignoreNullFields": "false"}), 256)


def content_identity(content_key: str) -> Column:
    """Dataset identity of a content that takes no parameters."""
    none = F.lit(None)
    return identity_key(F.lit(content_key), none, none, none)


def dataset_identity(frame: DataFrame) -> Column:
    """Stable text key of the dataset that answers a validated call.

    Equal for two calls exactly when the content is the same and every
    parameter the content takes is equal: country as exact text, the list as
    the sorted set of its distinct items, start_date by its date part.
    Parameters the content does not take are ignored. The key is a SHA-256 of
    a canonical JSON form, so it is the same in every run.
    """
    country, country_list, start_date = dataset_parameters(frame)
    return identity_key(F.col("content_key"), country, country_list, start_date)


def dataset_parameters(frame: DataFrame) -> list[Column]:
    """The parameters a validated call's content takes, in canonical form (others NULL)."""
    return [
        F.when(_takes("country"), F.col("country")).alias("country"),
        F.when(_takes("country_list"), F.array_sort(F.array_distinct(F.col("country_list")))).alias("country_list"),
        F.when(_takes("start_date"), request_date(F.col("start_date"))).alias("start_date"),
    ]


def checked_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every call with its `status`, UTC `request_day`, catalog `title` and, for valid
    calls, its `dataset_key`."""
    joined = with_catalog(requests, catalog)
    checked = joined.withColumn("status", validation_status(joined))
    return checked.withColumn("request_day", utc_date(F.col("requested_at"))).withColumn(
        "dataset_key", F.when(F.col("status") == STATUS_OK, dataset_identity(checked))
    )


def validate_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per call: its key and 'ok' or the reason it is rejected."""
    return checked_requests(requests, catalog).select("request_id", "content_key", "status")


def rejected_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """The calls that fail validation, with all their columns and the reason."""
    checked = checked_requests(requests, catalog)
    return checked.where(F.col("status") != STATUS_OK).select(*requests.columns, "status")


def write_rejected_requests(requests: DataFrame, catalog: DataFrame, path: str) -> None:
    """Write the rejected calls with their reason to a quarantine table at `path`."""
    rejected_requests(requests, catalog).write.mode("errorifexists").parquet(path)


def request_dataset_keys(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each valid call with the identity of the dataset that answers it."""
    checked = checked_requests(requests, catalog)
    return checked.where(F.col("status") == STATUS_OK).select("request_id", "content_key", "dataset_key")


def replay_request_cache(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each valid call as a cache 'miss' (first call of its dataset that UTC
    day, by time then id) or a 'hit'.

    The first call per dataset and day is found with a map-side-combined
    minimum, so a dataset called by a large share of all calls is never
    gathered in one task; the classification is joined back on the unique
    request id, which spreads evenly.
    """
    valid = checked_requests(requests, catalog).where(F.col("status") == STATUS_OK)
    first = (
        valid.groupBy("dataset_key", "request_day")
        .agg(F.min(F.struct("requested_at", "request_id")).alias("_first"))
        .select(F.col("_first.request_id").alias("request_id"), F.lit("miss").alias("_cache"))
    )
    return (
        valid.select("request_id", "request_day")
        .join(first, "request_id", "left")
        .select("request_id", "request_day", F.coalesce(F.col("_cache"), F.lit("hit")).alias("cache"))
    )


def daily_cache_summary(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC day with a valid call: valid calls, fresh computations needed (one per
    distinct dataset that day) and rejected calls."""
    checked = checked_requests(requests, catalog)
    ok = F.col("status") == STATUS_OK
    summary = checked.groupBy("request_day").agg(
        F.count(F.when(ok, F.lit(1))).alias("calls"),
        F.count_distinct(F.col("dataset_key")).alias("misses"),
        F.count(F.when(~ok, F.lit(1))).alias("rejected"),
    )
    return summary.where(F.col("calls") > 0)


def dated_requests(requests: DataFrame) -> DataFrame:
    """Calls with a country and a valid start_date: request_id, content_key, channel,
    `country_region` (the country text) and `as_of` (the date part)."""
    return (
        requests.select(
            "request_id",
            "content_key",
            "channel",
            F.col("country").alias("country_region"),
            request_date(F.col("start_date")).alias("as_of"),
        )
        .where(F.col("country_region").isNotNull() & F.col("as_of").isNotNull())
    )
