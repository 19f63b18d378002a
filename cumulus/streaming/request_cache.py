"""Classify calls as cache hits or misses while the call log arrives as a stream.

A call is a 'miss' when it is the first call (by time, then id) of its dataset
on its UTC day, else a 'hit'. Each day's datasets are dealt over a fixed number of
slots, and one state entry per (day, slot) lists the datasets already called, so
the number of entries follows the calendar, not the number of datasets. Each entry
gets an event-time timeout at the end of its day, so once the watermark passes the
day the entry is dropped and state never grows with the length of the log.

Within a micro-batch the rows of one (day, slot) arrive as a sequence of Arrow
batches. They are classified in one pass holding only the current earliest call of
each dataset, so a dataset called by a large share of all calls never has its calls
gathered in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cumulus.plans.requests import STATUS_OK, checked_requests
from cumulus.sources import CONTENT_REQUESTS_SCHEMA

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("request_day", T.DateType()),
        T.StructField("cache", T.StringType()),
    ]
)
STATE_SCHEMA = T.StructType([T.StructField("seen", T.ArrayType(T.StringType()))])

MILLIS_PER_DAY = 86_400_000
SLOTS_PER_DAY = 8


def read_request_stream(spark: SparkSession, landing: str, files_per_trigger: int = 4) -> DataFrame:
    """Call-log files landing in `landing`, read as a stream in arrival order."""
    return (
        spark.readStream.schema(CONTENT_REQUESTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def _classified(calls: pd.DataFrame, request_day: object, cache: str) -> pd.DataFrame:
    return pd.DataFrame({"request_id": calls["request_id"].astype("int64"), "request_day": request_day, "cache": cache})


def _classify(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    request_day = key[0]
    seen = set(state.get[0]) if state.exists else set()
    first = None
    for batch in batches:
        if batch.empty:
            continue
        known = batch["dataset_key"].isin(seen)
        if known.any():
            yield _classified(batch[known], request_day, "hit")
        new = batch[~known] if first is None else pd.concat([first, batch[~known]])
        new = new.sort_values(["requested_at", "request_id"], kind="stable")
        repeated = new.duplicated("dataset_key")
        if repeated.any():
            yield _classified(new[repeated], request_day, "hit")
        first = new[~repeated]
    if first is None:
        return
    if len(first):
        yield _classified(first, request_day, "miss")
    state.update((sorted(seen.union(first["dataset_key"])),))
    end_of_day = (pd.Timestamp(request_day) + pd.Timedelta(days=1)).value // 1_000_000
    state.setTimeoutTimestamp(int(end_of_day))


def classify_request_stream(calls: DataFrame, catalog: DataFrame, lateness: str = "25 hours") -> DataFrame:
    """Streaming classification of valid calls as 'miss' or 'hit'.

    `catalog` is a static DataFrame (a stream-static broadcast join);
    `lateness` bounds how far out of time order calls may arrive. At more than a
    day, every call whose day is still open is kept.
    """
    valid = checked_requests(calls, catalog).where(F.col("status") == STATUS_OK)
    slot = F.pmod(F.xxhash64("dataset_key"), F.lit(SLOTS_PER_DAY)).alias("slot")
    keyed = valid.select("dataset_key", "request_day", slot, "request_id", "requested_at").withWatermark(
        "requested_at", lateness
    )
    return keyed.groupBy("request_day", "slot").applyInPandasWithState(
        _classify,
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def start_request_cache(
    calls: DataFrame, catalog: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each call's classification to the Parquet table at `table` (exactly once,
    through the file sink's own log)."""
    writer = (
        classify_request_stream(calls, catalog)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
        .queryName("request_cache")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
