"""Daily publication of datasets with a manifest, keeping the last good version.

Layout under a publication root (every write goes to a folder that did not
exist before, so a failed write never damages what is already served)::

    <root>/data/content_key=<k>/version=<v>/part-*.parquet
    <root>/manifest/version=<v>/run_date=<day>/part-*.parquet
    <root>/attempts/version=<v>/part-*.parquet

All datasets of a content share its files, sorted by dataset, so the number of files
follows the data's size and reading one dataset skips the others by the files'
statistics. (Contents that do not depend on the day are stored once per version with a
NULL run date, and serve every day of that version.)

A manifest entry is written only after the data it points to has been written
and read back, so a dataset is either fully published or not at all. Serving
picks, per dataset, its newest manifest entry; a failed or interrupted refresh
leaves no entry and the previous version stays served, and since the dataset
has no entry for the day it is computed again on the next run.

All datasets of one content, for every pending day, are computed and written
in one job (see :mod:`cumulus.plans.contents`); the only loop on the driver
is over the contents of the catalog, a fixed and small list.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.operators import compact_panel
from cumulus.plans.contents import content_parameters, content_rows
from cumulus.plans.refresh import IDENTITY, interrupted_datasets, runnable_datasets
from cumulus.session import materialize
from cumulus.functions import today_utc
from cumulus.plans.requests import STATUS_OK, checked_requests, dataset_parameters, identity_key

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("content_key", T.StringType()),
        T.StructField("dataset_key", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_list", T.ArrayType(T.StringType())),
        T.StructField("start_date", T.DateType()),
        T.StructField("title", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("version", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)


def _new_version() -> str:
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_manifest(spark: SparkSession, root: str, days: Sequence[_dt.date] | None = None) -> DataFrame:
    """The manifest entries written under `root` (empty when nothing is published).

    Entries lie in folders by run date; with `days`, only those folders are read.
    """
    entries = _read_log(spark, f"{root}/manifest", MANIFEST_SCHEMA)
    return entries if days is None else entries.where(F.col("run_date").isin(list(days)))


def served_entries(spark: SparkSession, root: str, today: _dt.date | None = None) -> DataFrame:
    """Per dataset, the entry to serve (its newest published version) and whether it is
    from `today`."""
    entries = read_manifest(spark, root)
    newest = Window.partitionBy("dataset_key").orderBy(F.desc("run_date"), F.desc("version"))
    served = entries.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")
    if today is not None:
        served = served.withColumn("fresh", F.col("run_date") == F.lit(today))
    return served


def read_dataset(spark: SparkSession, root: str, entry: dict) -> DataFrame:
    """The stored rows of one manifest entry; no rows if its result was empty."""
    rows = spark.read.parquet(f"{root}/data/content_key={entry['content_key']}/version={entry['version']}")
    day = F.col("run_date").isNull() | (F.col("run_date") == F.lit(entry["run_date"]))
    return rows.where((F.col("dataset_key") == entry["dataset_key"]) & day).drop("dataset_key", "run_date")


def requested_datasets(requests: DataFrame, catalog: DataFrame, day: _dt.date) -> DataFrame:
    """Distinct datasets asked for by the valid calls of one UTC day, with their titles."""
    calls = checked_requests(requests, catalog).where(
        (F.col("status") == STATUS_OK) & (F.col("request_day") == F.lit(day))
    )
    datasets = calls.select("content_key", "dataset_key", "title", *dataset_parameters(calls))
    return datasets.dropDuplicates(["dataset_key"]).withColumn("run_date", F.lit(day))


def busiest_request_day(requests: DataFrame, catalog: DataFrame) -> _dt.date | None:
    """The UTC day with the most valid calls (the earliest on ties)."""
    checked = checked_requests(requests, catalog).where(F.col("status") == STATUS_OK)
    top = (
        checked.groupBy("request_day")
        .count()
        .orderBy(F.desc("count"), F.asc("request_day"))
        .select("request_day")
        .first()
    )
    return None if top is None else top["request_day"]


def publish_datasets(
    spark: SparkSession,
    panel: DataFrame,
    datasets: DataFrame,
    root: str,
    on_error: str = "raise",
    republish: bool = False,
) -> DataFrame:
    """Compute and store every dataset of `datasets` not yet published for its run date,
    then return the manifest entries of all of them.

    `on_error="keep"` logs a failing content and goes on with the others, so
    the previous version of its datasets stays served and the next run retries
    them; the default raises. `republish=True` writes a new version even when
    one exists for the day (new data arrived).
    """
    if on_error not in ("raise", "keep"):
        raise ValueError("on_error must be 'raise' or 'keep'")
    # Every content depends on the panel only through its per-(country,
    # territory, date) sums: reduce once, and let all contents read that.
    panel = compact_panel(panel)
    datasets = materialize(datasets.dropDuplicates(["dataset_key", "run_date"]))
    days = [row["run_date"] for row in datasets.select("run_date").distinct().collect()]
    todo = datasets
    if not republish:
        stored = read_manifest(spark, root, days).select("dataset_key", "run_date")
        todo = datasets.join(stored, ["dataset_key", "run_date"], "left_anti")
    todo = todo.persist()
    try:
        pending = sorted(r["content_key"] for r in todo.select("content_key").distinct().collect())
        if pending:
            try:
                panel = materialize(panel)
            except Exception:
                if on_error == "raise":
                    raise
                log.exception("reading the panel failed; previous versions stay served")
                pending = []
        for content_key in pending:
            own = todo.where(F.col("content_key") == content_key)
            try:
                _publish_content(spark, panel, content_key, own, root)
            except Exception:
                if on_error == "raise":
                    raise
                log.exception("refresh of %s failed; previous versions stay served", content_key)
    finally:
        todo.unpersist()
    entries = read_manifest(spark, root, days)
    newest = Window.partitionBy("dataset_key", "run_date").orderBy(F.desc("version"))
    entries = entries.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")
    return entries.join(datasets.select("dataset_key", "run_date"), ["dataset_key", "run_date"], "left_semi")


def _publish_content(spark: SparkSession, panel: DataFrame, content_key: str, datasets: DataFrame, root: str) -> None:
    version = _new_version()
    data_path = f"{root}/data/content_key={content_key}/version={version}"
    rows = content_rows(panel, content_key, datasets)
    clustered = rows.repartitionByRange("dataset_key", "run_date").sortWithinPartitions("dataset_key", "run_date")
    clustered.write.mode("errorifexists").parquet(data_path)
    written = spark.read.schema(rows.schema).parquet(data_path)
    counts = written.groupBy("dataset_key", "run_date").agg(F.count(F.lit(1)).alias("row_count")).alias("c")
    wanted = datasets.alias("d")
    same_day = F.col("c.run_date").isNull() | (F.col("c.run_date") == F.col("d.run_date"))
    matched = wanted.join(counts, (F.col("d.dataset_key") == F.col("c.dataset_key")) & same_day, "left")
    entries = matched.select(
        "d.content_key",
        "d.dataset_key",
        "d.country",
        "d.country_list",
        "d.start_date",
        "d.title",
        "d.run_date",
        F.coalesce(F.col("c.row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.current_timestamp().alias("published_at"),
    )
    path = f"{root}/manifest/version={version}"
    # A number given here is kept, so that one task does not write the folders of all days.
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries.repartition(writers, "run_date").write.mode("errorifexists").partitionBy("run_date").parquet(path)


def publish_daily(
    spark: SparkSession,
    panel: DataFrame,
    requests: DataFrame,
    catalog: DataFrame,
    root: str,
    day: _dt.date,
    on_error: str = "raise",
) -> DataFrame:
    """Publish, once for `day`, every distinct dataset validly requested that day, and
    return its manifest: content_key, country, country_list, start_date, title,
    run_date, row_count. A second run on the same day reuses what is stored."""
    datasets = requested_datasets(requests, catalog, day)
    entries = publish_datasets(spark, panel, datasets, root, on_error=on_error)
    return entries.select("content_key", "country", "country_list", "start_date", "title", "run_date", "row_count")


def rerun_interrupted(
    spark: SparkSession, panel: DataFrame, runs: DataFrame, catalog: DataFrame, root: str
) -> DataFrame:
    """Publish exactly the datasets whose refresh failed or stopped on their run day and
    that have no version for that day yet; datasets already published that day
    are left untouched. Returns their manifest entries."""
    return publish_datasets(spark, panel, interrupted_datasets(runs, catalog), root)


ATTEMPTS_SCHEMA = T.StructType(
    [
        T.StructField("content_key", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_list", T.ArrayType(T.StringType())),
        T.StructField("start_date", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("served_run_date", T.DateType()),
        T.StructField("attempted_at", T.TimestampType()),
        T.StructField("version", T.StringType()),
    ]
)


def read_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Every attempt of :func:`rerun_due` under `root`, with its outcome."""
    return _read_log(spark, f"{root}/attempts", ATTEMPTS_SCHEMA)


def rerun_due(spark: SparkSession, panel: DataFrame, due: DataFrame, catalog: DataFrame, root: str, day: _dt.date) -> DataFrame:
    """Run every due dataset for `day` and record how it went.

    `due` comes from :func:`cumulus.plans.refresh.due_datasets` or from a queue written
    from it. A dataset whose key or parameters are not valid fails, as does one whose
    content cannot be computed; both keep serving what they served. Results already
    stored for `day` are not computed again, so a run after a stop does only what is
    left. Returns the attempts: the parameters as logged, `outcome`, `row_count` (NULL if
    failed) and the `served_run_date` from now on.
    """
    due = materialize(due)
    runnable = runnable_datasets(due.select("dataset", *IDENTITY), catalog).withColumn("run_date", F.lit(day))
    entries = publish_datasets(spark, panel, runnable.drop("dataset"), root, on_error="keep")
    stored = runnable.select("dataset", "dataset_key").join(entries.select("dataset_key", "row_count"), "dataset_key")
    succeeded = F.col("row_count").isNotNull()
    attempts = due.join(stored.drop("dataset_key"), "dataset", "left").select(
        *IDENTITY,
        F.lit(day).alias("run_date"),
        F.when(succeeded, "succeeded").otherwise("failed").alias("outcome"),
        "row_count",
        F.when(succeeded, F.lit(day)).otherwise(F.col("served_run_date")).alias("served_run_date"),
        F.current_timestamp().alias("attempted_at"),
    )
    version = _new_version()
    attempts.write.mode("errorifexists").parquet(f"{root}/attempts/version={version}")
    return read_attempts(spark, root).where(F.col("version") == version)


# Row order of the contents that define one (column, descending); stored
# datasets carry no order. Descending keys put NULLs last, ascending first.
CONTENT_ORDER = {
    "countries_ranking": [("total_confirmed", True), ("total_dead", True), ("country_region", False)],
    "countries": [("country_region", False)],
    "countries_all_time": [("country_region", False)],
    "country_latest_date_total_by_territory": [("territory", False)],
    "country_closest_date_total_by_territory": [("latest_date", True), ("territory", False)],
}


def load_content(
    spark: SparkSession,
    panel: DataFrame,
    catalog: DataFrame,
    root: str,
    content_key: str,
    today: _dt.date | None = None,
    on_error: str = "raise",
    country: str | None = None,
    country_list: list[str] | None = None,
    start_date: str | _dt.date | None = None,
) -> DataFrame:
    """One content for one parameter set, computed at most once per day.

    The first call of a day computes and stores the dataset; later calls that
    day read the stored rows. Parameters the content does not take are
    ignored, and a missing required parameter or a malformed date raises.
    With ``on_error="keep"`` a failed refresh returns the last stored version
    (the next call retries); by default the failure is raised.
    """
    title, given = content_parameters(catalog, content_key, country=country, country_list=country_list, start_date=start_date)
    items = given.get("country_list")
    items = None if items is None else sorted({c for c in items if c is not None})
    schema = "content_key string, title string, country string, country_list array<string>, start_date date, run_date date"
    row = (content_key, title, given.get("country"), items, given.get("start_date"), today or today_utc())
    wanted = spark.createDataFrame([row], schema)
    wanted = wanted.withColumn(
        "dataset_key", identity_key(F.col("content_key"), F.col("country"), F.col("country_list"), F.col("start_date"))
    )
    publish_datasets(spark, panel, wanted, root, on_error=on_error)
    key = wanted.select("dataset_key").first()["dataset_key"]
    served = served_entries(spark, root).where(F.col("dataset_key") == key).first()
    if served is None:
        raise RuntimeError(f"{content_key} could not be computed and nothing is stored")
    rows = read_dataset(spark, root, served.asDict())
    order = CONTENT_ORDER.get(content_key)
    if not order:
        return rows
    return rows.orderBy(*[F.desc_nulls_last(c) if down else F.asc_nulls_first(c) for c, down in order])
