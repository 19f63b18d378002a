"""Readers for the case-report panel and the service's logs.

Every reader checks the stored schema against the declared one before any data
is read, so a missing or retyped column fails the job up front instead of
producing NULL-filled results. Only metadata is touched by the check; the data
itself is read lazily with column pruning and filter push-down intact.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared columns of the case-report table (the panel source).
CASE_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("country_region", T.StringType()),
        T.StructField("province_state", T.StringType()),
        T.StructField("admin2", T.StringType()),
        T.StructField("fips", T.StringType()),
        T.StructField("combined_key", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("last_update", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("confirmed", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("recovered", T.LongType()),
        T.StructField("active", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The five columns every analytic reads.
PANEL_SCHEMA = T.StructType(
    [
        T.StructField("country_region", T.StringType()),
        T.StructField("province_state", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("confirmed", T.LongType()),
        T.StructField("deaths", T.LongType()),
    ]
)

CONTENT_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("content_key", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_list", T.ArrayType(T.StringType())),
        T.StructField("start_date", T.StringType()),
    ]
)

REFRESH_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("content_key", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_list", T.ArrayType(T.StringType())),
        T.StructField("start_date", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("version", T.StringType()),
    ]
)

CONTENT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("content_key", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("parameters", T.ArrayType(T.StringType())),
        T.StructField("http_route", T.StringType()),
    ]
)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType):
        return isinstance(stored, T.ArrayType) and _same_type(stored.elementType, declared.elementType)
    return type(stored) is type(declared)


def check_columns(stored: T.StructType, declared: T.StructType, mapping: Mapping[str, str] | None = None) -> None:
    """Raise SchemaMismatch unless every declared column exists with its declared type.

    `mapping` names the stored column for a declared one when they differ.
    """
    mapping = dict(mapping or {})
    fields = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        source = mapping.get(field.name, field.name)
        if source not in fields:
            problems.append(f"missing column {source!r} (for {field.name})")
        elif not _same_type(fields[source], field.dataType):
            problems.append(
                f"column {source!r} is {fields[source].simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


_KNOWN_SCHEMAS: dict[tuple[str, str], tuple[int, T.StructType]] = {}


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType:
    """The schema a stored table was written with.

    Inferring it reads file footers in a small job, so it is remembered per
    path and reused while the path's modification time is unchanged.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stamp = fs.getFileStatus(hadoop_path).getModificationTime()
    known = _KNOWN_SCHEMAS.get((path, fmt))
    if known is not None and known[0] == stamp:
        return known[1]
    schema = spark.read.format(fmt).load(path).schema
    _KNOWN_SCHEMAS[(path, fmt)] = (stamp, schema)
    return schema


def read_checked(
    spark: SparkSession,
    path: str,
    declared: T.StructType,
    mapping: Mapping[str, str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a stored table, check it against `declared` and return exactly those columns.

    Stored columns are renamed onto the declared names through `mapping`
    (declared name -> stored name). With ``fmt="table"``, `path` names a
    table of the session's catalog and its registered schema is checked.
    """
    if fmt == "table":
        stored = spark.read.table(path)
        check_columns(stored.schema, declared, mapping)
    else:
        schema = stored_schema(spark, path, fmt)
        check_columns(schema, declared, mapping)
        stored = spark.read.format(fmt).schema(schema).load(path)
    mapping = dict(mapping or {})
    return stored.select(*[stored[mapping.get(f.name, f.name)].alias(f.name) for f in declared.fields])


def table_path(root: str, name: str) -> str:
    """Location of a table stored as one Parquet dataset named `<name>.parquet` under `root`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_case_reports(spark: SparkSession, root: str) -> DataFrame:
    """All fourteen declared columns of the case-report table under `root`."""
    return read_checked(spark, table_path(root, "case_reports"), CASE_REPORTS_SCHEMA)


def load_panel(
    spark: SparkSession,
    source: str,
    columns: Mapping[str, str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """The five-column panel read from `source` with a declared schema.

    `source` is a path read with format `fmt`, or a catalog table name with
    ``fmt="table"``.
    `columns` maps panel names onto the source's names when they differ, e.g.
    ``{"country_region": "country"}``. Rows are passed through unchanged: repeated
    rows stay repeated, NULLs stay NULL and text is neither trimmed nor re-cased.
    """
    return read_checked(spark, source, PANEL_SCHEMA, columns, fmt)


def read_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel of the case-report table under `root`."""
    return load_panel(spark, table_path(root, "case_reports"))


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """The service's call log under `root`."""
    return read_checked(spark, table_path(root, "content_requests"), CONTENT_REQUESTS_SCHEMA)


def read_refresh_runs(spark: SparkSession, root: str) -> DataFrame:
    """The refresh-attempt log under `root`."""
    return read_checked(spark, table_path(root, "refresh_runs"), REFRESH_RUNS_SCHEMA)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog of contents the service offers under `root`."""
    return read_checked(spark, table_path(root, "content_catalog"), CONTENT_CATALOG_SCHEMA)
