"""Data-quality checks over the case-report table.

They surface what exact-text matching and summing hide: repeated rows,
restatements, late loads, name variants and unusable rows. All of them are
aggregations or joins on reduced tables; none pairs rows with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions import utc_date
from cumulus.operators import COUNTRY, DATE, TERRITORY
from cumulus.operators.joins import join_reduced
from cumulus.sources import CASE_REPORTS_SCHEMA

ALL_COLUMNS = [f.name for f in CASE_REPORTS_SCHEMA.fields]


def _fingerprint() -> Column:
    """A 64-bit xxHash of a whole row.

    Identical rows always share it, so rows whose fingerprint occurs once are
    certainly unique; only rows whose fingerprint repeats need an exact check.
    A collision between different rows only adds a candidate, never a result.
    """
    return F.xxhash64(*[F.col(c) for c in ALL_COLUMNS])


# Most candidate fingerprints broadcast to every task when looking up copies
# (8 bytes each, so 64 MB at the limit).
CANDIDATE_BROADCAST_LIMIT = 8_000_000


def repeated_row_groups(reports: DataFrame, broadcast_limit: int = CANDIDATE_BROADCAST_LIMIT) -> DataFrame:
    """Exact groups of rows equal in every column (NULL equal to NULL) with more than
    one member, with `copies`.

    First only 8-byte fingerprints are shuffled, to find those that repeat.
    When there are at most `broadcast_limit` of them, they are broadcast and
    the rows carrying them are picked out map-side, so only those rows are
    shuffled for the exact grouping. Beyond the limit, copies are common
    enough that one exact grouping of all rows is the cheaper plan. Both
    aggregations combine map-side, so one group of copies holding a large share
    of the table never gathers its rows in one task.
    """
    marked = reports.withColumn("_fp", _fingerprint())
    candidates = (
        marked.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_fp").persist()
    )
    if candidates.count() <= broadcast_limit:
        rows = marked.join(F.broadcast(candidates), "_fp", "left_semi")
    else:
        rows = reports
    groups = rows.groupBy(*ALL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1)


def identical_row_groups(reports: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) with more than one copy."""
    return repeated_row_groups(reports).select("combined_key", DATE, "loaded_at", "confirmed", "deaths", "copies")


def panel_profile(reports: DataFrame) -> DataFrame:
    """One-row profile: size, NULL counts, distinct countries, date span and repeated rows.

    Counts come from one pass of partial aggregates; the number of repeated
    rows (rows minus distinct rows) comes from the exact groups of copies,
    found through row fingerprints so that whole rows are never shuffled.
    """

    def nulls(column: str) -> Column:
        return F.count(F.when(F.col(column).isNull(), F.lit(1)))

    counts = reports.agg(
        F.count(F.lit(1)).alias("rows"),
        nulls(COUNTRY).alias("null_country"),
        nulls(TERRITORY).alias("null_territory"),
        nulls(DATE).alias("null_date"),
        nulls("confirmed").alias("null_confirmed"),
        nulls("deaths").alias("null_deaths"),
        F.min(DATE).alias("min_date"),
        F.max(DATE).alias("max_date"),
    )
    countries = (
        reports.where(F.col(COUNTRY).isNotNull()).select(COUNTRY).distinct().agg(F.count(F.lit(1)).alias("countries"))
    )
    repeated = repeated_row_groups(reports).agg(F.sum(F.col("copies") - 1).alias("repeated_rows"))
    parts = counts.unionByName(countries, allowMissingColumns=True).unionByName(repeated, allowMissingColumns=True)
    figures = ["rows", "null_country", "null_territory", "null_date", "null_confirmed", "null_deaths", "countries"]
    return parts.agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in figures],
        F.max("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        F.coalesce(F.sum("repeated_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"),
    )


# Location-days are hashed into this many parts to find those with very many reports.
DAY_PARTS = 4096
# A location-day with fewer reports than this never burdens the task that sorts it.
CROWDED_DAY = 10_000


def restated_reports(reports: DataFrame, crowded_day: int = CROWDED_DAY) -> DataFrame:
    """Location-days reported with at least two distinct (confirmed, deaths) pairs.

    Each report is shuffled once, to its location-day, and the pairs are counted
    there in sorted order. One task sorts a whole location-day, so those with a
    large share of the table, such as one row loaded over and over, are grouped
    map-side instead. They are found by counting the reports in each of
    `DAY_PARTS` parts: a part is crowded when it holds more than `crowded_day`
    reports and more than four times its even share.
    """
    dated = reports.where(F.col(DATE).isNotNull())
    part = F.pmod(F.xxhash64("combined_key", DATE), F.lit(DAY_PARTS))
    sizes = dated.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size")).collect()
    limit = max(crowded_day, 4 * sum(r["size"] for r in sizes) / DAY_PARTS)
    crowded = [r["part"] for r in sizes if r["size"] > limit]
    if not crowded:
        return _restated_by_sorting(dated)
    return _restated_by_sorting(dated.where(~part.isin(crowded))).unionByName(
        _restated_by_grouping(dated.where(part.isin(crowded)))
    )


def _restated_by_sorting(dated: DataFrame) -> DataFrame:
    """Restated location-days in one shuffle: the last report in order of figures has the
    number of distinct pairs as its dense rank."""
    by_figures = Window.partitionBy("combined_key", DATE).orderBy("confirmed", "deaths")
    whole_day = by_figures.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = dated.select(
        "combined_key",
        DATE,
        F.dense_rank().over(by_figures).cast("bigint").alias("versions"),
        F.min("loaded_at").over(whole_day).alias("first_loaded_at"),
        F.max("loaded_at").over(whole_day).alias("last_loaded_at"),
        F.lead(DATE).over(by_figures).isNull().alias("_is_last"),
    )
    return ranked.where(F.col("_is_last") & (F.col("versions") >= 2)).drop("_is_last")


def _restated_by_grouping(dated: DataFrame) -> DataFrame:
    """Restated location-days in two shuffles that both combine map-side, so that no task
    gets all reports of one location-day."""
    versions = dated.groupBy("combined_key", DATE, "confirmed", "deaths").agg(
        F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last")
    )
    grouped = versions.groupBy("combined_key", DATE).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_loaded_at"),
        F.max("_last").alias("last_loaded_at"),
    )
    return grouped.where(F.col("versions") >= 2)


def late_reports(reports: DataFrame) -> DataFrame:
    """Rows that reached the table after a later-dated row of the same country.

    A row is late when some later-dated row of its country loaded earlier.
    Per (country, date) the earliest load time is computed, then a window over
    each country's dates gives the earliest load among strictly later dates;
    rows are compared with it after a join on (country, date). This avoids
    comparing every pair of rows.
    """
    dated = reports.where(F.col(COUNTRY).isNotNull() & F.col(DATE).isNotNull())
    first_load = dated.groupBy(COUNTRY, DATE).agg(F.min("loaded_at").alias("_first_load"))
    later = Window.partitionBy(COUNTRY).orderBy(F.desc(DATE)).rowsBetween(Window.unboundedPreceding, -1)
    bound = first_load.select(COUNTRY, DATE, F.min("_first_load").over(later).alias("_later_first_load"))
    joined = join_reduced(dated, bound, [COUNTRY, DATE])
    return joined.where(F.col("loaded_at") > F.col("_later_first_load")).select(
        COUNTRY,
        "combined_key",
        DATE,
        "loaded_at",
        F.datediff(utc_date(F.col("loaded_at")), F.col(DATE)).alias("lateness_days"),
    )


def name_form(name: Column) -> Column:
    """A name without surrounding white space (Unicode-aware), in lower case."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def country_name_variants(reports: DataFrame) -> DataFrame:
    """Country texts that differ only in case or surrounding white space.

    Normal form: surrounding white space (Unicode-aware) removed, then lower
    case. Works on the distinct texts with their row counts, a table the size
    of the country list.
    """
    texts = reports.where(F.col(COUNTRY).isNotNull()).groupBy(COUNTRY).agg(F.count(F.lit(1)).alias("rows"))
    normal = texts.withColumn("normal_form", name_form(F.col(COUNTRY)))
    by_form = Window.partitionBy("normal_form")
    ranked = normal.withColumn("_texts", F.count(F.lit(1)).over(by_form)).withColumn(
        "canonical",
        F.first(COUNTRY).over(by_form.orderBy(F.desc("rows"), F.asc(COUNTRY)).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )),
    )
    return ranked.where(F.col("_texts") >= 2).select(
        F.col(COUNTRY).alias("variant"), "normal_form", "rows", "canonical"
    )


def quarantine_reason():
    """First failing check of a row: no country, no date, or a negative count."""
    return (
        F.when(F.col(COUNTRY).isNull(), F.lit("no_country"))
        .when(F.col(DATE).isNull(), F.lit("no_date"))
        .when((F.col("confirmed") < 0) | (F.col("deaths") < 0), F.lit("negative_count"))
    )


def quarantine_unusable_reports(reports: DataFrame) -> DataFrame:
    """Rows that cannot be placed or hold impossible counts, with the first failing reason."""
    flagged = reports.withColumn("reason", quarantine_reason())
    return flagged.where(F.col("reason").isNotNull()).select(
        "combined_key", COUNTRY, TERRITORY, DATE, "confirmed", "deaths", "loaded_at", "reason"
    )


def clean_reports(reports: DataFrame) -> DataFrame:
    """Rows passing every check, unchanged."""
    return reports.where(quarantine_reason().isNull())


def split_unusable_reports(reports: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write passing rows to a clean panel table and failing rows, with their reason,
    to a quarantine table."""
    clean_reports(reports).write.mode("errorifexists").parquet(clean_path)
    quarantine_unusable_reports(reports).write.mode("errorifexists").parquet(quarantine_path)


def approx_distinct_locations(reports: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate number of distinct reporting locations (combined_key) per country.

    Uses Apache DataSketches HLL sketches (`hll_sketch_agg`), which merge
    map-side, so a country with very many locations never has its keys gathered
    in one task. With 2^14 buckets the relative standard error is about 0.8 %.
    Small sets stay in the sketch's list and set modes, which count them
    exactly, unlike Spark's HyperLogLog++ that can miscount even a hundred keys.
    """
    return (
        reports.where(F.col(COUNTRY).isNotNull())
        .groupBy(COUNTRY)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("combined_key", lg_config_k)).cast("double").alias("locations"))
    )
