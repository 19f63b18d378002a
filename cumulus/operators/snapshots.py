"""Building blocks over the panel: daily totals, latest dates, as-of lookups.

The panel's measures are cumulative, so a country's total on a day is the sum of
all its rows on that day, and an increase is the difference of two such totals.
No key is unique: every row counts and nothing is deduplicated.

Scale notes that shape every function here:

* One country may hold a large share of all rows. Nothing partitions raw rows by
  country alone. Raw rows are first reduced to one row per (country, date) by a
  hash aggregate whose partial step runs before the shuffle, and the shuffle is
  keyed by (country, date), which spreads even the largest country.
* After that reduction a country holds at most one row per calendar day, so
  windows partitioned by country hold a bounded number of rows however many
  locations report.
* Small per-country tables are joined back to raw rows on (country, date)
  through :func:`cumulus.operators.joins.join_reduced`, which broadcasts them
  only after checking their size and otherwise runs a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions import date_text, increase_contrast, months_before, percent_rate

COUNTRY = "country_region"
TERRITORY = "province_state"
DATE = "date"


def daily_totals(panel: DataFrame, by: Sequence[str] = (COUNTRY,)) -> DataFrame:
    """Totals per key and report date.

    Keeps rows whose country and date are set; other keys (a territory) may be
    NULL and form their own group. Returns the keys, `date`, `total_confirmed`,
    `total_dead` (sums that skip NULLs, NULL when every value is NULL) and
    `reports`, the number of rows summed.
    """
    keys = list(by)
    return (
        panel.where(F.col(COUNTRY).isNotNull() & F.col(DATE).isNotNull())
        .groupBy(*keys, DATE)
        .agg(
            F.sum("confirmed").alias("total_confirmed"),
            F.sum("deaths").alias("total_dead"),
            F.count(F.lit(1)).alias("reports"),
        )
    )


def compact_panel(panel: DataFrame) -> DataFrame:
    """The panel reduced to one row per (country, territory, date), measures summed.

    Every report here depends on the panel only through these sums (a sum of
    sums is the sum, and a group whose values are all NULL stays NULL), so a
    job computing many reports can scan the raw rows once and run them all
    over this much smaller table. NULL keys are kept as groups. Row counts are
    not preserved; jobs that count rows use the raw panel.
    """
    return panel.groupBy(COUNTRY, TERRITORY, DATE).agg(
        F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths")
    )


def latest_dates(panel_or_daily: DataFrame, name: str = "latest_date") -> DataFrame:
    """Greatest report date per country (countries with no dated row are absent)."""
    return (
        panel_or_daily.where(F.col(COUNTRY).isNotNull() & F.col(DATE).isNotNull())
        .groupBy(COUNTRY)
        .agg(F.max(DATE).alias(name))
    )


def latest_totals(daily: DataFrame, by: Sequence[str] = (COUNTRY,)) -> DataFrame:
    """Per country (or other keys): its latest report date `date` and the totals on it.

    The latest day is picked with a maximum over (date, totals) structs, an
    aggregate that is combined map-side, so no country's history is ever
    gathered in one place.
    """
    best = F.max(F.struct(DATE, "total_confirmed", "total_dead")).alias("_best")
    return daily.groupBy(*by).agg(best).select(
        *by,
        F.col("_best.date").alias(DATE),
        F.col("_best.total_confirmed").alias("total_confirmed"),
        F.col("_best.total_dead").alias("total_dead"),
    )


def territories_up_to_date(latest: DataFrame, on: str = DATE) -> DataFrame:
    """The territories whose own latest date (`on`) is also their country's.

    `latest` has one row per territory, so the window by country holds no history.
    """
    newest = F.max(on).over(Window.partitionBy(COUNTRY))
    return latest.withColumn("_newest", newest).where(F.col(on) == F.col("_newest")).drop("_newest")


def rows_on_country_latest(rows: DataFrame) -> DataFrame:
    """Every row that lies on its own country's latest report date, repeats kept."""
    from cumulus.operators.joins import join_reduced

    latest = latest_dates(rows).withColumnRenamed("latest_date", DATE)
    return join_reduced(rows, latest, [COUNTRY, DATE]).select(*rows.columns)


def table_latest_date(rows: DataFrame) -> Column:
    """The greatest report date of the whole input, as a scalar subquery.

    A scalar subquery lets the optimizer use the value as a plain filter
    constant (pushed to the scan and usable for partition pruning) instead of
    joining every row to a one-row aggregate.
    """
    return rows.select(F.max(DATE)).scalar()


def rows_on_table_latest(rows: DataFrame) -> DataFrame:
    """Every row dated on the input's greatest report date, repeats kept."""
    return rows.where(F.col(DATE) == table_latest_date(rows))


def period_snapshots(daily: DataFrame, by: Sequence[str] = (COUNTRY,)) -> DataFrame:
    """Per country (or other keys), totals on its latest date and on the dates one and two months before.

    `daily` is the output of :func:`daily_totals` by the same keys. The two earlier
    dates are taken in one step each from the latest date and clamped to the
    month's end. Returns `latest`, `m1`, `m2` dates, totals `c0, d0, c1, d1,
    c2, d2` (NULL where the date has no rows) and presence flags `has_m1`,
    `has_m2` (a date whose rows hold only NULL measures is present).

    One shuffle by the keys over the daily totals; the conditional aggregation
    that follows reuses that partitioning.
    """
    anchored = daily.withColumn("latest", F.max(DATE).over(Window.partitionBy(*by)))
    anchored = anchored.withColumn("m1", months_before(F.col("latest"), 1)).withColumn(
        "m2", months_before(F.col("latest"), 2)
    )

    def on(anchor: str, measure: str) -> Column:
        return F.max(F.when(F.col(DATE) == F.col(anchor), F.col(measure)))

    return anchored.groupBy(*by, "latest", "m1", "m2").agg(
        on("latest", "total_confirmed").alias("c0"),
        on("latest", "total_dead").alias("d0"),
        on("m1", "total_confirmed").alias("c1"),
        on("m1", "total_dead").alias("d1"),
        on("m2", "total_confirmed").alias("c2"),
        on("m2", "total_dead").alias("d2"),
        F.bool_or(F.col(DATE) == F.col("m1")).alias("has_m1"),
        F.bool_or(F.col(DATE) == F.col("m2")).alias("has_m2"),
    )


def evolution_figures(frame: DataFrame, anchor: str, keys: Sequence[str] = (COUNTRY,)) -> DataFrame:
    """Month-over-month figures from totals `c0, d0` (on `anchor`), `c1, d1` and `c2, d2`.

    inc_m_* = T0 - T1; rate_inc_*_m2 = (a - b) / (a + b) with a = T0 - T1 and
    b = T1 - T2, unscaled. Divisions by zero or NULL give NULL.
    """
    c0, d0, c1, d1, c2, d2 = (F.col(n) for n in ("c0", "d0", "c1", "d1", "c2", "d2"))
    return frame.select(
        *keys,
        date_text(F.col(anchor)).alias("latest_date"),
        c0.alias("total_confirmed"),
        d0.alias("total_dead"),
        percent_rate(d0, c0).alias("drate"),
        (c0 - c1).alias("inc_m_confirmed"),
        (d0 - d1).alias("inc_m_dead"),
        increase_contrast(c0 - c1, c1 - c2).alias("rate_inc_c_m2"),
        increase_contrast(d0 - d1, d1 - d2).alias("rate_inc_d_m2"),
    )


def as_of_dates(
    report_dates: DataFrame,
    pairs: DataFrame,
    at: str = "as_of",
    found: str = "found_date",
    latest: str | None = None,
) -> DataFrame:
    """Backward, inclusive as-of match: for each (country, `at`) pair, the country's
    greatest report date on or before `at` (NULL when there is none).

    `report_dates` holds (country_region, date) report days; `pairs` holds
    (country_region, `at`). Both are made distinct first, so each country's
    partition is bounded by the number of calendar days involved rather than by
    the number of rows or requests. Report days sort before pairs on the same
    day, so a pair on a report day finds that day. A `<=` join would instead
    multiply each pair by its country's history. With `latest` set, the
    country's greatest report date is returned too, from the same window.
    """
    reports = (
        report_dates.select(COUNTRY, F.col(DATE).alias("_t"))
        .where(F.col(COUNTRY).isNotNull() & F.col("_t").isNotNull())
        .distinct()
        .select(COUNTRY, "_t", F.col("_t").alias("_hit"), F.lit(0).alias("_side"))
    )
    asked = (
        pairs.select(COUNTRY, F.col(at).alias("_t"))
        .where(F.col("_t").isNotNull())
        .distinct()
        .select(COUNTRY, "_t", F.lit(None).cast("date").alias("_hit"), F.lit(1).alias("_side"))
    )
    running = (
        Window.partitionBy(COUNTRY)
        .orderBy("_t", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    events = reports.unionByName(asked).withColumn(found, F.last("_hit", ignorenulls=True).over(running))
    extra = []
    if latest is not None:
        events = events.withColumn(latest, F.max("_hit").over(Window.partitionBy(COUNTRY)))
        extra = [latest]
    return events.where(F.col("_side") == 1).select(COUNTRY, F.col("_t").alias(at), found, *extra)


def attach_totals(frame: DataFrame, daily: DataFrame, on_date: str, suffix: str) -> DataFrame:
    """Left-join the country's totals on date column `on_date` as `c<suffix>`, `d<suffix>`,
    with `has<suffix>` telling whether the country has any row on that date."""
    side = daily.select(
        COUNTRY,
        F.col(DATE).alias(on_date),
        F.col("total_confirmed").alias(f"c{suffix}"),
        F.col("total_dead").alias(f"d{suffix}"),
        F.lit(True).alias(f"has{suffix}"),
    )
    return frame.join(side, [COUNTRY, on_date], "left").withColumn(
        f"has{suffix}", F.coalesce(F.col(f"has{suffix}"), F.lit(False))
    )
