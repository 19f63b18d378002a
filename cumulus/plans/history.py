"""Time-series views of the panel: daily series, increases, calendars and rankings.

Every job starts from the per-(country, date) totals of
:func:`cumulus.operators.daily_totals`, whose size is bounded by countries x
calendar days, so windows partitioned by country stay small however many
locations report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions import months_before, percent_rate
from cumulus.operators import COUNTRY, DATE, TERRITORY, daily_totals, evolution_figures, period_snapshots, territories_up_to_date


def daily_country_totals(panel: DataFrame) -> DataFrame:
    """Totals and row count per country and report date (days without rows are absent)."""
    return daily_totals(panel).select(COUNTRY, DATE, "total_confirmed", "total_dead", "reports")


def daily_territory_totals(panel: DataFrame) -> DataFrame:
    """Totals per country, territory (NULL is its own group) and report date."""
    return daily_totals(panel, by=(COUNTRY, TERRITORY)).select(
        COUNTRY, F.col(TERRITORY).alias("territory"), DATE, "total_confirmed", "total_dead"
    )


def write_daily_country_totals(panel: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the daily country totals as a Parquet table partitioned by date."""
    daily_country_totals(panel).repartition(DATE).write.mode(mode).partitionBy(DATE).parquet(path)


def daily_new_counts(panel: DataFrame) -> DataFrame:
    """Per country and report date, the increase since the country's previous report date.

    Gaps are not filled, so an increase spans every day since the previous
    report; increases may be negative (corrections).
    """
    daily = daily_totals(panel)
    order = Window.partitionBy(COUNTRY).orderBy(DATE)
    previous = daily.select(
        COUNTRY,
        DATE,
        F.lag(DATE).over(order).alias("previous_date"),
        "total_confirmed",
        "total_dead",
        F.lag("total_confirmed").over(order).alias("_prev_c"),
        F.lag("total_dead").over(order).alias("_prev_d"),
    )
    return previous.select(
        COUNTRY,
        DATE,
        "previous_date",
        "total_confirmed",
        "total_dead",
        (F.col("total_confirmed") - F.col("_prev_c")).alias("new_confirmed"),
        (F.col("total_dead") - F.col("_prev_d")).alias("new_dead"),
    )


def downward_corrections(panel: DataFrame) -> DataFrame:
    """Report dates where a country's cumulative cases or deaths fell below the previous report."""
    return daily_new_counts(panel).where((F.col("new_confirmed") < 0) | (F.col("new_dead") < 0)).select(
        COUNTRY, DATE, "previous_date", "new_confirmed", "new_dead"
    )


def fill_forward_calendar(panel: DataFrame) -> DataFrame:
    """Every calendar day of each country's reporting span with the totals of its latest
    report on or before that day.

    Each report day is expanded to the days up to (not including) the next
    report day, so no calendar table is joined and no row is looked up twice.
    """
    daily = daily_totals(panel)
    order = Window.partitionBy(COUNTRY).orderBy(DATE)
    spans = daily.withColumn("_next", F.lead(DATE).over(order))
    last_day = F.coalesce(F.date_sub(F.col("_next"), 1), F.col(DATE))
    return spans.select(
        COUNTRY,
        F.explode(F.sequence(F.col(DATE), last_day)).alias("day"),
        F.col(DATE).alias("as_of_date"),
        "total_confirmed",
        "total_dead",
    )


def missing_report_dates(panel: DataFrame) -> DataFrame:
    """Calendar days strictly inside a country's reporting span with no row at all."""
    daily = daily_totals(panel)
    order = Window.partitionBy(COUNTRY).orderBy(DATE)
    gaps = daily.withColumn("_next", F.lead(DATE).over(order)).where(
        F.datediff(F.col("_next"), F.col(DATE)) > 1
    )
    return gaps.select(
        COUNTRY,
        F.explode(F.sequence(F.date_add(F.col(DATE), 1), F.date_sub(F.col("_next"), 1))).alias("missing_date"),
    )


def month_end_totals(panel: DataFrame) -> DataFrame:
    """Per country and calendar month, the totals on the last report date in that month."""
    daily = daily_totals(panel)
    best = F.max(F.struct(DATE, "total_confirmed", "total_dead")).alias("_last")
    return (
        daily.groupBy(COUNTRY, F.trunc(DATE, "month").alias("month"))
        .agg(best)
        .select(
            COUNTRY,
            "month",
            F.col("_last.date").alias("last_date"),
            F.col("_last.total_confirmed").alias("total_confirmed"),
            F.col("_last.total_dead").alias("total_dead"),
        )
    )


def ranking_history(panel: DataFrame, n: int = 5) -> DataFrame:
    """The top `n` countries by cases, then deaths, on every report date.

    A window per date holds at most one row per country.
    """
    per_day = (
        panel.where(F.col(DATE).isNotNull())
        .groupBy(DATE, COUNTRY)
        .agg(F.sum("confirmed").alias("total_confirmed"), F.sum("deaths").alias("total_dead"))
    )
    order = Window.partitionBy(DATE).orderBy(
        F.desc_nulls_last("total_confirmed"), F.desc_nulls_last("total_dead"), F.asc_nulls_first(COUNTRY)
    )
    ranked = per_day.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
    return ranked.select(
        DATE,
        "position",
        COUNTRY,
        "total_confirmed",
        "total_dead",
        percent_rate(F.col("total_dead"), F.col("total_confirmed")).alias("drate"),
    )


def reporting_lag(panel: DataFrame) -> DataFrame:
    """Days each country's latest report trails the table-wide latest report date.

    One pass: the greatest date per country (a NULL country is a group too,
    since its rows count toward the table-wide date), then the table-wide date
    as the greatest of those, over a table with one row per country.
    """
    per_country = panel.where(F.col(DATE).isNotNull()).groupBy(COUNTRY).agg(F.max(DATE).alias("latest_date"))
    everywhere = per_country.withColumn("table_latest_date", F.max("latest_date").over(Window.partitionBy()))
    return everywhere.where(F.col(COUNTRY).isNotNull()).select(
        COUNTRY,
        "latest_date",
        "table_latest_date",
        F.datediff(F.col("table_latest_date"), F.col("latest_date")).alias("days_behind"),
    )


def stopped_territories(panel: DataFrame) -> DataFrame:
    """Named territories whose last report is before their country's latest report date."""
    per_territory = (
        panel.where(F.col(COUNTRY).isNotNull() & F.col(DATE).isNotNull())
        .groupBy(COUNTRY, TERRITORY)
        .agg(F.max(DATE).alias("territory_latest"))
    )
    with_country = per_territory.withColumn(
        "country_latest", F.max("territory_latest").over(Window.partitionBy(COUNTRY))
    )
    return with_country.where(
        F.col(TERRITORY).isNotNull() & (F.col("territory_latest") < F.col("country_latest"))
    ).select(COUNTRY, F.col(TERRITORY).alias("territory"), "territory_latest", "country_latest")


def approx_daily_increase_quantiles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each country's increases between reports.

    Uses Spark's mergeable quantile sketch (`percentile_approx`), whose rank
    error is at most 1/`accuracy` of the country's count; `values` is exact.
    """
    increases = daily_new_counts(panel).where(F.col("new_confirmed").isNotNull())
    return increases.groupBy(COUNTRY).agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("new_confirmed", 0.5, accuracy).alias("p50"),
        F.percentile_approx("new_confirmed", 0.9, accuracy).alias("p90"),
    )


def weekly_new_counts(panel: DataFrame) -> DataFrame:
    """Per country and ISO week (Monday start): totals on the week's last report date
    and the increase since the last report date of an earlier week.

    Weeks without reports are absent; the increase then spans every week since
    the previous reported one, and is NULL for a country's first week.
    """
    daily = daily_totals(panel)
    best = F.max(F.struct(DATE, "total_confirmed", "total_dead")).alias("_last")
    weeks = daily.groupBy(COUNTRY, F.date_trunc("week", F.col(DATE)).cast("date").alias("week_start")).agg(best)
    order = Window.partitionBy(COUNTRY).orderBy("week_start")
    c, d = F.col("_last.total_confirmed"), F.col("_last.total_dead")
    return weeks.select(
        COUNTRY,
        "week_start",
        F.col("_last.date").alias("last_date"),
        c.alias("total_confirmed"),
        d.alias("total_dead"),
        (c - F.lag(c).over(order)).alias("new_confirmed"),
        (d - F.lag(d).over(order)).alias("new_dead"),
    )


def territory_evolution(panel: DataFrame) -> DataFrame:
    """Month-over-month evolution of every territory on its country's latest date L.

    Per (country, territory; NULL is a territory): totals on L and on L minus
    one and two months (one step each, clamped to month end), with the same
    figures as the country evolution. A territory appears only when it has
    rows on all three dates, so one that stopped reporting is absent.
    """
    territory = (COUNTRY, TERRITORY)
    periods = territories_up_to_date(period_snapshots(daily_totals(panel, by=territory), by=territory), on="latest")
    present = periods.where(F.col("has_m1") & F.col("has_m2"))
    return evolution_figures(present.withColumnRenamed(TERRITORY, "territory"), "latest", keys=(COUNTRY, "territory"))
