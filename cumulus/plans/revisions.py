"""What was known when: figures by report date and by load time.

Reports arrive late and are corrected, so a total for a past date changes as rows are
loaded. These jobs keep both times apart. Raw rows are first summed per country, report
date and load day; everything after that is bounded by countries and calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions import months_before, utc_date
from cumulus.operators import COUNTRY, DATE, evolution_figures
from cumulus.operators.joins import join_reduced


def _additions(rows: DataFrame) -> DataFrame:
    """What each day (`known_on`) added to the totals of each country and report date."""
    return (
        rows.where(F.col(COUNTRY).isNotNull() & F.col(DATE).isNotNull())
        .groupBy(COUNTRY, DATE, "known_on")
        .agg(F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths"))
    )


def daily_totals_versions(reports: DataFrame) -> DataFrame:
    """The revision history of the daily country totals.

    One row per country, report date and load day on which a total first appeared or
    changed, valid from that day until `valid_to` (exclusive; NULL while current). Load
    days that leave both totals as they were, such as one with only NULL measures,
    extend the row before.
    """
    added = _additions(reports.withColumn("known_on", utc_date(F.col("loaded_at"))))
    order = Window.partitionBy(COUNTRY, DATE).orderBy("known_on")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    known = added.select(
        COUNTRY,
        DATE,
        "known_on",
        F.sum("confirmed").over(so_far).alias("total_confirmed"),
        F.sum("deaths").over(so_far).alias("total_dead"),
    )
    same = F.lit(True)
    for total in ("total_confirmed", "total_dead"):
        same = same & F.col(total).eqNullSafe(F.lag(total).over(order))
    changes = known.withColumn("_same", same & (F.row_number().over(order) > 1)).where(~F.col("_same"))
    return changes.select(
        COUNTRY,
        DATE,
        F.col("known_on").alias("valid_from"),
        F.lead("known_on").over(order).alias("valid_to"),
        "total_confirmed",
        "total_dead",
    )


def totals_known_on(versions: DataFrame, day) -> DataFrame:
    """The daily country totals as they were known at the end of load day `day`, from
    the history of :func:`daily_totals_versions`."""
    valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return versions.where(valid).select(COUNTRY, DATE, "total_confirmed", "total_dead")


def evolution_as_served(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """The evolution figures each logged call was given when it was made.

    The service computes a country's evolution at the day's first call for it and reuses
    the result that day, so a call saw the rows loaded up to that moment. As there is one
    such moment per country and day, a row counts from its load day on, or from the next
    day if it was loaded after that day's moment. That turns the comparison of two
    instants into an equality of days, and both lookups (latest date, totals on three
    dates) into running windows over days.
    """
    calls = requests.where((F.col("content_key") == "country_evolution") & F.col("country").isNotNull()).select(
        "request_id", F.col("country").alias(COUNTRY), "requested_at", utc_date(F.col("requested_at")).alias("day")
    )
    answers = calls.groupBy(COUNTRY, "day").agg(F.min("requested_at").alias("computed_at"))

    rows = reports.select(COUNTRY, DATE, "confirmed", "deaths", "loaded_at", utc_date(F.col("loaded_at")).alias("day"))
    timed = join_reduced(rows, answers, [COUNTRY, "day"], "left")
    too_late = F.coalesce(F.col("loaded_at") > F.col("computed_at"), F.lit(False))
    added = _additions(timed.withColumn("known_on", F.date_add("day", too_late.cast("int"))))

    # Rows of a day sort before the answers of that day, so an answer sees them.
    newest = added.groupBy(COUNTRY, F.col("known_on").alias("day")).agg(F.max(DATE).alias("newest"))
    by_day = Window.partitionBy(COUNTRY).orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    dated = (
        newest.withColumn("asked", F.lit(0))
        .unionByName(answers.select(COUNTRY, "day", F.lit(None).cast("date").alias("newest"), F.lit(1).alias("asked")))
        .withColumn("latest", F.max("newest").over(by_day))
        .where((F.col("asked") == 1) & F.col("latest").isNotNull())
        .select(COUNTRY, "day", "latest")
    )
    months = F.array(*[F.struct(F.lit(k).alias("months"), months_before(F.col("latest"), k).alias(DATE)) for k in range(3)])
    wanted = dated.select(COUNTRY, "day", "latest", F.inline(months))

    nothing = F.lit(None).cast("long")
    running = Window.partitionBy(COUNTRY, DATE).orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    events = added.select(
        COUNTRY, DATE, F.col("known_on").alias("day"), "confirmed", "deaths", F.lit(0).alias("asked"),
        F.lit(None).cast("int").alias("months"), F.lit(None).cast("date").alias("latest"),
    ).unionByName(
        wanted.select(COUNTRY, DATE, "day", nothing.alias("confirmed"), nothing.alias("deaths"), F.lit(1).alias("asked"), "months", "latest")
    )
    known = events.select(
        COUNTRY, "day", "asked", "months", "latest",
        F.sum("confirmed").over(running).alias("c"),
        F.sum("deaths").over(running).alias("d"),
        (F.min("asked").over(running) == 0).alias("reported"),
    ).where((F.col("asked") == 1) & F.col("reported"))
    side_by_side = known.groupBy(COUNTRY, "day", "latest").agg(
        F.count(F.lit(1)).alias("dates"),
        *[F.max(F.when(F.col("months") == k, F.col(m))).alias(f"{m}{k}") for k in range(3) for m in ("c", "d")],
    )
    figures = evolution_figures(side_by_side.where(F.col("dates") == 3), "latest", keys=(COUNTRY, "day"))
    served = figures.join(answers, [COUNTRY, "day"])
    answered = join_reduced(calls.drop("requested_at"), served, [COUNTRY, "day"])
    return answered.select("request_id", "computed_at", *[c for c in figures.columns if c != "day"])
