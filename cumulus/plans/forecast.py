"""Forecasting every location's cumulative cases from its own recent growth.

A location is expected to go on growing as fast as it did lately. How long "lately" is
differs: short spans follow a wave, long ones are steadier. Each location keeps the span
that would have forecast its last four weeks best. All it takes is the location's value
on eight days, so one grouped aggregate with partial combination fits every location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.operators import DATE

LOCATION = "combined_key"
HORIZON = 28
#: Days of growth to choose from.
SPANS = (7, 14, 28, 56)


def location_values(reports: DataFrame) -> DataFrame:
    """Each location's cases per date: those of the row loaded last (the greatest on ties)."""
    known = reports.where(F.col(LOCATION).isNotNull() & F.col(DATE).isNotNull() & F.col("confirmed").isNotNull())
    last = known.groupBy(LOCATION, DATE).agg(F.max(F.struct("loaded_at", "confirmed")).alias("_last"))
    return last.select(LOCATION, DATE, F.col("_last.confirmed").alias("confirmed"))


def location_growth(values: DataFrame, origin: Column) -> DataFrame:
    """Per location with a value on or before `origin`: that `last_value` and its `daily_growth`.

    Only values up to `origin` are used. Growth is never negative; it is 0 for a location
    whose values do not reach back a week.
    """
    lags = sorted({0, HORIZON, *SPANS, *(HORIZON + span for span in SPANS)})

    def value(lag: int) -> Column:
        return F.col(f"_{lag}.confirmed")

    def growth(lag: int, span: int) -> Column:
        return F.greatest((value(lag) - value(lag + span)) / F.lit(span), F.lit(0.0))

    def missed_by(span: int) -> Column:
        """How far growth over `span` days would have missed today's value four weeks ago."""
        guess = value(HORIZON) + HORIZON * growth(HORIZON, span)
        return F.coalesce(F.abs(guess - value(0)), F.lit(float("inf")))

    on_days = [F.max(F.when(F.col(DATE) <= F.date_sub(origin, lag), F.struct(DATE, "confirmed"))).alias(f"_{lag}") for lag in lags]
    fitted = values.where(F.col(DATE) <= origin).groupBy(LOCATION).agg(*on_days)
    options = F.array(*[
        F.when((value(0) - value(span)).isNotNull(), F.struct(missed_by(span).alias("missed_by"), F.lit(span).alias("span"), growth(0, span).alias("growth")))
        for span in SPANS
    ])
    best = F.array_min(F.array_compact(options))
    return fitted.select(LOCATION, value(0).alias("last_value"), F.coalesce(best["growth"], F.lit(0.0)).alias("daily_growth"))


def _expected(day: Column, origin: Column) -> Column:
    return F.col("last_value") + F.col("daily_growth") * F.date_diff(day, origin)


def held_back_forecast(values: DataFrame, last_date: Column) -> DataFrame:
    """The forecast's proof: every value of the last four weeks beside what was predicted
    from the values before them."""
    origin = F.date_sub(last_date, HORIZON)
    later = values.where(F.col(DATE) > origin)
    return later.join(location_growth(values, origin), LOCATION).select(
        LOCATION, DATE, F.col("confirmed").alias("actual"), _expected(F.col(DATE), origin).alias("predicted")
    )


def forecast_next_weeks(values: DataFrame, last_date: Column) -> DataFrame:
    """Every location's expected cases on each of the 28 days after `last_date`."""
    days = F.sequence(F.date_add(last_date, 1), F.date_add(last_date, HORIZON))
    ahead = location_growth(values, last_date).withColumn(DATE, F.explode(days))
    return ahead.select(LOCATION, DATE, _expected(F.col(DATE), last_date).alias("predicted"))
