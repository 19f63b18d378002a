"""Why a call got no figures: the country is misspelt, unknown or has too few reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions import request_date
from cumulus.operators import COUNTRY, DATE, TERRITORY
from cumulus.operators.joins import join_reduced
from cumulus.plans.quality import name_form
from cumulus.plans.reports import evolution_from_daily
from cumulus.plans.requests import STATUS_OK, checked_requests
from cumulus.session import materialize


def country_facts(panel: DataFrame) -> DataFrame:
    """One row per normal form of a country's text: the text with most rows (the first by
    code point on ties), its first report date, and whether it has a named territory and
    an evolution. The raw rows are read once."""
    daily = materialize(
        panel.where(F.col(COUNTRY).isNotNull())
        .groupBy(COUNTRY, DATE)
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.bool_or(F.col(TERRITORY).isNotNull()).alias("named"),
            F.sum("confirmed").alias("total_confirmed"),
            F.sum("deaths").alias("total_dead"),
        )
    )
    compared = evolution_from_daily(daily.where(F.col(DATE).isNotNull())).select(COUNTRY, F.lit(True).alias("compared"))
    texts = daily.groupBy(COUNTRY).agg(
        F.sum("reports").alias("reports"), F.min(DATE).alias("first_report"), F.bool_or("named").alias("has_territory")
    )
    facts = texts.join(compared, COUNTRY, "left").withColumn("_order", F.struct(-F.col("reports"), COUNTRY))
    best = F.min_by(F.struct(F.col(COUNTRY).alias("suggestion"), "first_report", "has_territory", "compared"), "_order")
    return facts.groupBy(name_form(F.col(COUNTRY)).alias("name_form")).agg(best.alias("_best")).select("name_form", "_best.*")


def explain_missing_answers(requests: DataFrame, catalog: DataFrame, panel: DataFrame) -> DataFrame:
    """Every valid call for a country that got no figures, or only those of a misspelling,
    with the first reason that holds and the country that was probably meant."""
    takes_country = F.array_contains("parameters", "country")
    calls = checked_requests(requests, catalog).where((F.col("status") == STATUS_OK) & takes_country)
    asked = calls.select(
        "request_id", "content_key", "country", name_form(F.col("country")).alias("name_form"),
        F.when(F.array_contains("parameters", "start_date"), request_date(F.col("start_date"))).alias("until"),
    )
    known = join_reduced(asked, country_facts(panel), ["name_form"], "left")
    key = F.col("content_key")
    too_early = F.col("first_report").isNull() | F.coalesce(F.col("first_report") > F.col("until"), F.lit(False))
    reason = (
        F.when(F.col("suggestion").isNull(), "unknown_country")
        .when(F.col("suggestion") != F.col("country"), "misspelt_country")
        .when(key == "country_territories", F.when(~F.col("has_territory"), "no_territory"))
        .when(too_early, "no_report")
        .when(key.isin("country_evolution", "country_closest_date_total") & F.col("compared").isNull(), "no_comparison")
    )
    return known.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "request_id", "content_key", "country", "reason", "suggestion"
    )
