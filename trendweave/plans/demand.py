"""Jobs on demand over time: revisions, forecasts and the fit of search interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.operators import demand as D
from trendweave.operators.tickets import current_tickets, enriched_current_tickets, locality_regions
from trendweave.plans.keywords import keywords_to_tag_time
from trendweave.session import scratch_path, stored
from trendweave.sources.tables import Tables

RELEASE = "2022-07-01 00:00:00"
FORECAST_YEAR = 2022
LAST_MONTH = "2022-12-01"
# Regions with at most this many known tickets of a tag are left out of reports.
SUPPRESSED = 100
# How many tickets the usual spread over regions may weigh in an estimate.
PRIORS = (10.0, 30.0, 100.0, 300.0, 1000.0, 3000.0)


def count_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Published monthly counts that late or corrected exports have changed since the release."""
    tb = Tables(spark, root)
    return D.count_revisions(tb.tickets, locality_regions(tb.localities, tb.provinces, tb.geo_areas), RELEASE)


def forecast_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of each tag's monthly tickets; prints its summed error and that of repeating last year."""
    tb = Tables(spark, root)
    known = current_tickets(tb.tickets).join(tb.tags.select("tag_id"), "tag_id", "left_semi")
    path = scratch_path(spark, "forecast")
    D.forecast_tickets(known, FORECAST_YEAR).write.parquet(path)
    forecast = spark.read.parquet(path)
    forecast_error(forecast).show()
    return forecast.select("tag_id", "month", "n_tickets", "forecast")


def forecast_error(forecast: DataFrame, least: int = 100) -> DataFrame:
    """Summed errors of the forecast and of repeating last year, over tags with ``least`` tickets last year."""
    large = forecast.groupBy("tag_id").agg(F.sum("last_year").alias("n")).where(F.col("n") >= least)
    error = lambda name: F.sum(F.abs(F.col(name) - F.col("n_tickets"))).alias(f"{name}_error")
    return forecast.join(large, "tag_id", "left_semi").agg(error("forecast"), error("last_year"))


def interest_ticket_fit(spark: SparkSession, root: str) -> DataFrame:
    """How closely and how early search interest follows ticket demand, per tag and area."""
    tb = Tables(spark, root)
    return D.interest_ticket_fit(keywords_to_tag_time(spark, root), enriched_current_tickets(tb), tb.geo_areas, LAST_MONTH)


def rising_services(spark: SparkSession, root: str) -> DataFrame:
    """Services of each region and nation ranked by yearly growth."""
    return D.rising_services(enriched_current_tickets(Tables(spark, root)), 2019, 2022)


def answer_preferences(spark: SparkSession, root: str) -> DataFrame:
    """What customers of each service answer to every question, per area and year."""
    return D.answer_preferences(enriched_current_tickets(Tables(spark, root)))


def estimate_small_regions(spark: SparkSession, root: str) -> DataFrame:
    """How each tag's tickets of the last year should spread over regions; prints the summed errors.

    The weight of the usual spread is the one that would have estimated the year before best.
    """
    tb = Tables(spark, root)
    tickets = enriched_current_tickets(tb).where(
        F.col("tag_known") & (F.col("region_country") == F.col("tag_country")) & F.year("status_new_at").between(FORECAST_YEAR - 4, FORECAST_YEAR))
    counts = stored(tickets.groupBy("tag_id", F.col("tag_country").alias("country"), "region_code", F.year("status_new_at").alias("year"))
                    .agg(F.count("*").alias("n")), "region-counts")
    areas = tb.geo_areas.where(~F.col("is_national")).select("country", F.col("code").alias("region_code"))
    trial = lambda prior: D.region_share_error(D.region_shares(counts, areas, FORECAST_YEAR - 1, prior), SUPPRESSED).first()["estimate"] or 0.0
    shares = stored(D.region_shares(counts, areas, FORECAST_YEAR, min(PRIORS, key=trial)), "region-shares")
    D.region_share_error(shares, SUPPRESSED).show()
    return shares.select("tag_id", "region_code", "n_known", "n_tickets", (F.col("n_known") <= SUPPRESSED).alias("suppressed"), "share")
