"""Jobs of the ticket index route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.operators import indices as I
from trendweave.operators.tickets import enriched_current_tickets
from trendweave.plans import settings as S
from trendweave.sources.tables import Tables


def regional_ticket_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ticket index per tag and region, all countries."""
    return I.regional_ticket_index(enriched_current_tickets(Tables(spark, root)), S.MIN_DATE)


def national_ticket_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly national ticket index per tag with gap months as zero."""
    return I.national_ticket_index(enriched_current_tickets(Tables(spark, root)), S.MIN_DATE)


def geo_penetration_index(spark: SparkSession, root: str) -> DataFrame:
    """Regional share of each tag, scaled across the tag's regions."""
    return I.geo_penetration_index(enriched_current_tickets(Tables(spark, root)), S.MIN_DATE)


def geo_volume_index(spark: SparkSession, root: str) -> DataFrame:
    """Regional ticket volume of each tag in one year, scaled across regions."""
    return I.geo_volume_index(enriched_current_tickets(Tables(spark, root)), S.VOLUME_YEAR)


def tag_comparison_index(spark: SparkSession, root: str) -> DataFrame:
    """The pet category's tags on one scale per region and nationally."""
    tb = Tables(spark, root)
    return I.tag_comparison_index(enriched_current_tickets(tb), tb.tags, S.COUNTRY, S.MIN_DATE, S.PET_CATEGORY)


def option_comparison_index(spark: SparkSession, root: str) -> DataFrame:
    """Answer options of the dog tags on one scale per region and nationally."""
    return I.option_comparison_index(enriched_current_tickets(Tables(spark, root)), S.COUNTRY, ["dog"],
                                     S.ANSWER_OPTIONS, S.MIN_DATE)


def run_ticket_routine(spark: SparkSession, root: str) -> DataFrame:
    """Regional, national, geo and adjusted indices of the release country."""
    return I.run_ticket_routine(enriched_current_tickets(Tables(spark, root)), S.COUNTRY, S.MIN_DATE)


def synonym_demand(spark: SparkSession, root: str) -> DataFrame:
    """The indices of all countries for services, each with all the tags that stand for it."""
    tb = Tables(spark, root)
    return I.run_ticket_routine(enriched_current_tickets(tb), None, S.MIN_DATE, synonyms=I.synonym_tags(tb.tags))


def seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Peak and trough months of each tag's national index per year."""
    return I.seasonality(national_ticket_index(spark, root))
