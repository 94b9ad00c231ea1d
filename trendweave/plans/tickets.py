"""Jobs of the ticket route: counts, filters and per-ticket labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.operators import tickets as T
from trendweave.plans import settings as S
from trendweave.sources.tables import Tables


def ticket_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily new tickets per tag and region for every tag name used in country MZ."""
    tb = Tables(spark, root)
    names = tb.tags.where(F.col("country") == "MZ").select("name")
    return T.ticket_counts_daily(T.enriched_current_tickets(tb), names, S.MIN_DATE)


def ticket_counts_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly tickets per region and tag name after the cut-off."""
    return T.ticket_counts_monthly(T.enriched_current_tickets(Tables(spark, root)), S.MONTHLY_CUTOFF)


def ticket_counts_merged(spark: SparkSession, root: str) -> DataFrame:
    """Monthly regional counts of the selected tags with synonyms merged."""
    tb = Tables(spark, root)
    return T.ticket_counts_merged(T.enriched_current_tickets(tb), tb.tags, S.SELECTORS, S.MERGES, S.MIN_DATE)


def ticket_counts_answered(spark: SparkSession, root: str) -> DataFrame:
    """As the merged counts, counting only answered tickets."""
    tb = Tables(spark, root)
    return T.ticket_counts_answered(T.enriched_current_tickets(tb), tb.tags, S.SELECTORS, S.MERGES, S.MIN_DATE)


def ticket_counts_by_option(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts per region, tag and answer option."""
    return T.ticket_counts_by_option(T.enriched_current_tickets(Tables(spark, root)), S.ANSWER_OPTIONS, S.MIN_DATE)


def ticket_counts_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per-region counts of the dog tags and of all tags of the country."""
    from trendweave.functions.text import contains_any_ci
    return T.ticket_counts_by_region(T.enriched_current_tickets(Tables(spark, root)), S.COUNTRY, S.MIN_DATE,
                                     contains_any_ci("tag", ["dog"]))


def filter_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Tickets selected by tag id (smallest and largest id) and by name text ('sitter')."""
    tb = Tables(spark, root)
    cur = T.current_tickets(tb.tickets)
    ids = tb.tags.agg(F.array(F.min("tag_id"), F.max("tag_id")).alias("ids")).select(F.explode("ids").alias("tag_id"))
    by_id = T.filter_tickets_by_selectors(cur, tb.tags, S.MIN_DATE, tag_ids=ids)
    by_name = T.filter_tickets_by_selectors(cur, tb.tags, S.MIN_DATE, names=["sitter"])
    cols = ["ticket_id", "tag_id", "status_new_at"]
    return (by_id.select(F.lit("ids").alias("setting"), *cols)
            .unionByName(by_name.select(F.lit("names").alias("setting"), *cols)))


def filter_by_spec(spark: SparkSession, root: str) -> DataFrame:
    """Current tickets with tag name, filtered by the example nested spec."""
    tb = Tables(spark, root)
    cur = T.current_tickets(tb.tickets).join(tb.tags.select("tag_id", F.col("name").alias("tag")), "tag_id", "left")
    spec = {"OR": [
        {"AND": [("status_new_at", ">=", F.lit("2020-01-01").cast("timestamp")),
                 ("country", "IN", ["BN", "OS"]), ("tag", "LIKE", ["dog", "cat"])]},
        {"AND": [("fields", "LIKE", ["budget"])]},
    ]}
    return T.filter_by_spec(cur, spec).select(
        "ticket_id", "status_new_at", "tag_id", "tag", "locality_id", "fields", "country", "loaded_at")


def sample_ticket_fields(spark: SparkSession, root: str) -> DataFrame:
    """Ten example answers of the dog tags."""
    return T.sample_ticket_fields(T.enriched_current_tickets(Tables(spark, root)), ["dog"], 10)


def classify_text(spark: SparkSession, root: str) -> DataFrame:
    """Answer option label of every current ticket."""
    return T.classify_tickets(T.current_tickets(Tables(spark, root).tickets), S.ANSWER_OPTIONS)


def calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    """Calendar fields of every ticket row."""
    return T.ticket_calendar(Tables(spark, root).tickets)


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Budget answers of current tickets as numbers."""
    return T.budget_amounts(T.current_tickets(Tables(spark, root).tickets))
