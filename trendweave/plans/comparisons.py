"""Jobs of the comparison route and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendweave.operators import comparisons as C
from trendweave.plans.indices import seasonality
from trendweave.session import scratch_path, stored
from trendweave.sources import documents
from trendweave.sources.tables import Tables

OPTION_COLUMNS = ["category_id", "category", "geo_code", "option", "keyword", "date", "value"]


def batch_winner(spark: SparkSession, root: str) -> DataFrame:
    """Winner of every comparison batch."""
    return C.batch_winner(Tables(spark, root).comparison_batches)


def stitch_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches of each category and area on one scale."""
    return C.stitch_batches(Tables(spark, root).comparison_batches).drop("country")


def options_table(spark: SparkSession, root: str) -> DataFrame:
    """Per-option comparison series (with ``country``), stored for the reports that read it often."""
    stitched = C.stitch_batches(Tables(spark, root).comparison_batches)
    return stored(C.best_keyword_per_option(stitched), "option-series")


def best_keyword_per_option(spark: SparkSession, root: str) -> DataFrame:
    """Comparison series per option from its standing keyword."""
    return options_table(spark, root).select(*OPTION_COLUMNS)


def chosen_spec_rows(stitched: DataFrame) -> DataFrame:
    """Spec rows of the standing keywords: options numbered by text within each category id."""
    standing = C.standing_keywords(stitched)
    option_pos = F.dense_rank().over(Window.partitionBy("category_id").orderBy("option")) - 1
    return standing.select("category_id", "category", "option", option_pos.alias("option_pos"), "keyword",
                           F.lit(0).alias("keyword_pos"))


def write_comparison_spec(spark: SparkSession, root: str) -> DataFrame:
    """Write each option's standing keyword back as a comparison spec and read the document back.

    The document is ``{category: {option: [keyword]}}``, one JSON line per
    category id, so it seeds the next comparison fetch directly. The result
    is the document as (category, option, option_pos, keyword, keyword_pos).
    """
    stitched = C.stitch_batches(Tables(spark, root).comparison_batches)
    path = scratch_path(spark, "comparison-spec")
    documents.write_comparison_spec(chosen_spec_rows(stitched), path, by=["category_id"])
    return documents.scan_comparison_spec(spark, path)


def category_overview(spark: SparkSession, root: str) -> DataFrame:
    """Overview report of every category."""
    return C.category_overview(options_table(spark, root), Tables(spark, root).geo_areas)


def main_section(spark: SparkSession, root: str) -> DataFrame:
    """Main report: winning option per category, area and year."""
    opts = options_table(spark, root)
    overview = C.category_overview(opts, Tables(spark, root).geo_areas)
    return C.main_section(overview, opts.select("category_id", "category"))


def _nation_names(spark, root):
    return (Tables(spark, root).geo_areas.where("is_national")
            .select("country", F.col("name_en").alias("REGION")))


def top5_by_peak(spark: SparkSession, root: str) -> DataFrame:
    """Top-five options per category and year from the national series."""
    opts = options_table(spark, root)
    national = opts.where(F.col("geo_code") == F.col("country"))
    return C.top5_by_peak(national, _nation_names(spark, root))


def refine_top5(spark: SparkSession, root: str) -> DataFrame:
    """Top five with weak seasonality replaced from the tags' own national ticket series."""
    return C.refine_top5(top5_by_peak(spark, root), seasonality(spark, root), Tables(spark, root).option_tags)


def budget_shares(spark: SparkSession, root: str) -> DataFrame:
    """Budget report."""
    return C.budget_shares(options_table(spark, root), Tables(spark, root).geo_areas)


def overall_option_share(spark: SparkSession, root: str) -> DataFrame:
    """All-time option shares per category and area."""
    return C.overall_option_share(options_table(spark, root))


def row_shares(spark: SparkSession, root: str) -> DataFrame:
    """Option shares per category, area and date."""
    return C.row_shares(options_table(spark, root))


def combine_options(spark: SparkSession, root: str) -> DataFrame:
    """Each category's two alphabetically first options combined into one."""
    opts = options_table(spark, root)
    return C.combine_options(opts, C.smallest_options(opts, 2)).select(
        "category_id", "geo_code", "option", "date", "value")


def unpivot_long(spark: SparkSession, root: str) -> DataFrame:
    """Option series written wide per (category, area, date) and turned back into rows.

    Each category's options are numbered by text, and option i of every
    category fills column ``option_i``: the wide rows of all categories share
    one schema whose width is the largest option count of a category, not the
    number of options overall. Unpivoting gives every option of the category
    on every date, null where the option has no value.
    """
    opts = options_table(spark, root)
    keys = ["category_id", "geo_code", "date"]
    slots = opts.select("category_id", "option").distinct().withColumn(
        "slot", F.dense_rank().over(Window.partitionBy("category_id").orderBy("option")) - 1)
    width = slots.select(F.max("slot")).first()[0]
    columns = [f"option_{i}" for i in range(0 if width is None else width + 1)]
    named = opts.join(slots, ["category_id", "option"]).withColumn("_col", F.concat(F.lit("option_"), "slot"))
    wide = C.pivot_wide(named, keys, "_col", "value", columns, fill=None)
    long = C.unpivot_long(wide, keys, columns, name="_col")
    back = slots.select("category_id", "option", F.concat(F.lit("option_"), "slot").alias("_col"))
    return long.join(back, ["category_id", "_col"]).select("category_id", "geo_code", "date", "option", "value")


def pivot_wide(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ticket counts with one column per answer option (0 for gaps)."""
    from trendweave.plans.tickets import ticket_counts_by_option
    from trendweave.plans.settings import ANSWER_OPTIONS
    counts = ticket_counts_by_option(spark, root)
    labels = [label for label, _ in ANSWER_OPTIONS]
    return C.pivot_wide(counts.where(F.col("option").isin(labels)), ["year", "month", "region_name", "tag"],
                        "option", "n_tickets", labels, fill=0)
