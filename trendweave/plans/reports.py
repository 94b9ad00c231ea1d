"""Jobs of the chart, table and map reports and of their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.functions.text import contains_any_ci
from trendweave.operators import quality as Q
from trendweave.operators import reports as R
from trendweave.operators.indices import assign_categories as assign
from trendweave.plans import settings as S
from trendweave.plans.indices import run_ticket_routine
from trendweave.plans.tickets import ticket_counts_monthly
from trendweave.sources.tables import Tables


def _routine_and_areas(spark, root):
    tb = Tables(spark, root)
    return run_ticket_routine(spark, root), tb.geo_areas


def chart_base(spark: SparkSession, root: str) -> DataFrame:
    """Base rows of the release country's chart."""
    routine, areas = _routine_and_areas(spark, root)
    return R.chart_base(routine, areas, S.COUNTRY, S.MIN_REGIONS, S.MIN_YEAR).drop("tag_id")


def chart_data(spark: SparkSession, root: str) -> DataFrame:
    """Chart report of the release country."""
    routine, areas = _routine_and_areas(spark, root)
    return R.chart_data(R.chart_base(routine, areas, S.COUNTRY, S.MIN_REGIONS, S.MIN_YEAR))


def apportion_regions(spark: SparkSession, root: str) -> DataFrame:
    """Regional chart values relative to the regional sum, the nation, and apportioned."""
    routine, areas = _routine_and_areas(spark, root)
    return R.apportion_regions(R.chart_base(routine, areas, S.COUNTRY, S.MIN_REGIONS, S.MIN_YEAR))


def table_data(spark: SparkSession, root: str) -> DataFrame:
    """Table report: monthly shares of each year."""
    return R.table_data(chart_data(spark, root), R.national_names(Tables(spark, root).geo_areas))


def map_from_chart(spark: SparkSession, root: str) -> DataFrame:
    """Map report of one year from the chart."""
    return R.map_from_chart(chart_data(spark, root), R.national_names(Tables(spark, root).geo_areas), S.MAP_YEAR)


def map_from_geo(spark: SparkSession, root: str) -> DataFrame:
    """Map report from the routine's geo weights."""
    routine, areas = _routine_and_areas(spark, root)
    return R.map_from_geo(routine, areas)


def filter_tags_by_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Tags with enough adjusted regions that are on the allow-list (dog and wedding tags)."""
    tb = Tables(spark, root)
    allowed = tb.tags.where((F.col("country") == S.COUNTRY) & contains_any_ci("name", ["dog", "wedding"])).select("name")
    return R.filter_tags_by_coverage(run_ticket_routine(spark, root), S.MIN_REGIONS, allowed)


def check_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted-series coverage and duplicate national rows per tag."""
    routine, areas = _routine_and_areas(spark, root)
    chart = R.chart_data(R.chart_base(routine, areas, S.COUNTRY, S.MIN_REGIONS, S.MIN_YEAR))
    return R.check_coverage(routine, chart, R.national_names(areas), S.MIN_REGIONS)


def check_regional_sums(spark: SparkSession, root: str) -> DataFrame:
    """Tag-months of the chart whose regional parts miss the national value."""
    return R.check_regional_sums(chart_data(spark, root), R.national_names(Tables(spark, root).geo_areas))


def stack_views(spark: SparkSession, root: str) -> DataFrame:
    """Regional and national routine rows appended by column name."""
    routine = run_ticket_routine(spark, root)
    regional = routine.where(F.col("kind") == "regional")
    national = routine.where(F.col("kind") == "national").select("value", "date", "kind", "tag", "tag_id")
    return R.stack_views(regional, national).select("tag_id", "tag", "region_code", "kind", "date", "value")


def _allowed_chart_labels(spark, areas) -> DataFrame:
    regions = areas.where(F.col("country") == S.COUNTRY).select(F.lit("REGION").alias("column"),
                                                                F.col("name_en").alias("value"))
    fixed = Q.allowed_labels(spark, {"Month": range(12), "Country_chosen": [0, 1]})
    return regions.unionByName(fixed)


def check_labels(spark: SparkSession, root: str) -> DataFrame:
    """Chart labels outside the allowed regions, months and flags."""
    areas = Tables(spark, root).geo_areas
    return Q.check_labels(chart_data(spark, root), _allowed_chart_labels(spark, areas))


def check_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Chart REGION frequencies against weights: nation 1, regions 2."""
    areas = Tables(spark, root).geo_areas.where(F.col("country") == S.COUNTRY)
    weights = areas.select(F.col("name_en").alias("label"),
                           F.when(F.col("is_national"), F.lit(1.0)).otherwise(F.lit(2.0)).alias("w"))
    return Q.check_label_counts(chart_data(spark, root), "REGION", weights)


# Value rules of the chart report: type and inclusive bounds per column.
CHART_VALUE_RULES = {"Index": ("dec", 0, 1), "Year": ("int",), "Month": ("int", 0, 11),
                     "Country_chosen": ("int", 0, 1), "TAG": ("str",), "REGION": ("str",)}
CHART_COLUMNS = ["TAG", "REGION", "Year", "Month", "Index", "Country_chosen"]
TABLE_COLUMNS = ["TAG", "REGION", "Year", "Month", "Distribution_of_tickets", "Country_chosen"]
MAP_COLUMNS = ["TAG", "REGION", "Score"]


def check_value_types(spark: SparkSession, root: str) -> DataFrame:
    """Chart values read back as text that break the chart's type rules."""
    from trendweave.session import scratch_path
    from trendweave.sources.files import read_report_text, write_report_csv
    path = scratch_path(spark, "chart-values")
    write_report_csv(chart_data(spark, root), path, CHART_COLUMNS)
    return Q.check_value_types(read_report_text(spark, path, CHART_COLUMNS), CHART_VALUE_RULES)


def shift_months(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts with months moved to 0-11."""
    return Q.shift_months(ticket_counts_monthly(spark, root), "month")


def drop_labels(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts without the first two regions of the release country."""
    areas = Tables(spark, root).geo_areas
    labels = areas.where((F.col("country") == S.COUNTRY) & F.col("pos").isin(1, 2)).select("name_local")
    return Q.drop_labels(ticket_counts_monthly(spark, root), "region_name", labels)


def assign_categories(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts attached to the pet and care categories."""
    return assign(ticket_counts_monthly(spark, root), "tag_name", S.CATEGORIES)
