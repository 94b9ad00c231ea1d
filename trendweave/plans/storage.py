"""Jobs that write and reload results: reports, series, snapshots and ingest.

Output folders are created below the session's checkpoint folder
(``spark.checkpoint.dir``), a shared location on a cluster.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from trendweave.functions.calendar import month_start
from trendweave.operators import counts as C
from trendweave.operators import indices as I
from trendweave.operators import interest as K
from trendweave.operators.tickets import enriched_current_tickets, since
from trendweave.plans import catalog, comparisons, counts
from trendweave.plans import settings as S
from trendweave.session import scratch_path, stored
from trendweave.sources import documents, files, series_files, storage
from trendweave.sources.tables import Tables

log = logging.getLogger(__name__)

MAP_SCHEMA = StructType([StructField("TAG", StringType()), StructField("REGION", StringType()),
                         StructField("Score", DoubleType())])


def write_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """The map report written as one sorted CSV (also under its publication name) and read back."""
    from trendweave.plans.reports import map_from_chart
    path = scratch_path(spark, "map-report")
    files.write_report_csv(map_from_chart(spark, root), path, ["TAG", "REGION", "Score"], sort=["TAG", "REGION"],
                           publish_as="map.csv")
    return files.read_report_csv(spark, f"{path}/map.csv", MAP_SCHEMA)


def write_series(spark: SparkSession, root: str) -> DataFrame:
    """Keyword rollup written partitioned by (kind, geo_code, tag_id), one tag rewritten, read back."""
    from trendweave.plans.keywords import keyword_rollup
    rollup = keyword_rollup(spark, root).select("tag_id", "geo_code", "kind", "date", "value")
    path = scratch_path(spark, "tag-series")
    series_files.write_series(rollup, path)
    one = rollup.select(F.min("tag_id")).scalar()
    series_files.write_series(rollup.where(F.col("tag_id") == one), path)
    back = series_files.read_series(spark, path, "date date, value double, kind string, geo_code string, tag_id bigint")
    return back.select("tag_id", "geo_code", "kind", "date", "value")


def snapshot_results(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts saved under a name and reloaded."""
    from trendweave.plans.tickets import ticket_counts_monthly
    folder = scratch_path(spark, "snapshots")
    storage.save_snapshot(ticket_counts_monthly(spark, root), folder, "ticket_counts_monthly")
    return storage.load_snapshot(spark, folder, "ticket_counts_monthly")


def ingest_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Load the ticket exports into the current ticket table; the table as written."""
    out = scratch_path(spark, "tickets")
    run_ingest_tickets(spark, root, out)
    return spark.read.parquet(f"{out}/tickets").select(
        "ticket_id", "status_new_at", "loaded_at", "tag_id", "tag", "country", "locality_id", "region_code", "fields")


def run_ingest_tickets(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the current tickets and the quarantined ones by country, in place of earlier output.

    Returns one row of counts, which is also written: rows read, repeated and
    superseded, tickets quarantined and written.
    """
    tb = Tables(spark, root)
    checked = stored(storage.checked_tickets(tb.tickets, tb.tags, tb.localities, tb.provinces, tb.geo_areas), "checked-tickets")
    storage.write_partitioned(checked.where("reason is null").drop("reason"), f"{out}/tickets")
    storage.write_partitioned(checked.where("reason is not null").drop("tag", "region_code"), f"{out}/quarantine")
    counts = storage.ingest_counts(tb.tickets, checked)
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


def ingest_interest_series(spark: SparkSession, root: str) -> DataFrame:
    """Load the collected search-interest series; the Time series as written."""
    out = scratch_path(spark, "interest")
    run_ingest_interest(spark, root, out)
    return spark.read.parquet(f"{out}/interest_time").select(
        "keyword", "country", "geo_code", "date", "value", "is_partial", "fetched_at")


def run_ingest_interest(spark: SparkSession, root: str, out: str) -> None:
    """Write current Time series and Geo vectors by country, and the quarantined values."""
    tb = Tables(spark, root)
    clean, bad = K.ingest_interest_series(tb.interest_time)
    storage.write_partitioned(clean, f"{out}/interest_time")
    storage.write_partitioned(bad, f"{out}/interest_quarantine")
    storage.write_partitioned(K.current_geo_vectors(tb.interest_geo), f"{out}/interest_geo")


def keyword_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Roll the keyword series up to tags; the series as written."""
    out = scratch_path(spark, "rollup")
    run_keyword_rollup(spark, root, out)
    schema = "tag string, geo_code string, kind string, date date, value double, tag_id bigint"
    return series_files.read_series(spark, f"{out}/tag_series", schema).select("tag_id", "tag", "geo_code", "kind", "date", "value")


def run_keyword_rollup(spark: SparkSession, root: str, out: str, members: DataFrame | None = None) -> DataFrame:
    """Write tag Time, Geo and adjusted series, replacing all earlier output of the same tags.

    ``members`` lists the areas to publish as merged regions, if any.
    Returns the tags skipped because none of their keywords has a series, which are also written.
    """
    from trendweave.plans import keywords
    tb = Tables(spark, root)
    series_files.write_series(keywords.keyword_rollup(spark, root, members), f"{out}/tag_series", ["tag_id"])
    skipped = K.tags_without_series(K.current_time_series(tb.interest_time), tb.tag_keywords)
    skipped.write.mode("overwrite").parquet(f"{out}/skipped_tags")
    return spark.read.parquet(f"{out}/skipped_tags")


def ticket_routine(spark: SparkSession, root: str) -> DataFrame:
    """Run the ticket routine of the standard country; its index tables as written."""
    out = scratch_path(spark, "ticket-indices")
    write_ticket_routine(spark, root, out, S.COUNTRY, S.CATEGORIES)
    schema = "tag_id bigint, tag string, region_code string, date date, value double, kind string"
    return spark.read.schema(schema).parquet(f"{out}/indices").select("tag_id", "tag", "region_code", "kind", "date", "value")


def write_ticket_routine(spark: SparkSession, root: str, out: str, country: str, categories: dict[str, list[str]],
                         merge_synonyms: bool = False) -> None:
    """Write the regional, national, geo and adjusted index tables of a country, one folder per kind.

    Each category of tags, given by name terms, also gets a table that compares its tags. With
    ``merge_synonyms`` the indices take the tags of one service as one tag.
    """
    tb = Tables(spark, root)
    tickets = enriched_current_tickets(tb)
    synonyms = I.synonym_tags(tb.tags) if merge_synonyms else None
    storage.write_partitioned(I.run_ticket_routine(tickets, country, S.MIN_DATE, synonyms=synonyms), f"{out}/indices", "kind")
    if categories:
        compared = stored(I.tag_comparison_index(tickets, tb.tags, country, S.MIN_DATE, categories), "comparisons")
        for category in categories:
            compared.where(F.col("category") == category).write.mode("overwrite").parquet(f"{out}/comparisons/{category}")


def count_file_series(spark: SparkSession, root: str) -> DataFrame:
    """Turn the monthly count table into dense series; the series as written."""
    out = scratch_path(spark, "count-series")
    write_count_series(counts.local_region_counts(spark, root, S.MIN_DATE), out, S.MIN_TICKETS)
    schema = "date date, value double, kind string, tag string, region string"
    return series_files.read_series(spark, f"{out}/series", schema).select("tag", "region", "kind", "date", "value")


def write_count_series(monthly: DataFrame, out: str, min_tickets: int) -> DataFrame:
    """Write one folder per tag and region; return the series dropped as too small, which are logged and written."""
    series_files.write_series(C.run_count_file(monthly, min_tickets), f"{out}/series", ["kind", "tag", "region"])
    dropped = monthly.groupBy("tag", "region").agg(F.sum("n_tickets").alias("n_tickets")).where(F.col("n_tickets") < min_tickets)
    dropped.write.mode("overwrite").parquet(f"{out}/dropped")
    dropped = monthly.sparkSession.read.parquet(f"{out}/dropped")
    log.info("%d series with fewer than %d tickets dropped, listed in %s/dropped", dropped.count(), min_tickets, out)
    return dropped


def count_file_tables(spark: SparkSession, root: str) -> DataFrame:
    """Turn the monthly count table into geo weights and comparisons of all tags; the tables as written."""
    out = scratch_path(spark, "count-tables")
    tickets = enriched_current_tickets(Tables(spark, root)).where(
        F.col("tag_known") & F.col("region_code").isNotNull() & since("status_new_at", S.MIN_DATE))
    monthly = tickets.groupBy(F.col("region_country").alias("country"), "region_code", "tag", month_start("status_new_at").alias("date")).agg(
        F.count("*").alias("n"))
    write_count_tables(stored(monthly, "monthly-counts"), out, S.COUNT_FILE_YEAR)
    schema = "region_code string, kind string, date date, value double, country string, tag string"
    geo = series_files.read_series(spark, f"{out}/geo", schema)
    compared = series_files.read_series(spark, f"{out}/comparisons", "tag string, kind string, date date, value double, country string, region_code string")
    return geo.unionByName(compared).select("country", "tag", "region_code", "kind", "date", "value")


def write_count_tables(monthly: DataFrame, out: str, year: int) -> None:
    """Write one geo table per tag and one comparison table per region and nation."""
    series_files.write_series(C.count_file_geo(monthly, year), f"{out}/geo", ["country", "tag"])
    series_files.write_series(C.count_file_comparisons(monthly), f"{out}/comparisons", ["country", "region_code"])


CHART_COLUMNS = ["TAG", "REGION", "Year", "Month", "No_of_tickets", "Index", "Country_chosen"]
CHART_ORDER = ["Country_chosen", "TAG", "REGION", "Year", "Month"]
CHART_SCHEMA = "TAG string, REGION string, Year int, Month int, No_of_tickets bigint, Index double, Country_chosen int"


def chart_from_counts(spark: SparkSession, root: str) -> DataFrame:
    """Make the chart from monthly counts; the chart as written."""
    out = scratch_path(spark, "count-chart")
    nation = counts.nation_name(spark, root)
    write_count_chart(counts.chart_from_counts(spark, root), nation, out)
    return files.read_report_csv(spark, f"{out}/chart", CHART_SCHEMA)


def write_count_chart(chart: DataFrame, nation, out: str) -> DataFrame:
    """Write the sorted chart, and next to it the completed one in which a suppressed series is null throughout.

    Prints and returns how far the regional tickets of each tag add up to the national ones.
    """
    files.write_report_csv(chart, f"{out}/chart", CHART_COLUMNS, sort=CHART_ORDER)
    chart = files.read_report_csv(chart.sparkSession, f"{out}/chart", CHART_SCHEMA)
    files.write_report_csv(C.propagate_nulls(C.complete_chart_grid(chart, nation)), f"{out}/chart_nulls", CHART_COLUMNS, sort=CHART_ORDER)
    national = F.col("REGION") == F.lit(nation)
    sums = chart.where("Country_chosen = 1").groupBy("TAG").agg(
        F.coalesce(F.sum(F.when(~national, F.col("No_of_tickets"))), F.lit(0)).alias("regional"),
        F.coalesce(F.sum(F.when(national, F.col("No_of_tickets"))), F.lit(0)).alias("national"))
    sums.orderBy(F.abs(F.col("regional") - F.col("national")).desc(), "TAG").show(truncate=False)
    return sums


def category_overview(spark: SparkSession, root: str) -> DataFrame:
    """Make the overview report of every category; the rows as written."""
    out = scratch_path(spark, "overviews")
    written = write_category_overviews(comparisons.category_overview(spark, root), out).collect()
    parts = [files.read_report_csv(spark, r["path"], "Year int, REGION string, option string, Distribution double")
             .select(F.lit(r["category_id"]).cast("bigint").alias("category_id"), "*") for r in written]
    return reduce(DataFrame.unionByName, parts)


def write_category_overviews(overview: DataFrame, out: str, option_label: str = "Type") -> DataFrame:
    """Write one overview file per category, the option column named ``option_label``; return (category_id, path)."""
    spark = overview.sparkSession
    overview.write.mode("overwrite").parquet(f"{out}/all")
    overview = spark.read.parquet(f"{out}/all")
    written = []
    for (category_id,) in overview.select("category_id").distinct().orderBy("category_id").collect():
        rows = overview.where(F.col("category_id") == category_id).withColumnRenamed("option", option_label)
        path = f"{out}/category_{category_id}"
        files.write_report_csv(rows, path, ["Year", "REGION", option_label, "Distribution"], sort=["Year", "REGION", option_label])
        written.append((category_id, path))
    return spark.createDataFrame(written, "category_id bigint, path string")


def build_comparison_spec(spark: SparkSession, root: str) -> DataFrame:
    """Collect candidate keywords per category and option; the document as written."""
    path = scratch_path(spark, "candidate-spec")
    spec = catalog.build_comparison_spec(spark, root)
    position = F.dense_rank().over(Window.partitionBy("category").orderBy("option")) - 1
    documents.write_comparison_spec(spec.select("category", "option", position.alias("option_pos"),
                                                F.posexplode_outer("keywords").alias("keyword_pos", "keyword")), path)
    return (documents.scan_comparison_spec(spark, path).groupBy("category", "option")
            .agg(F.array_sort(F.collect_list("keyword")).alias("keywords")))
