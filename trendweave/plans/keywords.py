"""Jobs of the keyword route (search-interest series)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.operators import interest as K
from trendweave.operators.greedy import dominant_keyword as greedy_dominant
from trendweave.plans import settings as S
from trendweave.sources.tables import Tables


def _series(spark, root):
    return K.current_time_series(Tables(spark, root).interest_time)


def _points(spark, root):
    tb = Tables(spark, root)
    return K.geo_points(K.current_geo_vectors(tb.interest_geo), tb.geo_areas)


def keywords_to_tag_time(spark: SparkSession, root: str) -> DataFrame:
    """Tag Time series from keyword series."""
    return K.keywords_to_tag_time(_series(spark, root), Tables(spark, root).tag_keywords)


def keywords_to_tag_geo(spark: SparkSession, root: str) -> DataFrame:
    """Tag Geo weights from keyword geo vectors."""
    return K.keywords_to_tag_geo(_points(spark, root), Tables(spark, root).tag_keywords)


def adjust_by_geo(spark: SparkSession, root: str) -> DataFrame:
    """Geo-adjusted regional tag series."""
    tb = Tables(spark, root)
    t = keywords_to_tag_time(spark, root)
    g = keywords_to_tag_geo(spark, root)
    return K.adjust_by_geo(t, g, tb.geo_areas).select("tag_id", "geo_code", "date", "adjusted")


def keyword_rollup(spark: SparkSession, root: str, members: DataFrame | None = None) -> DataFrame:
    """Tag Time, tag Geo and adjusted series in one long table; ``members`` merges regions."""
    tb = Tables(spark, root)
    return K.keyword_rollup(tb.interest_time, tb.interest_geo, tb.tag_keywords, tb.geo_areas, members)


def merged_members(spark: SparkSession, root: str) -> DataFrame:
    """The standard region merges: which areas of each country are published as one."""
    return K.merge_members(Tables(spark, root).geo_areas, S.MERGE_POSITIONS, S.MERGED_SUFFIX)


def merged_region_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Tag Time, tag Geo and adjusted series with each country's merged region as one area."""
    return keyword_rollup(spark, root, merged_members(spark, root))


def merge_regions_time(spark: SparkSession, root: str) -> DataFrame:
    """Merged-region Time series (areas at positions 1-3 folded per country)."""
    return K.merge_regions_time(_series(spark, root), merged_members(spark, root))


def merge_regions_geo(spark: SparkSession, root: str) -> DataFrame:
    """Geo vectors with member areas replaced by their merged region."""
    return K.merge_regions_geo(_points(spark, root), merged_members(spark, root))


def keyword_scores(spark: SparkSession, root: str) -> DataFrame:
    """Candidate keyword scores."""
    tb = Tables(spark, root)
    return K.keyword_scores(tb.tag_keywords, K.current_geo_vectors(tb.interest_geo)).select(
        "kwd_id", "tag_id", "keyword", "mean", "score")


def dominant_keyword(spark: SparkSession, root: str) -> DataFrame:
    """One representative keyword per tag."""
    tb = Tables(spark, root)
    return greedy_dominant(K.keyword_scores(tb.tag_keywords, K.current_geo_vectors(tb.interest_geo)))


def rank_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Keywords per tag by score, five to a page."""
    tb = Tables(spark, root)
    return K.rank_keywords(K.keyword_scores(tb.tag_keywords, K.current_geo_vectors(tb.interest_geo)))


def rank_regions(spark: SparkSession, root: str) -> DataFrame:
    """Regions per keyword by geo interest."""
    return K.rank_regions(_points(spark, root))


def translate_regions(spark: SparkSession, root: str) -> DataFrame:
    """Reported area names as region codes and English names."""
    tb = Tables(spark, root)
    return K.translate_regions(tb.interest_geo, tb.geo_areas)


def resample_series(spark: SparkSession, root: str) -> DataFrame:
    """Weekly series resampled to calendar months."""
    return K.resample_series(_series(spark, root)).select("keyword", "geo_code", "date", "mean", "max", "min", "sum")


def monthly_reindex(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means back on 0-100."""
    return K.monthly_reindex(_series(spark, root))


def region_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Keywords in all their areas on common dates with one shared peak."""
    return K.region_matrix(_series(spark, root))


def round_measures(spark: SparkSession, root: str) -> DataFrame:
    """Peak percentages and rounded values of the current series."""
    return K.round_measures(_series(spark, root))


def scale_to_peak(spark: SparkSession, root: str) -> DataFrame:
    """Current series rescaled to a peak of 100."""
    return K.scale_to_peak(_series(spark, root), ["keyword", "geo_code"], 100.0).select(
        "keyword", "geo_code", "date", "scaled")


def expected_series(spark: SparkSession, root: str) -> DataFrame:
    """Series a release needs, marked when collected."""
    tb = Tables(spark, root)
    return K.expected_series(tb.tag_keywords, tb.geo_areas, tb.interest_time, tb.interest_geo)


def pending_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Mapping keywords without any collected series."""
    tb = Tables(spark, root)
    return K.pending_keywords(tb.tag_keywords, tb.interest_time)


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Geo vectors with the area name renamed to region and the fetch time dropped."""
    from trendweave.operators.quality import conform_columns
    g = Tables(spark, root).interest_geo
    return conform_columns(g.drop("fetched_at"), ["keyword", "country", "region", "geo_code", "value"],
                           {"geo_name": "region"})


def tag_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Every tag's Time series side by side on the dates of the first tag (smallest id).

    Each area and date has one array ``series`` of (tag_id, value) in id order,
    so the table's width does not grow with the number of tags.
    """
    t = keywords_to_tag_time(spark, root)
    ids = t.select("tag_id").distinct().withColumn("pos", F.col("tag_id"))
    cells = K.tag_matrix(t, ids)
    return cells.groupBy("geo_code", "date").agg(F.array_sort(F.collect_list(F.struct("tag_id", "value"))).alias("series"))
