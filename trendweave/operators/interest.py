"""Keyword route: collected search-interest series to tag series and geo weights.

A series is one keyword in one area. Each fetch of a series is scaled to its
own peak, so only the latest fetch of a series is used and levels are only
compared after rescaling. Windows partition by series or keyword.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.numeric import pct_of_peak, round_half_even
from trendweave.operators.latest import keep_max


def latest_fetch(df: DataFrame, series: Sequence[str]) -> DataFrame:
    """Keep only the rows of each series' latest fetch (greatest ``fetched_at``)."""
    return keep_max(df, series, "fetched_at")


def current_time_series(interest_time: DataFrame) -> DataFrame:
    """Latest fetch of every (trimmed keyword, geo_code) Time series."""
    df = interest_time.withColumn("keyword", F.trim("keyword"))
    return latest_fetch(df, ["keyword", "geo_code"])


def current_geo_vectors(interest_geo: DataFrame) -> DataFrame:
    """Latest fetch of every keyword's Geo vector."""
    return latest_fetch(interest_geo.withColumn("keyword", F.trim("keyword")), ["keyword"])


def ingest_interest_series(interest_time: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): the latest fetch per series, one row per (keyword, geo_code, date).

    Values outside 0-100 are quarantined with a reason; null values are kept.
    """
    keys = ["keyword", "geo_code", "date"]
    # Spread by key first: Spark would otherwise sort every input split as a whole, and few bytes hold many rows here.
    cur = current_time_series(interest_time).repartition(*keys).dropDuplicates(keys)
    bad = F.col("value").isNotNull() & ~F.col("value").between(0.0, 100.0)
    cols = ["keyword", "country", "geo_code", "date", "value", "is_partial", "fetched_at"]
    clean = cur.where(~bad).select(*cols)
    quarantined = cur.where(bad).select(*cols, F.lit("value outside 0-100").alias("reason"))
    return clean, quarantined


def resolve_region_codes(geo: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Add ``region_code`` and ``region_en``: the row's geo_code, or the area of the same
    country whose local name (preferred) or English name equals ``geo_name``; else null."""
    local = geo_areas.select("country", F.col("name_local").alias("geo_name"), F.col("code").alias("_c_loc"),
                             F.col("name_en").alias("_en_loc")).dropDuplicates(["country", "geo_name"])
    eng = geo_areas.select("country", F.col("name_en").alias("geo_name"), F.col("code").alias("_c_en"),
                           F.col("name_en").alias("_en_en")).dropDuplicates(["country", "geo_name"])
    by_code = geo_areas.select(F.col("code").alias("geo_code"), F.col("name_en").alias("_en_code"))
    j = (geo.join(local, ["country", "geo_name"], "left").join(eng, ["country", "geo_name"], "left")
         .join(by_code, "geo_code", "left"))
    return (j.withColumn("region_code", F.coalesce("geo_code", "_c_loc", "_c_en"))
            .withColumn("region_en", F.when(F.col("geo_code").isNotNull(), F.col("_en_code"))
                        .otherwise(F.coalesce("_en_loc", "_en_en")))
            .drop("_c_loc", "_en_loc", "_c_en", "_en_en", "_en_code"))


def translate_regions(interest_geo: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Area names as reported to region codes and English names; unknown names pass through."""
    local = geo_areas.select("country", F.col("name_local").alias("geo_name"), F.col("code").alias("_c_loc"),
                             F.col("name_en").alias("_en_loc")).dropDuplicates(["country", "geo_name"])
    eng = geo_areas.select("country", F.col("name_en").alias("geo_name"), F.col("code").alias("_c_en"),
                           F.col("name_en").alias("_en_en")).dropDuplicates(["country", "geo_name"])
    j = interest_geo.join(local, ["country", "geo_name"], "left").join(eng, ["country", "geo_name"], "left")
    return j.select("keyword", "geo_name", "fetched_at",
                    F.coalesce("_c_loc", "_c_en", "geo_name").alias("region_code"),
                    F.coalesce("_en_loc", "_en_en", "geo_name").alias("name_en"))


def keyword_tags(tag_keywords: DataFrame) -> DataFrame:
    """Distinct (tag_id, tag, trimmed keyword) of mapping rows that have a tag."""
    return (tag_keywords.where(F.col("tag").isNotNull())
            .select("tag_id", "tag", F.trim("keyword").alias("keyword")).distinct())


def keywords_to_tag_time(series: DataFrame, tag_keywords: DataFrame) -> DataFrame:
    """Tag Time series per area: mean of the present keywords, rescaled to a peak of 100, rounded.

    An absent keyword is not a zero; the value is 0 when the mean is null or the peak is 0.
    """
    m = (series.join(keyword_tags(tag_keywords), "keyword")
         .groupBy("tag_id", "tag", "geo_code", "date").agg(F.avg("value").alias("m")))
    peak = F.max("m").over(Window.partitionBy("tag_id", "geo_code"))
    return m.select("tag_id", "tag", "geo_code", "date", round_half_even(pct_of_peak("m", peak)).alias("value"))


def geo_points(geo_vectors: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Geo vector rows with a resolved region code (rows without one are dropped)."""
    return resolve_region_codes(geo_vectors, geo_areas).where(F.col("region_code").isNotNull())


def keywords_to_tag_geo(points: DataFrame, tag_keywords: DataFrame) -> DataFrame:
    """Tag Geo weights: mean of the keywords per region, with a shared peak of 100 across regions."""
    m = (points.join(keyword_tags(tag_keywords), "keyword")
         .groupBy("tag_id", "tag", "region_code").agg(F.avg("value").alias("m")))
    peak = F.max("m").over(Window.partitionBy("tag_id"))
    return m.select("tag_id", "tag", "region_code", round_half_even(pct_of_peak("m", peak)).alias("value"))


def regional_only(df: DataFrame, code_col: str, geo_areas: DataFrame) -> DataFrame:
    """Rows whose area code is not a national (country) code."""
    nations = geo_areas.where("is_national").select(F.col("code").alias(code_col)).distinct()
    return df.join(nations, code_col, "left_anti")


def adjust_by_geo(tag_time: DataFrame, tag_geo: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Regional tag series times the tag's geo weight / 100; series without a weight are dropped."""
    reg = regional_only(tag_time, "geo_code", geo_areas)
    w = tag_geo.select("tag_id", F.col("region_code").alias("geo_code"), F.col("value").alias("w"))
    return (reg.join(w, ["tag_id", "geo_code"])
            .select("tag_id", "tag", "geo_code", "date", (F.col("value") * F.col("w") / F.lit(100.0)).alias("adjusted")))


def keyword_rollup(interest_time: DataFrame, interest_geo: DataFrame, tag_keywords: DataFrame,
                   geo_areas: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Whole keyword route: tag Time ('time'), tag Geo ('geo') and adjusted series in one long table.

    With ``members`` (see ``merge_members``) the areas of each merged region are
    one area, from the keyword series on.
    """
    series = current_time_series(interest_time)
    points = geo_points(current_geo_vectors(interest_geo), geo_areas)
    if members is not None:
        member = (series.country == members.country) & (series.geo_code == members.member_code)
        others = series.join(members, member, "left_anti").select("keyword", "geo_code", "date", "value")
        series, points = others.unionByName(merge_regions_time(series, members)), merge_regions_geo(points, members)
    time_ = keywords_to_tag_time(series, tag_keywords)
    geo = keywords_to_tag_geo(points, tag_keywords)
    adj = adjust_by_geo(time_, geo, geo_areas)
    return (time_.select("tag_id", "tag", "geo_code", F.lit("time").alias("kind"), "date", "value")
            .unionByName(geo.select("tag_id", "tag", F.col("region_code").alias("geo_code"), F.lit("geo").alias("kind"),
                                    F.lit(None).cast("date").alias("date"), "value"))
            .unionByName(adj.select("tag_id", "tag", "geo_code", F.lit("adjusted").alias("kind"), "date",
                                    F.col("adjusted").alias("value"))))


def tags_without_series(series: DataFrame, tag_keywords: DataFrame) -> DataFrame:
    """Tags none of whose keywords has a collected series (they are skipped by the rollup)."""
    kt = keyword_tags(tag_keywords)
    with_series = kt.join(series.select("keyword").distinct(), "keyword", "left_semi").select("tag_id").distinct()
    return kt.select("tag_id", "tag").distinct().join(with_series, "tag_id", "left_anti")


def merge_members(geo_areas: DataFrame, positions: Sequence[int], suffix: str) -> DataFrame:
    """(country, member code, member_pos, merged code) for areas at ``positions`` of each country."""
    order = F.array_position(F.array(*[F.lit(p) for p in positions]), F.col("pos"))
    return (geo_areas.where(F.col("pos").isin(list(positions)))
            .select("country", F.col("code").alias("member_code"), order.cast("int").alias("member_pos"),
                    F.concat("country", F.lit(suffix)).alias("merged_code")))


def merged_areas(geo_areas: DataFrame, members: DataFrame) -> DataFrame:
    """The areas (country, code, name_en, name_local, is_national) with merged regions in place of their members.

    A merged region is named after its members, in their order.
    """
    columns = ["country", "code", "name_en", "name_local", "is_national"]
    found = geo_areas.join(members.select(F.col("member_code").alias("code"), "member_pos", "merged_code"), "code", "left")
    names = F.array_sort(F.collect_list(F.struct("member_pos", "name_en", "name_local")))
    merged = found.where(F.col("merged_code").isNotNull()).groupBy("country", F.col("merged_code").alias("code")).agg(names.alias("names"))
    return found.where(F.col("merged_code").isNull()).select(*columns).unionByName(merged.select(
        "country", "code", *[F.array_join(F.col("names")[c], ", ").alias(c) for c in ("name_en", "name_local")], F.lit(False).alias("is_national")))


def merge_regions_time(series: DataFrame, members: DataFrame) -> DataFrame:
    """Fold member areas into one merged Time series per keyword, pairwise in member order.

    r starts at the first present member and each next present member gives
    (r + v) / 2; a date missing from a present member, or a null value, gives
    null. The result is scaled to 0-1 by the merged series' peak.
    """
    s = series.join(members, (series.country == members.country) & (series.geo_code == members.member_code))
    s = s.select("keyword", "merged_code", "member_pos", "date", "value", "geo_code")
    present = F.size(F.collect_set("geo_code").over(Window.partitionBy("keyword", "merged_code")))
    s = s.withColumn("n_present", present)
    g = s.groupBy("keyword", "merged_code", "date").agg(
        F.first("n_present").alias("n_present"),
        F.array_sort(F.collect_list(F.struct("member_pos", "value"))).alias("vals"))
    first = F.col("vals")[0]["value"]
    folded = F.aggregate(F.slice("vals", F.lit(2), F.size("vals")), first, lambda acc, x: (acc + x["value"]) / F.lit(2.0))
    r = F.when(F.size("vals") == F.col("n_present"), F.when(F.size("vals") == 1, first).otherwise(folded))
    g = g.withColumn("r", r)
    peak = F.max("r").over(Window.partitionBy("keyword", "merged_code"))
    return g.select("keyword", F.col("merged_code").alias("geo_code"), "date",
                    F.try_divide(F.col("r"), F.when(peak != 0, peak)).alias("value"))


def merge_regions_geo(points: DataFrame, members: DataFrame) -> DataFrame:
    """Replace member areas by their mean, rescale every keyword to a peak of 100, fill nulls with 0."""
    m = members.select("country", F.col("member_code").alias("region_code"), "merged_code")
    j = points.join(m, ["country", "region_code"], "left")
    g = (j.groupBy("keyword", F.coalesce("merged_code", "region_code").alias("region_code"))
         .agg(F.avg("value").alias("v")))
    peak = F.max("v").over(Window.partitionBy("keyword"))
    return g.select("keyword", "region_code", pct_of_peak("v", peak).alias("value"))


def keyword_scores(tag_keywords: DataFrame, geo_vectors: DataFrame) -> DataFrame:
    """Score each mapping row's keyword: mean regional interest (-1 without data) x its length."""
    means = geo_vectors.groupBy("keyword").agg(F.avg("value").alias("mean"))
    k = tag_keywords.select("kwd_id", "tag_id", "tag", F.trim("keyword").alias("keyword"))
    j = k.join(means, "keyword", "left").withColumn("mean", F.coalesce("mean", F.lit(-1.0)))
    return j.select("kwd_id", "tag_id", "tag", "keyword", "mean",
                    (F.col("mean") * F.char_length("keyword")).alias("score"))


def kwd_number(c: str = "kwd_id") -> Column:
    """The number after the dash of a ``<tag_id>-<n>`` keyword id."""
    return F.regexp_extract(F.col(c), r"-(\d+)$", 1).try_cast("long")


def rank_keywords(scores: DataFrame, page_size: int = 5) -> DataFrame:
    """Each tag's keywords by descending score (ties by keyword number), with rank and page."""
    w = Window.partitionBy("tag").orderBy(F.col("score").desc(), kwd_number().asc(), F.col("kwd_id").asc())
    r = scores.where(F.col("tag").isNotNull()).withColumn("rank", F.row_number().over(w))
    return r.select("tag", "kwd_id", "keyword", "score", F.col("rank").cast("int").alias("rank"),
                    (F.floor((F.col("rank") - 1) / page_size) + 1).cast("int").alias("page"))


def rank_regions(points: DataFrame) -> DataFrame:
    """Each keyword's regions by descending geo value, ties by region code."""
    p = points.where(F.col("value").isNotNull())
    w = Window.partitionBy("keyword").orderBy(F.col("value").desc(), F.col("region_code").asc())
    return p.select("keyword", "region_code", "value", F.row_number().over(w).cast("int").alias("rank"))


def scale_to_peak(series: DataFrame, keys: Sequence[str], scale: float = 100.0) -> DataFrame:
    """value / max value of its series x scale; null for a null value or a zero/null peak."""
    peak = F.max("value").over(Window.partitionBy(*keys))
    return series.withColumn("scaled", F.try_divide(F.col("value"), F.when(peak != 0, peak)) * F.lit(scale))


def round_measures(series: DataFrame) -> DataFrame:
    """Percent of the series peak (0 for null value or zero peak), rounded half-even, and value/3 to 2 places."""
    peak = F.max("value").over(Window.partitionBy("keyword", "geo_code"))
    pct = pct_of_peak(F.col("value"), F.when(peak != 0, peak))
    return series.select("keyword", "geo_code", "date", pct.alias("pct"), round_half_even(pct).alias("r0"),
                         round_half_even(F.col("value") / F.lit(3.0), 2).alias("r2"))


def resample_series(series: DataFrame, keys: Sequence[str] = ("keyword", "geo_code")) -> DataFrame:
    """Calendar months from each series' first to last date: mean, max, min (null when empty) and sum (0)."""
    keys = list(keys)
    m = (series.groupBy(*keys, F.last_day("date").alias("date"))
         .agg(F.avg("value").alias("mean"), F.max("value").alias("max"), F.min("value").alias("min"),
              F.sum("value").alias("sum")))
    bounds = series.groupBy(*keys).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    months = bounds.select(*keys, F.explode(F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"),
                                                       F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    grid = months.select(*keys, F.last_day("_m").alias("date"))
    return (grid.join(m, keys + ["date"], "left")
            .withColumn("sum", F.coalesce("sum", F.lit(0.0))))


def monthly_reindex(series: DataFrame) -> DataFrame:
    """Monthly means of each series back on 0-100, rounded half-even; date is the month end."""
    m = (series.where(F.col("value").isNotNull())
         .groupBy("keyword", "geo_code", F.last_day("date").alias("date")).agg(F.avg("value").alias("m")))
    peak = F.max("m").over(Window.partitionBy("keyword", "geo_code"))
    return m.select("keyword", "geo_code", "date", round_half_even(pct_of_peak("m", peak)).alias("value"))


def region_matrix(series: DataFrame) -> DataFrame:
    """One keyword in all its areas on the dates every area has a value: monthly means, shared peak 100.

    Area and per-date counts are grouped aggregates joined back, so no task
    holds all raw rows of one keyword.
    """
    n_areas = series.groupBy("keyword").agg(F.countDistinct("geo_code").alias("_n"))
    per_date = series.groupBy("keyword", "date").agg(F.count("value").alias("_k"))
    full = per_date.join(n_areas, "keyword").where(F.col("_k") == F.col("_n")).select("keyword", "date")
    common = series.join(full, ["keyword", "date"], "left_semi")
    m = common.groupBy("keyword", "geo_code", F.last_day("date").alias("date")).agg(F.avg("value").alias("m"))
    peak = F.max("m").over(Window.partitionBy("keyword"))
    return m.select("keyword", "geo_code", "date", round_half_even(pct_of_peak("m", peak)).alias("value"))


def tag_matrix(tag_time: DataFrame, tag_ids: DataFrame) -> DataFrame:
    """The cells of several tags' series side by side on the first tag's dates and areas.

    ``tag_ids`` lists (tag_id, pos); the tag with the smallest pos sets the dates.
    """
    first = tag_ids.orderBy("pos").limit(1).select("tag_id")
    keys = tag_time.join(first, "tag_id", "left_semi").select("geo_code", "date").distinct()
    chosen = tag_time.join(tag_ids.select("tag_id"), "tag_id", "left_semi").join(keys, ["geo_code", "date"], "left_semi")
    return chosen.select("geo_code", "date", "tag_id", F.concat(F.lit("tag_"), F.col("tag_id").cast("string")).alias("col"), "value")


def expected_series(tag_keywords: DataFrame, geo_areas: DataFrame, interest_time: DataFrame,
                    interest_geo: DataFrame) -> DataFrame:
    """Series a release needs per keyword (Time for nation and regions, Geo for the nation),
    marked ``present`` when collected."""
    kw = (tag_keywords.where(F.col("tag").isNotNull())
          .select(F.trim("keyword").alias("keyword"), "country").distinct())
    time_rows = kw.join(geo_areas.select("country", F.col("code").alias("geo_code")), "country").withColumn(
        "dimension", F.lit("Time"))
    geo_rows = kw.withColumn("geo_code", F.col("country")).withColumn("dimension", F.lit("Geo"))
    t_have = interest_time.select("keyword", "geo_code").distinct().withColumn("_t", F.lit(True))
    g_have = interest_geo.select("keyword", "country").distinct().withColumn("_g", F.lit(True))
    t = time_rows.join(t_have, ["keyword", "geo_code"], "left").withColumn("present", F.coalesce("_t", F.lit(False)))
    g = geo_rows.join(g_have, ["keyword", "country"], "left").withColumn("present", F.coalesce("_g", F.lit(False)))
    cols = ["keyword", "country", "geo_code", "dimension", "present"]
    return t.select(*cols).unionByName(g.select(*cols))


def pending_keywords(tag_keywords: DataFrame, interest_time: DataFrame) -> DataFrame:
    """Mapping rows whose trimmed keyword has no collected series at all."""
    have = interest_time.select("keyword").distinct()
    k = tag_keywords.withColumn("keyword", F.trim("keyword"))
    return k.join(have, "keyword", "left_anti").select("kwd_id", "tag_id", "tag", "keyword", "country")
