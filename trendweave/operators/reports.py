"""Chart, table and map reports built from the ticket routine's indices.

The chart shows each tag's monthly index per region in two views: regions
against each other (flag 0) and regions as parts of the national line (flag 1).
All windows partition by tag (and flag or year), so each stays a small group
of (regions x months) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.numeric import round_half_even


def regional_coverage(routine: DataFrame) -> DataFrame:
    """(tag_id, tag, n_regions): regions with an adjusted series per tag."""
    return (routine.where(F.col("kind") == "adjusted").groupBy("tag_id", "tag")
            .agg(F.countDistinct("region_code").alias("n_regions")))


def filter_tags_by_coverage(routine: DataFrame, min_regions: int, allowed: DataFrame | None = None) -> DataFrame:
    """Tags with at least ``min_regions`` adjusted regional series and on the allow-list.

    ``allowed`` is a one-column DataFrame of tag names; both tests apply independently.
    """
    cov = regional_coverage(routine).where(F.col("n_regions") >= min_regions)
    if allowed is not None:
        cov = cov.join(allowed.select(F.col(allowed.columns[0]).alias("tag")).distinct(), "tag", "left_semi")
    return cov.select("tag_id", "tag", "n_regions")


def chart_base(routine: DataFrame, geo_areas: DataFrame, country: str, min_regions: int, min_year: int) -> DataFrame:
    """Base chart rows: monthly mean / 100 per tag and area.

    Regions take their adjusted series (flag 0), the nation its national
    series (flag 1). Years before ``min_year`` are dropped before any scaling.
    A region of the country without an adjusted series gets a null value in
    every month the tag has. Only tags with ``min_regions`` adjusted regions count.

    The rows are hash-partitioned by tag once; every later grouping and window
    includes the tag, so Spark reuses that partitioning instead of shuffling.
    """
    by_tag = Window.partitionBy("tag_id")
    r = (routine.where(F.col("kind").isin("adjusted", "national")).repartition("tag_id")
         .withColumn("_n", F.size(F.collect_set(F.when(F.col("kind") == "adjusted", F.col("region_code"))).over(by_tag)))
         .where((F.col("_n") >= min_regions) & (F.year("date") >= min_year)))
    monthly = (r.groupBy("tag_id", "tag", "kind", "region_code", F.year("date").alias("Year"),
                         (F.month("date") - 1).alias("Month"))
               .agg((F.avg("value") / F.lit(100.0)).alias("x")))
    areas = geo_areas.where(F.col("country") == country)
    names = (areas.select(F.col("code").alias("region_code"), F.col("name_en").alias("REGION"),
                                            F.when(F.col("is_national"), 1).otherwise(0).alias("_nat")))
    all_regions = areas.where(~F.col("is_national")).select(F.array_sort(F.collect_set("code"))).scalar()
    nation_code = F.lit(country)
    observed = monthly.select("tag_id", "tag", F.coalesce("region_code", nation_code).alias("region_code"),
                              "Year", "Month", "x", F.when(F.col("kind") == "adjusted", 0).otherwise(1).alias("Country_chosen"))
    per_tag = monthly.groupBy("tag_id", "tag").agg(
        F.collect_set(F.struct("Year", "Month")).alias("months"),
        F.collect_set(F.when(F.col("kind") == "adjusted", F.col("region_code"))).alias("present"))
    missing = (per_tag.withColumn("region_code", F.explode(F.array_except(all_regions, F.col("present"))))
               .withColumn("m", F.explode("months"))
               .select("tag_id", "tag", "region_code", F.col("m.Year").alias("Year"), F.col("m.Month").alias("Month"),
                       F.lit(None).cast("double").alias("x"), F.lit(0).alias("Country_chosen")))
    rows = observed.unionByName(missing).join(names, "region_code")
    rows = rows.where(F.col("Country_chosen") == F.col("_nat"))
    return rows.select(F.col("tag").alias("TAG"), "REGION", "Year", "Month", "x", "Country_chosen", "tag_id")


def _scaled_views(base: DataFrame) -> DataFrame:
    """Add xs = x / max x per (tag, flag), S (regional sum) and N (national) per tag-month."""
    xs = F.try_divide(F.col("x"), F.max("x").over(Window.partitionBy("tag_id", "Country_chosen")))
    df = base.withColumn("xs", xs)
    month = Window.partitionBy("tag_id", "Year", "Month")
    return df.withColumns({
        "S": F.sum(F.when(F.col("Country_chosen") == 0, F.col("xs"))).over(month),
        "N": F.max(F.when(F.col("Country_chosen") == 1, F.col("xs"))).over(month),
    })


def apportion(x, S, N, mode: str):
    """Regional value relative to the regional sum ('sum'), the nation ('nation'),
    or as a part of the national value ('apportion': x * N / S)."""
    x, S, N = F.col(x), F.col(S), F.col(N)
    if mode == "sum":
        return F.try_divide(x, F.when(S != 0, S))
    if mode == "nation":
        return F.try_divide(x, F.when(N != 0, N))
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(S.isNull() | (S == 0), F.lit(None).cast("double"))
            .when(N.isNull() | (N == 0), F.lit(0.0))
            .otherwise(x * N / S))


def apportion_regions(base: DataFrame) -> DataFrame:
    """Each regional (flag 0) value after peak scaling, relative to S, to N, and apportioned."""
    v = _scaled_views(base).where(F.col("Country_chosen") == 0)
    return v.select("TAG", "REGION", "Year", "Month",
                    apportion("xs", "S", "N", "sum").alias("by_sum"),
                    apportion("xs", "S", "N", "nation").alias("by_nation"),
                    apportion("xs", "S", "N", "apportion").alias("apportioned"))


def interest_chart_base(rollup: DataFrame, areas: DataFrame, min_regions: int, min_year: int) -> DataFrame:
    """Base chart rows (tag_id, geo_code, Year, Month, x, Country_chosen) of all countries from search interest.

    Regions take their adjusted tag series, nations their Time series; ``areas`` lists (country, code,
    is_national). As in ``chart_base``, regions without a series get null values.
    """
    known = areas.select(F.col("code").alias("geo_code"), "country", "is_national")
    region = F.when(~F.col("is_national"), F.col("geo_code"))
    wanted = F.when(F.col("is_national"), "time").otherwise("adjusted")
    r = (rollup.join(known, "geo_code").where(F.col("kind") == wanted).repartition("tag_id")
         .withColumn("_n", F.size(F.collect_set(region).over(Window.partitionBy("tag_id"))))
         .where((F.col("_n") >= min_regions) & (F.year("date") >= min_year)))
    monthly = (r.groupBy("tag_id", "country", "geo_code", "is_national", F.year("date").alias("Year"), (F.month("date") - 1).alias("Month"))
               .agg((F.avg("value") / F.lit(100.0)).alias("x")))
    per_tag = monthly.groupBy("tag_id", "country").agg(
        F.collect_set(F.struct("Year", "Month")).alias("months"), F.collect_set(region).alias("present"))
    regions = areas.where(~F.col("is_national")).groupBy("country").agg(F.collect_set("code").alias("regions"))
    missing = (per_tag.join(regions, "country").withColumn("geo_code", F.explode(F.array_except("regions", "present")))
               .withColumn("m", F.explode("months"))
               .select("tag_id", "geo_code", "m.Year", "m.Month", F.lit(None).cast("double").alias("x"), F.lit(0).alias("Country_chosen")))
    return monthly.select("tag_id", "geo_code", "Year", "Month", "x", F.col("is_national").cast("int").alias("Country_chosen")).unionByName(missing)


def interest_reports(rollup: DataFrame, areas: DataFrame, min_regions: int, min_year: int) -> DataFrame:
    """Chart, table and map of all countries from search interest, as one row per row of each report.

    Columns: report, tag_id, geo_code, Year, Month, Country_chosen, value. The map holds every geo
    weight, also of tags with too few regions for a chart.
    """
    keys = ["tag_id", "geo_code"]
    chart = chart_data(interest_chart_base(rollup, areas, min_regions, min_year), keys)
    nations = areas.where("is_national").select(F.col("code").alias("geo_code"), F.lit(True).alias("_nat"))
    own = chart.join(nations, "geo_code", "left").where((F.col("Country_chosen") == 0) | F.col("_nat"))
    shares = yearly_shares(own, keys)
    weights = rollup.where("kind = 'geo'").select(*keys, (F.col("value") / F.lit(10.0)).alias("value"))
    row = lambda df, report, value: df.select(F.lit(report).alias("report"), *keys, "Year", "Month", "Country_chosen", F.col(value).alias("value"))
    return (row(chart, "chart", "Index").unionByName(row(shares, "table", "Distribution_of_tickets"))
            .unionByName(weights.withColumn("report", F.lit("map")), allowMissingColumns=True))


def chart_data(base: DataFrame, keys: Sequence[str] = ("TAG", "REGION")) -> DataFrame:
    """Chart report: peak-scaled index per (tag, flag); regional rows copied to flag 1 as parts
    of the national value, so flag-1 regions of a tag-month add up to the nation.

    ``keys`` are the columns that name tag and area."""
    v = _scaled_views(base)
    cols = [*keys, "Year", "Month"]
    flag0 = v.where(F.col("Country_chosen") == 0)
    own = v.select(*cols, F.col("xs").alias("Index"), "Country_chosen")
    parts = flag0.select(*cols, apportion("xs", "S", "N", "apportion").alias("Index"), F.lit(1).alias("Country_chosen"))
    return own.unionByName(parts)


def national_names(geo_areas: DataFrame) -> DataFrame:
    """One-column DataFrame of the nations' English names."""
    return geo_areas.where("is_national").select(F.col("name_en").alias("REGION")).distinct()


def mark_national(chart: DataFrame, nations: DataFrame) -> DataFrame:
    """Add ``is_nation``: the row's REGION is a national name and its flag is 1."""
    n = nations.select("REGION", F.lit(True).alias("_nat"))
    return (chart.join(F.broadcast(n), "REGION", "left")
            .withColumn("is_nation", F.coalesce("_nat", F.lit(False)) & (F.col("Country_chosen") == 1))
            .drop("_nat"))


def table_data(chart: DataFrame, nations: DataFrame) -> DataFrame:
    """Table report: each month's share of its (tag, region, year) total index.

    Uses the flag-0 regional rows and the national rows.
    """
    c = mark_national(chart, nations)
    return yearly_shares(c.where(F.col("is_nation") | (F.col("Country_chosen") == 0)), ["TAG", "REGION"])


def yearly_shares(chart: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each month's share of the year's total index of its ``keys``."""
    tot = F.sum("Index").over(Window.partitionBy(*keys, "Year"))
    return chart.select(*keys, "Year", "Month",
                        F.try_divide(F.col("Index"), F.when(tot != 0, tot)).alias("Distribution_of_tickets"),
                        "Country_chosen")


def map_from_chart(chart: DataFrame, nations: DataFrame, year: int) -> DataFrame:
    """Map report: a year's summed index per (tag, region) on 0-10 against the tag's top area."""
    c = mark_national(chart, nations)
    c = c.where((F.col("is_nation") | (F.col("Country_chosen") == 0)) & (F.col("Year") == year))
    s = c.groupBy("TAG", "REGION").agg(F.coalesce(F.sum("Index"), F.lit(0.0)).alias("s"))
    mx = F.max("s").over(Window.partitionBy("TAG"))
    return s.select("TAG", "REGION", F.try_divide(F.lit(10.0) * F.col("s"), F.when(mx != 0, mx)).alias("Score"))


def map_from_geo(routine: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Map report from geo weights: weight / 10 per (tag, region); rows with nulls dropped."""
    areas = geo_areas.select(F.col("code").alias("region_code"), F.col("name_en").alias("REGION"))
    g = routine.where(F.col("kind") == "geo").join(areas, "region_code", "left")
    return (g.select(F.col("tag").alias("TAG"), "REGION", (F.col("value") / F.lit(10.0)).alias("Score"))
            .dropna())


def check_coverage(routine: DataFrame, chart: DataFrame, nations: DataFrame, min_regions: int) -> DataFrame:
    """Per tag: adjusted regions, whether they suffice, and months with several national rows."""
    tags = routine.select("tag_id", "tag").distinct()
    cov = regional_coverage(routine).select("tag_id", "n_regions")
    nat = mark_national(chart, nations).where("is_nation")
    dups = (nat.groupBy("TAG", "Year", "Month").count().where(F.col("count") > 1)
            .groupBy(F.col("TAG").alias("tag")).agg(F.count("*").alias("dup_national")))
    out = tags.join(cov, "tag_id", "left").join(dups, "tag", "left")
    n = F.coalesce("n_regions", F.lit(0).cast("bigint"))
    return out.select("tag_id", n.alias("n_adjusted"), (n >= min_regions).alias("enough"),
                      F.coalesce("dup_national", F.lit(0).cast("bigint")).alias("dup_national"))


def check_regional_sums(chart: DataFrame, nations: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Tag-months where flag-1 regional values do not add up to the national value."""
    c = mark_national(chart, nations).where(F.col("Country_chosen") == 1)
    g = c.groupBy("TAG", "Year", "Month").agg(
        F.coalesce(F.sum(F.when(~F.col("is_nation"), F.col("Index"))), F.lit(0.0)).alias("regional_sum"),
        F.coalesce(F.max(F.when(F.col("is_nation"), F.col("Index"))), F.lit(0.0)).alias("national"),
        F.max(F.col("is_nation").cast("int")).alias("_has_nat"))
    return (g.where((F.col("_has_nat") == 1) & (F.abs(F.col("regional_sum") - F.col("national")) > tolerance))
            .drop("_has_nat"))


def stack_views(*frames: DataFrame) -> DataFrame:
    """Append frames by column name; missing columns become null and duplicates stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def top5_rank(df: DataFrame, part: list[str], order: list, n: int = 5) -> DataFrame:
    """Rows ranked 1..n per ``part`` by ``order`` (a stable row_number; Spark limits per group)."""
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn("Rank", F.row_number().over(w)).where(F.col("Rank") <= n)


def round2(c):
    return round_half_even(c, 2)
