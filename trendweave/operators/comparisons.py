"""Comparison route: keyword batches on one scale, option series and their reports.

Search interest for up to five keywords is fetched per batch, each batch
scaled to its own peak. Consecutive batches share their previous winner, so
batches are chained onto one scale by the winner's ratio. All aggregation is
keyed by (category_id, geo_code[, batch]) so no group spans a whole category
set; windows over batches see one (category, area) at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.numeric import round_half_even

BATCH = ["category_id", "geo_code", "batch_no"]


def batch_points(batches: DataFrame) -> DataFrame:
    """One point per (batch, keyword, date): repeated rows of a point collapse to their mean."""
    return batches.groupBy(*BATCH, "keyword", "date").agg(
        F.min("category").alias("category"), F.min("country").alias("country"), F.min("option").alias("option"),
        F.avg("value").alias("value"))


def batch_keyword_stats(batches: DataFrame) -> DataFrame:
    """Per (category_id, geo_code, batch_no, keyword): mean of non-null values and whether it hits 100."""
    return batches.groupBy(*BATCH, "keyword").agg(
        F.avg("value").alias("mean"), F.bool_or(F.coalesce(F.col("value") == 100.0, F.lit(False))).alias("hits_peak"))


def batch_winner(batches: DataFrame) -> DataFrame:
    """Per batch: among keywords reaching exactly 100, the one with the highest mean
    (ties: smallest keyword). Batches without such a keyword get null winner and mean."""
    s = batch_keyword_stats(batches)
    key = F.when(F.col("hits_peak"), F.struct((-F.col("mean")).alias("neg"), F.col("keyword").alias("kw")))
    g = s.groupBy(*BATCH).agg(F.min(key).alias("w"))
    return g.select(*BATCH, F.col("w.kw").alias("winner"), (-F.col("w.neg")).alias("mean"))


def stitch_batches(batches: DataFrame) -> DataFrame:
    """Chain each (category, area)'s batches onto one scale.

    Batches without a winner are left out. Batch i's factor is
    mean_i(previous winner) / mean_i(own winner) when the winner changed and
    the previous winner is in batch i, else 1; a batch's values are multiplied
    by the product of the factors of all later batches. A keyword keeps only
    its copy from its last batch. ``option`` is trimmed. Winners and means come
    from the rows as they are, repeated points included.
    """
    stats = batch_keyword_stats(batches)
    winners = batch_winner(batches).where(F.col("winner").isNotNull())
    area = Window.partitionBy("category_id", "geo_code").orderBy("batch_no")
    w = winners.withColumn("prev", F.lag("winner").over(area))
    prev_stats = stats.select(*BATCH, F.col("keyword").alias("prev"), F.col("mean").alias("prev_mean"),
                              F.lit(True).alias("prev_in_batch"))
    w = w.join(prev_stats, BATCH + ["prev"], "left")
    changed = F.col("prev").isNotNull() & (F.col("prev") != F.col("winner")) & F.coalesce("prev_in_batch", F.lit(False))
    w = w.withColumn("factor", F.when(changed, F.try_divide(F.col("prev_mean"), F.col("mean"))).otherwise(F.lit(1.0)))
    # From the last batch backwards the product grows by one factor per row.
    later = Window.partitionBy("category_id", "geo_code").orderBy(F.desc("batch_no")).rowsBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.bool_and(F.col("factor").isNotNull()).over(later), F.lit(True))
    w = w.withColumn("multiplier", F.when(known, F.coalesce(F.product("factor").over(later), F.lit(1.0))))
    kept = w.select(*BATCH, "multiplier")
    rows = batch_points(batches).join(kept, BATCH)
    # Points are already one per (batch, keyword, date), so a keyword's group
    # here is one series (dates x its batches) and the window stays small.
    last = F.max("batch_no").over(Window.partitionBy("category_id", "geo_code", "keyword"))
    rows = rows.withColumn("_last", last).where(F.col("batch_no") == F.col("_last")).drop("_last")
    return rows.select("category_id", "category", "country", "geo_code", "keyword", F.trim("option").alias("option"),
                       "date", (F.col("value") * F.col("multiplier")).alias("value"))


def standing_keywords(stitched: DataFrame) -> DataFrame:
    """(category_id, category, option, keyword): the keyword that stands for each option.

    It has the highest mean stitched value in the national area (ties:
    smallest keyword); a lone keyword takes it without comparison, also without
    national rows. Of several keywords without a national value none stands and
    the option has no row. The per-keyword statistics are small,
    so the result is one row per option without touching the series again.
    """
    nat = F.col("geo_code") == F.col("country")
    kw = stitched.groupBy("category_id", "option", "keyword").agg(
        F.min("category").alias("category"),
        F.avg(F.when(nat, F.col("value"))).alias("nat_mean"))
    opt = kw.groupBy("category_id", "option").agg(
        F.min("category").alias("category"),
        F.count("*").alias("n_kw"), F.min("keyword").alias("only"),
        F.min(F.when(F.col("nat_mean").isNotNull(),
                     F.struct((-F.col("nat_mean")).alias("neg"), F.col("keyword").alias("kw")))).alias("best"))
    return (opt.select("category_id", "category", "option",
                       F.when(F.col("n_kw") == 1, F.col("only")).otherwise(F.col("best.kw")).alias("keyword"))
            .where(F.col("keyword").isNotNull()))


def best_keyword_per_option(stitched: DataFrame) -> DataFrame:
    """The stitched series of each option's standing keyword, in every area.

    See ``standing_keywords`` for the choice.
    """
    standing = standing_keywords(stitched).drop("category")
    return stitched.join(standing, ["category_id", "option", "keyword"])


def area_names(geo_areas: DataFrame) -> DataFrame:
    return geo_areas.select("country", F.col("code").alias("geo_code"), F.col("name_en").alias("REGION"),
                            F.col("is_national"))


def category_overview(options: DataFrame, geo_areas: DataFrame, digits: int = 2) -> DataFrame:
    """Overview report: each option's share per category, area and year.

    The yearly value is the mean of the monthly means; shares are rounded
    half-even. Areas of the category's country without any data get 0 for
    every option and every year the nation has.
    """
    monthly = options.groupBy("category_id", "country", "geo_code", "option", F.year("date").alias("Year"),
                              F.month("date").alias("m")).agg(F.avg("value").alias("mm"))
    yearly = monthly.groupBy("category_id", "country", "geo_code", "option", "Year").agg(F.avg("mm").alias("v"))
    tot = F.sum("v").over(Window.partitionBy("category_id", "geo_code", "Year"))
    shares = yearly.withColumn("Distribution", round_half_even(F.try_divide(F.col("v"), F.when(tot != 0, tot)), digits))
    names = area_names(geo_areas)
    have = shares.join(names.drop("is_national"), ["country", "geo_code"], "left").select(
        "category_id", "Year", "REGION", "option", "Distribution")
    cats = options.select("category_id", "country").distinct()
    areas = cats.join(names, "country")
    empty_areas = areas.join(options.select("category_id", "geo_code").distinct(), ["category_id", "geo_code"], "left_anti")
    nat_years = (options.where(F.col("geo_code") == F.col("country"))
                 .select("category_id", F.year("date").alias("Year")).distinct())
    opts = options.select("category_id", "option").distinct()
    zeros = (empty_areas.join(nat_years, "category_id").join(opts, "category_id")
             .select("category_id", "Year", "REGION", "option", F.lit(0.0).alias("Distribution")))
    return have.unionByName(zeros)


def main_section(overview: DataFrame, categories: DataFrame) -> DataFrame:
    """Main report: the winning option per category, area and year, null unless its share is above 0.

    Ties go to the smallest option text. ``categories`` maps category_id to its name.
    """
    key = F.when(F.col("Distribution").isNotNull(),
                 F.struct((-F.col("Distribution")).alias("neg"), F.col("option").alias("opt")))
    g = overview.groupBy("category_id", "Year", "REGION").agg(F.min(key).alias("w"))
    share = -F.col("w.neg")
    g = g.join(categories.select("category_id", F.col("category").alias("Type")).distinct(), "category_id", "left")
    return g.select("category_id", "Year", "REGION", "Type",
                    F.when(share > 0, F.col("w.opt")).alias("sub_type"), F.when(share > 0, share).alias("Percentage"))


def top5_by_peak(national: DataFrame, nation_names: DataFrame, n: int = 5) -> DataFrame:
    """Top-five report: per category and year, options with the highest monthly mean.

    Max and Min are 0-based months of the highest and lowest monthly means
    (earliest on ties); the factor is peak / lowest (peak when lowest is 0),
    rounded to 2 places and then to 1.
    """
    monthly = (national.groupBy("category_id", "country", "option", F.year("date").alias("year"),
                                (F.month("date") - 1).alias("m"))
               .agg(F.avg("value").alias("mm")).where(F.col("mm").isNotNull()))
    g = monthly.groupBy("category_id", "country", "option", "year").agg(
        F.min(F.struct((-F.col("mm")).alias("k"), F.col("m").alias("m"))).alias("hi"),
        F.min(F.struct(F.col("mm").alias("k"), F.col("m").alias("m"))).alias("lo"))
    peak, low = -F.col("hi.k"), F.col("lo.k")
    factor = round_half_even(round_half_even(F.when(low == 0, peak).otherwise(peak / low), 2), 1)
    w = Window.partitionBy("category_id", "year").orderBy(F.col("_peak").desc(), F.col("option").asc())
    ranked = g.withColumn("_peak", peak).withColumn("Rank", F.row_number().over(w)).where(F.col("Rank") <= n)
    return (ranked.join(nation_names, "country", "left")
            .select("category_id", "REGION", F.col("option").alias("TAG"), "year", F.col("Rank").cast("int").alias("Rank"),
                    F.col("hi.m").cast("int").alias("Max"), F.col("lo.m").cast("int").alias("Min"),
                    factor.alias("Demand_factor_max_to_min")))


def refine_top5(top5: DataFrame, tag_seasonality: DataFrame, option_tags: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Where a top-five factor is at most ``threshold``, take peak month, trough month and
    factor from the national seasonality of the ticket tag that ``option_tags`` names for the
    category's option, for the same year; the rank stays. Adds ``refined``.

    A tag belongs to one country, so options of equal name in two countries get their own tags.
    """
    s = tag_seasonality.select("tag_id", "year", (F.col("max_month") - 1).alias("_max"),
                               (F.col("min_month") - 1).alias("_min"), round_half_even("ratio", 2).alias("_f"))
    tags = (option_tags.where(F.col("tag_id").isNotNull())
            .groupBy("category_id", F.trim("option").alias("_k")).agg(F.min("tag_id").alias("tag_id")))
    s = tags.join(s, "tag_id").select("category_id", "_k", "year", F.struct("_max", "_min", "_f").alias("_s"))
    j = top5.withColumn("_k", F.trim("TAG")).join(s, ["category_id", "_k", "year"], "left")
    weak = (F.col("Demand_factor_max_to_min") <= threshold) & F.col("_s").isNotNull()
    return j.select("category_id", "REGION", "TAG", "year", "Rank",
                    F.when(weak, F.col("_s._max")).otherwise(F.col("Max")).cast("int").alias("Max"),
                    F.when(weak, F.col("_s._min")).otherwise(F.col("Min")).cast("int").alias("Min"),
                    F.when(weak, F.col("_s._f")).otherwise(F.col("Demand_factor_max_to_min")).alias("Demand_factor_max_to_min"),
                    weak.alias("refined"))


def budget_shares(options: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Budget report: yearly mean of raw points per (area, option) over the category-year's grand total."""
    y = options.groupBy("category_id", "country", "geo_code", "option", F.year("date").alias("year")).agg(
        F.avg("value").alias("v"))
    tot = F.sum("v").over(Window.partitionBy("category_id", "year"))
    y = y.withColumn("Index", F.try_divide(F.col("v"), F.when(tot != 0, tot)))
    return (y.join(area_names(geo_areas).drop("is_national"), ["country", "geo_code"], "left")
            .select("category_id", F.make_date("year", F.lit(12), F.lit(31)).alias("date"), "REGION",
                    F.col("option").alias("TAG"), "Index"))


def overall_option_share(options: DataFrame) -> DataFrame:
    """Each option's all-time mean over the sum of the options' means, per category and area."""
    m = options.groupBy("category_id", "geo_code", "option").agg(F.avg("value").alias("m"))
    tot = F.sum("m").over(Window.partitionBy("category_id", "geo_code"))
    return m.select("category_id", "geo_code", "option", F.try_divide(F.col("m"), F.when(tot != 0, tot)).alias("share"))


def row_shares(options: DataFrame) -> DataFrame:
    """Option shares per (category, area, date); dates whose sum is 0 or null are dropped."""
    tot = F.sum("value").over(Window.partitionBy("category_id", "geo_code", "date"))
    s = options.withColumn("_t", tot).where(F.col("_t").isNotNull() & (F.col("_t") != 0))
    return s.select("category_id", "geo_code", "date", "option", (F.col("value") / F.col("_t")).alias("share"))


def combine_options(options: DataFrame, members: DataFrame, new_name: str = "Combined") -> DataFrame:
    """Replace each category's member options by one option: the mean of the non-null members.

    ``members`` lists (category_id, option) to combine; absent members are skipped.
    """
    m = members.select("category_id", "option", F.lit(True).alias("_m"))
    j = options.join(m, ["category_id", "option"], "left")
    label = F.when(F.col("_m"), F.lit(new_name)).otherwise(F.col("option"))
    return (j.groupBy("category_id", "geo_code", label.alias("option"), "date")
            .agg(F.avg("value").alias("value")))


def smallest_options(options: DataFrame, k: int = 2) -> DataFrame:
    """(category_id, option) of the ``k`` smallest option texts of categories with at least k options."""
    d = options.select("category_id", "option").distinct()
    w = Window.partitionBy("category_id")
    d = d.withColumn("_r", F.row_number().over(w.orderBy("option"))).withColumn("_n", F.count("*").over(w))
    return d.where((F.col("_n") >= k) & (F.col("_r") <= k)).select("category_id", "option")


def pivot_wide(df: DataFrame, index: Sequence[str], column: str, value: str, values: Sequence[str] | None = None,
               fill: float | None = 0.0) -> DataFrame:
    """One column per value of ``column`` (summed), with ``fill`` for gaps.

    Pass ``values`` to fix the output columns; otherwise they are the distinct
    values found (a bounded list of column names).
    """
    g = df.groupBy(*index).pivot(column, list(values) if values is not None else None).agg(F.sum(value))
    if fill is not None:
        g = g.fillna(fill, subset=[c for c in g.columns if c not in index])
    return g


def unpivot_long(df: DataFrame, index: Sequence[str], columns: Sequence[str], name: str = "option",
                 value: str = "value") -> DataFrame:
    """Turn option columns back into (name, value) rows, nulls included."""
    return df.unpivot(list(index), list(columns), name, value)
