"""Ticket indices: monthly counts put on 0-100 scales per series, region or category.

Every index aggregates tickets to monthly counts first; windows then run over
those small aggregates, always partitioned by series keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.calendar import month_start
from trendweave.functions.text import classify_text, contains_any_ci
from trendweave.operators.tickets import since
from trendweave.session import stored


def scaled(value: str, over: Sequence[str], scale: float = 100.0) -> Column:
    """scale * value / max(value) over the partition ``over`` (null for a zero max)."""
    return F.try_divide(F.lit(scale) * F.col(value), F.max(value).over(Window.partitionBy(*over)))


def month_grid(df: DataFrame, keys: Sequence[str], month: str = "date") -> DataFrame:
    """Every month from each key's first to its last month, as (keys..., month)."""
    bounds = df.groupBy(*keys).agg(F.min(month).alias("_lo"), F.max(month).alias("_hi"))
    return bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias(month))


def regional_ticket_index(enriched: DataFrame, min_date) -> DataFrame:
    """Monthly counts per (tag_id, region_code) on 0-100 against the series' busiest month."""
    c = (enriched.where(F.col("tag_known") & since("status_new_at", min_date) & F.col("region_code").isNotNull())
         .groupBy("tag_id", "region_code", month_start("status_new_at").alias("date"))
         .agg(F.count("*").alias("c")))
    return c.select("tag_id", "region_code", "date", scaled("c", ["tag_id", "region_code"]).alias("index"))


def national_ticket_index(enriched: DataFrame, min_date) -> DataFrame:
    """Monthly national counts per tag on 0-100; empty months inside the tag's span are 0."""
    c = (enriched.where(F.col("tag_known") & since("status_new_at", min_date))
         .groupBy("tag_id", month_start("status_new_at").alias("date"))
         .agg(F.count("*").alias("n_tickets")))
    full = (month_grid(c, ["tag_id"]).join(c, ["tag_id", "date"], "left")
            .withColumn("n_tickets", F.coalesce("n_tickets", F.lit(0).cast("bigint"))))
    return full.select("tag_id", "date", "n_tickets", scaled("n_tickets", ["tag_id"]).alias("index"))


def geo_penetration_index(enriched: DataFrame, min_date) -> DataFrame:
    """A tag's share of all tickets in a region (known tags or not), 0-100 across its regions."""
    c = (enriched.where(since("status_new_at", min_date) & F.col("region_code").isNotNull())
         .groupBy("region_code", "tag_id", "tag_known").agg(F.count("*").alias("c")))
    share = F.col("c") / F.sum("c").over(Window.partitionBy("region_code"))
    s = c.withColumn("share", share).where("tag_known")
    return s.select("tag_id", "region_code", "share", scaled("share", ["tag_id"]).alias("weight"))


def geo_volume_index(enriched: DataFrame, year: int) -> DataFrame:
    """A tag's ticket volume per region in one year, 0-100 across regions."""
    c = (enriched.where(F.col("tag_known") & (F.year("status_new_at") == year) & F.col("region_code").isNotNull())
         .groupBy("tag_id", "region_code").agg(F.count("*").alias("n_tickets")))
    return c.select("tag_id", "region_code", "n_tickets", scaled("n_tickets", ["tag_id"]).alias("index"))


def category_tags(tags: DataFrame, categories: Mapping[str, Sequence[str]], country: str | None = None) -> DataFrame:
    """(category, tag_id, tag) for tags whose name contains a category term, ignoring case.

    A tag may belong to several categories.
    """
    t = tags if country is None else tags.where(F.col("country") == country)
    parts = [t.where(contains_any_ci("name", terms)).select(F.lit(cat).alias("category"), "tag_id",
                                                             F.col("name").alias("tag"))
             for cat, terms in categories.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def region_and_nation_counts(tickets: DataFrame, country: str, keys: Sequence[str]) -> DataFrame:
    """Tickets per ``keys`` and region, and under the country code those of all regions and of none.

    The tickets are counted once; the nation adds up the counts of the regions.
    """
    counted = tickets.groupBy("region_code", *keys).agg(F.count("*").alias("n"))
    return (counted.withColumn("region_code", F.explode(F.array("region_code", F.lit(country))))
            .where(F.col("region_code").isNotNull()).groupBy("region_code", *keys).agg(F.sum("n").alias("n_tickets")))


def tag_comparison_index(enriched: DataFrame, tags: DataFrame, country: str, min_date,
                         categories: Mapping[str, Sequence[str]]) -> DataFrame:
    """A category's tags on one 0-100 scale per region and nationally, month by month.

    Per region the observed months are those with any ticket of the category;
    every category tag gets each of them, 0 when absent. National rows use the
    country code and count every ticket, with or without a region.
    """
    cats = category_tags(tags, categories, country)
    t = (enriched.where(since("status_new_at", min_date))
         .join(cats.select("category", "tag_id"), "tag_id")
         .withColumn("date", month_start("status_new_at")))
    counts = region_and_nation_counts(t, country, ["category", "tag_id", "date"])
    observed = counts.select("category", "region_code", "date").distinct()
    grid = observed.join(cats.select("category", "tag_id"), "category")
    full = (grid.join(counts, ["category", "region_code", "tag_id", "date"], "left")
            .withColumn("n_tickets", F.coalesce("n_tickets", F.lit(0).cast("bigint"))))
    return full.select("category", "region_code", "tag_id", "date", "n_tickets",
                       scaled("n_tickets", ["category", "region_code"]).alias("index"))


def option_comparison_index(enriched: DataFrame, country: str, tag_terms: Sequence[str],
                            options: Sequence[tuple[str, Sequence[str]]], min_date) -> DataFrame:
    """Answer options on one 0-100 scale per region and nationally.

    Every observed (region, month) gets all options, 0 when absent; tickets
    without a region count only in the national rows (region = country code).
    """
    labels = [label for label, _ in options]
    t = (enriched.where((F.col("country") == country) & contains_any_ci("tag", tag_terms)
                        & since("status_new_at", min_date))
         .withColumn("option", classify_text("fields", options))
         .where(F.col("option").isin(labels))
         .withColumn("date", month_start("status_new_at")))
    counts = region_and_nation_counts(t, country, ["option", "date"])
    grid = (counts.select("region_code", "date").distinct()
            .withColumn("option", F.explode(F.array(*[F.lit(x) for x in labels]))))
    full = (grid.join(counts, ["region_code", "option", "date"], "left")
            .withColumn("n_tickets", F.coalesce("n_tickets", F.lit(0).cast("bigint"))))
    return full.select("region_code", "option", "date", "n_tickets",
                       scaled("n_tickets", ["region_code"]).alias("index"))


def synonym_tags(tags: DataFrame) -> DataFrame:
    """(tag_id, merged_id, merged_tag): tags of one country for the same service become the one with the smallest id.

    A tag without a service stands alone.
    """
    alone = F.when(F.col("service_id").isNull(), F.col("tag_id"))
    first = F.min(F.struct("tag_id", "name")).over(Window.partitionBy("country", "service_id", alone))
    return tags.select("tag_id", first["tag_id"].alias("merged_id"), first["name"].alias("merged_tag"))


def run_ticket_routine(enriched: DataFrame, country: str | None, min_date, tag_filter: Column | None = None,
                       synonyms: DataFrame | None = None) -> DataFrame:
    """One country's tickets, or all (None), to regional, national, geo-weight and geo-adjusted indices.

    Returns a long table (tag_id, tag, region_code, kind, date, value) with
    kind in 'regional', 'national', 'geo', 'adjusted'. ``synonyms`` (see
    ``synonym_tags``) merges tags before anything is counted. Counts are computed
    once per (tag, region, month); every index is a window over those counts.
    """
    base = enriched.where(F.col("tag_known") & since("status_new_at", min_date))
    if country is not None:
        base = base.where((F.col("country") == country) & (F.col("tag_country") == country))
    if tag_filter is not None:
        base = base.where(tag_filter)
    c = (base.groupBy("tag_id", "tag", "region_code", month_start("status_new_at").alias("date"))
         .agg(F.count("*").alias("c")))
    if synonyms is not None:
        c = (c.join(synonyms, "tag_id").groupBy(F.col("merged_id").alias("tag_id"), F.col("merged_tag").alias("tag"), "region_code", "date")
             .agg(F.sum("c").alias("c")))
    # The count table is small (tags x regions x months) and feeds all four
    # kinds; it is stored so the ticket scan and dedup shuffle run once.
    c = stored(c, "monthly-counts")
    reg = c.where(F.col("region_code").isNotNull())
    regional = reg.select("tag_id", "tag", "region_code", F.lit("regional").alias("kind"), "date",
                          scaled("c", ["tag_id", "region_code"]).alias("value"))
    nat_counts = c.groupBy("tag_id", "tag", "date").agg(F.sum("c").alias("n"))
    nat_full = (month_grid(nat_counts, ["tag_id", "tag"]).join(nat_counts, ["tag_id", "tag", "date"], "left")
                .withColumn("n", F.coalesce("n", F.lit(0).cast("bigint"))))
    national = nat_full.select("tag_id", "tag", F.lit(None).cast("string").alias("region_code"),
                               F.lit("national").alias("kind"), "date", scaled("n", ["tag_id"]).alias("value"))
    per_region = reg.groupBy("tag_id", "tag", "region_code").agg(F.sum("c").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("region_code"))
    geo = (per_region.withColumn("share", share)
           .select("tag_id", "tag", "region_code", F.lit("geo").alias("kind"), F.lit(None).cast("date").alias("date"),
                   scaled("share", ["tag_id"]).alias("value")))
    weights = geo.select("tag_id", "region_code", F.col("value").alias("w"))
    adjusted = (regional.join(weights, ["tag_id", "region_code"])
                .select("tag_id", "tag", "region_code", F.lit("adjusted").alias("kind"), "date",
                        (F.col("value") * F.col("w") / F.lit(100.0)).alias("value")))
    return regional.unionByName(national).unionByName(geo).unionByName(adjusted)


def seasonality(index: DataFrame, key: str = "tag_id", value: str = "index", date: str = "date") -> DataFrame:
    """Per (key, year): peak and trough months (1-12, earliest on ties), values and ratio.

    ratio = max / min, or max when min is 0. Null values do not take part.
    """
    df = index.where(F.col(value).isNotNull()).select(
        key, F.year(date).alias("year"), F.month(date).alias("m"), F.col(value).alias("v"))
    g = df.groupBy(key, "year").agg(
        F.min(F.struct((-F.col("v")).alias("k"), F.col("m").alias("m"))).alias("hi"),
        F.min(F.struct(F.col("v").alias("k"), F.col("m").alias("m"))).alias("lo"))
    mx, mn = -F.col("hi.k"), F.col("lo.k")
    return g.select(key, "year", F.col("hi.m").alias("max_month"), F.col("lo.m").alias("min_month"),
                    mx.alias("max"), mn.alias("min"),
                    F.when(mn == 0, mx).otherwise(F.try_divide(mx, mn)).alias("ratio"))


def assign_categories(df: DataFrame, tag_col: str, categories: Mapping[str, Sequence[str]]) -> DataFrame:
    """Each row of a category's tags once per category (name terms, ignoring case).

    Rows of tags in no category are dropped. Categories are expressions, so no
    join or shuffle is needed.
    """
    labels = F.array(*[F.when(contains_any_ci(tag_col, terms), F.lit(cat)) for cat, terms in categories.items()])
    return (df.withColumn("category", F.explode(F.filter(labels, lambda x: x.isNotNull())))
            .select("category", *df.columns))
