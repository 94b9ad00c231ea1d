"""Demand over time: revisions of published counts, forecasts, and how well search interest follows tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.calendar import month_start

GROUP = ["country", "tag_id", "region_code", "month"]


def count_revisions(tickets: DataFrame, regions: DataFrame, release) -> DataFrame:
    """Monthly counts that have changed since a release at time ``release``.

    A ticket's row is the one loaded last: before the release for ``n_published``, at all for
    ``n_now``. Both count tickets opened before the release; ``n_late`` are those that the release
    did not know. One grouped aggregation finds both rows of a ticket, so exact repeats change nothing.
    """
    release = F.lit(release).cast("timestamp_ntz")
    row = F.struct("country", "tag_id", "locality_id", "status_new_at")
    known = F.col("loaded_at") < release
    both = tickets.groupBy("ticket_id").agg(
        F.max_by(row, "loaded_at").alias("now"),
        F.max_by(F.when(known, row), F.when(known, F.col("loaded_at"))).alias("published"))
    entry = lambda name, published: F.struct(F.col(name).alias("row"), F.lit(published).alias("published"),
                                             F.col("published").isNull().alias("late"))
    rows = (both.select(F.explode(F.array(entry("now", False), entry("published", True))).alias("e"))
            .select("e.row.*", "e.published", "e.late").where(F.col("status_new_at") < release))
    counts = (rows.join(regions.select("locality_id", "region_code"), "locality_id", "left")
              .groupBy("country", "tag_id", "region_code", month_start("status_new_at").alias("month"))
              .agg(F.count_if("published").alias("n_published"), F.count_if(~F.col("published")).alias("n_now"),
                   F.count_if(~F.col("published") & F.col("late")).alias("n_late")))
    return counts.where("n_published <> n_now").select(*GROUP, "n_published", "n_now", "n_late")


def forecast_tickets(tickets: DataFrame, year: int, smoothing: float = 20.0) -> DataFrame:
    """Expected tickets per tag and month of ``year``, next to the real ones.

    A tag's total of the year before grows as all tickets grew in that year, and is spread over the
    months as the tag's tickets of the three years before were. ``smoothing`` is how many tickets
    the seasons of all tags together weigh against the tag's own. Only tickets opened before
    ``year`` are learned from. Also returns ``last_year``, the count of the same month a year before.
    """
    counts = tickets.groupBy("tag_id", F.year("status_new_at").alias("year"), F.month("status_new_at").alias("m")).agg(F.count("*").alias("n"))
    tags = counts.where(F.col("year") < year).select("tag_id").distinct()
    grid = tags.withColumn("m", F.explode(F.sequence(F.lit(1), F.lit(12))))
    during = lambda first, last: F.coalesce(F.sum(F.when(F.col("year").between(first, last), F.col("n"))), F.lit(0))
    per_month = counts.groupBy("tag_id", "m").agg(
        during(year - 3, year - 1).alias("seen"), during(year - 1, year - 1).alias("last_year"), during(year, year).alias("n_tickets"))
    seasons = counts.where(F.col("year").between(year - 3, year - 1)).groupBy("m").agg(F.sum("n").alias("in_month"))
    years = counts.agg(during(year - 1, year - 1).alias("last"), during(year - 2, year - 2).alias("earlier"),
                       during(year - 3, year - 1).alias("all_seen"))
    tag = Window.partitionBy("tag_id")
    zero = lambda name: F.coalesce(name, F.lit(0))
    full = (grid.join(per_month, ["tag_id", "m"], "left").join(seasons, "m", "left").crossJoin(F.broadcast(years))
            .withColumns({c: zero(c) for c in ("seen", "last_year", "n_tickets", "in_month")}))
    season = F.coalesce(F.try_divide("in_month", "all_seen"), F.lit(1 / 12))
    share = (F.col("seen") + smoothing * season) / (F.sum("seen").over(tag) + smoothing)
    growth = F.coalesce(F.try_divide("last", "earlier"), F.lit(1.0))
    return full.select("tag_id", F.make_date(F.lit(year), "m", F.lit(1)).alias("month"), F.col("n_tickets").cast("bigint"),
                       (F.sum("last_year").over(tag) * growth * share).alias("forecast"), F.col("last_year").cast("bigint"))


def interest_ticket_fit(tag_time: DataFrame, tickets: DataFrame, geo_areas: DataFrame, last_month: str, most_lag: int = 3) -> DataFrame:
    """How closely a tag's search interest follows its tickets per area, and by how many months it leads.

    ``tickets`` are current tickets with ``region_code`` and ``tag_id``; those of a region count for
    the region and all of them for a nation. Months without tickets count as 0, up
    to ``last_month``. Returns the correlation without lag and the best one of lags 0 to ``most_lag``.
    """
    nation = "all"  # no area has this code
    nations = geo_areas.where("is_national").select(F.col("code").alias("geo_code"), F.lit(nation).alias("area")).distinct()
    interest = (tag_time.groupBy("tag_id", "geo_code", month_start("date").alias("month")).agg(F.avg("value").alias("x"))
                .join(nations, "geo_code", "left").withColumn("area", F.coalesce("area", "geo_code")))
    months = tickets.groupBy("tag_id", "region_code", month_start("status_new_at").alias("later")).agg(F.count("*").alias("n"))
    demand = (months.withColumn("area", F.explode(F.array("region_code", F.lit(nation)))).where("area is not null")
              .groupBy("tag_id", "area", "later").agg(F.sum("n").alias("n")))
    lagged = (interest.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(most_lag))))
              .withColumn("later", F.add_months("month", F.col("lag"))))
    paired = (lagged.join(demand, ["tag_id", "area", "later"], "left")
              .withColumn("y", F.when(F.col("later") <= F.lit(last_month).cast("date"), F.coalesce("n", F.lit(0)).cast("double")))
              .withColumn("x_used", F.when(F.col("y").isNotNull(), F.col("x"))))
    correlation = F.try_divide(F.covar_pop("x_used", "y"), F.stddev_pop("x_used") * F.stddev_pop("y"))
    fits = paired.groupBy("tag_id", "geo_code", "lag").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.when((F.min("x_used") < F.max("x_used")) & (F.min("y") < F.max("y")), correlation).alias("r"))
    whole = fits.groupBy("tag_id", "geo_code").agg(
        F.max("n_months").alias("n_months"), F.max(F.when(F.col("lag") == 0, F.col("r"))).alias("r_same"), F.max("r").alias("top"),
        F.array_sort(F.collect_list(F.when(F.col("r").isNotNull(), F.struct("lag", "r")))).alias("all"))
    first = F.get(F.filter("all", lambda f: f["r"] >= F.col("top") - 1e-9), F.lit(0))
    return whole.withColumn("first", first).select("tag_id", "geo_code", "n_months", "r_same", F.col("first.lag").cast("int").alias("best_lag"),
                                                   F.col("first.r").alias("best_r"))


def area_tickets(enriched: DataFrame, *columns) -> DataFrame:
    """Known-tag tickets once for their region and once for the tag's nation, as (tag_id, geo_code, year, ``columns``)."""
    areas = F.array_compact(F.array("region_code", "tag_country"))
    return enriched.where("tag_known").select("tag_id", F.explode(areas).alias("geo_code"), F.year("status_new_at").alias("year"), *columns)


def rising_services(enriched: DataFrame, first_year: int, last_year: int, least: int = 30) -> DataFrame:
    """Tags of each area and year ranked by growth over the year before, which had at least ``least`` tickets."""
    counts = area_tickets(enriched).groupBy("tag_id", "geo_code", "year").agg(F.count("*").alias("n"))
    before = counts.where((F.col("n") >= least) & F.col("year").between(first_year - 1, last_year - 1)).select(
        "tag_id", "geo_code", (F.col("year") + 1).alias("year"), F.col("n").alias("n_before"))
    both = (before.join(counts, ["tag_id", "geo_code", "year"], "left").withColumn("n_tickets", F.coalesce("n", F.lit(0)))
            .withColumn("growth", F.col("n_tickets") / F.col("n_before")))
    rank = F.row_number().over(Window.partitionBy("geo_code", "year").orderBy(F.desc("growth"), "tag_id"))
    return both.select("geo_code", "year", "tag_id", "n_before", "n_tickets", "growth", rank.alias("rank"))


def answer_preferences(enriched: DataFrame) -> DataFrame:
    """Share of every answer per tag, area, year and question.

    Answers stand in ``fields`` as "question: answer" between | or ;, and are compared in lower case.
    A ticket counts once per answer, and once per question in what the shares refer to.
    """
    def pair(piece):
        at = F.instr(piece, ":")
        tidy = lambda text: F.lower(F.trim(text))
        return F.struct(F.when(at > 0, tidy(F.substring_index(piece, ":", 1))).alias("question"),
                        tidy(F.substr(piece, at + 1)).alias("answer"))

    pairs = F.array_distinct(F.filter(F.transform(F.split("fields", "[|;]"), pair), lambda p: (p["question"] != "") & (p["answer"] != "")))
    asked = F.array_distinct(F.transform("pairs", lambda p: F.struct(p["question"].alias("question"), F.lit(None).cast("string").alias("answer"))))
    answered = enriched.withColumn("pairs", pairs).withColumn("entry", F.explode(F.concat("pairs", asked)))
    counts = (area_tickets(answered, "entry.question", "entry.answer")
              .groupBy("tag_id", "geo_code", "year", "question", "answer").agg(F.count("*").alias("n_tickets")))
    group = Window.partitionBy("tag_id", "geo_code", "year", "question")
    all_asked = F.max(F.when(F.col("answer").isNull(), F.col("n_tickets"))).over(group)
    return counts.withColumn("share", F.col("n_tickets") / all_asked).where("answer is not null")


def region_shares(tickets: DataFrame, areas: DataFrame, year: int, prior: float) -> DataFrame:
    """How a tag's tickets of ``year`` should spread over its country's regions, learned from the years before.

    ``tickets`` counts (tag_id, country, region_code, year, n); ``areas`` lists (country, region_code). A
    tag's own counts are mixed with how all tags of the country spread, which weighs ``prior`` tickets.
    Returns n_known, n_tickets (of ``year``) and share for every tag with known tickets and every region.
    """
    known, now = F.when(F.col("year") < year, F.col("n")), F.when(F.col("year") == year, F.col("n"))
    zero = F.lit(0).cast("bigint")
    counts = tickets.groupBy("tag_id", "country", "region_code").agg(
        F.coalesce(F.sum(known), zero).alias("n_known"), F.coalesce(F.sum(now), zero).alias("n_tickets"))
    tags = counts.where("n_known > 0").select("tag_id", "country").distinct()
    overall = counts.groupBy("country", "region_code").agg(F.sum("n_known").alias("in_region"))
    grid = tags.join(areas.select("country", "region_code"), "country").join(overall, ["country", "region_code"], "left")
    full = (grid.join(counts.drop("country"), ["tag_id", "region_code"], "left")
            .withColumns({c: F.coalesce(c, zero) for c in ("n_known", "n_tickets", "in_region")}))
    tag = Window.partitionBy("tag_id")
    usual = F.col("in_region") / F.sum("in_region").over(tag)
    return full.select("tag_id", "region_code", "n_known", "n_tickets",
                       ((F.col("n_known") + prior * usual) / (F.sum("n_known").over(tag) + prior)).alias("share"))


def region_share_error(shares: DataFrame, least: int) -> DataFrame:
    """Summed errors over regions with at most ``least`` known tickets: ``estimate`` and ``plain`` (known tickets alone)."""
    tag = Window.partitionBy("tag_id")
    real, plain = F.sum("n_tickets").over(tag), F.col("n_known") / F.sum("n_known").over(tag)
    off = lambda share: F.abs(share * real - F.col("n_tickets"))
    errors = shares.select("n_known", off(F.col("share")).alias("estimate"), off(plain).alias("plain"))
    return errors.where(F.col("n_known") <= least).agg(F.sum("estimate").alias("estimate"), F.sum("plain").alias("plain"))
