"""Ticket route: current rows, enrichment with tag and region, and ticket counts.

The fact table is deduplicated once (latest export per ticket) and joined to
the small geography chain, which Spark broadcasts only when its measured size
is under ``spark.sql.autoBroadcastJoinThreshold`` and sort-merge joins otherwise.
All counts aggregate with map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.calendar import calendar_columns
from trendweave.functions.numeric import coerce_numeric
from trendweave.functions.text import classify_text, contains_any_ci, contains_any_ci_ai, merge_labels

TICKET_COLUMNS = ["ticket_id", "status_new_at", "tag_id", "locality_id", "fields", "country", "loaded_at"]


def current_tickets(tickets: DataFrame) -> DataFrame:
    """One row per ticket_id: its export with the greatest ``loaded_at``.

    Rows tied on (ticket_id, loaded_at) are identical copies, so any of them
    stands for the ticket. ``row_number() = 1`` lets Spark insert a partial
    per-key limit before the shuffle, so repeats are dropped map-side.
    """
    w = Window.partitionBy("ticket_id").orderBy(F.col("loaded_at").desc())
    return (tickets.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def locality_regions(localities: DataFrame, provinces: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """locality_id -> its region through province, with the region's code and names.

    Any missing link leaves the region columns null.
    """
    areas = geo_areas.select(
        F.col("area_id").alias("region_id"), F.col("code").alias("region_code"),
        F.col("name_local").alias("region_name"), F.col("name_en").alias("region_en"),
        F.col("country").alias("region_country"), F.col("pos").alias("region_pos"))
    return (localities.select("locality_id", "province_id")
            .join(provinces.select("province_id", "region_id"), "province_id", "left")
            .join(areas, "region_id", "left")
            .drop("province_id"))


def enrich_tickets(tickets: DataFrame, tags: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``tag`` (tags.name), ``tag_known`` and the region columns to tickets.

    Unknown tags and localities keep the ticket with null enrichment.
    """
    t = tags.select("tag_id", F.col("name").alias("tag"), F.col("country").alias("tag_country"),
                    F.lit(True).alias("tag_known"))
    return (tickets.join(t, "tag_id", "left")
            .join(regions, "locality_id", "left")
            .withColumn("tag_known", F.coalesce("tag_known", F.lit(False))))


def enriched_current_tickets(tables) -> DataFrame:
    """Current tickets of ``tables`` enriched with tag and region."""
    regions = locality_regions(tables.localities, tables.provinces, tables.geo_areas)
    return enrich_tickets(current_tickets(tables.tickets), tables.tags, regions)


def since(c: str, min_date) -> Column:
    """``c >= min_date`` where min_date is a date or timestamp text."""
    return F.col(c) >= F.lit(min_date).cast("timestamp")


def ticket_counts_daily(enriched: DataFrame, tag_names: DataFrame | Sequence[str], min_date) -> DataFrame:
    """New tickets per (tag_id, tag_name, day, region_name) for tags named exactly as listed.

    ``tag_names`` is a list or a one-column DataFrame of names (joined, so it
    may be large).
    """
    df = enriched.where(since("status_new_at", min_date))
    if isinstance(tag_names, DataFrame):
        names = tag_names.select(F.col(tag_names.columns[0]).alias("tag")).distinct()
        df = df.join(names, "tag", "left_semi")
    else:
        df = df.where(F.col("tag").isin(list(tag_names)))
    return (df.groupBy("tag_id", F.col("tag").alias("tag_name"),
                       F.to_date("status_new_at").alias("date"), "region_name")
            .agg(F.count("*").alias("n_tickets")))


def ticket_counts_monthly(enriched: DataFrame, cutoff) -> DataFrame:
    """Tickets per (year, month, region_name, tag_name) opened strictly after ``cutoff``.

    Unknown tags are kept under a null tag name; equal names share a row.
    """
    return (enriched.where(F.col("status_new_at") > F.lit(cutoff).cast("timestamp"))
            .groupBy(F.year("status_new_at").alias("year"), F.month("status_new_at").alias("month"),
                     "region_name", F.col("tag").alias("tag_name"))
            .agg(F.count("*").alias("n_tickets")))


def merged_tag_columns(tags: DataFrame, merges: Mapping[str, Sequence[str]]) -> tuple[Column, Column]:
    """(merged tag_id, merged tag name) expressions for synonym merges.

    A tag whose name equals a member name exactly takes the merge's new name and
    the smallest tag_id among all tags carrying a member name; the smallest id
    is a scalar subquery, so no id list passes through the driver.
    """
    new_id, new_name = F.col("tag_id"), F.col("tag")
    id_expr = None
    for name, members in merges.items():
        members = list(members)
        min_id = tags.where(F.col("name").isin(members)).select(F.min("tag_id")).scalar()
        cond = F.col("tag").isin(members)
        id_expr = F.when(cond, min_id) if id_expr is None else id_expr.when(cond, min_id)
    if id_expr is not None:
        new_id = id_expr.otherwise(F.col("tag_id"))
    new_name = merge_labels(F.col("tag"), merges)
    return new_id, new_name


def selected_merged_tickets(enriched: DataFrame, tags: DataFrame, selectors: Sequence[str],
                            merges: Mapping[str, Sequence[str]], min_date) -> DataFrame:
    """Current known-tag tickets from ``min_date`` whose tag name contains a selector
    (ignoring case and accents, judged before merging), with merged tag id and name."""
    new_id, new_name = merged_tag_columns(tags, merges)
    return (enriched.where(F.col("tag_known") & since("status_new_at", min_date)
                           & contains_any_ci_ai("tag", selectors))
            .withColumns({"m_tag_id": new_id, "m_tag": new_name}))


def ticket_counts_merged(enriched: DataFrame, tags: DataFrame, selectors, merges, min_date) -> DataFrame:
    """Monthly regional counts of selected tags after merging synonyms."""
    df = selected_merged_tickets(enriched, tags, selectors, merges, min_date)
    return (df.groupBy(F.year("status_new_at").alias("year"), F.month("status_new_at").alias("month"),
                       "region_name", F.col("m_tag_id").alias("tag_id"), F.col("m_tag").alias("tag"))
            .agg(F.count("*").alias("n_tickets")))


def ticket_counts_answered(enriched: DataFrame, tags: DataFrame, selectors, merges, min_date) -> DataFrame:
    """As ``ticket_counts_merged`` but counting only tickets whose ``fields`` is not null.

    Groups whose tickets all lack answers stay with 0.
    """
    df = selected_merged_tickets(enriched, tags, selectors, merges, min_date)
    return (df.groupBy(F.year("status_new_at").alias("year"), F.month("status_new_at").alias("month"),
                       "region_name", F.col("m_tag_id").alias("tag_id"), F.col("m_tag").alias("tag"))
            .agg(F.count("fields").alias("n_answered")))


def ticket_counts_by_option(enriched: DataFrame, options, min_date) -> DataFrame:
    """Tickets per (year, month, region_name, tag, option), option from ``classify_text``."""
    return (enriched.where(F.col("tag_known") & since("status_new_at", min_date))
            .groupBy(F.year("status_new_at").alias("year"), F.month("status_new_at").alias("month"),
                     "region_name", "tag", classify_text("fields", options).alias("option"))
            .agg(F.count("*").alias("n_tickets")))


def ticket_counts_by_region(enriched: DataFrame, country: str, min_date, selected: Column) -> DataFrame:
    """Counts per (region, selected tag) and per region over all tags, in one pass.

    One ``GROUPING SETS`` aggregation yields both levels; the selection is a
    column so it only restricts the per-tag rows.
    """
    df = (enriched.where((F.col("country") == country) & F.col("tag_known") & since("status_new_at", min_date))
          .withColumn("_sel", selected))
    g = (df.groupingSets([["region_name", "tag_id", "tag", "_sel"], ["region_name"]],
                         "region_name", "tag_id", "tag", "_sel")
         .agg(F.count("*").alias("n_tickets"), F.grouping_id().alias("_gid")))
    total = F.col("_gid") != 0
    return (g.where(total | F.col("_sel"))
            .select("region_name",
                    F.when(~total, F.col("tag_id")).alias("tag_id"),
                    F.when(~total, F.col("tag")).alias("tag"),
                    total.alias("is_total"), "n_tickets"))


def filter_tickets_by_selectors(current: DataFrame, tags: DataFrame, min_date,
                                tag_ids: DataFrame | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Tickets from ``min_date`` whose tag is listed by id, otherwise whose name contains a term.

    Ids come as a one-column DataFrame (semi join); names are matched ignoring
    case and accents. Tickets with unknown tags can only match by id.
    """
    df = current.where(since("status_new_at", min_date))
    if tag_ids is not None:
        ids = tag_ids.select(F.col(tag_ids.columns[0]).alias("tag_id")).distinct()
        return df.join(ids, "tag_id", "left_semi")
    named = tags.where(contains_any_ci_ai("name", names or [])).select("tag_id")
    return df.join(named, "tag_id", "left_semi")


def spec_condition(spec, columns: Mapping[str, str] | None = None) -> Column:
    """Fold a nested filter spec into one boolean Column.

    A spec is ``{"OR": [...]}`` or ``{"AND": [...]}`` of specs, or a leaf
    ``(column, op, value)`` with op one of ``IN``, ``LIKE`` (contains, ignoring
    case), ``=``, ``!=``, ``<``, ``<=``, ``>``, ``>=``. A list value under one
    operator is ORed. A list at the top level is ORed. Null never matches.
    """
    columns = columns or {}
    if isinstance(spec, list):
        spec = {"OR": spec}
    if isinstance(spec, Mapping):
        (op, parts), = spec.items()
        conds = [spec_condition(p, columns) for p in parts]
        out = conds[0]
        for c in conds[1:]:
            out = (out & c) if op.upper() == "AND" else (out | c)
        return out
    name, op, value = spec
    c = F.col(columns.get(name, name))
    op = op.upper()
    values = list(value) if isinstance(value, (list, tuple, set)) else [value]
    if op == "IN":
        cond = c.isin(values)
    elif op == "LIKE":
        cond = contains_any_ci(c, values)
    else:
        ops = {"=": c.__eq__, "!=": c.__ne__, "<": c.__lt__, "<=": c.__le__, ">": c.__gt__, ">=": c.__ge__}
        cond = F.lit(False)
        for v in values:
            cond = cond | ops[op](F.lit(v))
    return F.coalesce(cond, F.lit(False))


def filter_by_spec(df: DataFrame, spec, columns: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of ``df`` matching a nested AND/OR spec (see ``spec_condition``)."""
    return df.where(spec_condition(spec, columns))


def sample_ticket_fields(enriched: DataFrame, name_terms: Sequence[str], n: int = 10) -> DataFrame:
    """The ``n`` answered tickets with the smallest ids among tags whose name contains a term.

    A top-n report: Spark keeps n rows per partition and merges them.
    """
    return (enriched.where(contains_any_ci("tag", name_terms) & F.col("fields").isNotNull())
            .select("ticket_id", "tag", "fields").orderBy("ticket_id").limit(n))


def classify_tickets(current: DataFrame, options) -> DataFrame:
    """Per ticket: the first option whose phrase its answers contain (else the text)."""
    return current.select("ticket_id", classify_text("fields", options).alias("label"))


def ticket_calendar(tickets: DataFrame) -> DataFrame:
    """Calendar fields of every ticket row (repeats kept)."""
    return tickets.select("ticket_id", "loaded_at", *[c.alias(n) for n, c in calendar_columns("status_new_at").items()])


def budget_amounts(current: DataFrame, key: str = "Budget: ") -> DataFrame:
    """Per ticket: the answer after ``key`` up to the next separator, as a number."""
    pattern = "(?s)" + key.replace(" ", "\\s") + r"([^|;]*)"
    text = F.when(F.col("fields").contains(key), F.regexp_extract("fields", pattern, 1)).otherwise(F.col("fields"))
    return current.select("ticket_id", coerce_numeric(text).alias("num"))
