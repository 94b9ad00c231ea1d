"""Release jobs: build a country's reports with local labels, then validate and repair them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.operators import catalog as G
from trendweave.operators import comparisons as C
from trendweave.operators import quality as Q
from trendweave.operators import reports as R
from trendweave.operators.indices import run_ticket_routine
from trendweave.operators.interest import merged_areas
from trendweave.operators.tickets import enriched_current_tickets
from trendweave.plans import settings as S
from trendweave.plans.comparisons import options_table
from trendweave.plans.keywords import keyword_rollup, merged_members
from trendweave.session import scratch_path, stored
from trendweave.sources import files, storage
from trendweave.sources.tables import Tables

# Column order and sort order of each published report.
REPORTS = {
    "chart": (["TAG", "REGION", "Year", "Month", "Index", "Country_chosen"], None),
    "table": (["TAG", "REGION", "Year", "Month", "Distribution_of_tickets", "Country_chosen"], None),
    "map": (["TAG", "REGION", "Score"], ["TAG", "REGION"]),
    "overview": (["category_id", "Year", "REGION", "option", "Distribution"], ["Year", "REGION"]),
    "main": (["category_id", "Year", "REGION", "Type", "sub_type", "Percentage"], ["Year", "REGION"]),
    "top5": (["category_id", "REGION", "TAG", "year", "Rank", "Max", "Min", "Demand_factor_max_to_min"],
             ["year", "REGION", "Rank"]),
}


def release_reports(spark: SparkSession, root: str, country: str = S.COUNTRY) -> dict[str, DataFrame]:
    """The six reports of one country, REGION in local names.

    The chart and the option series, from which the others follow, are computed once and stored.
    """
    tb = Tables(spark, root)
    folder = scratch_path(spark, "release-steps")

    def once(df: DataFrame, name: str) -> DataFrame:
        storage.save_snapshot(df, folder, name)
        return storage.load_snapshot(spark, folder, name)

    areas = tb.geo_areas
    routine = run_ticket_routine(enriched_current_tickets(tb), country, S.MIN_DATE)
    chart = once(R.chart_data(R.chart_base(routine, areas, country, S.MIN_REGIONS, S.MIN_YEAR)), "chart")
    nations = R.national_names(areas)
    opts = once(options_table(spark, root).where(F.col("country") == country), "options")
    overview = once(C.category_overview(opts, areas), "overview")
    nat_names = areas.where("is_national").select("country", F.col("name_en").alias("REGION"))
    out = {
        "chart": chart,
        "table": R.table_data(chart, nations),
        "map": R.map_from_chart(chart, nations, S.MAP_YEAR),
        "overview": overview,
        "main": C.main_section(overview, opts.select("category_id", "category")),
        "top5": C.top5_by_peak(opts.where(F.col("geo_code") == F.col("country")), nat_names),
    }
    local = {"REGION": areas.where(F.col("country") == country).select("name_en", "name_local")}
    return {k: G.remap_labels(v, local) for k, v in out.items()}


def publish_release(spark: SparkSession, root: str, out: str, campaign: str, country: str = S.COUNTRY,
                    reports: Sequence[str] = tuple(REPORTS)) -> DataFrame:
    """Write the chosen ``reports``, each as one sorted CSV under ``out/<campaign>/<report>`` with its
    publication name ``<country>_<campaign>_<report>.csv``; return (report, path, file).

    The folder holds the part file and the published copy, so readers of one
    report take ``file``, the published copy, not the whole folder.
    """
    rows = []
    made = release_reports(spark, root, country)
    for name in reports:
        df, (cols, sort) = made[name], REPORTS[name]
        path = f"{out.rstrip('/')}/{campaign}/{name}"
        published = f"{country}_{campaign}_{name}.csv"
        files.write_report_csv(df, path, cols, sort=sort, publish_as=published)
        rows.append((name, path, f"{path}/{published}"))
    return spark.createDataFrame(rows, "report string, path string, file string")


def build_release(spark: SparkSession, root: str) -> DataFrame:
    """Publish the release of the example country; the reports read back, in long form
    (report, row number, column, value as text)."""
    out = scratch_path(spark, "release")
    written = publish_release(spark, root, out, "trends")
    parts = []
    for r in written.collect():
        cols = REPORTS[r["report"]][0]
        df = files.read_report_text(spark, r["file"], cols).withColumn("_row", F.monotonically_increasing_id())
        parts.append(df.select(F.lit(r["report"]).alias("report"), "_row",
                               F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                                   for c in cols])).alias("cv"))
                     .select("report", F.col("_row").alias("row"), "cv.column", "cv.value"))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


# Value types of the reports' columns, with inclusive bounds.
VALUE_TYPES = {
    "Year": ("int",), "year": ("int",), "category_id": ("int",), "Month": ("int", 0, 11), "Max": ("int", 0, 11), "Min": ("int", 0, 11),
    "Rank": ("int", 1, 5), "Country_chosen": ("int", 0, 1), "Index": ("dec", 0, 1), "Distribution_of_tickets": ("dec", 0, 1),
    "Distribution": ("dec", 0, 1), "Percentage": ("dec", 0), "Score": ("dec", 0), "Demand_factor_max_to_min": ("dec", 0),
}
# Columns whose labels must occur equally often, or as often as their weights say (see ``label_weights``).
COUNTED = {
    "chart": ("REGION", "TAG", "Year", "Month", "Country_chosen"), "table": ("REGION", "TAG", "Year", "Month", "Country_chosen"),
    "map": ("REGION", "TAG"), "overview": ("REGION", "Year"), "main": ("REGION", "Year", "Type"), "top5": ("REGION", "year"),
}


def label_weights(df: DataFrame, report: str, nations: Mapping[str, bool]) -> dict[str, dict[str, float]]:
    """How often the labels of a monthly report must occur, per column; other columns' labels occur equally often.

    The chart holds regions once per flag and the nation only with flag 1, the table holds every area
    once. Years and months count by the calendar from the report's first to its last month. ``nations``
    tells for every region label whether it is the nation.
    """
    if report not in ("chart", "table"):
        return {}
    national = sum(nations.values())
    regional = len(nations) - national
    twice = report == "chart"
    year, month = F.col("Year").try_cast("int"), F.col("Month").try_cast("int")
    at = year * 12 + month
    first, last = df.where(month.between(0, 11)).agg(F.min(at), F.max(at)).first()
    months = range(first, last + 1) if first is not None else ()
    return {
        "REGION": {name: 2.0 if twice and not nation else 1.0 for name, nation in nations.items()},
        "Country_chosen": {"0": float(regional), "1": float(national + twice * regional)},
        "Year": Counter(str(m // 12) for m in months), "Month": Counter(str(m % 12) for m in months),
    }


# Monthly reports of tags and areas: the value column, and whether regions also appear as parts of the nation.
MONTHLY = {"chart": ("Index", True), "table": ("Distribution_of_tickets", False)}


def repair_report(df: DataFrame, report: str, areas: DataFrame) -> tuple[DataFrame, list[tuple[str, int, int]]]:
    """Bring the rows of a report into line with its rule; ``df`` already has the rule's columns.

    ``areas`` lists the allowed (REGION, is_national). Returns the repaired rows, with a column
    ``added`` in monthly reports, and (check, issues, fixed): months that run from 1 to 12 become 0-11, invalid
    regions are repaired when exactly one allowed label is unused, and monthly reports with uneven
    label counts get the rows they lack.
    """
    spark, found = df.sparkSession, []
    nations = {r["REGION"]: bool(r["is_national"]) for r in areas.select("REGION", "is_national").collect()}
    if "Month" in df.columns:
        month = F.col("Month").try_cast("int")
        seen, late = df.agg(F.collect_set(F.when(month.between(0, 12), month)), F.count_if(month == 12)).first()
        shift = set(seen) == set(range(1, 13))
        if shift:
            df = Q.shift_months(df.withColumn("Month", month), "Month").withColumn("Month", F.col("Month").cast(df.schema["Month"].dataType))
        found.append(("months", late * shift, late * shift))

    allowed = areas.select(F.lit("REGION").alias("column"), F.col("REGION").alias("value")).unionByName(
        Q.allowed_labels(spark, {"Month": range(12), "Country_chosen": [0, 1]}))
    wrong = lambda rows: Q.check_labels(rows.na.drop(subset=["REGION"]), allowed).select(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
    bad = wrong(df)
    if bad:
        df = Q.fix_labels(df, "REGION", areas.select("REGION"))
    found.append(("labels", bad, bad - wrong(df) if bad else 0))

    uneven = lambda rows: Q.uneven_labels(rows, dict.fromkeys(COUNTED[report]) | label_weights(rows, report, nations)).count()
    off = left = uneven(df)
    if report in MONTHLY:
        whole = Q.complete_months(df, areas, *MONTHLY[report])
        df = whole if off else df.withColumn("added", F.lit(False))
        left = uneven(df) if off else 0
    found.append(("label_counts", off, max(0, off - left)))
    return df, found


def repair_chart(damaged: DataFrame, areas: DataFrame, out: str) -> DataFrame:
    """Repair a chart report and write what was found; return the repaired rows, added ones marked.

    ``out/checks`` counts the issues and fixes of each check. ``out/chart`` holds the repaired report,
    and is written only if a repair changed something.
    """
    spark, columns = damaged.sparkSession, REPORTS["chart"][0]
    wrong = sum(a != b for a, b in zip_longest(damaged.columns, columns))
    chart, found = repair_report(stored(Q.conform_columns(damaged, columns), "damaged-chart"), "chart", areas)
    chart = stored(chart, "repaired-chart")
    checks = [("columns", wrong, wrong), *found]
    spark.createDataFrame(checks, "check string, issues bigint, fixed bigint").write.mode("overwrite").parquet(f"{out}/checks")
    if any(fixed for _, _, fixed in checks):
        files.write_report_csv(chart, f"{out}/chart", columns, sort=["TAG", "REGION", "Year", "Month", "Country_chosen"])
    return chart.select("TAG", "REGION", "Year", "Month", "Index", "Country_chosen", "added")


def validate_reports(spark: SparkSession, reports: Mapping[str, str], regions: DataFrame, out: str) -> DataFrame:
    """Check report files against their rules, repair what can be repaired, and count both.

    ``reports`` maps the name of a report to its file, ``regions`` has the allowed region labels and, in
    a second column if there is a nation among them, whether each is the nation. Checks: separator (a
    file separated by semicolons is rewritten), columns (renamed by position when only names differ,
    else reordered, dropped or added as null), the checks of ``repair_report``, and value_types. A
    report with a repair is written to ``out/<report>``. Returns (report, check, issues, fixed).
    """
    nation = F.col(regions.columns[1]) if len(regions.columns) > 1 else F.lit(False)
    areas = stored(regions.select(F.col(regions.columns[0]).alias("REGION"), nation.alias("is_national")), "report-areas")
    found = []
    for report, path in reports.items():
        columns = REPORTS[report][0]
        names, separator = files.read_headers(spark, path).first()["columns"], ","
        whole = len(names) >= len(columns)
        if not whole and len(other := files.read_headers(spark, path, sep=";").first()["columns"]) >= len(columns):
            names, separator = other, ";"
        text = files.read_report_text(spark, path, [f"{k}" for k in range(len(names))], sep=separator).toDF(*names)
        wrong = sum(a != b for a, b in zip_longest(names, columns))
        if wrong and len(names) == len(columns) and set(names) != set(columns):
            text = text.toDF(*columns)
        text = stored(Q.conform_columns(text, columns).select(*[F.col(c).cast("string") for c in columns]), "report-rows")
        fixed, checks = repair_report(text, report, areas)
        types = {c: VALUE_TYPES[c] for c in columns if c in VALUE_TYPES}
        bad = Q.check_value_types(fixed, types).select(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
        checks = [("separator", int(not whole), int(separator == ";")), ("columns", wrong, wrong), *checks, ("value_types", bad, 0)]
        if any(c[2] for c in checks):
            files.write_report_csv(fixed, f"{out}/{report}", columns, sort=REPORTS[report][1])
        found += [(report, *c) for c in checks]
    return spark.createDataFrame(found, "report string, check string, issues bigint, fixed bigint")


def interest_release(spark: SparkSession, root: str) -> DataFrame:
    """Publish chart, table and map of every country from search interest, with merged regions; all their rows."""
    tb = Tables(spark, root)
    members = merged_members(spark, root)
    rollup = stored(keyword_rollup(spark, root, members), "merged-rollup")
    areas = stored(merged_areas(tb.geo_areas, members), "merged-areas")
    rows = stored(R.interest_reports(rollup, areas, S.MIN_REGIONS, S.MIN_YEAR), "interest-reports")
    write_interest_release(rows, rollup.select("tag_id", "tag").distinct(), areas, scratch_path(spark, "interest-release"))
    return rows


def write_interest_release(rows: DataFrame, tags: DataFrame, areas: DataFrame, out: str) -> None:
    """Write each country's reports as CSV files ``out/<country>/<report>`` with the names of tags and regions."""
    places = areas.select(F.col("code").alias("geo_code"), "country", F.col("name_local").alias("REGION"))
    named = rows.join(tags.withColumnRenamed("tag", "TAG"), "tag_id").join(places, "geo_code")
    named = stored(named, "named-reports")
    for country, report in named.select("country", "report").distinct().orderBy("country", "report").collect():
        columns = REPORTS[report][0]
        value = next(c for c in columns if c in ("Index", "Distribution_of_tickets", "Score"))
        chosen = named.where((F.col("country") == country) & (F.col("report") == report)).withColumnRenamed("value", value)
        files.write_report_csv(chosen, f"{out}/{country}/{report}", columns, sort=[c for c in columns if c != value])


def validate_release(spark: SparkSession, root: str) -> DataFrame:
    """Publish all reports of the standard country and validate them."""
    out = scratch_path(spark, "release")
    written = {r["report"]: r["file"] for r in publish_release(spark, root, out, "trends").collect()}
    regions = Tables(spark, root).geo_areas.where(F.col("country") == S.COUNTRY).select("name_local", "is_national")
    return validate_reports(spark, written, regions, f"{out}/repaired")
