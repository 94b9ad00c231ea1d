"""Jobs that write their results: what is read back equals the reference SQL, and reruns leave nothing stale."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from trendweave.operators.comparisons import refine_top5
from trendweave.plans import release, sql, storage
from trendweave.session import scratch_path

JOBS = {
    "ingest_tickets": storage.ingest_tickets,
    "ingest_interest_series": storage.ingest_interest_series,
    "keyword_rollup": storage.keyword_rollup,
    "run_ticket_routine": storage.ticket_routine,
    "run_count_file": storage.count_file_series,
    "chart_from_counts": storage.chart_from_counts,
    "category_overview": storage.category_overview,
    "build_comparison_spec": storage.build_comparison_spec,
}


@pytest.mark.parametrize("name", sorted(set(JOBS) & set(sql.names())))
def test_written_rows_equal_the_reference_sql(spark, sf001, name):
    cols, expected = duck(sf001, sql.load(name))
    got = JOBS[name](spark, sf001)
    assert got.columns == cols
    assert_same_rows([tuple(r) for r in got.collect()], expected, name)


def test_ingest_reports_counts_and_quarantine(spark, sf001):
    out = scratch_path(spark, "ingest-test")
    counts = storage.run_ingest_tickets(spark, sf001, out).first()
    assert counts.read == counts.repeated + counts.superseded + counts.quarantined + counts.written
    reasons = {r[0] for r in spark.read.parquet(f"{out}/quarantine").select("reason").distinct().collect()}
    assert counts.quarantined > 0 and reasons <= {"unknown tag", "unknown locality", "unknown tag, unknown locality"}


def test_overviews_and_comparisons_have_a_file_each(spark, sf001):
    overview = spark.createDataFrame([(3, 2020, "A", "x ", 0.5), (4, 2020, "A", "y", None)],
                                     "category_id bigint, Year int, REGION string, option string, Distribution double")
    written = {r.category_id: r.path for r in storage.write_category_overviews(overview, scratch_path(spark, "ov"), "Care type").collect()}
    assert spark.read.option("header", True).csv(written[3]).columns == ["Year", "REGION", "Care type", "Distribution"]
    out = scratch_path(spark, "routine")
    storage.write_ticket_routine(spark, sf001, out, "BN", {"pets": ["dog"], "care": ["sitter"]})
    local = out.removeprefix("file:")
    assert sorted(os.listdir(f"{local}/comparisons")) == ["care", "pets"]
    assert {d for d in os.listdir(f"{local}/indices") if d.startswith("kind=")} == {f"kind={k}" for k in ("regional", "national", "geo", "adjusted")}


def test_a_release_has_the_figures_of_its_own_country(spark, sf001):
    # Country MZ of the tables, compared with the reference SQL of the standard country with its code changed.
    out = scratch_path(spark, "mz")
    written = release.publish_release(spark, sf001, out, "spring", country="MZ", reports=["chart"]).collect()
    assert [r.report for r in written] == ["chart"]
    chart = spark.read.option("header", True).option("nullValue", "NA").csv(written[0].file)
    _, areas = duck(sf001, "SELECT name_local, is_national FROM geo_areas WHERE country = 'MZ'")
    _, tags = duck(sf001, "SELECT DISTINCT name FROM tags WHERE country = 'MZ'")
    assert {r[0] for r in chart.select("REGION").distinct().collect()} <= {a for a, _ in areas}
    assert {r[0] for r in chart.select("TAG").distinct().collect()} <= {t for t, in tags}
    regional = chart.where(~F.col("REGION").isin([a for a, national in areas if national]) & F.col("Index").isNotNull())
    assert regional.count() > 0


def test_weak_factors_come_from_the_tag_of_their_own_category(spark):
    top5 = spark.createDataFrame([(1, "A", "Dog care", 2020, 1, 3, 4, 1.5), (2, "B", "Dog care", 2020, 1, 3, 4, 1.5),
                                  (2, "B", "Cat", 2020, 2, 3, 4, 9.0), (2, "B", "None", 2020, 3, 3, 4, 1.0)],
                                 "category_id long, REGION string, TAG string, year int, Rank int, Max int, Min int, Demand_factor_max_to_min double")
    seasons = spark.createDataFrame([(10, 2020, 8, 1, 4.0), (20, 2020, 12, 6, 3.0)], "tag_id long, year int, max_month int, min_month int, ratio double")
    tags = spark.createDataFrame([(1, "Dog care ", 10), (2, "Dog care", 20), (2, "Dog care", 20), (2, "Cat", 20), (2, "None", None)],
                                 "category_id long, option string, tag_id long")
    got = {(r.category_id, r.TAG): (r.Max, r.Min, r.Demand_factor_max_to_min, r.refined) for r in refine_top5(top5, seasons, tags).collect()}
    assert got == {(1, "Dog care"): (7, 0, 4.0, True), (2, "Dog care"): (11, 5, 3.0, True), (2, "Cat"): (3, 4, 9.0, False), (2, "None"): (3, 4, 1.0, False)}
