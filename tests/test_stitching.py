"""Comparison batches and wide tables, with small series written for the tests."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from trendweave.operators import comparisons as C
from trendweave.operators import interest as K
from trendweave.plans import comparisons, indices

BATCH = "category_id bigint, category string, country string, geo_code string, batch_no int, keyword string, option string, date date, value double"


def batches(spark, rows):
    return spark.createDataFrame([(1, "c", "QV", "QV", no, kw, kw + " ", date(2020, 1, day), v) for no, kw, day, v in rows], BATCH)


def test_many_batches_chain_by_a_running_product(spark):
    # Batch i compares k(i) with k(i+1), which peaks and is twice as large.
    rows = [(no, f"k{no + step:03d}", day, v * (1 + step) / 2) for no in range(1, 61) for step in (0, 1) for day, v in ((1, 100.0), (2, 50.0))]
    found = {(r.keyword, r.date.day): r.value for r in C.stitch_batches(batches(spark, rows)).collect()}
    for k in range(1, 62):
        assert found[f"k{k:03d}", 1] == pytest.approx(100 * 0.5 ** (61 - k)) and found[f"k{k:03d}", 2] == pytest.approx(50 * 0.5 ** (61 - k))


def test_repeated_points_count_in_winners_and_means(spark):
    rows = [(1, "a", 1, 100.0), (1, "a", 2, 10.0), (1, "a", 2, 12.0), (1, "b", 1, 100.0), (1, "b", 2, 4.0), (1, "b", 1, 80.0)]
    df = batches(spark, rows)
    # As rows, b has the higher mean; with one point per date a would have it.
    assert C.batch_winner(df).first().winner == "b"
    later = batches(spark, [(2, "b", 1, 50.0), (2, "b", 1, 20.0), (2, "b", 2, 20.0), (2, "c", 1, 100.0)])
    found = {(r.keyword, r.date.day): r.value for r in C.stitch_batches(df.unionByName(later)).collect()}
    assert found["a", 1] == pytest.approx(30.0) and found["b", 1] == 35.0 and found["c", 1] == 100.0


def test_matrix_takes_thousands_of_tags(spark):
    days = [date(2020, 1, d) for d in (5, 12)]
    series = (spark.range(20_000).select(F.col("id").alias("tag_id"), F.lit("QV").alias("geo_code"))
              .withColumn("date", F.explode(F.array(*map(F.lit, days)))).withColumn("value", F.col("tag_id") * 1.0))
    cells = K.tag_matrix(series, spark.range(20_000).select(F.col("id").alias("tag_id"), F.col("id").alias("pos")))
    wide = cells.groupBy("geo_code", "date").agg(F.array_sort(F.collect_list(F.struct("tag_id", "value"))).alias("series")).collect()
    assert len(wide) == 2 and all(len(r.series) == 20_000 and r.series[7] == (7, 7.0) for r in wide)


def test_pivot_sums_and_fills_gaps(spark):
    rows = spark.createDataFrame([("a", "x", 1), ("a", "x", 2), ("b", "y", 5)], "k string, option string, n int")
    assert sorted(map(tuple, C.pivot_wide(rows, ["k"], "option", "n", ["x", "y"], fill=0).collect())) == [("a", 3, 0), ("b", 0, 5)]


def test_nothing_stays_cached(spark, sf001):
    spark.catalog.clearCache()
    comparisons.best_keyword_per_option(spark, sf001).count()
    indices.run_ticket_routine(spark, sf001).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
