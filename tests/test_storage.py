"""Round trips of writers and readers."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from trendweave.session import scratch_path
from trendweave.sources import files, series_files
from trendweave.sources.tables import Tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_write_series_replaces_only_rewritten_partitions(spark):
    df = spark.createDataFrame([(1, "QV", "time", dt.date(2020, 1, 1), 1.0), (2, "QV", "time", dt.date(2020, 1, 1), 2.0),
                                (2, "QV-A", "geo", None, 3.0)],
                               "tag_id bigint, geo_code string, kind string, date date, value double")
    path = scratch_path(spark, "series")
    series_files.write_series(df, path)
    series_files.write_series(df.where("tag_id = 1").withColumn("value", F.lit(9.0)), path)
    back = series_files.read_series(spark, path, "date date, value double, kind string, geo_code string, tag_id bigint")
    got = sorted((r.tag_id, r.geo_code, r.value) for r in back.collect())
    assert got == [(1, "QV", 9.0), (2, "QV", 2.0), (2, "QV-A", 3.0)]
    part = os.path.join(path.replace("file:", ""), "kind=time", "geo_code=QV", "tag_id=2")
    assert len([f for f in os.listdir(part) if f.endswith(".parquet")]) == 1


def test_report_csv_round_trip_keeps_order_nulls_and_spaces(spark):
    # Made-up report rows with padding, accents and a null score.
    df = spark.createDataFrame([("b ", "Zürich", 1.5), ("a", "Ärm", None), ("a", "B/C", 0.25)],
                               "TAG string, REGION string, Score double")
    path = scratch_path(spark, "report")
    files.write_report_csv(df, path, ["TAG", "REGION", "Score"], sort=["TAG", "REGION"], publish_as="map.csv")
    back = files.read_report_csv(spark, f"{path}/map.csv", "TAG string, REGION string, Score double")
    assert rows(back) == [("a", "B/C", 0.25), ("a", "Ärm", None), ("b ", "Zürich", 1.5)]
    text = open(f"{path.replace('file:', '')}/map.csv", encoding="utf-8").read().splitlines()
    assert text[0] == "TAG,REGION,Score" and text[2] == "a,Ärm,NA"


def test_written_spec_holds_each_standing_keyword_once(spark, sf001):
    from trendweave.operators.comparisons import stitch_batches
    from trendweave.plans.comparisons import chosen_spec_rows, write_comparison_spec
    got = write_comparison_spec(spark, sf001)
    chosen = chosen_spec_rows(stitch_batches(Tables(spark, sf001).comparison_batches))
    assert_same_rows(rows(got), rows(chosen.drop("category_id")), "written spec")
    assert got.count() == got.select("category", "option").distinct().count() > 0
