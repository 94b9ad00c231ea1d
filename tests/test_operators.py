"""Hand-worked cases on small rows built here, including odd rows (nulls, absent keys, ties)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from trendweave.operators import comparisons, interest, quality, reports
from trendweave.operators.greedy import dominant_keyword


def d(m, day=1, y=2020):
    return dt.date(y, m, day)


def test_tag_time_mean_of_present_keywords_rounds_half_even(spark):
    series = spark.createDataFrame(
        [("k1", "QV", d(1), 10.0), ("k1", "QV", d(2), 80.0), ("k1", "QV", d(3), 0.0),
         ("k2", "QV", d(2), 80.0), ("k2", "QV", d(3), 60.0)],
        "keyword string, geo_code string, date date, value double")
    mapping = spark.createDataFrame([("1-1", 1, "t", "k1 "), ("1-2", 1, "t", "k2"), ("1-3", 1, None, "k1")],
                                    "kwd_id string, tag_id bigint, tag string, keyword string")
    out = interest.keywords_to_tag_time(series, mapping).select("date", "value").collect()
    assert sorted((r.date.month, r.value) for r in out) == [(1, 12.0), (2, 100.0), (3, 38.0)]


def test_stitch_batches_chains_scales_and_keeps_last_copy(spark):
    rows = []
    for kw, vals in [("a", [100, 60]), ("b", [50, 10])]:
        rows += [(1, "c", "QV", "QV", 1, kw, kw + " ", d(m + 1), float(v), False) for m, v in enumerate(vals)]
    for kw, vals in [("a", [50, 30]), ("c", [100, 100])]:
        rows += [(1, "c", "QV", "QV", 2, kw, kw, d(m + 1), float(v), False) for m, v in enumerate(vals)]
    batches = spark.createDataFrame(rows, "category_id bigint, category string, country string, geo_code string, "
                                          "batch_no int, keyword string, option string, date date, value double, "
                                          "is_partial boolean")
    out = comparisons.stitch_batches(batches).select("keyword", "option", "date", "value").collect()
    got = sorted((r.keyword, r.option, r.date.month, round(r.value, 6)) for r in out)
    assert got == [("a", "a", 1, 50.0), ("a", "a", 2, 30.0), ("b", "b", 1, 20.0), ("b", "b", 2, 4.0),
                   ("c", "c", 1, 100.0), ("c", "c", 2, 100.0)]


def test_batch_without_peak_has_no_winner(spark):
    batches = spark.createDataFrame([(1, "QV", 1, "a", 90.0), (1, "QV", 1, "b", None)],
                                    "category_id bigint, geo_code string, batch_no int, keyword string, value double")
    r = comparisons.batch_winner(batches).collect()[0]
    assert r.winner is None and r.mean is None


def chart_base_rows(spark):
    rows = [("T", "Nation", 2020, 0, 0.4, 1, 1), ("T", "Nation", 2020, 1, 0.8, 1, 1),
            ("T", "R1", 2020, 0, 0.2, 0, 1), ("T", "R1", 2020, 1, 0.5, 0, 1),
            ("T", "R2", 2020, 0, 0.3, 0, 1), ("T", "R2", 2020, 1, 0.25, 0, 1),
            ("T", "R3", 2020, 0, None, 0, 1), ("T", "R3", 2020, 1, None, 0, 1)]
    return spark.createDataFrame(rows, "TAG string, REGION string, Year int, Month int, x double, "
                                       "Country_chosen int, tag_id bigint")


def test_chart_views_and_regional_parts_add_up(spark):
    chart = reports.chart_data(chart_base_rows(spark))
    got = {(r.REGION, r.Month, r.Country_chosen): r.Index for r in chart.collect()}
    assert got[("Nation", 0, 1)] == pytest.approx(0.5) and got[("Nation", 1, 1)] == pytest.approx(1.0)
    assert got[("R1", 0, 0)] == pytest.approx(0.4) and got[("R1", 1, 0)] == pytest.approx(1.0)
    assert got[("R2", 0, 0)] == pytest.approx(0.6) and got[("R2", 1, 0)] == pytest.approx(0.5)
    assert got[("R1", 0, 1)] == pytest.approx(0.2) and got[("R1", 1, 1)] == pytest.approx(2 / 3)
    assert got[("R2", 0, 1)] == pytest.approx(0.3) and got[("R2", 1, 1)] == pytest.approx(1 / 3)
    assert got[("R3", 0, 0)] is None and got[("R3", 1, 1)] is None
    nations = spark.createDataFrame([("Nation",)], "REGION string")
    assert reports.check_regional_sums(chart, nations).count() == 0


def test_table_and_map_from_chart(spark):
    chart = reports.chart_data(chart_base_rows(spark))
    nations = spark.createDataFrame([("Nation",)], "REGION string")
    table = {(r.REGION, r.Month): r.Distribution_of_tickets for r in reports.table_data(chart, nations).collect()}
    assert table[("Nation", 0)] == pytest.approx(1 / 3) and table[("R1", 1)] == pytest.approx(5 / 7)
    assert table[("R2", 0)] == pytest.approx(6 / 11) and table[("R3", 0)] is None
    mp = {r.REGION: r.Score for r in reports.map_from_chart(chart, nations, 2020).collect()}
    assert mp["Nation"] == pytest.approx(10) and mp["R1"] == pytest.approx(28 / 3)
    assert mp["R2"] == pytest.approx(22 / 3) and mp["R3"] == pytest.approx(0)


def test_dominant_keyword_matches_sequential_rule(spark):
    scores = spark.createDataFrame([
        ("1-1", 1, "first", "x", 9.0), ("1-2", 1, "first", "y", 5.0),
        ("2-1", 2, "second", "X", 10.0), ("2-2", 2, "second", "z", 3.0),
        ("3-1", 3, "third", "z", 8.0), ("3-2", 3, "third", "w", 0.0)],
        "kwd_id string, tag_id bigint, tag string, keyword string, score double")
    got = sorted((r.tag, r.keyword) for r in dominant_keyword(scores).collect())
    assert got == [("first", "x"), ("second", "z")]


def test_label_counts_within_five_percent(spark):
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "label string, w double")
    for n_b, ok in [(191, True), (209, True), (189, False), (211, False)]:
        df = spark.createDataFrame([("a",)] * 100 + [("b",)] * n_b + [(None,)], "REGION string")
        bad = quality.check_label_counts(df, "REGION", weights).collect()
        assert (len(bad) == 0) == ok, n_b


def test_merge_regions_time_folds_pairwise_in_member_order(spark):
    rows = [("k", "QV", c, d(m + 1), float(v)) for c, vals in [("QV-A", [10, 100]), ("QV-B", [20, 100]),
                                                              ("QV-C", [60, 100])] for m, v in enumerate(vals)]
    series = spark.createDataFrame(rows, "keyword string, country string, geo_code string, date date, value double")
    members = spark.createDataFrame([("QV", "QV-A", 1, "QV-X"), ("QV", "QV-B", 2, "QV-X"), ("QV", "QV-C", 3, "QV-X")],
                                    "country string, member_code string, member_pos int, merged_code string")
    got = sorted((r.date.month, r.value) for r in interest.merge_regions_time(series, members).collect())
    assert got == [(1, pytest.approx(0.375)), (2, pytest.approx(1.0))]


def test_overview_and_budget_shares(spark):
    rows = [(1, "c", "QV", "QV", "a", "k1", dt.date(2020, 1, 5), 10.0), (1, "c", "QV", "QV", "a", "k1", dt.date(2020, 1, 20), 30.0),
            (1, "c", "QV", "QV", "a", "k1", dt.date(2020, 2, 5), 80.0), (1, "c", "QV", "QV", "b", "k2", dt.date(2020, 1, 5), 50.0),
            (1, "c", "QV", "QV", "b", "k2", dt.date(2020, 1, 20), 50.0), (1, "c", "QV", "QV", "b", "k2", dt.date(2020, 2, 5), 50.0)]
    opts = spark.createDataFrame(rows, "category_id bigint, category string, country string, geo_code string, "
                                       "option string, keyword string, date date, value double")
    areas = spark.createDataFrame([(1, "QV", "QV", "Nation", "Nation", True, 0), (2, "QV", "QV-A", "Area", "Area", False, 1)],
                                  "area_id bigint, country string, code string, name_en string, name_local string, "
                                  "is_national boolean, pos int")
    ov = {(r.REGION, r.option): r.Distribution for r in comparisons.category_overview(opts, areas).collect()}
    assert ov == {("Nation", "a"): 0.5, ("Nation", "b"): 0.5, ("Area", "a"): 0.0, ("Area", "b"): 0.0}
    bud = {r.TAG: r.Index for r in comparisons.budget_shares(opts, areas).collect()}
    assert bud["a"] == pytest.approx(4 / 9) and bud["b"] == pytest.approx(5 / 9)


def test_check_columns_reports_swapped_positions(spark):
    headers = spark.createDataFrame([(["A", "C", "B"],)], "columns array<string>")
    got = sorted((r.position, r.actual, r.expected) for r in quality.check_columns(headers, ["A", "B", "C", "D"]).collect())
    assert got == [(2, "C", "B"), (3, "B", "C"), (4, None, "D")]


def test_fix_labels_uses_the_only_unused_label(spark):
    df = spark.createDataFrame([("ALPHA",), ("beta",), (None,)], "REGION string")
    allowed = spark.createDataFrame([("alpha",), ("beta",)], "v string")
    got = sorted((r.REGION or "") for r in quality.fix_labels(df, "REGION", allowed).collect())
    assert got == ["", "alpha", "beta"]


def test_tag_matrix_uses_first_tags_dates_and_areas(spark):
    t = spark.createDataFrame(
        [(7, "QV", d(1), 10.0), (7, "QV", d(2), 20.0), (3, "QV", d(2), 5.0), (3, "QV", d(3), 6.0),
         (3, "QV-1", d(1), 1.0), (9, "QV", d(1), None)],
        "tag_id bigint, geo_code string, date date, value double")
    ids = spark.createDataFrame([(7, 0), (3, 1), (9, 2)], "tag_id bigint, pos int")
    got = interest.tag_matrix(t, ids).select("geo_code", "date", "col", "value")
    assert_same_rows([tuple(r) for r in got.collect()],
                     [("QV", d(1), "tag_7", 10.0), ("QV", d(2), "tag_7", 20.0), ("QV", d(2), "tag_3", 5.0),
                      ("QV", d(1), "tag_9", None)], "matrix")


def test_region_matrix_equals_pandas_on_common_dates(spark):
    import numpy as np
    import pandas as pd
    rows = [("k", "QV", d(1, 5), 10.0), ("k", "QV", d(1, 12), 30.0), ("k", "QV", d(2, 2), 40.0),
            ("k", "QV-1", d(1, 5), 20.0), ("k", "QV-1", d(1, 12), None), ("k", "QV-1", d(2, 2), 80.0),
            ("k", "QV-2", d(1, 5), 5.0), ("k", "QV-2", d(2, 2), 0.0),
            ("z", "QV", d(1, 5), 0.0), ("z", "QV-1", d(1, 5), 0.0), ("w", "QV", d(3, 1), 7.0)]
    df = spark.createDataFrame(rows, "keyword string, geo_code string, date date, value double")
    got = [tuple(r) for r in interest.region_matrix(df).collect()]
    pdf = pd.DataFrame(rows, columns=["keyword", "geo_code", "date", "value"])
    expected = []
    for kw, g in pdf.groupby("keyword"):
        n = g["geo_code"].nunique()
        full = g.groupby("date")["value"].count()
        common = g[g["date"].isin(full[full == n].index)].copy()
        common["date"] = [(pd.Timestamp(x) + pd.offsets.MonthEnd(0)).date() for x in common["date"]]
        m = common.groupby(["geo_code", "date"])["value"].mean()
        peak = m.max()
        for (geo, day), v in m.items():
            pct = 0.0 if (pd.isna(v) or not peak) else v / peak * 100.0
            expected.append((kw, geo, day, float(np.rint(pct))))
    assert_same_rows(got, expected, "region matrix")


def test_keep_max_keeps_ties_and_groups_null_keys(spark):
    from trendweave.operators.latest import keep_max
    df = spark.createDataFrame([("a", "x", 1), ("a", "x", 3), ("a", "x", 3), ("a", None, 2), ("a", None, 5),
                                (None, None, 4), ("b", "x", None)], "k string, g string, t int")
    got = sorted((tuple(r) for r in keep_max(df, ["k", "g"], "t").collect()), key=str)
    assert got == sorted([("a", "x", 3), ("a", "x", 3), ("a", None, 5), (None, None, 4)], key=str)


def test_ingest_spreads_series_before_it_drops_repeats(spark):
    series = spark.createDataFrame([("a ", "QV", "QV-A", "2020-01-05", 5.0, False, "2020-02-01"), ("a", "QV", "QV-A", "2020-01-05", 5.0, False, "2020-02-01")],
                                   "keyword string, country string, geo_code string, date string, value double, is_partial boolean, fetched_at string")
    clean, _ = interest.ingest_interest_series(series)
    assert clean.count() == 1
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[plan.index("[first("):plan.index("[partial_first(")]
