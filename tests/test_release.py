"""The published release read back: the map report with local region names, sorted as published."""

from tests.compare import assert_same_rows, duck
from trendweave.plans import release, sql


def test_published_map_equals_map_report_with_local_names(spark, sf001):
    long = release.build_release(spark, sf001).where("report = 'map'").collect()
    rows = {}
    for r in long:
        rows.setdefault(r["row"], {})[r["column"]] = r["value"]
    got = [(v["TAG"], v["REGION"], None if v["Score"] is None else float(v["Score"]))
           for _, v in sorted(rows.items())]
    q = ("SELECT m.TAG, coalesce(a.name_local, m.REGION) AS REGION, m.Score FROM (" + sql.load("map_from_chart") + ") m "
         "LEFT JOIN (SELECT name_en, name_local FROM geo_areas WHERE country = 'BN') a ON a.name_en = m.REGION")
    _, expected = duck(sf001, q)
    assert_same_rows(got, expected, "map")
    keys = [(t, r) for t, r, _ in got]
    assert keys == sorted(keys), "published rows are sorted by TAG, REGION"


def test_planted_faults_are_counted_and_repaired(spark, tmp_path):
    # Report files written for the test, one fault each.
    good = "TAG,REGION,Score\na,Nord,1.5\nb,Süd,NA\n"
    chart = "TAG,REGION,Year,Month,Index,Country_chosen\na,Nord,2020,{month},{index},0\na,{region},2020,3,0.5,1\n"
    contents = {
        "map": good.replace(",", ";"),
        "chart": chart.format(month=12, index="7 %", region="Sued"),
        "table": chart.replace("Index", "Share").format(month=0, index=0.25, region="Süd"),
        "overview": "category_id,Year,REGION,option,Distribution\n1,2020,Nord,x,0.5\n1,2020,Nord,y,0.5\n1,2020,Süd,x,1\n",
    }
    paths = {}
    for name, text in contents.items():
        paths[name] = str(tmp_path / f"{name}.csv")
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    regions = spark.createDataFrame([("Nord",), ("Süd",)], "name string")
    found = release.validate_reports(spark, paths, regions, str(tmp_path / "out")).collect()
    assert {(r.report, r.check): (r.issues, r.fixed) for r in found if r.issues} == {
        ("map", "separator"): (1, 1), ("chart", "labels"): (2, 1), ("chart", "value_types"): (2, 0),
        ("table", "columns"): (1, 1), ("overview", "label_counts"): (1, 0)}
    back = spark.read.option("header", True).csv(str(tmp_path / "out/chart"))
    assert {r.REGION for r in back.collect()} == {"Nord", "Süd"}
    assert spark.read.option("header", True).csv(str(tmp_path / "out/map")).columns == ["TAG", "REGION", "Score"]
    assert "Distribution_of_tickets" in spark.read.option("header", True).csv(str(tmp_path / "out/table")).columns
    assert not (tmp_path / "out/overview").exists()


def test_lost_rows_are_counted_in_every_report(spark, tmp_path):
    # Report files written for the test: whole ones, and ones that lost some rows of region Süd.
    months = [(2019, 10), (2019, 11), (2020, 0)]
    areas = [("Land", 1), ("Nord", 0), ("Süd", 0)]
    chart = [f"a,{r},{y},{m},0.5,{f}" for y, m in months for r, f in [*areas, ("Nord", 1), ("Süd", 1)]]
    table = [f"a,{r},{y},{m},0.5,{f}" for y, m in months for r, f in areas]
    top5 = [f"1,{r},x,{y},1,3,4,2.0" for y in (2019, 2020) for r, _ in areas]
    regions = spark.createDataFrame([("Land", True), ("Nord", False), ("Süd", False)], "name string, nation boolean")
    for lost in (False, True):
        paths = {}
        for name, rows in {"chart": chart, "table": table, "top5": top5}.items():
            rows = [r for r in rows if not (lost and "Süd,2020" in r or lost and "Süd,x,2020" in r)]
            paths[name] = str(tmp_path / f"{name}{lost}.csv")
            (tmp_path / f"{name}{lost}.csv").write_text("\n".join([",".join(release.REPORTS[name][0]), *rows, ""]), encoding="utf-8")
        found = release.validate_reports(spark, paths, regions, str(tmp_path / f"out{lost}")).where("issues > 0").collect()
        assert {(r.report, r.check) for r in found} == ({(name, "label_counts") for name in paths} if lost else set())
