"""CSV folders: encodings, quoting and keys in file names, with files written for the tests."""

import csv

from trendweave.sources import files, series_files
from trendweave.sources.csv_encoding import scan_csv

ROWS = [["1", "Café; \"neu\"", "NA"], ["2", " spaced ", "7"], ["3", "two\nlines", "x"], ["4", "", "9"]]


def write(path, header, rows, encoding="utf-8"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file).writerows([header, *rows])


def test_each_file_is_decoded_by_its_own_bytes(spark, tmp_path):
    write(tmp_path / "a.csv", ["id", "name", "n"], ROWS)
    write(tmp_path / "b.csv", ["name", "id"], [["Größe – €", "5"]], "cp1252")
    write(tmp_path / "c.csv", ["id", "name", "n"], [["6", "é\x81", "1"]], "latin-1")
    write(tmp_path / "d.csv", ["id", "name", "n"], [])
    (tmp_path / "e.csv").write_bytes(b"")
    before = spark.conf.getAll
    found = scan_csv(spark, str(tmp_path), "id bigint, name string, n int").orderBy("id").collect()
    assert [tuple(r) for r in found] == [
        (1, "Café; \"neu\"", None), (2, " spaced ", 7), (3, "two\nlines", None), (4, "", 9), (5, "Größe – €", None), (6, "é\x81", 1)]
    assert spark.conf.getAll == before


def test_geo_files_keep_keyword_names_and_nulls(spark, tmp_path):
    keyword = "café [neu] 50% + x"
    write(tmp_path / keyword / f"Geo_QV_[{keyword}].csv", ["", "geoName", "geoCode", keyword],
          [["0", "Nord, \"alt\"", "QV-N", "100"], ["1", "Süd", "NA", "NA"]])
    write(tmp_path / "b" / "Geo_BN_[b].csv", ["", "geoName", "geoCode", "b"], [["0", "Ost", "BN-O", "1.5"]])
    found = sorted(map(tuple, series_files.scan_keyword_geo(spark, str(tmp_path)).collect()))
    assert found == [("b", "BN", "Ost", "BN-O", 1.5), (keyword, "QV", "Nord, \"alt\"", "QV-N", 100.0), (keyword, "QV", "Süd", None, None)]


def test_separator_is_rewritten_and_values_stay(spark, tmp_path):
    (tmp_path / "semicolons.csv").write_text("TAG;REGION;Score\na, b;Nord;1,5\nc;NA;2\n", encoding="utf-8")
    files.fix_separator(spark, str(tmp_path / "semicolons.csv"), str(tmp_path / "fixed"), ["TAG", "REGION", "Score"])
    found = files.read_report_text(spark, str(tmp_path / "fixed"), ["TAG", "REGION", "Score"]).collect()
    assert [tuple(r) for r in found] == [("a, b", "Nord", "1,5"), ("c", None, "2")]


def test_series_files_are_opened_once(spark, tmp_path):
    (tmp_path / "Time_QV_QV-A_[tea].csv").write_text("date,tea,isPartial\n2020-01-05,7,False\n")
    series = series_files.scan_keyword_series(spark, str(tmp_path))
    assert [tuple(r)[:3] + (r.value,) for r in series.collect()] == [("tea", "QV", "QV-A", 7.0)]
    assert not any(name.endswith(".csv") for name in series.inputFiles())
