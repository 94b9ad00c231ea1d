"""Folders of small CSV files whose keys live in the file names and whose columns
differ between files (per-keyword series, per-tag series, wide comparison files).

A multi-file CSV scan would apply one header to every file by position, which
silently mislabels columns. Instead all files are read once as text lines in a
parallel scan; each file's first line is its header, and every cell is matched
to the name in its own file's header. Keys are parsed from the decoded file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.session import stored


def decoded_file_name(path: Column) -> Column:
    """File name of a ``_metadata.file_path`` URI with percent-escapes decoded ('+' kept)."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def read_csv_cells(spark: SparkSession, folder: str, glob: str | None = None, sep: str = ",") -> DataFrame:
    """Long cells of every CSV file below ``folder``: (file, line_id, column, value).

    ``column`` is the name from that file's own header; empty values stay empty
    text. ``glob`` restricts the files read (pruned before scanning).
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = (reader.option("recursiveFileLookup", True).text(folder)
             .select(F.col("value").alias("line"), decoded_file_name(F.col("_metadata.file_path")).alias("file"),
                     F.monotonically_increasing_id().alias("line_id"))
             .where(F.length(F.regexp_replace("line", r"\s", "")) > 0))
    lines = stored(lines, "csv-lines")  # opening many small files costs more than reading them, so each is opened once
    first = lines.groupBy("file").agg(F.min("line_id").alias("header_id"))
    widest = lines.join(first, (lines.file == first.file) & (lines.line_id == first.header_id), "left_semi") \
        .select(F.coalesce(F.max(F.size(F.split("line", sep))), F.lit(0))).first()[0]
    columns = range(widest + 1)
    schema = ", ".join(f"c{i} STRING" for i in columns)
    opts = {"sep": sep, "nullValue": "\u0000", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
    parsed = lines.join(first, "file").withColumn("cells", F.from_csv("line", schema, opts))
    arr = F.array(*[F.col(f"cells.c{i}") for i in columns])
    parsed = parsed.withColumn("arr", arr)
    headers = parsed.where(F.col("line_id") == F.col("header_id")).select("file", F.col("arr").alias("names"))
    data = parsed.where(F.col("line_id") != F.col("header_id")).select("file", "line_id", "arr")
    cells = data.join(headers, "file").select(
        "file", "line_id", F.explode(F.arrays_zip(F.col("names").alias("column"), F.col("arr").alias("value"))).alias("z"))
    return cells.select("file", "line_id", F.col("z.column").alias("column"), F.col("z.value").alias("value")) \
        .where(F.col("column").isNotNull())


def _num(c: Column) -> Column:
    t = F.trim(c)
    return F.when(~t.isin("", "NA", "nan", "NaN"), t.try_cast("double"))


def scan_keyword_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per-keyword Time files ``Time_<country>_<geo_code>_[<keyword>].csv`` (date, <keyword>, isPartial)
    into the long table (keyword, country, geo_code, date, value)."""
    cells = read_csv_cells(spark, folder, glob="Time_*.csv")
    pattern = r"^Time_([^_]+)_([^_]+)_\[(.*)\]\.csv$"
    keyed = cells.select(
        F.regexp_extract("file", pattern, 3).alias("keyword"), F.regexp_extract("file", pattern, 1).alias("country"),
        F.regexp_extract("file", pattern, 2).alias("geo_code"), "line_id", "column", "value")
    row = keyed.groupBy("keyword", "country", "geo_code", "line_id").agg(
        F.max(F.when(F.col("column") == "date", F.col("value"))).alias("date"),
        F.max(F.when(F.col("column") == F.col("keyword"), F.col("value"))).alias("value"))
    return row.select("keyword", "country", "geo_code", F.to_date("date").alias("date"), _num(F.col("value")).alias("value"))


def scan_keyword_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Per-keyword Geo files ``Geo_<country>_[<keyword>].csv`` (index, geoName, geoCode, <keyword>) at any
    depth into the long table (keyword, country, geo_name, geo_code, value)."""
    cells = read_csv_cells(spark, folder, glob="Geo_*.csv")
    pattern = r"^Geo_([^_]+)_\[(.*)\]\.csv$"
    keyed = cells.select(F.regexp_extract("file", pattern, 2).alias("keyword"), F.regexp_extract("file", pattern, 1).alias("country"),
                         "line_id", "column", "value")
    cell = lambda name: F.max(F.when((F.col("column") == name) & (F.col("value") != "NA"), F.col("value")))
    row = keyed.groupBy("keyword", "country", "line_id").agg(
        cell("geoName").alias("geo_name"), cell("geoCode").alias("geo_code"), cell(F.col("keyword")).alias("value"))
    return row.select("keyword", "country", "geo_name", "geo_code", _num(F.col("value")).alias("value"))


TAG_FILE = r"^([^_]+)_(\d+)_(.*)_(Time_Adjusted|Time|Geo)\.csv$"


def scan_tag_series(spark: SparkSession, folder: str, geo_prefix: str | None = None, kind: str | None = None,
                    tag_id: int | None = None) -> DataFrame:
    """Tag series files ``<geo_code>_<tag_id>_<tag>_<Time|Time_Adjusted|Geo>.csv`` selected by
    area prefix, kind and tag; keys are matched exactly and values taken by header name
    (``date`` and ``value``), whatever leading index columns a file has."""
    glob = f"{geo_prefix or ''}*_{kind or '*'}.csv"
    cells = read_csv_cells(spark, folder, glob=glob)
    keyed = cells.select(
        F.regexp_extract("file", TAG_FILE, 1).alias("geo_code"),
        F.regexp_extract("file", TAG_FILE, 2).try_cast("bigint").alias("tag_id"),
        F.regexp_extract("file", TAG_FILE, 3).alias("tag"),
        F.regexp_extract("file", TAG_FILE, 4).alias("kind"), "line_id", "column", "value")
    if geo_prefix:
        keyed = keyed.where(F.col("geo_code").startswith(geo_prefix))
    if kind:
        keyed = keyed.where(F.col("kind") == kind)
    if tag_id is not None:
        keyed = keyed.where(F.col("tag_id") == tag_id)
    row = keyed.groupBy("tag_id", "geo_code", "kind", "line_id").agg(
        F.max(F.when(F.col("column") == "date", F.col("value"))).alias("date"),
        F.max(F.when(F.col("column") == "value", F.col("value"))).alias("value"))
    return row.select("tag_id", "geo_code", "kind", F.to_date("date").alias("date"), _num(F.col("value")).alias("value"))


COMPARISON_FILE = r"^comparison_(\d+)_(.+)\.csv$"


def scan_comparisons(spark: SparkSession, folder: str, helper_columns=("date", "isPartial", "")) -> DataFrame:
    """Wide per-area comparison files ``comparison_<category_id>_<geo_code>.csv`` into
    (category_id, geo_code, option, date, value); helper columns never become options."""
    cells = read_csv_cells(spark, folder, glob="comparison_*.csv")
    keyed = cells.select(F.regexp_extract("file", COMPARISON_FILE, 1).try_cast("bigint").alias("category_id"),
                         F.regexp_extract("file", COMPARISON_FILE, 2).alias("geo_code"), "line_id", "column", "value")
    dates = keyed.where(F.col("column") == "date").select("category_id", "geo_code", "line_id",
                                                         F.to_date("value").alias("date"))
    vals = keyed.where(~F.col("column").isin(list(helper_columns))).select(
        "category_id", "geo_code", "line_id", F.col("column").alias("option"), _num(F.col("value")).alias("value"))
    return vals.join(dates, ["category_id", "geo_code", "line_id"]).select(
        "category_id", "geo_code", "option", "date", "value")


def write_series(df: DataFrame, path: str, partition_by=("kind", "geo_code", "tag_id")) -> str:
    """Write series partitioned by ``partition_by`` with one file per partition.

    Only the partitions present in ``df`` are replaced (dynamic overwrite), so
    rewriting one tag leaves every other tag's files alone.
    """
    cols = list(partition_by)
    (df.repartition(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))
    return path


def read_series(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read series written by ``write_series`` (partition values typed by ``schema``)."""
    r = spark.read
    if schema:
        r = r.schema(schema)
    return r.parquet(path)
