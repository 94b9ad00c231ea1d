"""Report files: one sorted CSV per report with a header and NA for null.

Reports are small aggregates (tags x regions x months), so a report is
written as a single ordered file; the sort is a range-partitioned global sort
and ``coalesce(1)`` concatenates its partitions in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

NULL_TEXT = "NA"


def write_report_csv(df: DataFrame, path: str, columns: Sequence[str], sort: Sequence[str] | None = None,
                     sep: str = ",", null_text: str = NULL_TEXT, publish_as: str | None = None) -> str:
    """Write ``df`` as one CSV file under ``path`` in fixed column order, optionally sorted.

    With ``publish_as`` the part file is also copied to that file name inside
    ``path``. Returns the folder written.
    """
    out = df.select(*columns)
    if sort:
        out = out.orderBy(*sort)
    (out.coalesce(1).write.mode("overwrite").option("header", True).option("sep", sep)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", null_text).option("emptyValue", "").option("encoding", "UTF-8").csv(path))
    if publish_as:
        publish_file(df.sparkSession, path, publish_as)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def publish_file(spark: SparkSession, folder: str, name: str) -> str:
    """Copy the single part file of ``folder`` to ``folder/name`` (the publication name)."""
    fs, p, jvm = _fs(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(p, name)
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], fs, target, False, spark.sparkContext._jsc.hadoopConfiguration())
    return target.toString()


def read_report_csv(spark: SparkSession, path: str, schema, sep: str = ",", null_text: str = NULL_TEXT,
                    encoding: str = "UTF-8") -> DataFrame:
    """Read report CSV files with a header and an explicit schema; ``NA`` is null."""
    return (spark.read.option("header", True).option("sep", sep).option("nullValue", null_text)
            .option("encoding", encoding).option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).schema(schema).csv(path))


def read_report_text(spark: SparkSession, path: str, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """Read report CSV files with every column as text (for type checks)."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return read_report_csv(spark, path, schema, sep=sep)


def read_headers(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """One row per CSV file below ``path``: ``file``, raw ``header`` line and its ``columns``.

    Only the first line of each file is kept; files are read in parallel.
    """
    lines = (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"),
                     F.monotonically_increasing_id().alias("_id")))
    first = lines.groupBy("file").agg(F.min_by("value", "_id").alias("header"))
    return first.select("file", "header", F.split(F.regexp_replace("header", "\r$", ""), _regex_quote(sep), -1)
                        .alias("columns"))


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def fix_separator(spark: SparkSession, src: str, dst: str, columns: Sequence[str], from_sep: str = ";",
                  to_sep: str = ",") -> str:
    """Rewrite report files separated by ``from_sep`` with ``to_sep``, values unchanged (all as text)."""
    df = read_report_text(spark, src, columns, sep=from_sep)
    df.coalesce(1).write.mode("overwrite").option("header", True).option("sep", to_sep) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .option("nullValue", NULL_TEXT).csv(dst)
    return dst
