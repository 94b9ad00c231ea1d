"""Checks and repairs of finished reports.

Checks return every violation as rows instead of stopping at the first one,
so a whole release is validated in a few aggregations. Rules are plain data
supplied by the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendweave.functions.numeric import NUMBER_PATTERN

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NULL_LABEL = "NA"


def _as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long (column, value) rows of the given columns as text, null written as NA."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                         F.coalesce(F.col(c).cast("string"), F.lit(NULL_LABEL)).alias("value"))
                                for c in columns]))
    return df.select(stack.alias("cv")).select("cv.column", "cv.value")


def allowed_labels(spark: SparkSession, rules: Mapping[str, Sequence]) -> DataFrame:
    """(column, value) rows from a small rule mapping of column -> allowed values."""
    rows = [(c, str(v)) for c, vals in rules.items() for v in vals]
    return spark.createDataFrame(rows, "column string, value string")


def check_labels(df: DataFrame, allowed: DataFrame) -> DataFrame:
    """Values of label columns not in the allowed (column, value) set, with row counts.

    Null counts as the label NA; rule columns absent from ``df`` are skipped.
    """
    cols = [r for r in df.columns]
    rule_cols = allowed.select("column").distinct()
    long = _as_text(df, cols).join(rule_cols, "column", "left_semi")
    counts = long.groupBy("column", "value").agg(F.count("*").alias("n_rows"))
    return counts.join(allowed, ["column", "value"], "left_anti")


def check_label_counts(df: DataFrame, column: str, weights: DataFrame | None = None,
                       tolerance: float = 0.05) -> DataFrame:
    """Labels whose frequency is off.

    With ``weights`` (label, w): a label fails when its count lies outside
    [(1 - tol) w r, (1 + tol) w r], r being the count of the rarest weighted
    label. Without weights every label must occur as often as the rarest.
    Nulls and unweighted labels are ignored.
    """
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("string").alias("label")).agg(F.count("*").alias("n_rows")))
    if weights is None:
        c = counts.withColumn("w", F.lit(1.0))
        tolerance = 0.0
    else:
        c = counts.join(weights.select(F.col(weights.columns[0]).cast("string").alias("label"),
                                       F.col(weights.columns[1]).cast("double").alias("w")), "label")
    r = c.select(F.min("n_rows")).scalar()
    expected = F.col("w") * r
    bad = (F.col("n_rows") < (1 - tolerance) * expected) | (F.col("n_rows") > (1 + tolerance) * expected)
    return c.where(bad).select(F.lit(column).alias("column"), "label", "n_rows", expected.alias("expected"))


def uneven_labels(df: DataFrame, weights: Mapping[str, Mapping[str, float] | None], tolerance: float = 0.05) -> DataFrame:
    """``check_label_counts`` for several columns in one aggregation: (column, label, n_rows, expected).

    ``weights`` maps a column to how often its labels should occur relative to each other, or to None
    where all should occur equally often.
    """
    spark = df.sparkSession
    listed = [(c, str(label), float(w)) for c, own in weights.items() if own for label, w in own.items() if w]
    listed = spark.createDataFrame(listed, "column string, value string, w double")
    equal = F.col("column").isin([c for c, own in weights.items() if own is None])
    filled = F.explode(F.array(*[F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")))
                                 for c in weights]))
    counts = df.select(filled.alias("cv")).where("cv is not null").groupBy("cv.column", "cv.value").agg(F.count("*").alias("n_rows"))
    counts = counts.join(listed, ["column", "value"], "left").withColumn("w", F.when(equal, 1.0).otherwise(F.col("w"))).where("w is not null")
    column = Window.partitionBy("column")
    expected = F.col("w") / F.min("w").over(column) * F.min("n_rows").over(column)
    off = F.when(equal, 0.0).otherwise(tolerance)
    return (counts.withColumn("expected", expected)
            .where((F.col("n_rows") < (1 - off) * F.col("expected")) | (F.col("n_rows") > (1 + off) * F.col("expected")))
            .select("column", F.col("value").alias("label"), "n_rows", "expected"))


def complete_months(df: DataFrame, areas: DataFrame, value: str, both_views: bool) -> DataFrame:
    """Add the rows that a monthly report of tags and areas lacks, with ``value`` 0, marked by ``added``.

    For every month (0-11) that occurs in the report each tag should have one national row with
    Country_chosen 1 and one row per region with 0, and with ``both_views`` another with 1. ``areas``
    lists (REGION, is_national). Rows that are there stay as they are, null values included.
    """
    keys = ["TAG", "REGION", "Year", "Month", "Country_chosen"]
    real = F.col("Year").isNotNull() & F.col("Month").try_cast("int").between(0, 11)
    months = df.where(real).select(F.collect_set(F.struct("Year", "Month"))).scalar()
    views = F.when(F.col("is_national"), F.array(F.lit(1))).otherwise(F.array(*[F.lit(v) for v in ((0, 1) if both_views else (0,))]))
    places = areas.select(F.explode(views).alias("flag"), "REGION").select(F.collect_set(F.struct("REGION", "flag"))).scalar()
    grid = (df.where("TAG is not null").select("TAG").distinct().withColumn("m", F.explode(months)).withColumn("p", F.explode(places))
            .select("TAG", "p.REGION", "m.Year", "m.Month", F.col("p.flag").cast(df.schema["Country_chosen"].dataType).alias("Country_chosen")))
    absent = grid.join(df.select(*keys), keys, "left_anti")
    zero = F.lit(0).cast(df.schema[value].dataType).alias(value)
    return df.withColumn("added", F.lit(False)).unionByName(absent.select(*keys, zero, F.lit(True).alias("added")), allowMissingColumns=True)


def check_value_types(df: DataFrame, rules: Mapping[str, tuple]) -> DataFrame:
    """Values that are not of the rule's type (dec, int, str) or outside inclusive bounds.

    ``rules`` maps column -> (type, low, high); bounds may be None. Null passes.
    """
    parts = []
    for column, rule in rules.items():
        if column not in df.columns:
            continue
        kind, lo, hi = (tuple(rule) + (None, None))[:3]
        text = F.trim(F.col(column).cast("string"))
        if kind == "str":
            continue
        pattern = INTEGER_PATTERN if kind == "int" else NUMBER_PATTERN
        num = F.when(text.rlike(pattern), text.try_cast("double"))
        ok = num.isNotNull()
        if lo is not None:
            ok = ok & (num >= F.lit(float(lo)))
        if hi is not None:
            ok = ok & (num <= F.lit(float(hi)))
        parts.append(df.where(F.col(column).isNotNull() & ~F.coalesce(ok, F.lit(False)))
                     .select(F.lit(column).alias("column"), F.col(column).cast("string").alias("value")))
    if not parts:
        return df.sparkSession.createDataFrame([], "column string, value string, n_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("column", "value").agg(F.count("*").alias("n_rows"))


def check_columns(headers: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Positions where a file's columns differ from the expected names and order.

    ``headers`` has an array column ``columns`` (one row per file, optional
    ``file``). One row per differing position 1..max(len); a missing side is null.
    """
    exp = F.array(*[F.lit(c) for c in expected])
    n = F.greatest(F.size("columns"), F.lit(len(expected)))
    pos = headers.select(*[c for c in headers.columns if c == "file"], "columns",
                         F.explode(F.sequence(F.lit(1), n)).alias("position"))
    out = pos.select(*[c for c in pos.columns if c == "file"], F.col("position").cast("int").alias("position"),
                     F.try_element_at("columns", F.col("position")).alias("actual"),
                     F.try_element_at(exp, F.col("position")).alias("expected"))
    return out.where(~F.col("actual").eqNullSafe(F.col("expected")))


def conform_columns(df: DataFrame, expected: Sequence[str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename, drop extra columns and reorder to the rule; missing columns become null."""
    renames = renames or {}
    df = df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in expected])


def fix_labels(df: DataFrame, column: str, allowed: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Replace labels not in ``allowed`` (one column of values).

    If exactly one allowed label does not occur, every invalid label becomes
    it; otherwise the caller's mapping applies and unmapped labels stay.
    Nulls are left alone.
    """
    ok = allowed.select(F.col(allowed.columns[0]).cast("string").alias("_v")).distinct()
    present = df.select(F.col(column).cast("string").alias("_v")).distinct()
    unused = ok.join(present, "_v", "left_anti")
    n_unused = unused.select(F.count("*")).scalar()
    only = unused.select(F.min("_v")).scalar()
    marked = df.join(ok.withColumn("_ok", F.lit(True)), F.col(column).cast("string") == F.col("_v"), "left")
    invalid = F.col(column).isNotNull() & F.col("_ok").isNull()
    mapped = F.col(column)
    if mapping:
        mapped = F.coalesce(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])[F.col(column)], F.col(column))
    fixed = F.when(invalid & (n_unused == 1), only).when(invalid, mapped).otherwise(F.col(column))
    return marked.withColumn(column, fixed).select(*df.columns)


def shift_months(df: DataFrame, column: str, only_where_null: str | None = None) -> DataFrame:
    """Months 1-12 become 0-11; other values and nulls stay. Optionally only where
    another column is null."""
    c = F.col(column)
    cond = c.between(1, 12)
    if only_where_null:
        cond = cond & F.col(only_where_null).isNull()
    return df.withColumn(column, F.when(cond, c - 1).otherwise(c))


def drop_labels(df: DataFrame, column: str, labels: DataFrame | Sequence[str]) -> DataFrame:
    """Remove rows whose label is listed; rows with a null label stay."""
    if isinstance(labels, DataFrame):
        lab = labels.select(F.col(labels.columns[0]).alias("_lab")).distinct()
        return (df.join(lab.withColumn("_hit", F.lit(True)), F.col(column) == F.col("_lab"), "left")
                .where(F.col("_hit").isNull()).select(*df.columns))
    return df.where(F.col(column).isNull() | ~F.col(column).isin(list(labels)))


def check_separator(headers: DataFrame, sep: str, expected_count: int) -> DataFrame:
    """Per file: how many fields its header splits into with ``sep``, and whether that
    reaches ``expected_count``. ``headers`` has ``file`` and the raw ``header`` line."""
    n = F.size(F.split("header", "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep, -1))
    return headers.select("file", F.lit(sep).alias("separator"), n.alias("n_fields"),
                          (n >= expected_count).alias("ok"))


def dedupe_columns(df: DataFrame, suffixes: Sequence[str] = ("_merged",), drop: Sequence[str] = ("isPartial",)) -> DataFrame:
    """Of columns sharing a stem (name without a merge suffix) keep the later one, under the stem.

    Helper columns in ``drop`` are removed. Column names are schema metadata,
    so this is a projection with aliases.
    """
    def stem(c: str) -> str:
        cut = True
        while cut:
            cut = False
            for s in suffixes:
                if c.endswith(s) and len(c) > len(s):
                    c, cut = c[: -len(s)], True
        return c

    last: dict[str, str] = {}
    for c in df.columns:
        if c not in drop:
            last[stem(c)] = c
    return df.select(*[F.col(f"`{src}`").alias(name) for name, src in last.items()])
