"""Text to numbers, and checks of value types, on single values."""

from pyspark.sql import functions as F

from trendweave.functions.numeric import coerce_numeric
from trendweave.operators.quality import check_value_types


def test_text_becomes_a_number_only_when_all_of_it_is_one(spark):
    cases = {"12%": 0.12, " 3.5 ": 3.5, "-1e3": -1000.0, "7 pets": None, "": None, "%": None, "1,5": None, "NaN": None}
    df = spark.createDataFrame([(t,) for t in [*cases, None]], "t string")
    assert {r.t: r.n for r in df.select("t", coerce_numeric(F.col("t")).alias("n")).collect()} == cases | {None: None}


def test_values_outside_their_type_or_bounds_are_counted(spark):
    df = spark.createDataFrame([("0", "0.5"), ("12", "1.5"), ("1.5", "x"), ("12", None)], "Month string, Share string")
    found = check_value_types(df, {"Month": ("int", 0, 11), "Share": ("dec", 0, 1), "Absent": ("int",)})
    assert {(r.column, r.value): r.n_rows for r in found.collect()} == {
        ("Month", "12"): 2, ("Month", "1.5"): 1, ("Share", "1.5"): 1, ("Share", "x"): 1}
