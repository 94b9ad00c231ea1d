"""Rows holding the greatest value of a column per key, without a window over raw rows.

A window sends every row of a key to one task, and a hot key (one keyword or
series holding a large share of the rows) then makes one straggler. Here the
maximum is a grouped aggregate, combined map-side before its shuffle, and the
rows are kept by a semi join on (key, maximum), which AQE can split when one
key is skewed. Keys match null-safely, so rows with null keys group as a
window would group them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_max(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals the greatest ``col`` of their ``keys`` (ties all kept)."""
    keys = list(keys)
    top = df.groupBy(*keys).agg(F.max(col).alias("_top")).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_top")
    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)] + [F.col(col) == F.col("_top")]
    return df.join(top, cond, "left_semi")
