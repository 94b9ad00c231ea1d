"""Access to the raw input tables stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Input tables of the demand-trends workload.
TABLE_NAMES = (
    "tickets", "tags", "services", "businesses", "business_services", "geo_areas",
    "provinces", "localities", "tag_keywords", "interest_time", "interest_geo",
    "comparison_batches", "option_tags",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; NaN in floating columns becomes null.

    pandas skips NaN in aggregates while Spark propagates it, so missing
    measurements are normalised to SQL NULL at the boundary.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    fixes = {f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
             for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    return df.withColumns(fixes) if fixes else df


class Tables:
    """Lazy accessor: ``Tables(spark, root).tickets`` reads that table on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
