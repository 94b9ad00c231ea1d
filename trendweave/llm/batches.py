"""Helpers shared by the corpus jobs: Arrow batches of bounded size and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from trendweave.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps then survive lost executors without repeating the work before it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, but the table is deleted at the end: nothing made from it may still be waiting to run."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def to_batches(rows: Iterable[tuple], schema: pa.Schema, max_rows: int = 4096, max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches that hold at most about ``max_bytes`` of strings and bytes."""
    held: list[tuple] = []
    weight = 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, type=field.type) for column, field in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        weight += sum(len(v) for v in row if isinstance(v, (bytes, str, list)))
        if len(held) >= max_rows or weight >= max_bytes:
            yield batch()
            held, weight = [], 0
    if held:
        yield batch()


def text_bytes(column: str):
    """The text as UTF-8 bytes, null as empty: Python then splits and lower-cases by ASCII rules."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def with_row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a key that only rows with the same id and text share, and the name of its column.

    Keys sort by id.
    """
    name = "row_key"
    while name in docs.columns:
        name = f"_{name}"
    text = F.sha2(F.coalesce(text_col, F.lit("")), 256)
    return docs.withColumn(name, F.struct(F.col(id_col).alias("id"), text.alias("text"))), name


def give_back_memory() -> None:
    """Return memory that Arrow has freed but keeps: Python workers stay alive between stages."""
    pa.default_memory_pool().release_unused()
