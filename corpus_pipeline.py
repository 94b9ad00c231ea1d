"""Turn raw documents into packed training sequences.

Bad documents go first, then exact copies and near copies, so that the mix counts every text once;
the mixed documents are tokenised and packed. Every stage takes the documents its predecessor kept
and is written to the shared checkpoint folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendweave.llm import exact_dedup, ngram_join, packing, passage_quality, source_mixing
from trendweave.llm.batches import stored


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    return passage_quality.good_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))


def exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of similar texts."""
    return ngram_join.one_per_group(docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents taken by source weight, some of them more than once."""
    return source_mixing.mixed_documents(docs)


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    # Workers still hold memory of the stages before.
    return packing.pack_documents(docs, table_bytes=32 << 20)


STAGES = [
    ("quality", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("sequences", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
