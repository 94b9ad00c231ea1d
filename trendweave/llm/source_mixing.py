"""Mix sources to target weights with whole copies and Pareto order sampling.

Every source gets a target share of all words. A source whose target is f times its size has each
document taken floor(f) times for certain; the rest of the target is filled by a sample without
replacement in which longer documents are likelier. Pareto order sampling ranks the documents by
their random odds divided by their inclusion odds and takes them in that order until the words left
over are used up, so the size of the sample is fixed and reruns take the same documents.

All steps are DataFrame operations on (id, source, size); texts are read once, to count words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from trendweave.llm.batches import stored, with_row_key

WORD = r"[^\x20\x09-\x0D]+"
RANK_BINS = 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeat: int) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources ordered by code point, null last, take the weights in turn. A target never exceeds
    ``max_repeat`` times its source; what is cut off goes to the other sources by weight. The
    sources that fill up are those with the least capacity per weight, so one pass over the sources
    in that order finds the common level of all others.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    picked = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", picked).withColumn("cap", F.col("source_size") * F.lit(float(max_repeat)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    leveled = weighed.withColumn("level", level).withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    common = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), F.col("level")))).over(everything)
    return (leveled.withColumn("common", common["level"])
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("cap")).otherwise(F.col("common") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size: Column | None = None,
                weights: tuple[float, ...] = (1, 2, 3), max_repeat: int = 3, seed: int = 17) -> DataFrame:
    """One row per document with how often the mix takes it.

    ``size`` counts the words of ``text`` unless given; null texts have size 0. Columns: the id,
    source, size, source_size, target (words wanted from the source), copies, taken (copies times
    size). Rows that repeat an id are separate documents; equal rows are interchangeable. Documents
    without words are never taken. An empty table gives an empty result.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)) if size is None else size
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.cast("long").alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, 1)).alias("n"))
    targets = source_targets(totals, weights, max_repeat).withColumnRenamed("source", "s").withColumnRenamed("source_size", "z")
    totals = (totals.join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s", "z")
              .withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
              .withColumn("whole", F.floor(F.col("ratio") + 1e-9))
              .withColumn("left", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))
    joined = sized.join(totals.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")

    bits = F.xxhash64(F.lit(seed), "id", "source", "size")
    uniform = (F.pmod(bits, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    chance = F.least(F.lit(0.999), F.greatest(F.lit(0.001),
                     F.col("left") / F.col("source_size") * F.col("size") * F.col("n") / F.col("source_size")))
    rank = (uniform / (1 - uniform)) / (chance / (1 - chance))
    ranked = joined.withColumn("rank", F.when(F.col("size") > 0, rank).otherwise(F.lit(float("inf"))))
    ranked = ranked.withColumn("bin", F.when(F.col("size") > 0, F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BINS)).otherwise(RANK_BINS))

    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select(F.col("source").alias("s"), F.col("bin").alias("b"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"), "words")
    placed = ranked.join(bins, F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b"))).drop("s", "b")

    whole_bin = F.col("before") + F.col("words") <= F.col("left")
    cut_bin = ~whole_bin & (F.col("before") < F.col("left"))
    within = Window.partitionBy("source", "bin", F.when(cut_bin, 0).otherwise(1 + F.pmod(F.hash("id"), F.lit(997)))).orderBy("rank", "id")
    ahead = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    sampled = whole_bin | (cut_bin & (ahead <= F.col("left")))
    copies = F.when(F.col("size") > 0, F.col("whole") + sampled.cast("long")).otherwise(0)
    return placed.withColumn("copies", F.least(F.lit(max_repeat), copies).cast("long")).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The documents of the mix, repeated as often as it takes them; rows that repeat id and text go together."""
    keyed, key = with_row_key(docs, id_col)
    copies = mix_sources(keyed, key, source_col).where("copies > 0").groupBy(key).agg(F.max("copies").cast("int").alias("copies"))
    rows = keyed.select(key, F.struct(*docs.columns).alias("row")).join(copies, key)
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the standard mix of the corpus takes."""
    mix = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
