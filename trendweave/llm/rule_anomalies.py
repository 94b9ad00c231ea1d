"""Find odd documents with an isolation forest over the statistics of quality rules.

A pass over all texts computes the statistics. Random splits over a bounded sample of well-rated
documents give isolation trees; a document that few splits set apart lies far from them. The score
above which documents go is chosen on all labelled rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trendweave.llm.batches import stored, text_bytes, to_batches

WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"!?.,;:-\"'()"
CONTINUATION = bytes(range(0x80, 0xC0))
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct_words")
SCORE_BINS = 1000


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice."""
    if len(words) <= window:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    if len(codes) == len(words):
        return 0
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    runs = len(words) - window + 1
    hashes = np.zeros(runs, np.uint64)
    for k in range(window):
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + mixed[k:k + runs]
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    # Equal hashes only nominate runs; the words themselves decide.
    nominated = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    spelled = [ids[k:k + window].tobytes() for k in nominated]
    often = Counter(spelled)
    covered = np.zeros(len(words) + 1, np.int64)
    for at, run in zip(nominated, spelled):
        if often[run] > 1:
            covered[at] += 1
            covered[at + window] -= 1
    return int(np.count_nonzero(np.cumsum(covered)))


def rule_counts(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of a text in UTF-8."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(WHITE)]
    without = lambda chars: len(text) - len(text.translate(None, chars))
    chars = len(text.translate(None, WHITE + CONTINUATION))
    return (len(words), chars, without(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
            without(UPPER), without(MARKS), len(set(words)))


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rule counts of every document; a null text has none of anything."""
    id_type = docs.schema[id_col].dataType
    schema = pa.schema([("id", to_arrow_type(id_type)), *((name, pa.int64()) for name in COUNTS)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((key.as_py(), *rule_counts(text.as_py())) for batch in batches for key, text in zip(*batch.columns))
        yield from to_batches(rows, schema)

    return docs.select(F.col(id_col).alias("id"), text_bytes(text_col)).mapInArrow(
        count, f"id {id_type.simpleString()}, " + ", ".join(f"{name} long" for name in COUNTS)).withColumnRenamed("id", id_col)


def features(counts: np.ndarray) -> np.ndarray:
    """Scale-free features of rows of ``COUNTS``."""
    words, chars, symbols, dup_lines, repeats, upper, marks, distinct = np.maximum(counts.astype(float), 0).T
    some_words, some_chars = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack([
        chars / some_words, symbols / some_chars, dup_lines / some_words, repeats / some_words,
        upper / some_chars, marks / some_words, np.log(np.maximum(distinct, 1)) / np.log(some_words + 1)])


def grow_forest(rows: np.ndarray, trees: int, tree_rows: int, seed: int) -> list[tuple[np.ndarray, ...]]:
    """Isolation trees as arrays (feature, cut, left, right, depth at leaves); feature -1 marks a leaf."""
    random = np.random.default_rng(seed)
    deepest = int(np.ceil(np.log2(max(2, tree_rows))))
    forest = []
    for _ in range(trees):
        nodes: list[list[float]] = []

        def grow(part: np.ndarray, depth: int) -> int:
            at = len(nodes)
            nodes.append([-1, 0.0, 0, 0, depth + expected_depth(len(part))])
            spread = np.flatnonzero(np.ptp(part, axis=0) > 0) if len(part) > 1 and depth < deepest else []
            if len(spread):
                feature = random.choice(spread)
                low, high = part[:, feature].min(), part[:, feature].max()
                # Splits reach beyond the sample, so that values outside its range are set apart too.
                cut = random.uniform(low - 0.5 * (high - low), high + 0.5 * (high - low))
                below = part[:, feature] < cut
                nodes[at][:4] = feature, cut, grow(part[below], depth + 1), grow(part[~below], depth + 1)
            return at

        grow(rows[random.choice(len(rows), min(tree_rows, len(rows)), replace=False)], 0)
        table = np.array(nodes)
        forest.append((table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4]))
    return forest


def expected_depth(n: int) -> float:
    """Mean path length of a search in a random binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def anomaly_scores(forest: list[tuple[np.ndarray, ...]], rows: np.ndarray, tree_rows: int) -> np.ndarray:
    """2 to the power of -(mean path length / expected length): near 1 is odd, below 0.5 ordinary."""
    total = np.zeros(len(rows))
    for feature, cut, left, right, depth in forest:
        at = np.zeros(len(rows), int)
        while (inner := feature[at] >= 0).any():
            here = at[inner]
            at[inner] = np.where(rows[inner, feature[here]] < cut[here], left[here], right[here])
        total += depth[at]
    return 2.0 ** (-total / len(forest) / max(1.0, expected_depth(tree_rows)))


def find_anomalies(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", trees: int = 100,
                   tree_rows: int = 256, sample_rows: int = 20_000, seed: int = 5) -> DataFrame:
    """The rule counts of every document with base_failed, score and kept.

    base_failed: fewer than 20 words, or more than 30% of them in repeated runs. The forest is grown
    on at most ``sample_rows`` documents labelled good (quality 1) that pass the base rules. The
    threshold is the one that best separates good from bad over all labelled rows. Without labels of
    both kinds only the base rules decide. Labels that repeat an id count as their mean.
    """
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counted = stored(rule_statistics(docs, id_col, text_col).withColumn("base_failed", base_failed), "rule-statistics")
    rated = labels.where("quality is not null").groupBy(id_col).agg((F.avg("quality") >= 0.5).alias("good"))
    labelled = counted.join(rated, id_col).where("not base_failed")
    sample = labelled.where("good").orderBy(F.xxhash64(F.lit(seed), id_col)).limit(sample_rows).select(*COUNTS).collect()
    if not sample:
        return counted.withColumn("score", F.lit(0.0)).withColumn("kept", ~F.col("base_failed"))
    forest = grow_forest(features(np.array(sample)), trees, tree_rows, seed)

    @F.pandas_udf("double")
    def score(*columns):
        import pandas as pd
        return pd.Series(anomaly_scores(forest, features(np.column_stack(columns)), tree_rows))

    scored = score(*COUNTS)
    bins = (labelled.groupBy(F.floor(scored * SCORE_BINS).alias("bin")).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).orderBy("bin").collect())
    threshold = best_threshold(bins)
    return counted.withColumn("score", scored).withColumn("kept", ~F.col("base_failed") & (F.col("score") < threshold))


def best_threshold(bins: list[tuple[int, int, int]]) -> float:
    """The score from which documents go, for ascending (bin, good, bad) counts.

    Chosen for the largest share of bad documents found less ten times the share of good ones lost.
    """
    good, bad = sum(b[1] for b in bins), sum(b[2] for b in bins)
    best, threshold, lost, found = 0.0, 2.0, 0, 0
    for at, g, b in reversed(bins if good and bad else []):
        lost, found = lost + g, found + b
        if (gain := found / bad - 10 * lost / good) > best:
            best, threshold = gain, at / SCORE_BINS
    return threshold


def document_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and verdict of every document of the corpus."""
    return find_anomalies(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
