"""Join similar vectors in epsilon grid order.

Vectors of length 1 with a cosine of at least c lie at most sqrt(2 - 2c) apart. They are sorted by
their grid cells of that width on the leading principal axes, so near vectors stand near each other.
The sorted sequence is cut into intervals, and intervals are joined recursively: pairs whose bounding
boxes are provably too far apart are skipped with all they hold, first between tables of intervals in
Spark, then inside the tasks that compare two intervals. Every pair that is left is compared exactly.

Equal vectors are one class and are compared once. Only counts of links and the edges that hold a
group together leave a task, never all pairs. Where a group has no structure to prune by, the work
still grows with the square of its distinct vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from trendweave.llm.batches import stored
from trendweave.llm.components import connected_components

BLOCK_BITS = 12  # an interval has at most 4096 vectors
FAN_BITS = 4     # and a larger one 16 smaller ones
LEAF = 512


def unit_rows(column: pa.Array) -> np.ndarray:
    """The vectors, scaled to length 1 in double precision, as rows; shorter ones end in zeros."""
    width = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), max(width, default=0)))
    rows[np.arange(rows.shape[1]) < width[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, most_axes: int, sample_rows: int) -> np.ndarray:
    """Leading principal axes as columns, fitted on ``sample_rows`` rows in hash order.

    They only decide how much a join can skip, not what it finds.
    """
    sample = vectors.orderBy(F.xxhash64("class")).limit(sample_rows).select("vector").toArrow().column(0).combine_chunks()
    rows = unit_rows(sample)
    if not len(rows):
        return np.zeros((0, 0))
    _, axes = np.linalg.eigh(np.cov(rows, rowvar=False).reshape(rows.shape[1], -1))
    return axes[:, ::-1][:, :most_axes]


def place_on_grid(classes: DataFrame, axes: np.ndarray, reach: float) -> DataFrame:
    """Add ``place`` (coordinates on the axes, then the length of the rest) and the numbers ``at`` and ``block``.

    Places are never further apart than their vectors.
    """
    kind = classes.schema["vector"].dataType.simpleString()

    def project(batches):
        for batch in batches:
            rows = unit_rows(batch.column("vector"))
            known = min(rows.shape[1], len(axes))
            place = rows[:, :known] @ axes[:known]
            rest = np.sqrt(np.maximum(0, 1 - (place ** 2).sum(axis=1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(np.column_stack([place, rest])), pa.list_(pa.float64()))],
                                             [*batch.schema.names, "place"])

    group = classes.schema["team"].dataType.simpleString()
    placed = classes.mapInArrow(project, f"class long, team {group}, vector {kind}, size long, place array<double>")
    order = ["team", F.size("vector"), F.transform("place", lambda x: F.floor(x / reach)), "class"]
    # The number holds the partition in its upper bits and the row within it in the lower 33.
    ranked = stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "grid-order")
    within = F.shiftright(F.col("at").bitwiseAND((1 << 33) - 1), BLOCK_BITS)
    most = (ranked.agg(F.max(within)).first()[0] or 0) + 1
    return ranked.withColumn("block", F.shiftright("at", 33) * most + within)


def near_intervals(placed: DataFrame, axes: int, reach: float) -> DataFrame:
    """Pairs (a, b) of blocks, a <= b, that may hold similar vectors."""
    key = F.struct("team", F.size("vector"))
    corner = lambda pick, column: F.array(*[pick(F.col(column)[k]) for k in range(axes + 1)])
    blocks = stored(placed.groupBy("block").agg(F.min(key).alias("first"), F.max(key).alias("last"),
                                                corner(F.min, "place").alias("low"), corner(F.max, "place").alias("high")), "intervals")
    last = blocks.agg(F.max("block")).first()[0] or 0
    pairs = placed.sparkSession.createDataFrame([(0, 0)], "a long, b long")
    for level in reversed(range(max(1, math.ceil(last.bit_length() / FAN_BITS)))):
        nodes = blocks.groupBy(F.shiftright("block", level * FAN_BITS).alias("node")).agg(
            F.min("first").alias("first"), F.max("last").alias("last"), corner(F.min, "low").alias("low"), corner(F.max, "high").alias("high"))
        side = lambda name: nodes.select(F.shiftright("node", FAN_BITS).alias(name), *[F.col(c).alias(f"{name}_{c}") for c in nodes.columns])
        gaps = [F.greatest(F.lit(0.0), F.col("a_low")[k] - F.col("b_high")[k], F.col("b_low")[k] - F.col("a_high")[k]) for k in range(axes + 1)]
        near = ((F.col("a_node") <= F.col("b_node")) & (F.col("a_first") <= F.col("b_last")) & (F.col("b_first") <= F.col("a_last"))
                & (sum(g * g for g in gaps) <= reach * reach))
        pairs = pairs.join(side("a"), "a").join(side("b"), "b").where(near).select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
    return stored(pairs, "interval-pairs")


class IntervalJoin:
    """Links between two sorted intervals, or within one: copies linked to each row, and its group's first row."""

    def __init__(self, rows: np.ndarray, place: np.ndarray, team: np.ndarray, size: np.ndarray, threshold: float, reach: float) -> None:
        self.rows, self.place, self.team, self.size = rows, place, team, size
        self.threshold, self.reach = threshold, reach
        self.copies, self.root = np.zeros(len(rows), np.int64), np.arange(len(rows))

    def join(self, a: slice, b: slice) -> None:
        """Compare the rows in ``a`` with those in ``b``; both are the same slice or do not overlap."""
        if a.start == a.stop or b.start == b.stop or self.team[a.stop - 1] < self.team[b.start] or self.team[b.stop - 1] < self.team[a.start]:
            return
        one, other = self.place[a], self.place[b]
        gap = np.maximum(0, np.maximum(one.min(axis=0) - other.max(axis=0), other.min(axis=0) - one.max(axis=0)))
        if gap @ gap > self.reach ** 2:
            return
        if max(a.stop - a.start, b.stop - b.start) <= LEAF:
            self._compare(a, b)
            return
        halves = lambda s: (slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop))
        if a == b:
            low, high = halves(a)
            self.join(low, low)
            self.join(low, high)
            self.join(high, high)
        elif a.stop - a.start >= b.stop - b.start:
            for half in halves(a):
                self.join(half, b)
        else:
            for half in halves(b):
                self.join(a, half)

    def _compare(self, a: slice, b: slice) -> None:
        linked = self.rows[a] @ self.rows[b].T >= self.threshold
        linked &= self.team[a][:, None] == self.team[b]
        if a == b:
            np.fill_diagonal(linked, False)
        else:
            self.copies[b] += self.size[a] @ linked
        self.copies[a] += linked @ self.size[b]
        one, other = np.nonzero(linked)
        self._unite(one + a.start, other + b.start)

    def _unite(self, one: np.ndarray, other: np.ndarray) -> None:
        root = self.root
        while True:
            low, high = np.minimum(root[one], root[other]), np.maximum(root[one], root[other])
            apart = low < high
            if not apart.any():
                return
            one, other = one[apart], other[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root[root] != root).any():
                root[:] = root[root]


def similar_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    group_col: str = "label", axes: int = 8, sample_rows: int = 4000) -> DataFrame:
    """One row per vector with its links to vectors of the same group.

    Columns: the id, n_links (other vectors with a cosine of ``threshold`` or more), component_id
    (smallest id that links connect, its own included), kept (the id is its component's). Vectors
    link with nothing when the vector or the group is null, when it is empty or zero, or when it
    holds null, NaN or infinite components; vectors of different lengths never link. Rows that repeat
    an id are separate vectors. ``axes`` and ``sample_rows`` (for fitting the axes) affect speed only.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    reach = math.sqrt(2 - 2 * threshold) + 1e-6
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = F.coalesce(F.col("team").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(group_col).alias("team"), F.col(vector_col).alias("vector"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()).withColumn("usable", usable), "vectors")

    # Copies meet within their input partition first, so that no task gets all copies of one vector.
    local = stored(rows.where("usable").groupBy(F.shiftright("row", 33).alias("part"), "team", "vector").agg(
        F.min("row").alias("row"), F.count(F.lit(1)).alias("size"), F.min("id").alias("low"), F.collect_list(F.struct("id")).alias("ids")), "local-vectors")
    classes = stored(local.groupBy("team", "vector").agg(F.min("row").alias("class"), F.sum("size").alias("size"), F.min("low").alias("low")), "vector-classes")

    found = principal_axes(classes, axes, sample_rows)
    placed = place_on_grid(classes.select("class", "team", "vector", "size"), found, reach)
    pairs = near_intervals(placed, found.shape[1], reach)
    links = stored(_compare(placed, pairs, threshold, reach), "vector-links")

    groups = connected_components(links.select(F.col("class").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("class").agg(F.sum("copies").alias("copies"))
    whole = (classes.join(linked, "class", "left").join(groups.withColumnRenamed("node", "class"), "class", "left")
             .withColumn("component", F.coalesce("component", "class")))
    smallest = whole.groupBy("component").agg(F.min("low").alias("component_id"))
    whole = whole.join(smallest, "component").select(
        "team", "vector", "component_id", (F.coalesce("copies", F.lit(0)) + F.col("size") - 1).alias("n_links"))
    joined = local.join(whole, ["team", "vector"]).select(F.explode("ids.id").alias("id"), "n_links", "component_id")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _compare(placed: DataFrame, pairs: DataFrame, threshold: float, reach: float) -> DataFrame:
    """(class, copies, root): links of each class within one pair of intervals."""
    members = pairs.withColumn("block", F.explode(F.array_distinct(F.array("a", "b")))).join(placed, "block")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("at").combine_chunks()
        column = lambda name: table.column(name).combine_chunks()
        code = column("team").dictionary_encode().indices.to_numpy()
        width = pc.list_value_length(column("vector")).to_numpy()
        team = np.cumsum(np.r_[False, (code[1:] != code[:-1]) | (width[1:] != width[:-1])])
        place = column("place").flatten().to_numpy().reshape(len(table), -1)
        join = IntervalJoin(unit_rows(column("vector")), place, team, column("size").to_numpy(), threshold, reach)
        block = column("block").to_numpy()
        cut = int(np.searchsorted(block, block[0], side="right"))
        if column("a")[0] == column("b")[0]:
            join.join(slice(0, cut), slice(0, cut))
        else:
            join.join(slice(0, cut), slice(cut, len(table)))
        some, name = np.flatnonzero(join.copies), column("class").to_numpy()
        return pa.table({"class": name[some], "copies": join.copies[some], "root": name[join.root[some]]})

    return members.groupBy("a", "b").applyInArrow(compare, "class long, copies long, root long")


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all embeddings that carry the same label."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
