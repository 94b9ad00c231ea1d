"""Compress vectors to short codes: every part of a vector becomes the number of its nearest codebook entry.

Vectors are scaled to integers, so results do not depend on the order in which Spark adds them up.
The nearest entry is found by Orchard's search: every entry lists the others by distance; a search
walks the list of the best entry so far, moves to the list of any better one, looks at no entry twice
and stops where the list goes beyond twice the current distance.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from trendweave.llm.batches import stored

SEARCHED = 8192


class Codebook:
    """Entries (rows of integers) with their distance-sorted neighbour lists."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        gaps = ((entries[:, None] - entries) ** 2).sum(axis=2)
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) of each point; of equally near entries the first one."""
        count = np.arange(len(points))
        best = np.zeros(len(points), np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(axis=1)
        seen = np.zeros((len(points), len(self.entries)), bool)
        seen[:, 0] = True
        place = np.zeros(len(points), np.int64)
        active = count
        while len(active):
            active = active[place[active] < len(self.entries)]
            active = active[self.gaps[best[active], place[active]] <= 4 * distance[active]]
            entry = self.neighbours[best[active], place[active]]
            place[active] += 1
            fresh = ~seen[active, entry]
            rows, entry = active[fresh], entry[fresh]
            seen[rows, entry] = True
            reached = ((points[rows] - self.entries[entry]) ** 2).sum(axis=1)
            better = (reached < distance[rows]) | ((reached == distance[rows]) & (entry < best[rows]))
            rows = rows[better]
            best[rows], distance[rows], place[rows] = entry[better], reached[better], 0
        return best, distance


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, parts: int, scale: int) -> DataFrame:
    """(id, label, vector as integers floor(scale * x)) of the rows that can be coded.

    Vectors that are null or hold null, NaN or infinite components are dropped, and so are those of
    another length than the vector with the smallest id. Components too large for exact squared
    distances (beyond 16,000 at the standard settings) stand at that bound.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    valid = vectors.where(vector.isNotNull() & finite)
    first = valid.orderBy(F.col(id_col).asc_nulls_last()).select(F.size(vector)).first()
    width = first[0] if first else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    most = float(min(1 << 26, math.isqrt((1 << 58) // max(1, width // parts))))
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-most), F.least(F.lit(most), x.cast("double") * scale))).cast("int"))
    return valid.where(F.size(vector) == width).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole.alias("vector"))


def _parts(column: pa.Array, parts: int) -> Iterator[np.ndarray]:
    """The vectors' parts as arrays of (part, row, component), some thousand rows at a time."""
    for at in range(0, len(column), SEARCHED):
        some = column.slice(at, SEARCHED)
        yield some.flatten().to_numpy().astype(np.int64).reshape(len(some), parts, -1).swapaxes(0, 1)


def train_codebooks(whole: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks as an array of (part, entry, component), made from all rows of ``whole_vectors``.

    They start as the parts of the vectors with the smallest ids. Each round replaces an entry by the
    rounded-down mean of the parts nearest to it; an entry that is nearest to none stays. Fewer
    vectors than ``entries`` make smaller codebooks.
    """
    first = whole.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    if not first or not first[0][0]:
        return np.zeros((parts, min(1, len(first)), 0), np.int64)
    books = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    step = books.shape[2]

    def sums_by(books: np.ndarray):
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searches = [Codebook(book) for book in books]
            sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for cut in _parts(batch.column(0), parts):
                    for part, points in enumerate(cut):
                        entry, _ = searches[part].nearest(points)
                        np.add.at(sums[part], entry, points)
                        counts[part] += np.bincount(entry, minlength=len(counts[part]))
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": counts[part, entry], "sums": list(sums[part, entry])})
        return add_up

    for _ in range(rounds):
        partial = whole.select("vector").mapInArrow(sums_by(books), "part long, entry long, n long, sums array<long>")
        total = partial.groupBy("part", "entry").agg(
            F.sum("n"), *[F.sum(F.col("sums")[k].cast("decimal(38,0)")) for k in range(step)])
        books = books.copy()
        for part, entry, n, *sums in total.collect():  # one row per codebook entry
            books[part, entry] = [int(s) // n for s in sums]
    return books


def encode(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """(id, label, code, error): two hex digits per part, and the squared distance to the coded vector."""
    parts = len(books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Codebook(book) for book in books]
        for batch in batches:
            codes, errors = [], []
            for cut in _parts(batch.column(2), parts):
                found = [search.nearest(points) for search, points in zip(searches, cut)]
                codes += [row.tobytes().hex() for row in np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)]
                errors.append(sum(distance for _, distance in found))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.string()),
                                              pa.array(np.concatenate([np.zeros(0, np.int64), *errors]))], ["id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in whole.schema}
    return whole.mapInArrow(code, f"id {kinds['id']}, label {kinds['label']}, code string, error long")


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """The code of every vector, and the codebooks that turn codes back into vectors.

    Columns: the id, code, error (summed squared distance of the integer vectors), label_error (error
    summed over the label; null labels count as one). ``entries`` is at most 256. Rows that repeat an
    id are coded each. An empty table gives an empty result and empty codebooks.
    """
    whole = stored(whole_vectors(vectors, id_col, vector_col, label_col, parts, scale), "whole-vectors")
    books = train_codebooks(whole, parts, entries, rounds)
    coded = stored(encode(whole, books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
    return joined.select(F.col("id").alias(id_col), "code", "error", "label_error"), books


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings, with a digest of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.withColumn("codebooks_sha256", F.lit(digest))
