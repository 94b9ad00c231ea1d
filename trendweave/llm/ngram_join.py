"""Join documents whose word n-grams are similar, by MinHash banding.

Documents whose signatures agree in a band are candidates; the numbers of bands and rows follow from
the recall wanted at the threshold. Documents with the same n-grams are one class and are compared
once. Candidates that hang together are compared on their full n-gram sets, block against block, so
a large group is spread over many tasks; only counts of links and the edges that hold a group
together leave a task, never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from trendweave.llm.batches import give_back_memory, stored, stored_for_now, text_bytes, to_batches, with_row_key
from trendweave.llm.components import connected_components

BLOCK = 512
BLOCK_BYTES = 8 << 20
COLUMNS = 4096


def choose_bands(threshold: float, recall: float, most_hashes: int = 160) -> tuple[int, int]:
    """(bands, rows): the most rows whose bands find a pair at ``threshold`` with chance ``recall``.

    Raises a ValueError if that takes more than ``most_hashes`` hashes.
    """
    found = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-threshold ** rows)) if threshold < 1 else 1
        if bands * rows > most_hashes:
            break
        found = bands, rows
    if found is None:
        raise ValueError(f"a recall of {recall} at a similarity of {threshold} takes more than {most_hashes} hashes")
    return found


def ngram_codes(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct 64-bit codes of the word n-grams, lower-cased in A-Z.

    A text of fewer than ``n`` words has one n-gram, of all its words; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    grams = np.zeros(max(1, len(words) - n + 1), np.uint64)
    for k in range(min(n, len(words))):
        grams = (grams ^ codes[k:k + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
    return np.unique(grams)


def band_keys(grams: np.ndarray, bands: int, rows: int, seed: int = 11) -> np.ndarray:
    """MinHash signature of a set, folded to one key per band."""
    random = np.random.default_rng(seed)
    factors = random.integers(0, 2 ** 63, (bands * rows, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    lowest = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 512):
        np.minimum(lowest, (factors * grams[at:at + 512]).min(axis=1), out=lowest)
    mixed = (lowest ^ (lowest >> np.uint64(29))).reshape(bands, rows) * factors[:rows, 0]
    return mixed.sum(axis=1, dtype=np.uint64).view(np.int64)


def link_block(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, sizes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare the sets marked ``first`` with those marked ``second``.

    Returns for each set the copies (``sizes``) it links to, and the smallest index it hangs together with.
    """
    lengths = np.array([len(s) for s in sets])
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), lengths)
    shared = often[column] > 1
    renumbered = np.cumsum(often > 1) - 1
    column, owner = renumbered[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, (at, at + COLUMNS))
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owner[low:high], column[low:high] - at] = 1
        common += held @ held.T
    linked = common >= threshold * (lengths[:, None] + lengths - common) - 1e-3
    np.fill_diagonal(linked, False)
    linked &= np.outer(first, second) | np.outer(second, first)
    copies = linked @ sizes
    root, before = np.arange(len(sets)), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(linked, root, len(sets)).min(axis=1))
        root = root[root]
    return copies, root


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, threshold: float = 0.8,
                      recall: float = 0.999) -> DataFrame:
    """One row per document with the group of documents it is linked to.

    Columns: the id, class_id (smallest id with the same n-grams), class_size, group_id (smallest id
    of all documents that links connect), n_links (other documents with a Jaccard similarity of
    ``threshold`` or more, equal ones included). Documents without words, null texts too, stand
    alone. Rows that repeat an id are separate documents.
    """
    bands, rows = choose_bands(threshold, recall)
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = pa.schema([("set_key", pa.binary()), ("keys", pa.list_(pa.int64())), ("grams", pa.binary())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def signed(text: bytes) -> tuple:
            grams = ngram_codes(text, n)
            if not len(grams):
                return None, [], b""
            return hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), band_keys(grams, bands, rows).tolist(), grams.astype("<u8").tobytes()

        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                made = next(to_batches((signed(t.as_py()) for t in part.column(1)), schema, max_rows=1024, max_bytes=1 << 62))
                yield pa.RecordBatch.from_arrays([part.column(0), *made.columns], ["id", *schema.names])
                del part, made
            del batch
            give_back_memory()

    signed = docs.select(F.col(id_col).alias("id"), text_bytes(text_col)).mapInArrow(
        sign, f"id {id_type}, set_key binary, keys array<long>, grams binary")
    # The n-grams take more room than the texts and are only needed until the links are known.
    signed = signed.withColumns({"row": F.monotonically_increasing_id(), "gram_bytes": F.length("grams")})
    with stored_for_now(signed, "signatures") as signed:
        rows_of_sets = stored(signed.select("id", "set_key"), "rows-of-sets")
        classes = stored(signed.where("set_key is not null").groupBy("set_key").agg(
            F.min("row").alias("row"), F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size")), "classes")
        keys = signed.join(classes.select("row"), "row").select("row", F.posexplode("keys").alias("band", "key"))
        buckets = keys.groupBy("band", "key").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        candidates = connected_components(keys.join(buckets, ["band", "key"]).select(F.col("row").alias("a"), F.col("first").alias("b")))
        links = stored(_compare(candidates, signed, classes, threshold), "links")

    groups = connected_components(links.select(F.col("row").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("row").agg(F.sum("copies").alias("copies"))
    grouped = (classes.join(linked, "row", "left").join(groups.withColumnRenamed("node", "row"), "row", "left")
               .withColumn("component", F.coalesce("component", "row")))
    smallest = grouped.groupBy("component").agg(F.min("class_id").alias("group_id"))
    grouped = grouped.join(smallest, "component").drop("row", "component")
    return rows_of_sets.join(grouped, "set_key", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("group_id", "id").alias("group_id"),
        (F.coalesce("copies", F.lit(0)) + F.coalesce("class_size", F.lit(1)) - 1).cast("long").alias("n_links"))


def _compare(candidates: DataFrame, signed: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """(row, copies, root): links of each class within one pair of blocks of its candidate group."""
    candidates = candidates.withColumnRenamed("node", "row")
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("gram_bytes") / BLOCK_BYTES)).cast("int")
    # The n-grams are by far the widest column: every class gets its place first, then they join once.
    sizes = candidates.join(signed.select("row", "gram_bytes"), "row").groupBy("component").agg(blocks.alias("blocks"))
    placed = (candidates.join(sizes, "component").join(classes.select("row", "class_size"), "row")
              .withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")))
    members = signed.select("row", "grams").join(candidates.select("row"), "row", "left_semi").join(placed, "row")
    paired = (members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "row", "class_size", "grams")
              .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "row"))
    schema = pa.schema([("row", pa.int64()), ("copies", pa.int64()), ("root", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            every = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
            for (_, low, high), group in groupby(every, key=lambda r: r[:3]):
                *_, block, row, size, grams = zip(*group)
                if len(row) > 1:
                    block = np.array(block)
                    copies, root = link_block([np.frombuffer(g, "<u8") for g in grams], block == low, block == high, np.array(size), threshold)
                    yield from ((row[k], int(copies[k]), row[root[k]]) for k in np.flatnonzero(copies))

        yield from to_batches(found(), schema)
        give_back_memory()

    return paired.mapInArrow(compare, "row long, copies long, root long")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group one row with the smallest id stays.

    Rows are told apart by id and text, so repeated or null ids keep nothing alive that has a copy.
    """
    keyed, key = with_row_key(docs, id_col, text_col)
    similar = similar_documents(keyed, key, text_col)
    kept = similar.where(F.col(key) == F.col("group_id")).select(key)
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def document_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all documents of the corpus."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
