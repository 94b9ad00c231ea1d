"""Exact duplicates by Grace hash partitioning with full comparison of the texts.

Every input partition first merges its own copies, so a text that fills a third of the corpus
reaches the shuffle once per partition, not once per document. The shuffle on the text's digest is
the first level of partitioning; inside a task, records that outgrow the memory budget go to spill
files by further bits of the digest, again and again, until a bucket fits an open-addressing table
that compares whole texts.
"""

from __future__ import annotations

import hashlib
import pickle
import string
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trendweave.llm.batches import give_back_memory, stored, text_bytes, to_batches

FAN_OUT_BITS = 4
DIGEST_BITS = 256


class ContentTable:
    """Open-addressing hash table from whole texts to lists, with linear probing."""

    def __init__(self) -> None:
        self.slots: list[int] = [-1] * 1024
        self.entries: list[tuple[bytes, bytes, list]] = []

    def _slot(self, digest: bytes, content: bytes) -> int:
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[-8:], "little") & mask
        while (held := self.slots[at]) >= 0 and self.entries[held][1] != content:
            at = (at + 1) & mask
        return at

    def add(self, digest: bytes, content: bytes, members: list) -> int:
        """Append ``members`` to the text's list; return the bytes by which the table grew."""
        at = self._slot(digest, content)
        if self.slots[at] >= 0:
            self.entries[self.slots[at]][2].extend(members)
            return 64 * len(members)
        self.slots[at] = len(self.entries)
        self.entries.append((digest, content, members))
        if 2 * len(self.entries) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for k, (d, c, _) in enumerate(self.entries):
                self.slots[self._slot(d, c)] = k
        return len(content) + 200 + 64 * len(members)


def equal_contents(records: Iterable[tuple[bytes, bytes, list]], budget: int, level: int = 0) -> Iterator[tuple[bytes, bytes, list]]:
    """Merge (digest, content, members) records of equal content within about ``budget`` bytes of memory.

    Spill files are unnamed and private to the task: they vanish with it, and a repeated task
    writes its own.
    """
    table, used, records = ContentTable(), 0, iter(records)
    last = (level + 1) * FAN_OUT_BITS >= DIGEST_BITS
    for record in records:
        used += table.add(*record)
        if used > budget and len(table.entries) > 1 and not last:
            break
    else:
        yield from table.entries
        return
    spills = [tempfile.TemporaryFile() for _ in range(1 << FAN_OUT_BITS)]
    shift = DIGEST_BITS - (level + 1) * FAN_OUT_BITS
    held, table = table.entries, None
    for source in (held, records):
        for record in source:
            bucket = int.from_bytes(record[0], "big") >> shift & (len(spills) - 1)
            pickle.dump(record, spills[bucket], protocol=5)
    held.clear()
    for spill in spills:
        with spill:
            spill.seek(0)
            yield from equal_contents(_unpickled(spill), budget, level + 1)


def _unpickled(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", budget: int = 128 << 20) -> DataFrame:
    """One row per document with the copy that stays of its group of equal texts.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. The row
    with the largest id stays (null ids are smallest; of rows that repeat the id too, one stays).
    Columns: the id, keep_id, group_size, kept, text_sha256 (of the normalised text). ``budget``
    bounds a task's memory for texts in bytes; an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType
    arrow_id = to_arrow_type(id_type)
    local_schema = pa.schema([("digest", pa.binary()), ("content", pa.binary()), ("ids", pa.list_(arrow_id))])
    group_schema = pa.schema([("part", pa.int64()), ("keep_id", arrow_id), ("group_size", pa.int64()),
                              ("stays", pa.bool_()), ("text_sha256", pa.string())])
    order = lambda v: (v is not None, v)

    def merge_local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records():
            for batch in batches:
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    content = text.as_py().lower()
                    yield hashlib.sha256(content).digest(), content, [key]

        rows = ((d, c, sorted(ids, key=order)) for d, c, ids in equal_contents(records(), budget))
        yield from to_batches(rows, local_schema)
        give_back_memory()

    def merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records():
            for batch in batches:
                part, digest, content, size, top = (batch.column(k) for k in range(5))
                for k in range(batch.num_rows):
                    yield digest[k].as_py(), content[k].as_py(), [(top[k].as_py(), part[k].as_py(), size[k].as_py())]

        def rows():
            for digest, _, parts in equal_contents(records(), budget):
                keep_id, winner, _ = max(parts, key=lambda p: (order(p[0]), -p[1]))
                size = sum(p[2] for p in parts)
                for _, part, _ in parts:
                    yield part, keep_id, size, part == winner, digest.hex()

        yield from to_batches(rows(), group_schema)
        give_back_memory()

    id_name = id_type.simpleString()
    local = docs.select(F.col(id_col), text_bytes(text_col)).mapInArrow(
        merge_local, f"digest binary, content binary, ids array<{id_name}>")
    local = stored(local.withColumn("part", F.monotonically_increasing_id()), "local-copies")
    groups = (local.select("part", "digest", "content", F.size("ids").cast("long"), F.element_at("ids", -1))
              .repartition("digest")
              .mapInArrow(merge_groups, f"part long, keep_id {id_name}, group_size long, stays boolean, text_sha256 string"))
    return (local.select("part", F.size("ids").alias("n"), F.posexplode("ids").alias("at", "id"))
            .join(groups, "part")
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    (F.col("stays") & (F.col("at") == F.col("n") - 1)).alias("kept"), "text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when exact duplicates go, with all their columns."""
    key = lambda digest: F.sha2(F.concat_ws(":", digest, F.col(id_col).cast("string")), 256).alias("_row_key")
    lowered = F.translate(F.coalesce(text_col, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(key(F.col("text_sha256")))
    keyed = docs.withColumn("_row_key", key(F.sha2(lowered, 256)))
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group every document of the corpus with its exact copies and mark the one to keep."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
