"""Fill in the middle: move the middle of a text behind its end, so that a model learns to insert text.

A text is a row of units: runs of letters A-Z in either case, and single other characters. Two ranks
drawn from the document's id cut it. An indexable skip list finds where they lie: each node knows its
width in units, code points and bytes, so a search adds up widths from the top lane down and looks at
single units only in the stretch of text where it ends.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trendweave.llm.batches import text_bytes

FAN_OUT = 16
STRETCH = 4096
READ = 256 * STRETCH
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


def _starts(text: bytes, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes from ``low`` to ``high`` begin a unit, and which a code point."""
    codes = np.frombuffer(text, np.uint8, high - low, low)
    points = codes & 0xC0 != 0x80
    letters = (codes | 0x20) - np.uint8(ord("a")) < 26
    inside = letters.copy()
    inside[1:] &= letters[:-1]
    inside[0] &= low > 0 and text[low - 1:low].isalpha()
    return points & ~inside, points


class UnitIndex:
    """Indexable skip list over the units of a text in UTF-8.

    A node of the lowest lane spans a stretch of the text, a node of an express lane ``FAN_OUT``
    nodes of the lane below it. A node's row holds its widths: units, code points, bytes.
    """

    def __init__(self, text: bytes) -> None:
        self.text = text
        lane = [np.zeros((0, 3), np.int64)]
        for low in range(0, len(text), READ):
            units, points = _starts(text, low, min(low + READ, len(text)))
            at = np.arange(0, len(units), STRETCH)
            lane.append(np.stack([np.add.reduceat(units, at, dtype=np.int64), np.add.reduceat(points, at, dtype=np.int64),
                                  np.diff(at, append=len(units))], axis=1))
        self.lanes = [np.concatenate(lane)]
        while len(self.lanes[-1]) > 1:
            self.lanes.append(np.add.reduceat(self.lanes[-1], np.arange(0, len(self.lanes[-1]), FAN_OUT)))
        self.units, self.points, _ = self.lanes[-1].sum(axis=0).tolist()

    def cut(self, rank: int) -> tuple[int, int]:
        """(code points, bytes) before the unit of this rank, or of the whole text behind its last unit."""
        if rank >= self.units:
            return self.points, len(self.text)
        units = points = size = node = 0
        for lane in reversed(self.lanes):
            node *= FAN_OUT
            while units + lane[node, 0] <= rank:
                units, points, size = units + lane[node, 0], points + lane[node, 1], size + lane[node, 2]
                node += 1
        begins, inner = _starts(self.text, int(size), min(int(size) + STRETCH, len(self.text)))
        at = np.flatnonzero(begins)[rank - units]
        return int(points + np.count_nonzero(inner[:at])), int(size + at)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document with its text rearranged.

    Columns: the id, n (units), form, prefix_chars, middle_chars (code points), output. The form is
    psm (prefix, suffix, middle, each behind its mark), spm (suffix first) or plain (the text as it
    is, widths null). Plain are the given share of documents, empty and null texts, and texts that
    hold a mark themselves. Cuts and form follow from ``seed`` and id alone, so rows that repeat an
    id are treated alike; a null id counts as an empty one. An empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def arrange(key: str, text: bytes) -> tuple:
        first, second, share, order = struct.unpack(">4I", hashlib.sha256(f"{seed}:{key}".encode()).digest()[:16])
        index = UnitIndex(text)
        n = index.units
        if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or share % 100 >= 100 - plain_percent:
            return n, "plain", None, None, text
        (low, begin), (high, end) = map(index.cut, sorted((first % (n + 1), second % (n + 1))))
        prefix, middle, suffix = PREFIX + text[:begin], MIDDLE + text[begin:end], SUFFIX + text[end:]
        if order % 100 < suffix_first_percent:
            return n, "spm", low, high - low, suffix + prefix + middle
        return n, "psm", low, high - low, prefix + suffix + middle

    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                made = zip(*(arrange(key.as_py(), text.as_py()) for key, text in zip(part.column(1), part.column(2))))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, made, types)],
                                                 ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    made = docs.select(F.col(id_col).alias("id"), key.alias("key"), text_bytes(text_col)).mapInArrow(
        rearrange, f"id {id_type}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return made.withColumn("output", F.col("output").cast("string")).withColumnRenamed("id", id_col)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    part = lambda k: F.get(F.split(output, "<[PSM]>"), F.lit(k))
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output))


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange all documents of the corpus; digests stand for the texts and for what reading them back gives."""
    made = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
