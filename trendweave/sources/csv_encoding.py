"""CSV folders whose files have different encodings.

Every file is read as bytes and decoded in the task that parses it, so nothing about the files passes
through the driver. A file is held in memory whole: the reader is meant for exports and reports, not
for single files of gigabytes.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Tried in this order; the last one accepts any bytes.
ENCODINGS = ("utf-8-sig", "cp1252", "latin-1")
ROWS = 4096


def decoded(content: bytes) -> str:
    """The text of a file in the first encoding that accepts all its bytes."""
    for encoding in ENCODINGS[:-1]:
        try:
            return content.decode(encoding)
        except UnicodeDecodeError:
            pass
    return content.decode(ENCODINGS[-1])


def parsed_rows(content: bytes, columns: list[str], null_text: str) -> Iterator[list[str | None]]:
    """The values of ``columns`` in each row of a CSV file, found by its header; absent ones are null."""
    csv.field_size_limit(2 ** 31 - 1)
    reader = csv.reader(io.StringIO(decoded(content), newline=""))
    names = next(reader, [])
    places = [names.index(c) if c in names else len(names) for c in columns]
    for row in reader:
        if row:
            yield [row[at] if at < len(row) and row[at] != null_text else None for at in places]


def scan_csv(spark: SparkSession, folder: str, schema: str | StructType, null_text: str = "NA", glob: str = "*.csv") -> DataFrame:
    """Read CSV files (header, doubled quotes, ``NA`` as null) in UTF-8, cp1252 or Latin-1.

    Columns are taken by name. Texts stay as written, with outer spaces and line breaks; values that
    do not fit their column's type are null.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = schema.fieldNames()
    text = pa.schema([(f"c{k}", pa.string()) for k in range(len(names))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = list(parsed_rows(content.as_py(), names, null_text))
                for at in range(0, len(rows), ROWS):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows[at:at + ROWS])], schema=text)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
             .load(folder).select("content"))
    rows = files.mapInArrow(parse, ", ".join(f"{name} string" for name in text.names))
    return rows.select(*[F.col(c).try_cast(field.dataType).alias(field.name) for c, field in zip(text.names, schema)])
