"""Pack tokenised documents into training sequences by shortest-pack-first over the length histogram.

Documents are cut into pieces that fill a sequence and one remainder each. Only the histogram of
piece lengths, which has as many rows as a sequence has tokens, goes to the driver. There, lengths
are placed longest first into the pack with the most room, and each step places all pieces of a
length that fit packs of one pattern at once. The patterns then say for every length which ranks go
to which sequences, and pieces find theirs by their rank among the pieces of their length.
"""

from __future__ import annotations

import heapq
import json
import os
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trendweave.llm.batches import give_back_memory, stored, text_bytes, to_batches

RANK_GROUPS = 64


SPECIAL = "<|"  # begins the special tokens, which are recognised in lower case only


def _as_bytes(ids: list[int]) -> bytes:
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    Made for byte-pair tokenizers that lower-case texts, split them by a pattern and never join text
    across white space. Words of printable ASCII and accented Latin letters are split here and only
    their new pieces go through the byte-pair model, which is several times faster than the whole
    tokenizer; it encodes all other words. Ids are little-endian unsigned 32-bit numbers.
    """

    def __init__(self, definition: str, most_words: int = 600_000) -> None:
        import regex
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.most_words = Tokenizer.from_str(definition), most_words
        self.model = self.tokenizer.model
        self.split = regex.compile(json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        plain = [chr(c) for c in (*range(0x21, 0x7F), *range(0xC0, 0x100))]
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes = str.maketrans({c: to_bytes.pre_tokenize_str(c)[0][0] for c in plain})
        self.plain = regex.compile(r"[\x21-\x7E\xC0-\xFF]+").fullmatch
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.pieces[piece] = _as_bytes([t.id for t in self.model.tokenize(piece.translate(self.bytes))])
        return ids

    def _word(self, word: str) -> bytes:
        if (word.isascii() and word.isprintable() or self.plain(word)) and SPECIAL not in word:
            return b"".join(map(self._piece, self.split(word.lower())))
        return _as_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: bytes) -> bytes:
        """The ids of a text in UTF-8."""
        words, known = (text if SPECIAL.encode() in text else text.lower()).split(), self.words
        for word in set(words):
            if word not in known:
                known[word] = self._word(word.decode())
        ids = b"".join(map(known.__getitem__, words))
        for held in (known, self.pieces):
            if len(held) > self.most_words:
                held.clear()
        return ids


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str, table_bytes: int) -> WordTokenizer:
    """One tokenizer per Python process, so that the tasks it runs share the words already seen."""
    return WordTokenizer(definition, table_bytes // 320)  # a word takes about 160 bytes in each of two tables


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text", table_bytes: int = 192 << 20) -> DataFrame:
    """Cut every document's tokens, with ``end_id`` last, into pieces of at most ``capacity``.

    Columns: the id, start (tokens of the document before the piece), length, ids (little-endian
    unsigned 32-bit numbers), doc_tokens. A null text is an empty one: its only token is the end.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = _as_bytes([end_id])
    id_type = docs.schema[id_col].dataType
    schema = pa.schema([("id", to_arrow_type(id_type)), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(definition, table_bytes)

        def rows():
            for batch in batches:
                for key, text in zip(*batch.columns):
                    ids = tokenizer.encode(text.as_py()) + end
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start:start + 4 * capacity]
                        yield key.as_py(), start // 4, len(piece) // 4, piece, len(ids) // 4
                # A batch can take 64 MB: let it go before the next one comes.
                batch = key = text = None
                give_back_memory()

        yield from to_batches(rows(), schema, max_bytes=4 << 20)

    return docs.select(F.col(id_col).alias("id"), text_bytes(text_col)).mapInArrow(
        cut, f"id {id_type.simpleString()}, start long, length long, ids binary, doc_tokens long").withColumnRenamed("id", id_col)


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """(number of sequences, lengths in each) for ``histogram``, which maps a length to its count."""
    packs: list[tuple[int, int, int, list[int]]] = []  # (-room, age, sequences, lengths), most room first
    full: list[tuple[int, list[int]]] = []
    made = 0
    for length in sorted(histogram, reverse=True):
        waiting = histogram[length]
        while waiting:
            if packs and -packs[0][0] >= length:
                room, age, count, pattern = heapq.heappop(packs)
                if count > waiting:
                    heapq.heappush(packs, (room, age, count - waiting, pattern))
            else:
                room, count, pattern = -capacity, waiting, []
            used, made = min(count, waiting), made + 1
            waiting -= used
            if room + length:
                heapq.heappush(packs, (room + length, made, used, [*pattern, length]))
            else:
                full.append((used, [*pattern, length]))
    return full + [(count, pattern) for _, _, count, pattern in packs]


def pack(pieces: DataFrame, capacity: int = 2048, order_by: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Add sequence_id and offset to every piece; other columns stay.

    ``pieces`` has a column ``length`` from 1 to ``capacity``. Pieces of a sequence follow each
    other without gaps from offset 0. An empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.withColumn("_group", F.pmod(F.xxhash64(*order_by), F.lit(RANK_GROUPS))), "pieces")
    counts = pieces.groupBy("length", "_group").count().orderBy("length", "_group").collect()
    histogram: dict[int, int] = {}
    firsts = []
    for length, group, count in counts:
        firsts.append((length, group, histogram.get(length, 0)))
        histogram[length] = histogram.get(length, 0) + count
    slots, taken, sequence = [], dict.fromkeys(histogram, 0), 0
    for count, pattern in packing_patterns(histogram, capacity):
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], taken[length] + count, sequence - taken[length], offset))
            taken[length] += count
            offset += length
        sequence += count
    # Both tables are bounded by the capacity, however many pieces there are.
    first = spark.createDataFrame(firsts, "length long, _group long, _first long")
    slot = spark.createDataFrame(slots, "length long, _from long, _to long, _shift long, offset long")
    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order_by)) - 1 + F.col("_first")
    ranked = pieces.join(F.broadcast(first), ["length", "_group"]).withColumn("_rank", rank)
    placed = ranked.join(F.broadcast(slot), "length").where("_rank >= _from and _rank < _to")
    return placed.withColumn("sequence_id", F.col("_rank") + F.col("_shift")).select(
        *[c for c in pieces.columns if c != "_group"], "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, with_ids: bool = True, table_bytes: int = 192 << 20) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with its ids' CRC-32.

    ``with_ids`` adds the ids themselves. ``tokenizer_file`` defaults to word_bpe_49k.json in the
    folder that TOKENIZER_DIR names. Fewer ``table_bytes`` save memory in every Python worker and cost time.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer_file, table_bytes=table_bytes).withColumn("ids_crc32", F.crc32("ids"))
    ids = ["ids"] if with_ids else []
    return pack(pieces if with_ids else pieces.drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *ids)


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents of the corpus."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), with_ids=False)
