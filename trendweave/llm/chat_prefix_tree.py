"""Format conversations as prefix trees: turns that conversations share are emitted once.

Conversations sorted by their turns stand next to those they share a beginning with, so a task that
reads them in that order walks the tree depth first: it keeps the path to the current turn, and a
turn equal to the one on the path adds no tokens. Each sequence holds whole conversations; tokens
carry position ids as if their conversation stood alone and attend to their own turn and to the
intervals of its ancestors. A tree larger than a sequence goes on in the next one, which repeats the
open path, so a first turn shared by a third of all conversations needs no large task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trendweave.llm.batches import stored, to_batches

CLOSE = "</turn>\n"
TO_ESCAPE = re.compile(r"(?<!\\)(\\*)(</?turn|\Z)")
ESCAPED = re.compile(r"(?<!\\)(\\+)(</?turn|\Z)")


def escape(text: str) -> str:
    """Put a backslash before every turn marker in ``text``; double those already there and at the end."""
    return TO_ESCAPE.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return ESCAPED.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    head, _, body = formatted.partition("\n")
    return json.loads(head[6:-1]), unescape(body.removesuffix(CLOSE))


def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def tree_order(numbered: DataFrame) -> DataFrame:
    """(conv_id, place): conversations that share their first turns, however many, get neighbouring places.

    ``numbered`` has conv_id, turn_no, role and text. A conversation is compared by one short code per
    turn. Rows without conv_id get no place.
    """
    codes = F.array_sort(F.collect_list(F.struct("turn_no", F.xxhash64("role", "text").alias("code"))))
    paths = numbered.where("conv_id is not null").groupBy("conv_id").agg(F.transform(codes, lambda t: t["code"]).alias("path"))
    in_order = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return stored(in_order.select("conv_id", F.monotonically_increasing_id().alias("place")), "tree-order")


def prefix_trees(turns: DataFrame, tokenizer_file: str | None = None, sequence_tokens: int = 65_536) -> DataFrame:
    """Sequences of token ids for ``turns`` (conv_id, turn, role, text), one row per turn.

    Rows of a sequence in order of ``row``: conv_id, turn_no (from 1), start and length (the turn's
    tokens in the sequence), position (id of its first token; the rest follow), attends (intervals
    of its ancestors, neighbours merged), loss_start and loss_end (tokens an assistant's text takes
    within the turn), input_ids (null where an earlier row has emitted them). A sequence closes with
    the conversation that brings it to ``sequence_tokens``.

    Null roles and texts are empty; rows without conv_id form one conversation; equal turn numbers
    are ordered by role and text. The tokenizer must restore any text from its ids; it defaults to
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    definition = Path(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")
    conv_type = turns.schema["conv_id"].dataType
    conversation = Window.partitionBy("conv_id")
    texts = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = texts.withColumn("turn_no", F.row_number().over(conversation.orderBy("turn", "role", "text")))
    in_order = (numbered.join(tree_order(numbered), "conv_id", "left").repartitionByRange("place")
                .sortWithinPartitions("place", "turn_no").select("conv_id", "turn_no", "role", "text"))
    interval = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("sequence_id", pa.int64()), ("row", pa.int64()), ("conv_id", to_arrow_type(conv_type)), ("turn_no", pa.int32()),
                        ("start", pa.int64()), ("length", pa.int64()), ("position", pa.int64()), ("attends", pa.list_(interval)),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64()), ("input_ids", pa.list_(pa.int32()))])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        heads: dict[str, list[int]] = {}
        close = encode(CLOSE)

        def rows():
            sequence, row, used = TaskContext.get().partitionId() << 32, 0, 0
            open_path: list[tuple] = []  # digest, start, length, position, attends with itself, loss
            for batch in batches:
                for conv, turn_no, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                    if turn_no == 1 and used >= sequence_tokens:
                        sequence, row, used, open_path = sequence + 1, 0, 0, []
                    digest = hashlib.sha256(f"{json.dumps(role)}\n{text}".encode()).digest()
                    _, _, above, position, seen, _ = open_path[turn_no - 2] if turn_no > 1 else (None, 0, 0, 0, [], None)
                    ids = None
                    if len(open_path) < turn_no or open_path[turn_no - 1][0] != digest:
                        del open_path[turn_no - 1:]
                        if role not in heads:
                            heads[role] = encode(f"<turn {json.dumps(role)}>\n")
                        body = encode(escape(text))
                        ids = heads[role] + body + close
                        loss = (len(heads[role]), len(heads[role]) + len(body)) if role == "assistant" else (0, 0)
                        joined = seen and seen[-1][1] == used
                        whole = [*seen[:-1], (seen[-1][0], used + len(ids))] if joined else [*seen, (used, used + len(ids))]
                        open_path.append((digest, used, len(ids), position + above, whole, loss))
                        used += len(ids)
                    _, start, length, position, _, loss = open_path[turn_no - 1]
                    yield sequence, row, conv, turn_no, start, length, position, [{"start": a, "end": b} for a, b in seen], *loss, ids
                    row += 1

        yield from to_batches(rows(), schema)

    return in_order.mapInArrow(walk, (
        f"sequence_id long, row long, conv_id {conv_type.simpleString()}, turn_no int, start long, length long, position long, "
        "attends array<struct<start:long,end:long>>, loss_start long, loss_end long, input_ids array<int>"))


def read_conversations(trees: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Read every conversation back from the token ids of ``prefix_trees``.

    One row per conversation: n_turns, turns_sha256 (role, line end, text, line end of each turn),
    loss_chars and loss_sha256 (the text under the loss mask), formatted_chars, shared_turns (turns
    whose tokens an earlier conversation had brought into the sequence).
    """
    definition = Path(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")
    conv_type = trees.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(conv_type)), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("shared_turns", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        decode = lambda ids: tokenizer.decode(ids, skip_special_tokens=False)

        def rows():
            open_path: list[tuple] = []  # start, role, text, text under the mask, characters
            conversation = None
            for batch in batches:
                for conv, turn_no, start, loss_start, loss_end, ids in zip(*(column.to_pylist() for column in batch.columns)):
                    if turn_no == 1:
                        if conversation:
                            yield _summary(*conversation)
                        conversation = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                    if ids is not None:
                        del open_path[turn_no - 1:]
                        formatted = decode(ids)
                        open_path.append((start, *parse_turn(formatted), unescape(decode(ids[loss_start:loss_end])), len(formatted)))
                    at, role, text, learned, chars = open_path[turn_no - 1]
                    if at != start:
                        raise ValueError(f"turn {turn_no} of conversation {conv} starts at {start}, but its path is at {at}")
                    conversation[1] += 1
                    conversation[2].update(f"{role}\n{text}\n".encode())
                    conversation[3] += len(learned)
                    conversation[4].update(learned.encode())
                    conversation[5] += chars
                    conversation[6] += ids is None
            if conversation:
                yield _summary(*conversation)

        yield from to_batches(rows(), schema)

    ordered = trees.repartition("sequence_id").sortWithinPartitions("sequence_id", "row")
    return ordered.select("conv_id", "turn_no", "start", "loss_start", "loss_end", "input_ids").mapInArrow(read, (
        f"conv_id {conv_type.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, shared_turns long"))


def _summary(conv, turns, turns_hash, loss_chars, loss_hash, chars, shared) -> tuple:
    return conv, turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars, shared
