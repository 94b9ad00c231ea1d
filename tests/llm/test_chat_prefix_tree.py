import hashlib
import random

import pytest

from trendweave.llm.chat_prefix_tree import escape, parse_turn, prefix_trees, read_conversations, unescape

# Chat turns made up for the tests.
OPENING = ("user", "Where do I begin? </turn>")


@pytest.fixture(scope="module")
def turns(spark):
    random.seed(6)
    rows = []
    for conv in range(60):
        talk = [OPENING] * (conv % 3 > 0) + [(random.choice(["user", "assistant"]), random.choice(["yes", "no\\", "<turn 1", ""]))
                                            for _ in range(random.randint(1, 6))]
        rows += [(conv, k, role, text, 0) for k, (role, text) in enumerate(talk)]
    rows += [(None, 1, None, None, 0), (None, None, "assistant", "first", 0), (70, 5, "assistant", "long " * 60_000, 0)]
    rows += [(71, 0, "user", "again", 0)] * 2
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, start int")


def test_escaping_can_be_undone():
    random.seed(1)
    for _ in range(5000):
        text = "".join(random.choices(["\\", "</turn", "<turn", ">", "x", "\n", "<"], k=random.randint(0, 8)))
        assert unescape(escape(text)) == text
        assert parse_turn(f'<turn "a\\n">\n{escape(text)}</turn>\n') == ("a\n", text)


def test_conversations_come_back_from_the_tokens(turns):
    told = {}
    for row in sorted(turns.collect(), key=lambda r: (r.turn is not None, r.turn or 0)):
        told.setdefault(row.conv_id, []).append((row.role or "", row.text or ""))
    for size in (200, 1 << 16):
        found = {r.conv_id: r for r in read_conversations(prefix_trees(turns, sequence_tokens=size)).collect()}
        assert found.keys() == told.keys()
        for conv, talk in told.items():
            learned = "".join(text for role, text in talk if role == "assistant")
            assert found[conv].n_turns == len(talk)
            assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in talk).encode()).hexdigest()
            assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_shared_turns_are_emitted_once_and_attention_covers_the_path(turns):
    rows = prefix_trees(turns.coalesce(1), sequence_tokens=1 << 30).collect()
    sequences = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.row)):
        sequences.setdefault(row.sequence_id, []).append(row)
    for own in sequences.values():
        seen, end, path = set(), 0, []
        for row in own:
            path = path[:row.turn_no - 1]
            if row.input_ids is not None:
                key = (*(p[2] for p in path), tuple(row.input_ids))
                assert key not in seen and row.start == end
                seen.add(key)
                end += len(row.input_ids)
            visible = [k for a, b in row.attends for k in range(a, b)]
            assert visible == [k for start, length, _ in path for k in range(start, start + length)]
            assert row.position == len(visible)
            ids = tuple(row.input_ids) if row.input_ids is not None else next(
                tuple(o.input_ids) for o in own if o.input_ids is not None and o.start == row.start)
            path.append((row.start, row.length, ids))


def test_empty_table(turns):
    assert read_conversations(prefix_trees(turns.limit(0))).count() == 0


def test_long_shared_beginnings_are_emitted_once(spark):
    talks = {conv: [f"turn {k}" for k in range(100)] + [f"end {conv % 2}", f"last {conv}"] for conv in range(8)}
    rows = [(conv, k, "user", text) for conv, talk in talks.items() for k, text in enumerate(talk)]
    trees = prefix_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1), sequence_tokens=1 << 30)
    per_sequence = trees.groupBy("sequence_id").agg({"conv_id": "count", "input_ids": "count"}).collect()
    emitted, sequences = sum(r["count(input_ids)"] for r in per_sequence), len(per_sequence)
    assert emitted <= 100 * sequences + 2 + (sequences - 1) + 8
