import re

from pyspark.sql import functions as F

from trendweave.llm.secret_ownership import find_secrets

# All credentials here are made up for the tests.
KEY = "AKIA" + "Z9" * 8
OPAQUE = "xY7kQ2mN9pR4sT1vW8zB3c"
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def labelled(text):
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(spans)


def find(docs):
    return find_secrets(docs, F.col("source"), F.concat_ws("/", "source", "lang")).collect()


def test_spans_match_a_plain_search(documents):
    texts = [f"é😀 token=short: abcdefghij Token = '{KEY}' {KEY}", "api_key:secret=0123456789 passwd=1234567", "f" * 31 + " " + "0" * 33, None, "",
             "SECRET:" + "ab" * 40 + "\npassword=\"q.w+e/r=t-y\"", "AKIAAKIA AKIA123 " + KEY * 3, "token=abcdefgh " * 3000, "ſecret=abcdefghij"]
    for row in find(documents(texts)):
        assert [(s.start, s.kind_no, s.kind, s.end) for s in row.base] == labelled(texts[row.doc_id] or "")


def test_owners_tell_examples_from_live_secrets(documents):
    rows = [(1, f"see {KEY}", "a"), (2, f"see {KEY}", "b"), (3, f"use {OPAQUE} here", "a"), (3, f"use {OPAQUE} here", "a"),
            (4, "copy aB3dE6gH9jK2mN5pQ8sT1v", "a"), (5, "copy aB3dE6gH9jK2mN5pQ8sT1v", "b"), (6, "plain_but_very_long_identifier", "a")]
    found = {}
    for row in find(documents(rows)):
        found.setdefault(row.doc_id, []).append(([s.kind for s in row.found], row.n_live, row.n_examples))
    assert found == {1: [(["access"], 0, 1)], 2: [(["access"], 0, 1)], 3: [(["opaque"], 1, 0)] * 2, 4: [([], 0, 1)], 5: [([], 0, 1)], 6: [([], 0, 0)]}


def test_a_value_in_many_repositories_is_an_example(spark):
    rows = [(k, f"use {OPAQUE} here", "a", f"repo{k}") for k in range(4)] + [(k, f"use {OPAQUE[::-1]} here", "a", f"repo{k}") for k in range(4, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    assert {r.doc_id: (r.n_live, r.n_examples) for r in find(docs)} == {k: (0, 1) if k < 4 else (1, 0) for k in range(7)}


def test_a_text_with_very_many_secrets(documents):
    text = "é token=abcdefgh " * 100_000
    [row] = find_secrets(documents([text]), F.col("source"), F.col("lang")).select("base.start", "base.end").collect()
    assert list(zip(row.start, row.end)) == [(17 * k + 2, 17 * k + 16) for k in range(100_000)]


def test_empty_table(documents):
    assert find(documents([])) == []
