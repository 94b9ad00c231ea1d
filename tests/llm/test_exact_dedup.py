import hashlib
import random

from trendweave.llm.exact_dedup import equal_contents, exact_duplicates, without_copies


def expected(rows):
    groups = {}
    for key, text, *_ in rows:
        norm = (text or "").encode().lower()
        groups.setdefault(norm, []).append(key)
    out = []
    for norm, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        stays = [True] + [False] * (len(ids) - 1)
        for key, kept in zip(sorted(ids, key=lambda i: (i is not None, i), reverse=True), stays):
            out.append((key, keep, len(ids), kept, hashlib.sha256(norm).hexdigest()))
    return sorted(out, key=str)


def test_groups_match_a_plain_grouping(documents):
    random.seed(4)
    rows = [(k, random.choice(["Same Text", "same text", "SÄME text", "", None, "x" * 300_000, f"own {k}"]), "a") for k in range(300)]
    rows += [(5, "same text", "a"), (5, "same text", "a"), (None, "same text", "b"), (None, "only without id", "b")]
    for partitions in (1, 7):
        found = exact_duplicates(documents(rows).repartition(partitions), budget=1 << 20)
        assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows)


def test_small_memory_spills_again_and_again():
    texts = [f"text {k % 400}".encode() * 20 for k in range(2000)]
    records = [(hashlib.sha256(t).digest(), t, [k]) for k, t in enumerate(texts)]
    found = {c: sorted(m) for _, c, m in equal_contents(iter(records), budget=4000)}
    assert found == {t: [k for k, other in enumerate(texts) if other == t] for t in set(texts)}


def test_kept_rows_keep_their_columns(documents):
    docs = documents(["One", "one", "two", None, "", "two"]).union(documents([(5, "two", "a")]))
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "one"), (4, ""), (5, "two")]


def test_empty_table(documents):
    assert exact_duplicates(documents([])).count() == 0
