import random

import pytest

from trendweave.llm.source_mixing import mix_sources, mixed_documents


def targets(sizes, weights=(1, 2, 3)):
    """Share the words by weight, again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        rest = total - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > 3 * sizes[s]]
        if not above:
            return fixed | share
        fixed |= {s: 3 * sizes[s] for s in above}


def test_targets_and_sample(documents):
    random.seed(2)
    rows = [(k, " ".join(["w"] * random.randint(0, 60)), random.choice(["a", "a", "a", "b", "ä", "c", None])) for k in range(3000)]
    rows += [(9000, "few words", "tiny"), (9001, None, "none"), (7, "repeated id", "a"), (7, "repeated id", "a")]
    docs = documents(rows)
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = targets(sizes)
    for source, target in want.items():
        own = [r for r in found if r.source == source]
        assert own[0].target == pytest.approx(target) and own[0].source_size == sizes[source]
        assert abs(sum(r.taken for r in own) - target) <= 60
        assert all(r.taken <= 3 * r.size for r in own)
    again = mix_sources(docs.repartition(9)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_one_source_is_taken_once_and_documents_keep_columns(documents):
    docs = documents(["one two", "three", None, ""])
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) == [0, 1]


def test_empty_table(documents):
    assert mix_sources(documents([])).count() == 0


def test_rows_that_repeat_an_id_are_taken_each_by_itself(documents):
    rows = [(k % 3, f"{'word ' * (1 + k % 7)}{k}", "ab"[k % 2]) for k in range(400)]
    docs = documents(rows)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = {s: sum(len(t.split()) for _, t, source in rows if source == s) for s in "ab"}
    taken = {s: sum(len(r.text.split()) for r in mixed.collect() if r.source == s) for s in "ab"}
    for source, weight in (("a", 1), ("b", 2)):
        assert abs(taken[source] - sum(words.values()) * weight / 3) <= 10
