import math

import numpy as np
import pytest

from trendweave.llm import grid_join
from trendweave.llm.grid_join import embedding_links, similar_vectors

VECTORS = "vec_id long, embedding array<double>, label string, n_links int, component int, size int"


def slow_links(rows, threshold=0.93):
    """Links and smallest linked id of every row, comparing all pairs."""
    usable = lambda v, label: bool(label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v))
    links, group = [0] * len(rows), [r[0] for r in rows]
    spots = {}
    for k, (_, v, label, *_) in enumerate(rows):
        if usable(v, label):
            spots.setdefault((label, len(v)), []).append(k)
    for same in spots.values():
        units = np.array([rows[k][1] for k in same], float)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        near = units @ units.T >= threshold
        for a, b in zip(*np.nonzero(np.triu(near, 1))):
            a, b = same[a], same[b]
            links[a], links[b] = links[a] + 1, links[b] + 1
            if group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return sorted((r[0], n, g, r[0] == g) for r, n, g in zip(rows, links, group))


def clustered(count=900, width=12, seed=5):
    """Made-up vectors: chains of small steps, copies, multiples and loners under three labels."""
    random = np.random.default_rng(seed)
    rows, at = [], random.normal(size=width)
    for k in range(count):
        at = at + random.normal(size=width) * 0.12 if random.random() < 0.9 else random.normal(size=width)
        vector = at * random.choice([1, 2.5]) if random.random() < 0.8 or not rows else np.array(rows[-1][1])
        rows.append((count - k, vector.tolist(), "aab"[k % 3], 1, 2, 3))
    return rows


@pytest.mark.parametrize("bits, leaf", [(12, 512), (4, 5)])
def test_links_match_all_pairs(spark, monkeypatch, bits, leaf):
    monkeypatch.setattr(grid_join, "BLOCK_BITS", bits)
    monkeypatch.setattr(grid_join, "LEAF", leaf)
    rows = clustered()
    odd = [(2001, None, "a"), (2002, [0.0] * 12, "a"), (2003, [None] * 12, "a"), (2004, [float("nan")] * 12, "a"), (2005, [float("inf")] * 12, "a"),
           (2006, rows[0][1], None), (2007, rows[0][1], "only"), (2008, rows[0][1][:7], "a"), (2009, rows[0][1][:7], "a"), (2010, [], "a")]
    rows += [(*r, 1, 2, 3) for r in odd]
    found = similar_vectors(spark.createDataFrame(rows, VECTORS).repartition(5))
    assert sorted(map(tuple, found.collect())) == slow_links(rows)


def test_embeddings_match_all_pairs(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, embedding_links(spark, sf001).collect())) == slow_links(rows)


def test_repeated_ids_and_empty_table(spark):
    rows = [(1, [1.0, 0.0], "a", 1, 2, 3), (1, [1.0, 0.0], "a", 1, 2, 3), (4, [1.0, 0.1], "a", 1, 2, 3), (None, [0.0, 1.0], "a", 1, 2, 3)]
    found = sorted(map(tuple, similar_vectors(spark.createDataFrame(rows, VECTORS)).collect()), key=str)
    assert found == [(1, 2, 1, True), (1, 2, 1, True), (4, 2, 1, False), (None, 0, None, True)]
    assert similar_vectors(spark.createDataFrame([], VECTORS)).count() == 0
