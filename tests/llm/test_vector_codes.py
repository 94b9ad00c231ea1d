import hashlib
import math

import numpy as np

from trendweave.llm.vector_codes import Codebook, compress_vectors, embedding_codes

VECTORS = "vec_id long, embedding array<double>, label int, code string, id int"


def slow_codes(rows):
    """The same codes by comparing every part with every entry, in plain Python."""
    rows = [(k, [math.floor(4096 * x) for x in v], label) for k, v, label, *_ in sorted(rows, key=lambda r: r[0])
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    step = len(rows[0][1]) // 8
    cut = lambda v: [v[at:at + step] for at in range(0, len(v), step)]
    books = list(map(list, zip(*(cut(v) for _, v, _ in rows[:16]))))
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, book: min((distance(p, e), k) for k, e in enumerate(book))
    for _ in range(6):
        groups = [[[] for _ in book] for book in books]
        for _, v, _ in rows:
            for part, p in enumerate(cut(v)):
                groups[part][nearest(p, books[part])[1]].append(p)
        books = [[[sum(x) // len(g) for x in zip(*g)] if g else e for g, e in zip(*both)] for both in zip(groups, books)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    coded = [(k, label, [nearest(p, book) for p, book in zip(cut(v), books)]) for k, v, label in rows]
    errors = {}
    for _, label, found in coded:
        errors[label] = errors.get(label, 0) + sum(d for d, _ in found)
    return {k: ("".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), errors[label], digest) for k, label, found in coded}


def test_search_finds_the_first_nearest_entry():
    random = np.random.default_rng(3)
    for size, spread in ((1, 5), (16, 2), (16, 40), (200, 1000)):
        book, points = random.integers(-spread, spread, (size, 4)), random.integers(-spread, spread, (500, 4))
        entry, distance = Codebook(book).nearest(points)
        every = ((points[:, None] - book) ** 2).sum(axis=2)
        assert (entry == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_codes_of_all_embeddings_match_a_plain_version(spark, sf001, odd):
    for root in (sf001, odd):
        rows = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
        assert {r.vec_id: tuple(r)[1:] for r in embedding_codes(spark, root).collect()} == slow_codes(rows)


def test_broken_and_repeated_vectors(spark):
    good = [(k, [0.5 * (k % 3)] * 8, None if k % 2 else 1, "x", 0) for k in range(1, 9)]
    bad = [(0, None, 1, "x", 0), (20, [None] * 8, 1, "x", 0), (21, [float("nan")] * 8, 1, "x", 0), (22, [float("-inf")] * 8, 1, "x", 0),
           (23, [1.0], 1, "x", 0)]
    coded, books = compress_vectors(spark.createDataFrame(good + bad, VECTORS))
    expected = {k: v[:3] for k, v in slow_codes(good).items()}
    assert {r.vec_id: tuple(r)[1:] for r in coded.collect()} == expected
    assert books.shape == (8, 8, 1)
    huge = [(k, [x] * 8, 1, "x", 0) for k, x in enumerate((1e300, -1e300, 0.0))]
    assert sorted(r.error for r in compress_vectors(spark.createDataFrame(huge, VECTORS))[0].collect()) == [0, 0, 0]


def test_empty_tables(spark):
    for rows in ([], [(1, None, 1, "x", 0)]):
        assert compress_vectors(spark.createDataFrame(rows, VECTORS))[0].count() == 0
    assert [r.code for r in compress_vectors(spark.createDataFrame([(1, [], 1, "x", 0)], VECTORS))[0].collect()] == ["00" * 8]
