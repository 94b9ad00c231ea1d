import random

import numpy as np
from pyspark.sql import functions as F

from trendweave.llm.passage_quality import AttentionModel, encode_passages, good_documents, quality_score, train_model


def corpus():
    """Plain texts, some with one run of junk somewhere."""
    random.seed(7)
    plain = lambda n: " ".join("".join(random.choices("abcdefghij", k=random.randint(2, 9))) for _ in range(n))
    return [f"{plain(random.randint(5, 300))} {'BUY!! NOW!! ' * 40 if k % 5 == 0 else ''}{plain(random.randint(5, 300))}" for k in range(500)]


def test_junk_in_one_passage_is_found(spark, documents):
    docs = documents(corpus())
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(250)] + [(1, None), (None, 0)], "doc_id long, quality int")
    model = train_model(docs, labels)
    found = {r.doc_id: r.score for r in docs.select("doc_id", quality_score(model).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[k] >= 0.3) == (k % 5 > 0) for k in range(250, 500)]) > 0.97
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns and 190 <= kept.where("doc_id >= 250").count() <= 210


def test_odd_texts_and_missing_labels(spark, documents):
    docs = documents([None, "", "é" * 100_000, "x"])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert train_model(docs, none) is None
    assert [r[0] for r in docs.select(quality_score(None)).collect()] == [0.5] * 4
    labels = spark.createDataFrame([(0, 0), (2, 1), (2, 1), (3, 0)], "doc_id long, quality int")
    scores = [r[0] for r in docs.select(quality_score(train_model(docs, labels))).collect()]
    assert len(scores) == 4 and not np.isnan(scores).any()
    assert docs.limit(0).select(F.count(quality_score(train_model(docs, labels)))).first()[0] == 0


def test_gradients_match_differences():
    random = np.random.default_rng(3)
    rows, starts, labels = random.normal(size=(9, 4)), np.array([0, 2, 3]), np.array([1.0, 0.0, 1.0])
    model = AttentionModel(4, hidden=3, gates=2)
    loss = lambda: -np.mean(np.log(np.where(labels == 1, s := model.score(rows, starts), 1 - s)))
    for weight, gradient in zip(model.weights, model._gradients(rows, starts, labels)):
        for at in np.ndindex(weight.shape):
            weight[at] += 1e-5
            above = loss()
            weight[at] -= 2e-5
            slope = (above - loss()) / 2e-5
            weight[at] += 1e-5
            assert abs(slope - gradient[at]) < 1e-6


def test_an_empty_text_is_one_passage():
    assert encode_passages(b"").shape[0] == 1 and encode_passages(b"a" * 513).shape[0] == 2
