import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendweave.llm.bilinear_lm import ENDING_CLASSES, Vocabulary, _contrast, _log_shares, as_rows, from_rows, new_network, score_texts


def corpus():
    """Two made-up languages whose words never meet in one text."""
    random.seed(5)
    tongues = [[f"{a}{k}" for k in range(40)] for a in ("ba", "zu")]
    return [" ".join(random.choices(random.choice(tongues), k=random.randint(1, 60))) for _ in range(600)] + [None, "", "NEVER seen", "ba1 " * 30_000]


def test_counts_match_and_context_beats_single_words(documents):
    texts = corpus()
    docs = documents(texts).repartition(3)
    held_out = lambda k: k % 7 == 2 or k == 602
    found = {r.doc_id: r for r in score_texts(docs, (F.col("doc_id") % 7 == 2) | (F.col("doc_id") == 602), frequent_words=50).collect()}
    tokens = lambda text: [*(w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")), None]
    counts = Counter(t for k, text in enumerate(texts) if not held_out(k) for t in tokens(text))
    total = sum(counts.values())
    for k, text in enumerate(texts):
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert found[k].base_score == pytest.approx(base)
    unseen = [found[k] for k in range(600) if held_out(k)]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.1 * sum(r.n_tokens for r in unseen)


def test_probabilities_are_normalised():
    vocabulary = Vocabulary([(b"", 5), (b"a", 3), (b"b", 2)])
    network = new_network(np.full(vocabulary.size, 1 / vocabulary.size), 3, 8, seed=1)
    before = np.random.default_rng(0).integers(0, vocabulary.size + 1, (5, 3))
    every = [np.exp(network.log_probabilities(before, np.full(5, k))) for k in range(vocabulary.size)]
    assert vocabulary.size == 3 + ENDING_CLASSES and np.allclose(sum(every), 1, atol=1e-5)


def test_probabilities_of_scores_beyond_the_range_of_their_powers():
    predicted, target = np.array([[200.0], [-200.0], [1.0]], np.float32), np.array([[1.0], [2.0]], np.float32)
    assert _log_shares(predicted, target, np.zeros(2, np.float32), np.array([0, 0, 1])) == pytest.approx([-200, 0, -math.log(1 + math.exp(-1))])


def test_noise_counts_as_often_as_it_is_drawn():
    random = np.random.default_rng(1)
    target, predicted = random.normal(size=(4, 2)).astype(np.float32), random.normal(size=(3, 2)).astype(np.float32)
    expected, after = np.full(4, -1, np.float32), np.array([0, 1, 1])
    step = lambda noise: _contrast(target, np.zeros(4, np.float32), predicted, after, np.array(noise), expected)
    none, once, twice = (step(noise) for noise in ([3], [2, 3], [2, 3, 2]))
    assert np.allclose(twice[0] - once[0], once[0] - none[0], atol=1e-6)
    sums = [[np.sum(part[at == 2], axis=0) for part in parts] for _, at, *parts in (once, twice)]
    assert all(np.allclose(2 * a, b, atol=1e-6) for a, b in zip(*sums))


def test_context_tells_apart_words_beyond_the_most_frequent(documents):
    # Made-up words: each opener is followed by its own closer, and all openers, like all closers, end alike.
    random.seed(6)
    texts = [" ".join(f"{k}left {k}right" for k in random.choices(range(600), k=40)) for _ in range(1500)]
    rows = score_texts(documents(texts).repartition(2), F.col("doc_id") % 7 == 2).where("held_out").collect()
    assert sum(r.score - r.base_score for r in rows) > 0.6 * sum(r.n_tokens for r in rows)


def test_many_tasks_learn_nearly_as_much_as_few(documents):
    # Made-up pairs of words: most tasks never see a given pair.
    random.seed(7)
    docs = documents([" ".join(f"{k}left {k}right" for k in random.choices(range(400), k=40)) for _ in range(2400)])
    gains = []
    for tasks in (2, 40):
        rows = score_texts(docs.repartition(tasks), F.col("doc_id") % 7 == 2).where("held_out").collect()
        gains.append(sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows))
    assert gains[1] > 0.6 * gains[0] > 0.3, gains


def test_parameters_keep_their_values_as_rows():
    network = new_network(np.full(70, 1 / 70), 3, 8, seed=1)
    back = from_rows(as_rows(network.values), network.values)
    assert all(np.array_equal(a, b) for a, b in zip(back, network.values))


def test_tables_without_training_rows(documents):
    assert score_texts(documents([]), F.lit(False)).count() == 0
    row = score_texts(documents(["some words"]), F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)
