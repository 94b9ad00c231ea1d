import random
import re

import pytest

from trendweave.llm import ngram_join
from trendweave.llm.ngram_join import choose_bands, one_per_group, similar_documents


def slow_groups(texts, n=5, threshold=0.8):
    """Number of links and smallest linked id of every text, comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    group, links = list(range(len(texts))), [0] * len(texts)
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] & sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return links, group


def corpus():
    """Texts of made-up words: alone, copied, and in chains of small changes."""
    random.seed(12)
    word = lambda: "".join(random.choices("abcdefgh", k=5))
    texts = [" ".join(word() for _ in range(random.randint(1, 120))) for _ in range(150)]
    for _ in range(6):
        base = [word() for _ in range(140)]
        for _ in range(30):
            texts.append(" ".join(base))
            base[random.randrange(140)] = word()
    return texts + [None, "", " ", "Three Short words", "three short WORDS", texts[0], texts[0].upper()]


@pytest.mark.parametrize("block", [1024, 16])
def test_links_and_groups_match_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    texts = corpus()
    links, group = slow_groups(texts)
    found = {r.doc_id: r for r in similar_documents(documents(texts)).collect()}
    assert [found[k].n_links for k in range(len(texts))] == links
    assert [found[k].group_id for k in range(len(texts))] == group


def test_one_document_of_each_group_stays(documents):
    docs = documents(["a b c d e f", "A b c d e f", None, "", "other words", "other words"])
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]


def test_bands_reach_the_recall():
    for threshold, recall in ((0.8, 0.999), (0.5, 0.9), (0.95, 0.99)):
        bands, rows = choose_bands(threshold, recall)
        assert 1 - (1 - threshold ** rows) ** bands >= recall


def test_empty_table(documents):
    assert similar_documents(documents([])).count() == 0


def test_one_row_stays_where_ids_repeat_or_are_null(documents):
    long = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    near = [long, long + " more", long.upper()]
    rows = [(key, text, "a") for text in near for key in (5, None)] + [(5, "another text", "a"), (None, "another text", "b"), (5, None, "a")]
    kept = one_per_group(documents(rows)).collect()
    assert len(kept) == 3 and len({(r.text or "").lower()[:3] for r in kept}) == 3


def test_a_recall_out_of_reach_is_an_error():
    with pytest.raises(ValueError):
        choose_bands(0.03, 0.999)


def test_ngrams_are_shuffled_to_their_place_and_to_their_block_only(spark, capsys):
    candidates = spark.createDataFrame([(1, 1), (2, 1)], "node long, component long")
    signed = spark.createDataFrame([(1, 8, b"12345678"), (2, 8, b"12345678")], "row long, gram_bytes int, grams binary")
    classes = spark.createDataFrame([(1, 1), (2, 1)], "row long, class_size long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ngram_join._compare(candidates, signed, classes, 0.8).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"\) Exchange\nInput [^\n]*\bgrams#", capsys.readouterr().out)) == 2
