import random
import re

from trendweave.llm.rule_anomalies import COUNTS, find_anomalies, rule_counts, rule_statistics

WORDS = [f"word{chr(97 + k % 26)}{k % 7}" for k in range(180)]


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = {}
    for k in range(len(words) - 7):
        runs.setdefault(tuple(words[k:k + 8]), []).append(k)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({k + j for places in runs.values() if len(places) > 1 for k in places for j in range(8)}))


def test_counts_match_slow_counts():
    random.seed(8)
    for _ in range(400):
        text = "".join(random.choice(["a", "b", "é", "#x"]) + random.choice([" ", "\n", "\n\n ", "\t", "\x1c", "\xa0"]) for _ in range(random.randint(0, 90)))
        assert rule_counts(text.encode())[:5] == slow_counts(text)


def corpus():
    random.seed(9)
    plain = lambda: " ".join(random.choices(WORDS, k=random.randint(40, 200))) + "."
    junk = lambda: " ".join(w + random.choice(["###", "$$$"]) for w in random.choices(WORDS, k=80))
    return [junk() if k % 8 == 0 else plain() for k in range(400)]


def test_junk_goes_and_plain_text_stays(spark, documents):
    texts = corpus()
    labels = spark.createDataFrame([(k, int(k % 8 > 0)) for k in range(200)] + [(3, None), (None, 1)], "doc_id long, quality int")
    found = {r.doc_id: r.kept for r in find_anomalies(documents(texts), labels).collect()}
    unseen = range(200, 400)
    assert sum(found[k] != (k % 8 > 0) for k in unseen) <= 6


def test_without_labels_only_the_base_rules_decide(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents(["few words", None, " ".join(WORDS), "the same eight words over and over again now " * 9])
    assert {r.doc_id: r.kept for r in find_anomalies(docs, none).collect()} == {0: False, 1: False, 2: True, 3: False}
    assert rule_statistics(docs.limit(0)).columns == ["doc_id", *COUNTS]
    assert find_anomalies(docs.limit(0), none).count() == 0
