"""The corpus jobs over whole tables, held against plain recounts of the same rows."""

import hashlib
import math
import os
import re
import zlib
from array import array
from collections import Counter, defaultdict

import pytest

from trendweave.llm import bilinear_lm, exact_dedup, packing, passage_quality, rule_anomalies, secret_ownership, source_mixing, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRETS = (
    ("assign", re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
)
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def remainder(key, by):
    return zlib.crc32(str("" if key is None else key).encode()) % by


def counted(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, root):
    return [(r.doc_id, r.text or "", r.source) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]


def test_labelled_secrets(spark, root, docs):
    def expected(key, text):
        spans = sorted((m.start(), k, kind, m.end()) for k, (kind, pattern, group, least) in enumerate(SECRETS)
                       for m in pattern.finditer(text) if len(m[group]) >= least)
        kinds = Counter(s[2] for s in spans)
        return key, *(kinds[k] for k, *_ in SECRETS), sha256(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in spans))

    found = secret_ownership.document_secrets(spark, root)
    assert counted(found, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == Counter(expected(k, t) for k, t, _ in docs)


def test_rule_statistics(spark, root, docs):
    def expected(key, text):
        words = WORD.findall(text)
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        windows = defaultdict(list)
        for k in range(len(words) - 7):
            windows[tuple(words[k:k + 8])].append(k)
        repeated = len({k + i for places in windows.values() if len(places) > 1 for k in places for i in range(8)})
        return (key, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(lines.values()) - len(lines), repeated,
                len(words) < 20 or 100 * repeated > 30 * len(words))

    found = rule_anomalies.document_anomalies(spark, root)
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert counted(found, *columns) == Counter(expected(k, t) for k, t, _ in docs)
    assert found.where("base_failed and kept").count() == 0


def test_every_token_is_packed_once(spark, root, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.packed_corpus(spark, root).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert len(pieces) == len(docs)
    for key, text, _ in docs:
        ids, at = [*tokenizer.encode(text, add_special_tokens=False).ids, 1], 0
        for row in sorted(pieces[key], key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            at += row.length
            assert row.ids_crc32 == zlib.crc32(array("I", ids[row.start:at]).tobytes())
        assert at == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_groups_of_equal_texts(spark, root, docs):
    groups = defaultdict(list)
    for key, text, _ in docs:
        groups[text.translate(LOWER)].append(key)
    expected = Counter((key, max(keys), len(keys), key == max(keys), sha256(text)) for text, keys in groups.items() for key in keys)
    assert counted(exact_dedup.document_copies(spark, root), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def test_sources_reach_their_targets(spark, root, docs):
    sizes, longest = Counter(), Counter()
    for _, text, source in docs:
        n = len(WORD.findall(text))
        sizes[source] += n
        longest[source] = max(longest[source], n)
    weights = {source: k % 3 + 1 for k, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, free = {}, set(sizes)
    while free:
        rest, weight = sum(sizes.values()) - sum(targets[s] for s in targets if s not in free), sum(weights[s] for s in free)
        targets |= {s: rest * weights[s] / weight for s in free}
        over = {s for s in free if targets[s] > 3 * sizes[s]}
        if not over:
            break
        targets |= {s: 3.0 * sizes[s] for s in over}
        free -= over
    rows = {r.doc_id: r for r in source_mixing.document_mix(spark, root).collect()}
    taken = Counter()
    for key, text, source in docs:
        row = rows[key]
        assert (row.size, row.source_size) == (len(WORD.findall(text)), sizes[source]) and row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 3 * row.size
        taken[source] += row.taken
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in sizes)


def test_word_counts_of_the_language_model(spark, root, docs):
    tokens = {key: [*WORD.findall(text.translate(LOWER)), None] for key, text, _ in docs}
    counts = Counter(t for key, own in tokens.items() if remainder(key, 7) != 2 for t in own)
    total = sum(counts.values())
    rows = bilinear_lm.document_likelihood(spark, root).collect()
    assert len(rows) == len(docs)
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            remainder(row.doc_id, 7) == 2, len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        assert row.score < 0


def test_archived_pages(spark, root):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{root}/pages.parquet").collect()]
    first = {}
    for key, payload in sorted(pages):
        first.setdefault(payload, key)
    expected = Counter()
    for key, payload in pages:
        again = len(payload) >= 100 and first[payload] != key
        expected[key, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first[payload] if again else None] += 1
    assert counted(warc.archived_pages(spark, root), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_quality_of_documents_kept_from_training(spark, root, docs):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").where("quality is not null").collect()}
    rows = passage_quality.document_quality(spark, root).collect()
    assert len(rows) == len(docs)
    assert all((r.held_out, r.predicted) == (remainder(r.doc_id, 5) == 0, int(r.score >= 0.3)) and 0 <= r.score <= 1 for r in rows)
    right = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels]
    assert sum(right) >= 0.8 * len(right)
