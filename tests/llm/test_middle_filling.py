import hashlib
import re

import pytest
from pyspark.sql import functions as F

from trendweave.llm import middle_filling
from trendweave.llm.middle_filling import UnitIndex, document_middles, fill_in_middle, original_text


def slow_middle(key, text):
    """The same cuts and forms over a plain list of units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    a, b, share, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or share % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(p) for p in (units[:low], units[low:high], units[high:]))
    if order % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


ODD = ["", None, "a", " ", "\n\n", "<P> given", "a <S", "<", "<<M", "ends with <P", "É", "日本語 abc 日本", "😀x😀" * 40, "x" * 20_000,
       "é" * 9_000, "word " * 5_000, "a\x00b\r\n c"]


@pytest.mark.parametrize("stretch, fan_out", [(4096, 16), (7, 2)])
def test_every_rank_is_found(monkeypatch, stretch, fan_out):
    monkeypatch.setattr(middle_filling, "STRETCH", stretch)
    monkeypatch.setattr(middle_filling, "READ", 3 * stretch)
    monkeypatch.setattr(middle_filling, "FAN_OUT", fan_out)
    for text in ("", "abc", "Ab1é cd\n" * 30, "日本語 abc", "x" * 100):
        index, units = UnitIndex(text.encode()), re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        assert index.units == len(units)
        for rank in range(len(units) + 1):
            before = "".join(units[:rank])
            assert index.cut(rank) == (len(before), len(before.encode()))


def test_outputs_match_a_plain_version_and_restore_the_text(documents):
    texts = ODD * 12
    made = fill_in_middle(documents(texts)).withColumn("restored", original_text(F.col("output"), F.col("form")))
    found = {r.doc_id: tuple(r)[1:] for r in made.collect()}
    for key, text in enumerate(texts):
        assert found[key] == (*slow_middle(key, text), text or "")


def test_repeated_and_missing_ids(documents):
    rows = [(5, "one two three", "a"), (5, "one two three", "a"), (None, "four five", "a")]
    made = [tuple(r) for r in fill_in_middle(documents(rows)).orderBy(F.col("doc_id").desc_nulls_last()).collect()]
    assert made[0] == made[1] == (5, *slow_middle(5, "one two three"))
    assert made[2] == (None, *slow_middle("", "four five"))


def test_digests_of_the_whole_corpus(spark, sf001):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.doc_id: tuple(r)[1:] for r in document_middles(spark, sf001).collect()}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(docs)
    for key, text in docs:
        *widths, output = slow_middle(key, text)
        assert found[key] == (*widths, sha(output), sha(text or ""))


def test_empty_table(documents):
    assert fill_in_middle(documents([])).count() == 0
