import gzip
import hashlib
import io
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from trendweave.llm.warc import open_folder, read_archives, read_records, warc_record, write_archives


def record(payload, refers_to=None, key=1):
    return warc_record(key, "http://example.org/a b\nc", payload, hashlib.sha256(payload).hexdigest(), refers_to, "2024-01-01T00:00:00Z")


def test_pages_come_back_from_the_archives(spark, tmp_path):
    random.seed(3)
    shared = "<p>shared é</p>" * 20
    rows = [(k, f"http://example.org/{k}", random.choice([shared, "short", "", None, f"<b>{k}</b>" * 30]), 1) for k in range(200)]
    rows += [(500, None, "".join(random.choices("abc\r\n", k=300_000)), 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int").repartition(4)
    found = {int(r.record_id): r for r in read_archives(write_archives(pages, f"{tmp_path}/archives", max_archive_bytes=20_000)).collect()}
    first = min(k for k, _, html, _ in rows if html == shared)
    assert len(found) == len(rows)
    for key, _, html, _ in rows:
        payload, row = (html or "").encode(), found[key]
        again = html == shared and key != first
        assert row.intact and row.payload_bytes == len(payload) and row.payload_digest == hashlib.sha256(payload).hexdigest()
        assert (row.record_type, row.refers_to) == (("revisit", str(first)) if again else ("response", None))
        assert again or bytes(row.payload) == payload
    assert read_archives(write_archives(pages.limit(0), f"{tmp_path}/none")).count() == 0


def test_several_tasks_read_the_archives(spark, tmp_path):
    pages = spark.range(400).selectExpr("id as page_id", "'' as url", "repeat(sha2(cast(id as string), 256), 20) as html").repartition(4)
    records = read_archives(write_archives(pages, f"{tmp_path}/archives", max_archive_bytes=20_000))
    assert records.select(F.spark_partition_id()).distinct().count() >= 4


def test_object_store_addresses_are_understood(monkeypatch):
    monkeypatch.setattr("trendweave.llm.warc.fs.FileSystem", SimpleNamespace(from_uri=lambda address: address))
    assert [open_folder(a) for a in ("s3a://store/a", "s3://store/a", "hdfs://n/a", "/a")] == ["s3://store/a", "s3://store/a", "hdfs://n/a", "/a"]


def test_each_record_is_a_member_of_its_own():
    data = record(b"x" * 200_000) + record(b"x" * 200_000, refers_to=1, key=2)
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 2
    assert [(r[1], r[3], r[6], r[8]) for r in read_records(io.BytesIO(data))] == [("response", None, 200_000, True), ("revisit", "1", 200_000, True)]


@pytest.mark.parametrize("damage", [lambda d: d[:-40], lambda d: d[:30] + b"\0\0\0" + d[33:], lambda d: d + b"no archive"])
def test_damage_shows(damage):
    # Deliberately damaged for the test.
    assert not [r[8] for r in read_records(io.BytesIO(damage(record(b"payload" * 50))))][-1]


def test_changed_payload_shows():
    plain = gzip.decompress(record(b"payload" * 50)).replace(b"payloadpay", b"PAYLOADpay", 1)
    assert [r[8] for r in read_records(io.BytesIO(gzip.compress(plain)))] == [False]
