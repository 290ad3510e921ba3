"""Web archives: made-up pages written and read back, and archives whose payloads quote records."""

import hashlib
import random

import pytest

from tabwright.llm.jobs import archived_pages
from tabwright.llm.warc import read_warc

LONG = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n</p>" * 30


def test_pages_come_back_from_archives(spark, tmp_path):
    texts = [None, "", "short", "short", "x" * 999, "x" * 999, "x" * 1000, "x" * 1000, "x" * 1000, LONG, LONG, LONG + "y",
             "WARC/1.1\r\nWARC-Type: response\r\n", "\r\n\r\n", "WARC/1."]
    pages = [(i * 7 - 20, None if i == 3 else f"http://a.b/ {i}\n", t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(pages, "page_id long, url string, html string, payload string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in archived_pages(spark, str(tmp_path)).collect()}
    assert len(got) == len(pages)
    for i, _, text, _ in pages:
        data = (text or "").encode()
        first = max(j for j, _, t, _ in pages if t == text) if len(data) >= 1000 else i
        assert got[i] == (len(data), hashlib.sha1(data).hexdigest(), *(("response", None) if first == i else ("revisit", first)))


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).count() == 0


@pytest.fixture
def small_ranges(spark):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {n: spark.conf.get(n) for n in names}
    yield lambda size: [spark.conf.set(n, v) for n, v in zip(names, (size, "10"))]
    for name, value in before.items():
        spark.conf.set(name, value)


def record(name: int, data: bytes) -> bytes:
    head = f"WARC/1.{name % 2}\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:{name}>\r\ncontent-length: {len(data)}\r\n\r\n"
    return head.encode() + data + b"\r\n\r\n"


def test_records_quoted_in_payloads_are_not_records(spark, tmp_path, small_ranges):
    rng, expected = random.Random(4), {}
    for file in range(2):
        written = b""
        for name in range(file * 1000, file * 1000 + 60):
            data = rng.randbytes(rng.randint(0, 300))
            while rng.random() < 0.4:
                data += record(rng.randint(0, 9), rng.randbytes(5))[:rng.randint(1, 200)] + b"WARC/1." * rng.randint(0, 2)
            expected[f"urn:x:{name}"] = data
            written += record(name, data)
        (tmp_path / f"{file}.warc").write_bytes(written)
    (tmp_path / "none.warc").write_bytes(b"not an archive")
    for size in ("128m", "6000"):
        small_ranges(size)
        rows = read_warc(spark, str(tmp_path)).collect()
        assert len(rows) == len(expected) and {r.record_id: bytes(r.payload) for r in rows} == expected
