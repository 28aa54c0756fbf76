"""Archives: exact round trips, magic inside payloads, small read blocks and damaged files."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tillsight.llm.warc import page_number, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, digest string, value int"


def record(payload, uri="http://x.example/"):
    """A record as another tool might write it, made up for the test."""
    block = b"HTTP/1.1 200 OK\r\nX: y\r\nContent-Length: %d\r\n\r\n%s" % (len(payload), payload)
    return b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (uri.encode(), len(block), block)


@pytest.mark.parametrize("split", [500, 128 << 20])
def test_pages_come_back(spark, scratch, split):
    rng = random.Random(1)
    long = "é\r\n\r\n<p>" * 40
    inner = record(b"inner " * 30).decode()
    pages = [(i, f"http://a.example/{i}", "".join(rng.choices("aé\r\n WARC/1.", k=rng.choice((0, 5, 300)))), "x", 1) for i in range(60)]
    pages += [(100, None, None, None, None), (101, "", "", "x", 1), (102, "a b\r\nX: 1", long, "x", 1), (99, "u", long, "x", 1), (103, "u", long, "x", 1), (99, "u", long, "x", 1),
              (None, "u", long, "x", 1), (104, "u", "short", "x", 1), (105, "u", "short", "x", 1), (106, "u", inner * 5, "x", 1), (107, "u", "\r\n\r\nWARC/1.1\r\n\r\n\r\nWARC/1.", "x", 1),
              (108, "u", inner * 5 + "\r\n\r\nWARC/1.", "x", 1)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        write_archives(spark.createDataFrame(pages, SCHEMA).coalesce(3), f"{scratch}/archives")
        found = read_archives(spark, f"{scratch}/archives").withColumn("page_id", page_number(F.col("record_id"))).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = []
    for page_id, _, html, *_ in pages:
        payload = (html or "").encode()
        revisit = html == long and page_id != 99
        want.append((page_id, "revisit" if revisit else "response", "urn:tillsight:page:99" if revisit else None, hashlib.sha256(payload).hexdigest(), len(payload),
                     None if revisit else payload))
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r.target_uri for r in found if r.page_id in (100, 102)} == {None, "a%20b%20%20X:%201"}


def test_damaged_and_binary_archives(spark, scratch):
    import pathlib
    folder = pathlib.Path(scratch, "archives")
    folder.mkdir()
    binary = bytes(range(256)) * 3
    (folder / "cut").write_bytes(record(b"one") + record(binary) + record(b"three" * 50)[:-60])
    (folder / "wrong").write_bytes(record(b"four") + record(b"five").replace(b"Content-Length: 4", b"Content-Length: 9", 1).replace(b"\r\n\r\nHTTP", b"0\r\n\r\nHTTP") + record(b"six"))
    (folder / "empty").write_bytes(b"")
    found = read_archives(spark, str(folder)).collect()
    assert sorted(bytes(r.payload) for r in found) == sorted([b"one", binary, b"four"])


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/archives")
    assert read_archives(spark, f"{scratch}/archives").count() == 0
