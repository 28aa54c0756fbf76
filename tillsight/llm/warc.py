"""Web archives (WARC): written from pages, and read back record by record.

``write_archives`` stores each page as a record.  Of pages with equal payloads
only one keeps it; the others are revisits that refer to it.

``read_archives`` reads archives of any size in parallel.  Tasks cut a file
wherever a record could begin, which is wherever the magic of a record stands;
a payload may hold the same bytes.  So every candidate only proposes where its
successor begins, by the length in its header.  What the chain of successors
reaches from the start of a file is a record, and all else is payload.

Most files need no search: if every candidate but the first is some candidate's
successor, they form one chain.  In the others the chain is followed by pointer
jumping: each turn doubles the reach of every link, so the turns grow with the
logarithm of the number of records.

All steps are DataFrame functions over file systems that Spark can read.  A
record that is cut off, or whose length is wrong, ends its file's chain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.workspace import Workspace
from tillsight.operators.joins import bounded_broadcast

BREAK = "\r\n\r\n"
MAGIC = "WARC/1."
# Between two records: the end of the first and the magic of the second.
BORDER = BREAK + MAGIC
# Shorter payloads are stored each time.
SHARED_BYTES = 100
RECORD_ID = "urn:tillsight:page:"
# A payload that holds the magic is found again through the spans of this many bytes that it covers.
SPAN = 1 << 20


def _lines(*headers: tuple[str, Column]) -> Column:
    """Header lines; one whose value is NULL is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in headers], F.lit("\r\n"))


def with_first_copies(pages: DataFrame, work: Workspace) -> DataFrame:
    """``page_id, url, html, digest`` and, for a page whose payload another one keeps, the id of that one as ``refers_to``.

    The page with the smallest id keeps the payload, as do pages that repeat
    this id.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digested = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"),
                            F.sha2(html.cast("binary"), 256).alias("digest"))
    shared = digested.where(F.octet_length("html") >= SHARED_BYTES).groupBy("digest") \
                     .agg(F.count("*").alias("n"), F.min("page_id").alias("first_id")).where("n > 1 and first_id is not null")
    shared = work.keep(shared.drop("n"), "shared")
    copy = ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return digested.join(bounded_broadcast(shared), "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(copy, F.col("first_id")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str, captured: dt.datetime | None = None) -> None:
    """Write ``pages(page_id, url, html)`` as archives below ``path``, one record per row.

    A NULL page has an empty payload.  White space in an address is escaped.
    ``captured`` is the time of capture, now if not given.
    """
    stamp = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    stored = with_first_copies(pages, Workspace(pages.sparkSession, "archives"))
    name = lambda page_id: F.concat(F.lit(f"<{RECORD_ID}"), page_id.cast("string"), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    response = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.octet_length("html").cast("string"))))
    block = F.concat(response, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(F.lit(f"{MAGIC}1\r\n"), _lines(
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", F.coalesce(name(F.col("page_id")), F.lit(f"<{RECORD_ID}>"))),
        ("WARC-Date", F.lit(stamp)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        ("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("WARC-Refers-To", name(F.col("refers_to"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length("block").cast("string"))), F.col("block"))
    # The text writer puts the break after every record.
    stored.withColumn("block", block).select(record.alias("record")).write.option("lineSep", BREAK).text(path)


def header(head: Column, name: str) -> Column:
    """The value of a header line; NULL if there is none."""
    return F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1), F.lit(""))


def candidate_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The bytes of all archives below ``path``, cut at every place where a record could begin."""
    text = spark.read.option("lineSep", BORDER).text(path)
    head = F.substring_index("value", BREAK, 1)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_size"), F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("place"), "value", F.octet_length("value").cast("long").alias("bytes"),
                       (F.octet_length(head) + len(BREAK)).cast("long").alias("head_bytes"), header(head, "content-length").try_cast("long").alias("declared"))


def proposed_successors(pieces: DataFrame) -> DataFrame:
    """Where each candidate begins (``at``), and where its header says that the next one does (``next``)."""
    long = F.col("bytes") + len(BORDER)
    in_block = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = pieces.groupBy("file", "block").agg(F.sum(long).alias("long")) \
                   .select("file", "block", F.coalesce(F.sum("long").over(in_file), F.lit(0)).alias("begin"))
    placed = pieces.drop("value").withColumn("before", F.coalesce(F.sum(long).over(in_block), F.lit(0))).join(blocks, ["file", "block"])
    at = F.col("begin") + F.col("before")
    return placed.select("file", "block", "place", "bytes", at.alias("at"), (at + F.col("head_bytes") + F.col("declared") + len(BORDER)).alias("next"),
                         (F.col("file_size") - len(BREAK) + len(BORDER)).alias("file_end"))


def reachable(links: DataFrame, work: Workspace) -> DataFrame:
    """``file, at`` of the candidates that the chain from the start of their file reaches, by pointer jumping."""
    nodes = work.keep(links.select("file", "at", F.col("next").alias("jump"), (F.col("at") == 0).alias("reached")), "nodes-0")
    turn = 0
    while not nodes.where("reached and jump is not null").isEmpty():
        turn += 1
        further = nodes.select("file", F.col("at").alias("jump"), F.col("jump").alias("further"))
        marks = nodes.where("reached and jump is not null").select("file", F.col("jump").alias("at"), F.lit(True).alias("mark")).distinct()
        nodes = work.keep(nodes.join(further, ["file", "jump"], "left").join(marks, ["file", "at"], "left")
                          .select("file", "at", F.col("further").alias("jump"), (F.col("reached") | F.coalesce("mark", F.lit(False))).alias("reached")), f"nodes-{turn}")
    return nodes.where("reached").select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, record_type, target_uri, refers_to, payload_digest, payload_bytes, payload`` of every record.

    A revisit has no ``payload``; its digest and length are those of the record
    that it refers to.
    """
    work = Workspace(spark, "archive-records")
    pieces = work.keep(candidate_pieces(spark, path), "pieces", compression="zstd")
    proposed = work.keep(proposed_successors(pieces), "candidates")

    starts = proposed.select("file", F.col("at").alias("next"), F.lit(True).alias("met"))
    linked = proposed.join(starts, ["file", "next"], "left").withColumn("whole", F.coalesce("met", F.col("next") == F.col("file_end"), F.lit(False)))
    linked = work.keep(linked.withColumn("next", F.when(F.col("met"), F.col("next"))), "links")
    followers = linked.where("next is not null").select("file", F.col("next").alias("at")).distinct()
    unclear = work.keep(linked.where("at > 0").join(followers, ["file", "at"], "left_anti").select("file").distinct(), "unclear-files")
    searched = linked.join(bounded_broadcast(unclear), "file", "left_semi")
    records = reachable(searched, work)
    payload_only = work.keep(searched.join(records, ["file", "at"], "left_anti").select("file", "at", "block", "place"), "payload-only")

    # Records whose content goes on behind a magic, put together again from their pieces.
    end = F.col("at") + F.col("length")
    parted = searched.where("whole").join(records, ["file", "at"], "left_semi").withColumn("length", F.coalesce("next", "file_end") - F.col("at") - len(BORDER)) \
                     .where("length > bytes").select("file", F.col("at").alias("owner"), end.alias("end"), "block", "place")
    parted = work.keep(parted, "parted")
    span = lambda offset: F.floor(offset / SPAN)
    covering = parted.select("file", "owner", "end", F.explode(F.sequence(span(F.col("owner")), span(F.col("end")))).alias("span"))
    inside = payload_only.withColumn("span", span(F.col("at"))).join(covering, ["file", "span"]).where((F.col("at") > F.col("owner")) & (F.col("at") <= F.col("end")))
    parts = inside.select("file", "block", "place", "owner", "at").union(parted.select("file", "block", "place", "owner", F.col("owner").alias("at")))
    key = ["file", "block", "place"]
    joined = pieces.select(*key, "value").join(bounded_broadcast(work.keep(parts, "parts")), key) \
                   .groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts")) \
                   .select(F.array_join("parts.value", BORDER).alias("value"))

    left_out = payload_only.select(*key).union(parted.select(*key)).union(linked.where("not whole").select(*key)).distinct()
    single = pieces.join(bounded_broadcast(work.keep(left_out, "left-out")), key, "left_anti").select("value")
    return single.union(joined).select(*_fields(F.col("value")))


def _fields(record: Column) -> list[Column]:
    """The fields of a whole record without its magic."""
    head = F.substring_index(record, BREAK, 1)
    block = F.substring(record.cast("binary"), F.octet_length(head) + len(BREAK) + 1, header(head, "content-length").cast("int"))
    http = F.substring_index(block.cast("string"), BREAK, 1)
    bare = lambda name: F.regexp_replace(header(head, name), "^<|>$", "")
    kind = F.lower(header(head, "warc-type"))
    return [bare("warc-record-id").alias("record_id"), kind.alias("record_type"), header(head, "warc-target-uri").alias("target_uri"),
            bare("warc-refers-to").alias("refers_to"), F.regexp_replace(header(head, "warc-payload-digest"), "^sha256:", "").alias("payload_digest"),
            header(http, "content-length").cast("long").alias("payload_bytes"),
            F.when(kind != "revisit", F.substring(block, F.octet_length(http) + len(BREAK) + 1, F.octet_length(block))).alias("payload")]


def page_number(record_id: Column) -> Column:
    """The page id in the name of a record that ``write_archives`` wrote."""
    return F.regexp_extract(record_id, f"^{RECORD_ID}([0-9-]+)$", 1).try_cast("long")
