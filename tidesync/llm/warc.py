"""Write pages as WARC archives and read archives back, damaged ones included.

Writing: pages with equal payloads of some length are stored once; the others
become revisit records that refer to the stored one. Spark's text writer puts
the records into files of a bounded number of records, in any store that Spark
can write to.

Reading: every record is checked (header, length, end mark, payload digest).
After a failed check the reader searches for the next version line or
compressed member that holds a sound record and goes on there. The bytes in
between are reported as a gap, so nothing disappears unseen.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.llm.storage import stored

MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 1000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Compressed data is read in pieces of this size.
PIECE_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = "file string, position long, problem string, type string, record_id string, refers_to string, digest string, payload binary, length long"


def _record(refers_to: Column) -> Column:
    """One whole record without its last line end, which the writer adds."""
    revisit = refers_to.isNotNull()
    length = F.lit(len(HTTP_HEAD)) + F.when(revisit, 0).otherwise(F.octet_length("payload"))
    uri = F.regexp_replace(F.coalesce(F.col("url"), F.lit("about:blank")), r"\s", "%20")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.concat(F.lit("\r\nWARC-Record-ID: <urn:"), F.coalesce(F.concat(F.lit("page:"), F.col("page_id")), F.concat(F.lit("uuid:"), F.uuid())), F.lit(">\r\nWARC-Target-URI: "), uri),
        F.date_format(F.current_timestamp(), "'\r\nWARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: <urn:page:"), refers_to, F.lit(">"))).otherwise(""),
        F.concat(F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), length, F.lit(f"\r\n\r\n{HTTP_HEAD}")),
        F.when(revisit, "").otherwise(F.col("payload")),
        F.lit("\r\n"),
    )


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives in the folder ``path``.

    A null html is an empty payload, a null url becomes about:blank. Of equal
    payloads of at least ``min_revisit_bytes`` bytes, the one with the largest
    page_id is stored. A page without an id is stored whole, under a random
    record id. Other columns are ignored; no pages give no records.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("payload"), F.sha1(html.cast("binary")).alias("digest"))
    copies = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
    copies = copies.agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    copies = stored(copies.select(F.col("digest").alias("of"), "kept"), "repeated-payloads")
    rows = rows.join(copies, F.col("digest") == F.col("of"), "left")
    refers_to = F.when(F.col("kept") != F.col("page_id"), F.col("kept"))
    rows.select(_record(refers_to)).write.option("lineSep", "\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


_NEXT = re.compile(rb"WARC/\d|\x1f\x8b\x08")
_HEADER = re.compile(rb"WARC/\d\.\d\r?\n((?:[^\r\n]+\r?\n)*)\r?\n")


class Damaged(ValueError):
    """A record that fails a check."""


def _digest_matches(stated: str, payload: bytes) -> bool:
    """Compare with a stated digest, in hex or base 32; digests of other kinds are not checked."""
    kind, _, value = stated.partition(":")
    if kind.lower() != "sha1":
        return True
    found = hashlib.sha1(payload).digest()
    try:
        return found == (binascii.unhexlify(value) if len(value) == 40 else base64.b32decode(value.upper()))
    except (binascii.Error, ValueError):
        return False


def _plain_record(data: bytes, at: int) -> tuple[int, dict]:
    """The record at ``at`` and where the next one starts."""
    head = _HEADER.match(data, at)
    if not head:
        raise Damaged("no record header")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head[1].decode("utf-8", "replace").splitlines())}
    if not fields.get("content-length", "").isdigit():
        raise Damaged("no length")
    end = head.end() + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("no end mark after the stated length")
    block = data[head.end() : end]
    payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
    kind, digest = fields.get("warc-type", ""), fields.get("warc-payload-digest", "")
    if digest and kind != "revisit" and not _digest_matches(digest, payload):
        raise Damaged("payload digest differs")
    return end + 4, {"type": kind, "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"), "digest": digest or None, "payload": payload}


def _inflate(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """What the compressed member at ``at`` holds up to its end or first damage, where that is, and the problem."""
    unzip, plain, end, step = zlib.decompressobj(31), [], at, PIECE_BYTES
    while end < len(data) and not unzip.eof:
        piece, before = data[end : end + step], unzip.copy()
        try:
            plain.append(unzip.decompress(piece))
        except zlib.error:
            if step == 1:
                return b"".join(plain), end, "compressed data is damaged"
            unzip, step = before, 1  # byte by byte up to the damage
            continue
        end += len(piece)
    return b"".join(plain), end - len(unzip.unused_data), None if unzip.eof else "compressed data is cut off"


def read_records(data: bytes) -> Iterator[dict]:
    """Sound records, and gaps: entries with a problem, position and length.

    A damaged compressed member gives the records before the damage. The whole
    member is then reported as a gap, up to the next sound record, so the
    records from it have a length of 0: every byte counts once.
    """
    at, gap, problem = 0, None, ""
    while at < len(data):
        if gap is None and data[at : at + 1] in b"\r\n":
            at += 1
            continue
        damage = None
        if data[at : at + 2] == b"\x1f\x8b":
            plain, end, damage = _inflate(data, at)
            found = [x for x in read_records(plain) if damage is None or "problem" not in x]
        else:
            try:
                end, record = _plain_record(data, at)
                found = [record]
            except Damaged as e:
                found, damage = [], str(e)
        if gap is not None and (found or damage is None):
            yield {"problem": problem, "position": gap, "length": at - gap}
            gap = None
        for x in found:
            yield x | {"position": at, "length": end - at if damage is None else 0}
        if damage is None:
            at = end
            continue
        if gap is None:
            gap, problem = at, damage
        after = _NEXT.search(data, at + 1)
        at = after.start() if after else len(data)
    if gap is not None:
        yield {"problem": problem, "position": gap, "length": len(data) - gap}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All entries of the archives in a folder: records (problem is null) and gaps.

    A gap has its file, position, length and first problem, and no record
    fields. Empty files have no entries.
    """
    columns = [x.split()[0] for x in ENTRY.split(", ")]

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"], strict=True):
                rows = [{"file": file} | x for x in read_records(bytes(data))]
                frame = pd.DataFrame(rows, columns=columns).astype(object)
                yield frame.where(frame.notna(), None)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(entries, ENTRY)


def archived_pages(entries: DataFrame, gaps_path: str | None = None) -> DataFrame:
    """Per record: page_id, length and digest of its full payload, type, and the page it refers to.

    The payload of a revisit is that of the record it refers to. Gaps are
    logged as JSON lines (file, position, length, problem) in the folder
    ``gaps_path``, if given.
    """
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    records = entries.select(
        "problem",
        *[F.when(F.col("problem").isNotNull(), F.col(c)).alias(c) for c in ("file", "position", "length")],
        page("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("own_bytes"),
        F.sha1("payload").alias("own_digest"),
        F.col("type").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )
    index = stored(records, "archive-index")
    if gaps_path is not None:
        index.where("problem is not null").select("file", "position", "length", "problem").write.mode("append").json(gaps_path)
    records = index.where("problem is null").drop("problem", "file", "position", "length")
    kept = records.where("record_type = 'response'").select(F.col("page_id").alias("of"), F.col("own_bytes").alias("full_bytes"), F.col("own_digest").alias("full_digest"))
    needed = records.where("refers_to is not null").select(F.col("refers_to").alias("of")).distinct()
    kept = kept.join(needed, "of").dropDuplicates(["of"])
    rows = records.join(kept, F.col("refers_to") == F.col("of"), "left")
    return rows.select(
        "page_id",
        F.coalesce("full_bytes", "own_bytes").alias("payload_bytes"),
        F.coalesce("full_digest", "own_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
