"""Web archives: write pages as WARC records with revisits for repeated payloads, and read damaged archives back.

The reader checks every record. Where a check fails, it searches for the next
valid compressed member or version line, goes on from there, and reports the
bytes in between as a gap.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.support import materialize, salted_join

END = b"\r\n\r\n"
START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
CHUNK_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEX_DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = "path string, offset bigint, bytes bigint, type string, record_id string, refers_to string, uri string, payload_digest string, payload_bytes bigint, payload binary, problem string"


def sha1_base32(data: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a binary or string column."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32)


def _volume(size: Column, file_bytes: int) -> Column:
    """Number of the file, among those of one task, that takes each record."""

    def of_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        volume, filled = 0, 0
        for sizes in batches:
            numbers = []
            for n in sizes.to_pylist():
                if filled >= file_bytes:
                    volume, filled = volume + 1, 0
                numbers.append(volume)
                filled += n + len(END)
            yield pa.array(numbers, pa.int32())

    return F.arrow_udf(of_task, "int").asNondeterministic()(size)


def write_archives(pages: DataFrame, path: str, date: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html", least_bytes: int = 0, file_bytes: int = 1 << 28) -> None:
    """Write one WARC/1.1 record per page to files that end with the record that reaches ``file_bytes``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest id is a response and the others are revisits of it. Null
    payloads count as empty, and pages without an address get about:blank.
    Rows that repeat the largest id are responses too. Pages without an id are
    revisits if a page with an id has their payload, else responses, and their
    record ids have no number. ``date`` is the capture time in ISO 8601, as in
    2024-01-31T12:00:00Z. An empty table gives an archive without records.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    key = F.col(id_col)
    digests = materialize(pages.select(key.alias("id"), F.octet_length(payload).alias("n"), sha1_base32(payload).alias("digest")).where(F.col("n") >= least_bytes), "digests")
    others = (F.min("id") < F.max("id")) | (F.count("id") < F.count(F.lit(1)))
    leaders = digests.groupBy("digest").agg(F.max("id").alias("leader"), others.alias("_others")).where("_others and leader is not null").drop("_others")
    # Few pages repeat others. As a written table their size is known, and Spark moves the payloads only if it has to.
    revisits = materialize(salted_join(digests, leaders, ["digest"], "id", "inner").where("not id <=> leader").select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "leader").distinct(), "revisits")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    body = F.when(F.col("leader").isNull(), F.col("payload")).otherwise("")
    urn = lambda c: F.concat(F.lit("<urn:x-record:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(F.col("leader").isNull(), "WARC-Type: response").otherwise(f"WARC-Type: revisit\r\nWARC-Profile: {PROFILE}"),
        F.concat(F.lit("WARC-Record-ID: "), urn(F.col("id"))),
        F.concat(F.lit("WARC-Refers-To: "), F.when(F.col("leader").isNotNull(), urn(F.col("leader")))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("uri")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length("http") + F.octet_length("body")).cast("string")),
    )
    uri = F.regexp_replace(F.coalesce(F.col(uri_col), F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    rows = pages.select(key.alias("id"), uri.alias("uri"), payload.alias("payload"), sha1_base32(payload).alias("digest")).join(revisits, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    records = rows.withColumn("http", http).withColumn("body", body).select(F.concat(head, F.lit("\r\n\r\n"), F.col("http"), F.col("body")).alias("value"))
    # Each record ends with two line ends, which the text writer puts after every row.
    records.withColumn("volume", _volume(F.octet_length("value"), file_bytes)).write.partitionBy("volume").option("lineSep", "\r\n\r\n").text(path)


def _record(data: bytes, at: int) -> tuple[int, dict]:
    """The record that starts at a version line, and where it ends; ValueError if a check fails."""
    head = data.find(END, at)
    if head < 0 or not data.startswith(b"WARC/1.", at) or data.find(b"\nWARC/1.", at, head) >= 0:
        raise ValueError("no record header")
    fields = dict(re.findall(r"^([\w-]+):[ \t]*(.*?)[ \t]*$", data[at:head].decode("utf-8", "replace").replace("\r\n", "\n"), re.M))
    fields = {k.lower(): v for k, v in fields.items()}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    end = head + len(END) + int(fields["content-length"])
    if data[end : end + len(END)] != END:
        raise ValueError("the record does not end where its length says")
    block, kind = data[head + len(END) : end], fields.get("warc-type", "")
    http, size = {}, len(block)
    if fields.get("content-type", "").startswith("application/http") and END in block:
        top, _, block = block.partition(END)
        http = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in top.split(b"\r\n"))}
        size = len(block)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "revisit":
        size = int(http[b"content-length"]) if http.get(b"content-length", b"").isdigit() else None
    else:
        found = base64.b32encode(hashlib.sha1(block).digest()).decode()
        if digest and len(digest) == 32 and digest != found:
            raise ValueError("the payload does not match its digest")
        digest = found
    plain = lambda name: fields[name].strip("<>") if name in fields else None
    return end + len(END), {"type": kind, "record_id": plain("warc-record-id"), "refers_to": plain("warc-refers-to"), "uri": fields.get("warc-target-uri"), "payload_digest": digest or None, "payload_bytes": size, "payload": block}


def _member(data: bytes, at: int) -> tuple[int, list[dict]]:
    """The records of a compressed member, and where it ends."""
    inflate, parts, to = zlib.decompressobj(31), [], at
    try:
        while not inflate.eof:
            if to >= len(data):
                raise ValueError("the member is cut off")
            parts.append(inflate.decompress(data[to : to + CHUNK_BYTES]))
            to += CHUNK_BYTES
    except zlib.error as e:
        raise ValueError(f"the member is damaged: {e}") from e
    text, records, inside = b"".join(parts), [], 0
    while inside < len(text):
        inside, record = _record(text, inside)
        records.append(record)
    return min(to, len(data)) - len(inflate.unused_data), records


def salvage(data: bytes) -> Iterator[dict]:
    """The valid records of an archive, and a gap (type "gap") for each stretch of bytes that has none."""
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            end, records = _member(data, at) if data.startswith(b"\x1f\x8b", at) else (lambda e, r: (e, [r]))(*_record(data, at))
        except ValueError as e:
            if gap is None:
                gap, problem = at, str(e)
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"type": "gap", "offset": gap, "bytes": at - gap, "problem": problem}
            gap = None
        for record in records:
            yield record | {"offset": at, "bytes": end - at}
        at = end
    if gap is not None:
        yield {"type": "gap", "offset": gap, "bytes": at - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record and per gap of all archives below ``path``, plain or compressed record by record.

    A gap has type "gap", its place and the problem found there; nothing else.
    Each archive is read by one task and has to fit into its memory, so keep
    archives near the usual gigabyte or below. Without ``payloads`` that
    column is null. Empty files have no rows.
    """

    def of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORD.split(", "))])
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for record in salvage(content.as_py()):
                    size += len(record.get("payload") or b"")
                    rows.append(record | {"path": name.as_py()} | ({} if payloads else {"payload": None}))
                    if size > 1 << 24 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(of_files, RECORD)
