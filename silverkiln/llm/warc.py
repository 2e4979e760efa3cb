"""Web archives (WARC 1.1) written and read as Spark tables of payload chunks.

Writing gives every page a record in gzip-compressed archive files; pages whose
payload another page already has become revisit records. Reading streams the
archives into rows of (record_id, chunk_no), each with a part of the payload
and the SHA-1 of all payload bytes so far. No step needs a whole record of an
archive in memory, and the last chunk's digest is that of the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverkiln.llm.stages import numbered, per_batch, stored
from silverkiln.session import scratch_path
from silverkiln.sources.filesystem import filesystem

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
# Payloads below this size are stored again, as a revisit record would hardly be smaller.
LEAST_REVISIT_BYTES = 1000

CHUNKS = ("record_id string, chunk_no bigint, record_type string, refers_to string, target_uri string, "
          "payload_bytes bigint, payload_digest string, data binary")
_CHUNKS = pa.schema([("record_id", pa.string()), ("chunk_no", pa.int64()), ("record_type", pa.string()),
                     ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("data", pa.binary())])


def _record_head(key: str, url: str | None, original: str | None, size: int, digest: str, date: str) -> bytes:
    """The headers of one record and of the HTTP response in it, up to the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if original else 'response'}", f"WARC-Record-ID: <{key}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + (0 if original else size)}"]
    if url:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if original:
        lines += [f"WARC-Refers-To: <{original}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def _write(folder: str, date: str):
    """Arrow task: write records to archives and return the names of the finished files."""
    def work(batches):
        fs, base = filesystem(folder)
        fs.create_dir(base, recursive=True)
        out, names = None, []
        for batch in batches:
            for key, url, original, digest, payload in zip(*batch.columns):
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = fs.open_output_stream(f"{base}/{names[-1]}", compression=None)
                data = memoryview(payload.as_buffer() or b"")
                with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as member:
                    member.write(_record_head(key.as_py(), url.as_py(), original.as_py(), len(data), digest.as_py(), date))
                    for at in range(0, 0 if original.is_valid else len(data), CHUNK_BYTES):
                        member.write(data[at:at + CHUNK_BYTES])
                    member.write(b"\r\n\r\n")
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"archive": names}, schema=pa.schema([("archive", pa.string())]))
    return work


def write_archives(pages: DataFrame, folder: str | None = None, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_revisit: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Write one record per page and return the table of archive files (archive, a full path).

    A record's id is `urn:page:<id>`, with nothing for a null id. Rows that
    repeat an id get a record each; all but one of them add `:<number>` to it,
    so record ids are unique. Of pages with equal payloads of at least
    `least_revisit` bytes one with the largest id gets the response record, the
    others revisit it. Null payloads are empty. A task that runs again writes
    new files, and only files of finished tasks are in the table. `folder`
    defaults to a new one below the session's checkpoint folder.
    """
    folder = folder or scratch_path(pages.sparkSession, "archives")
    page = F.col(f"doc.`{id_column}`")
    payload = F.coalesce(F.encode(F.col(f"doc.`{payload_column}`"), "UTF-8"), F.lit(b""))
    rows = numbered(pages).select(F.xxhash64("row").alias("row"), page.alias("id"), F.col(f"doc.`{url_column}`").alias("url"), F.sha1(payload).alias("digest"), payload.alias("payload"))
    # Which row of each repeated id has the plain record id.
    plain = rows.groupBy("id").agg(F.min("row").alias("plain"), F.count(F.lit(1)).alias("n")).where("n > 1")
    plain = stored(plain.select(F.col("id").alias("same"), "plain"), "repeated-ids")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    key = F.when(F.col("row") != F.col("plain"), F.concat(urn("id"), F.lit(":"), F.hex("row"))).otherwise(urn("id"))
    keyed = rows.join(plain, F.col("id").eqNullSafe(F.col("same")), "left").withColumn("key", key)
    repeated = (keyed.where(F.octet_length("payload") >= least_revisit).groupBy("digest")
                .agg(F.max(F.struct("id", "key")).alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    repeated = stored(repeated.select("digest", F.col("original.key").alias("original")), "repeated-payloads")
    records = keyed.join(repeated, "digest", "left").select(
        "key", "url", F.when(F.col("key") != F.col("original"), F.col("original")).alias("original"), "digest", "payload")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    names = stored(per_batch(records, _write(folder, now), "archive string"), "archive-names")
    return names.select(F.concat(F.lit(folder + "/"), "archive").alias("archive"))


def _headers(source) -> dict[str, str]:
    """Read header lines up to the empty one; names in lower case."""
    out = {}
    while (line := source.readline().rstrip(b"\r\n")):
        name, found, value = line.decode("utf-8", "replace").partition(":")
        if found:
            out[name.lower()] = value.strip()
    return out


def _records(source, chunk_bytes: int) -> Iterator[dict]:
    """The chunk rows of one archive."""
    while True:
        line = source.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            continue
        head = _headers(source)
        left = int(head["content-length"])
        row = {"record_id": head["warc-record-id"].strip("<>"), "record_type": head["warc-type"], "chunk_no": 0,
               "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
               "target_uri": head.get("warc-target-uri")}
        http = {}
        if head.get("content-type", "").startswith("application/http"):
            start = source.tell()
            http = _headers(source)
            left -= source.tell() - start
        if row["record_type"] == "revisit":
            digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
            source.read(left)
            yield row | {"payload_bytes": int(http["content-length"]), "payload_digest": digest, "data": None}
            continue
        digest, size = hashlib.sha1(), 0
        while left or not row["chunk_no"]:
            data = source.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"record {row['record_id']} is cut short")
            left, size = left - len(data), size + len(data)
            digest.update(data)
            yield row | {"payload_bytes": size, "payload_digest": digest.hexdigest(), "data": data}
            row["chunk_no"] += 1


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read archives (one path per row, in its first column) as a table of payload chunks.

    Columns: record_id, chunk_no (from 0), record_type, refers_to, target_uri,
    payload_bytes and payload_digest (of the payload up to the end of this
    chunk), data. An empty payload is one empty chunk. A revisit record is one
    row without data, with the size and digest of the payload that it refers to.
    """
    def work(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                folder, _, name = path.rpartition("/")
                fs, base = filesystem(folder)
                held, size = [], 0
                with fs.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                    for row in _records(source, chunk_bytes):
                        held.append(row)
                        size += len(row["data"] or b"") + 200
                        if size >= 4 * chunk_bytes:
                            yield pa.RecordBatch.from_pylist(held, schema=_CHUNKS)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema=_CHUNKS)

    tasks = max(1, archives.count())
    return per_batch(archives.repartition(tasks), work, CHUNKS)


def page_of(record_id: str) -> Column:
    """The id of the page in a record id that `write_archives` gave; null where the page had none."""
    return F.nullif(F.split_part(record_id, F.lit(":"), F.lit(3)), F.lit(""))


def payload_summary(chunks: DataFrame) -> DataFrame:
    """One row per record: record_id, record_type, refers_to, payload_bytes, payload_digest, n_chunks."""
    return chunks.groupBy("record_id", "record_type", "refers_to").agg(
        F.max("payload_bytes").alias("payload_bytes"), F.max_by("payload_digest", "chunk_no").alias("payload_digest"),
        F.count(F.lit(1)).alias("n_chunks"))
