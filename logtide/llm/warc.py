"""Web archives as chunked record tables.

Pages are written to WARC files and read back as rows of (record, chunk
number), each with the digest of the payload up to there. Neither way ever
holds a whole record: payloads are cut into chunks before they reach the
writer, and the reader decompresses and hashes as it goes. A record of any
size thus costs one chunk of memory.

A payload that other pages share is stored once. The other pages become
revisit records, which name the page that holds it and keep the response
header, and with it the payload's length.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.common import stored, utf8
from logtide.session import work_dir

CHUNK_BYTES = 64 << 10
ARCHIVE_BYTES = 1 << 30
LEAST_SHARED = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("page_id bigint, url string, chunk bigint, start bigint, data binary, digest_so_far string, last boolean, "
          "record_type string, refers_to bigint, payload_bytes bigint, payload_digest string")


def plan_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                 least: int = LEAST_SHARED) -> DataFrame:
    """(page_id, url, payload, n_bytes, digest, refers_to): which pages revisit another's payload.

    Of pages that share a payload of ``least`` bytes or more, the one with the
    largest id holds it. A null page is an empty payload. Pages without an id
    are always written in full, and so is each copy of a repeated holder row.
    """
    full = pages.select(F.col(key).cast("bigint").alias("page_id"), F.col(url).alias("url"), utf8(html).alias("payload"))
    full = full.withColumn("n_bytes", F.octet_length("payload").cast("bigint")).withColumn("digest", F.sha1("payload"))
    narrow = full.where(F.col("n_bytes") >= least).select("page_id", "digest")
    holders = narrow.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = narrow.join(holders, "digest").where("page_id < refers_to").distinct()
    return full.join(revisits, ["page_id", "digest"], "left")


def _header(page_id: int | None, url: str | None, n_bytes: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """The record's header, up to where the payload starts."""
    name = lambda i: f"<urn:page:{'none' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n"
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", name(page_id)), ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(http) + (n_bytes if refers_to is None else 0)))]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", name(refers_to)), ("WARC-Profile", PROFILE)]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n" + http).encode()


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write planned records to compressed WARC files in a shared folder; returns their paths.

    Every task attempt writes files of its own. Only those of attempts that
    succeeded are listed, so lost executors leave neither gaps nor doubles.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pyarrow.fs.FileSystem.from_uri(folder)
        attempt, paths, out, packer = TaskContext.get().taskAttemptId(), [], None, None
        for batch in batches:
            for r in batch.to_pylist():
                if r["chunk"] == 0:  # each record is a gzip member, as readers that seek expect
                    if out is None or out.tell() > ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        paths.append(f"{folder}/pages-{attempt}-{len(paths)}.warc.gz")
                        out = files.open_output_stream(f"{base}/{paths[-1].rsplit('/', 1)[1]}", compression=None)
                    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                    out.write(packer.compress(_header(r["page_id"], r["url"], r["n_bytes"], r["digest"], r["refers_to"], date)))
                out.write(packer.compress(r["data"]))
                if r["last"]:
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    held = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    final = F.greatest(F.ceil(F.octet_length("held") / CHUNK_BYTES) - 1, F.lit(0))
    chunks = (
        records.withColumn("held", held).withColumn("final", final.cast("int"))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("final"))))
        .select("page_id", "url", "n_bytes", "digest", "refers_to", "chunk", (F.col("chunk") == F.col("final")).alias("last"),
                F.substring(F.col("held"), F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)).alias("data")))
    return stored(chunks.mapInArrow(run, "path string"), "archives")


class _Members:
    """Reads the concatenated gzip members of a file as one stream of bounded pieces."""

    def __init__(self, source):
        self.source, self.inflate, self.raw, self.held = source, zlib.decompressobj(31), b"", b""

    def fill(self) -> bool:
        """Take up to one chunk more; False at the end of the file."""
        while True:
            if self.inflate.eof:
                self.raw, self.inflate = self.inflate.unused_data, zlib.decompressobj(31)
            self.raw = self.raw or self.source.read(CHUNK_BYTES)
            if not self.raw:
                return False
            more = self.inflate.decompress(self.raw, CHUNK_BYTES)
            self.raw = self.inflate.unconsumed_tail
            if more:
                self.held += more
                return True

    def until(self, mark: bytes) -> bytes | None:
        """Everything before a mark, which is skipped; None at the end of the file."""
        while mark not in self.held:
            if not self.fill():
                return None
        found, self.held = self.held.split(mark, 1)
        return found

    def take(self, most: int) -> bytes:
        """Some bytes, at least one and at most so many."""
        if not self.held and not self.fill():
            raise EOFError("the archive ends within a record")
        found, self.held = self.held[:most], self.held[most:]
        return found


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _records(stream: _Members, with_data: bool) -> Iterator[tuple]:
    """The chunk rows of an archive."""
    number = lambda name: int(name[10:-1]) if name and name != "<urn:page:none>" else None
    while (header := stream.until(b"\r\n\r\n")) is not None:
        record = _fields(header)
        http = stream.until(b"\r\n\r\n")
        left = int(record["content-length"]) - len(http) - 4
        names = number(record["warc-record-id"]), record.get("warc-target-uri")
        kind, refers = record["warc-type"], number(record.get("warc-refers-to"))
        digest, start, chunk = hashlib.sha1(), 0, 0
        while True:
            data = b""
            while left and len(data) < CHUNK_BYTES:
                data += (more := stream.take(min(left, CHUNK_BYTES - len(data))))
                left -= len(more)
            digest.update(data)
            whole = (start + len(data), digest.hexdigest())
            if kind == "revisit":  # its payload is elsewhere; the headers describe it
                whole = int(_fields(http)["content-length"]), record["warc-payload-digest"].removeprefix("sha1:")
            yield (*names, chunk, start, data if with_data else None, digest.hexdigest(), not left, kind, refers,
                   *(whole if not left else (None, None)))
            start, chunk = start + len(data), chunk + 1
            if not left:
                break
        stream.until(b"\r\n\r\n")


def read_chunks(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunked record table of the archives in column ``path``.

    One row per chunk of a payload, in order: its number, its first byte, the
    bytes themselves, and the SHA-1 of the payload so far. The last chunk of a
    record also has the length and digest of the whole payload. An empty
    payload has one empty chunk.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.bool_(),
                 pa.string(), pa.int64(), pa.int64(), pa.string()]
        names = [c.split()[0] for c in CHUNKS.split(", ")]
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, place = pyarrow.fs.FileSystem.from_uri(path)
                rows = []
                with files.open_input_stream(place, compression=None) as source:
                    for row in _records(_Members(source), with_data):
                        rows.append(row)
                        if len(rows) == 256:
                            yield table(rows)
                            rows = []
                if rows:
                    yield table(rows)

    return archives.repartition(max(1, archives.count())).mapInArrow(run, CHUNKS)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write pages to archives below the shared checkpoint folder, or in a given one, and list the files."""
    return write_archives(plan_records(pages), folder or work_dir(pages.sparkSession, "warc"))
