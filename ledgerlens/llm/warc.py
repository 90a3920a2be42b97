"""Web archives (WARC 1.1): write pages, index every record, read selected ones back.

Writing returns an index with the file, offset and length of every record, its
URL and its digest. Reading starts from that index: the records wanted are
sorted by file and offset, neighbouring ones are fetched by a single byte-range
read, and nothing else of the archives is touched.

Archives lie in a folder that all executors share, on any file system that
pyarrow can open. Each task attempt writes a file of its own and only finished
tasks enter the index, so a retried task leaves no half-written record behind.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import new_path, stored

INDEX = "page_id long, url string, payload_digest string, record_type string, file string, offset long, length long"
GAP = 64 * 1024
LONGEST_READ = 8 * 1024 * 1024
BYTES_PER_TASK = 32 * 1024 * 1024
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id)).urn}>"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record. A revisit keeps the HTTP header, which holds the payload's length, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or f"urn:page:{page_id}")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, the HTTP fields and the payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, refers_to``: pages whose payload a page with a larger number has as well.

    Payloads under ``least_bytes`` are never replaced. Only digests travel, and
    they are combined before the shuffle, so a payload shared by a third of all
    pages costs no more than others.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    seen = pages.select("page_id", F.octet_length(payload).alias("size"), F.sha1(payload).alias("digest")).where(F.col("size") >= least_bytes)
    groups = seen.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
    shared = groups.where("first < refers_to").select("digest", "refers_to")
    return seen.join(shared, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write a gzipped record for each row of ``pages`` (``page_id, url, html``) and return the index, itself stored.

    A null html is an empty payload; a page without a URL gets one made from its number.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        path, offset = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with target.open_output_stream(path, compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    payload = (html or "").encode()
                    packer = zlib.compressobj(4, wbits=31)
                    data = packer.compress(record(page_id, url, payload, refers_to, date)) + packer.flush()
                    out.write(data)
                    rows.append((page_id, url, digest(payload), "response" if refers_to is None else "revisit", path, offset, len(data)))
                    offset += len(data)
                yield table(rows, INDEX)

    marked = pages.select("page_id", "url", "html").join(revisits(pages, least_bytes), "page_id", "left")
    return stored(marked.select("page_id", "url", "html", "refers_to").mapInArrow(write, INDEX), "archive-index")


def table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def ranges(rows: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Slices of ``rows`` (file, offset, length; sorted) that one read each can fetch."""
    start = 0
    for i in range(1, len(rows) + 1):
        if i < len(rows):
            (file, at, n), (next_file, next_at, next_n) = rows[i - 1], rows[i]
            if file == next_file and 0 <= next_at - at - n <= GAP and next_at + next_n - rows[start][1] <= LONGEST_READ:
                continue
        yield start, i
        start = i


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` lists, by coalesced byte-range reads.

    Returns ``page_id, url, record_type, payload_digest, payload_bytes,
    refers_to_record`` and the ``payload`` of responses. A payload that no
    longer fits its digest is an error.
    """
    spark = index.sparkSession
    schema = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to_record string"
    schema += ", payload binary" if with_payload else ""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows = list(zip(*(batch[c].to_pylist() for c in ("file", "offset", "length", "page_id", "url"))))
            for start, end in ranges([r[:3] for r in rows]):
                first, last = rows[start], rows[end - 1]
                with source.open_input_file(first[0]) as archive:
                    data = archive.read_at(last[1] + last[2] - first[1], first[1])
                found = []
                for _, offset, length, page_id, url in rows[start:end]:
                    at = offset - first[1]
                    fields, http, payload = parsed(zlib.decompress(data[at : at + length], wbits=31))
                    said = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response" and digest(payload) != said:
                        raise ValueError(f"the payload of page {page_id} in {first[0]} is damaged")
                    row = (page_id, url, fields["WARC-Type"], said, int(http["Content-Length"]), fields.get("WARC-Refers-To"))
                    found.append((*row, payload) if with_payload else row)
                yield table(found, schema)

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // BYTES_PER_TASK))
    wanted = index.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return wanted.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, storing equal payloads once, then list every record as read back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    folder = new_path(spark, "archives")
    index = write_archives(pages, folder)
    records = read_records(index, folder, with_payload=False)
    # A revisit names its response by record id; the response's page number comes from the largest page of its digest.
    responses = index.groupBy("payload_digest").agg(F.max("page_id").alias("response"))
    shared = index.where("record_type = 'revisit'").select("payload_digest").distinct().join(responses, "payload_digest")
    return (
        records.join(shared, "payload_digest", "left")
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            F.when(F.col("record_type") == "revisit", F.col("response")).alias("refers_to"),
            "url",
        )
    )
