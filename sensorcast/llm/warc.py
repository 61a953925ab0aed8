"""WARC archives of crawled pages: writing, normalising to one gzip member per record, and reading by offset.

Crawlers often compress a whole archive as one gzip stream. Such a file can only be read from its start. The normaliser
inflates it once, writes every record as a gzip member of its own and lists the members in an index beside the archive,
so that any record can be read alone. Payloads that another record already holds become revisit records on the way.

Pages stay in their tasks: only digests, ids and file names are shuffled. Each attempt of a task writes files of its
own, and only files named by a finished attempt are used, so tasks can be repeated at any time.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast import workspace
from sensorcast.llm.storage import stored, table

#: Payloads under this size are always written in full.
LEAST_REVISIT_BYTES = 100
MOST_TASKS = 20_000
REVISIT_PARTS = 32
#: A new archive is begun when one holds so many bytes of pages.
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 20
#: The pages table has no crawl times; records need a date.
CRAWL_DATE = "1970-01-01T00:00:00Z"
INDEX_COLUMNS = "archive string, offset bigint, length bigint"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI, such as file:, hdfs: or s3a:."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One WARC record; with refers_to a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": CRAWL_DATE,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, payload and end of the record that begins at `at`; None if it isn't complete yet."""
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return None
    headers = dict(line.split(": ", 1) for line in data[at:head].decode().split("\r\n")[1:])
    begin, end = head + 4, head + 4 + int(headers["Content-Length"])
    if end + 4 > len(data):
        return None
    return headers, data[data.index(b"\r\n\r\n", begin, end) + 4 : end], end + 4


def page_of(urn: str) -> int:
    return int(urn.removeprefix("<urn:page:").removesuffix(">"))


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write pages to archives that are one gzip stream each; list their records."""
    system, path = open_folder(folder)
    name, size, out, stream = "", 0, None, None

    def close() -> None:
        if out is not None:
            out.write(stream.flush())
            out.close()

    for batch in batches:
        rows = []
        for page, url, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html")), strict=True):
            if out is None or size > ARCHIVE_BYTES:
                close()
                name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                out, stream = system.open_output_stream(f"{path}/{name}", compression=None), zlib.compressobj(4, wbits=31)
            payload = (html or "").encode()
            out.write(stream.compress(record(page, url, payload)))
            size += len(payload)
            rows.append((name, page, len(payload), hashlib.sha256(payload).hexdigest()))
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["archive", "page_id", "payload_bytes", "digest"])
    close()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) to archives in a shared folder, each compressed as a whole.

    Returns archive, page_id, payload_bytes and digest of each record. Rows without a page_id are left out; a null html
    is an empty payload.
    """
    open_folder(folder)[0].create_dir(open_folder(folder)[1], recursive=True)
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")).where("page_id IS NOT NULL")
    return stored(rows.mapInArrow(partial(_write, folder=folder), "archive string, page_id bigint, payload_bytes bigint, digest string"), "warc")


def _records(system: fs.FileSystem, path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records of an archive that may be one gzip stream or several, inflated once from start to end."""
    data, at, inflate = b"", 0, zlib.decompressobj(wbits=31)
    with system.open_input_stream(path, compression=None) as file:
        while chunk := file.read(READ_BYTES):
            while chunk:
                data += inflate.decompress(chunk)
                chunk = inflate.unused_data
                if chunk:
                    inflate = zlib.decompressobj(wbits=31)
            while found := parse(data, at):
                headers, payload, at = found
                yield headers, payload
            data, at = data[at:], 0


def _normalise(batches: Iterator[pa.RecordBatch], source: str, target: str) -> Iterator[pa.RecordBatch]:
    (system, source_path), (_, target_path) = open_folder(source), open_folder(target)
    for batch in batches:
        for archive, revisits in zip(batch.column("archive").to_pylist(), batch.column("revisits").to_pylist(), strict=True):
            original = {r["page_id"]: r["first_id"] for r in revisits}
            name, offset, index = f"{archive.removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}", 0, []
            with system.open_output_stream(f"{target_path}/{name}.warc.gz", compression=None) as out:
                for headers, payload in _records(system, f"{source_path}/{archive}"):
                    page = page_of(headers["WARC-Record-ID"])
                    stream = zlib.compressobj(4, wbits=31)
                    member = stream.compress(record(page, headers["WARC-Target-URI"], payload, original.get(page))) + stream.flush()
                    out.write(member)
                    index.append(f"{name}.warc.gz\t{offset}\t{len(member)}\n")
                    offset += len(member)
            with system.open_output_stream(f"{target_path}/{name}.idx", compression=None) as out:
                out.write("".join(index).encode())
            yield pa.record_batch([pa.array([f"{name}.idx"]), pa.array([len(index)])], ["index", "n_records"])


def normalise_archives(records: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite archives so that each record is a gzip member of its own, with an index file beside each archive.

    records: as write_archives returns them. Of equal payloads of LEAST_REVISIT_BYTES or more, the page with the smallest
    id keeps the payload and the others become revisits of it. Returns index (file name) and n_records.
    """
    open_folder(target)[0].create_dir(open_folder(target)[1], recursive=True)
    first = records.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    revisits = records.join(first, "digest").where((F.col("page_id") != F.col("first_id")) & (F.col("payload_bytes") >= LEAST_REVISIT_BYTES)).select("archive", F.struct("page_id", "first_id").alias("revisit"))
    work = records.select("archive", F.lit(None).cast("struct<page_id: bigint, first_id: bigint>").alias("revisit")).distinct().unionByName(revisits)
    # An archive is one unit of work, and holds a bounded number of pages. Its row is tiny, so Spark would put many into one task.
    n_archives = records.select("archive").distinct().count()
    per_archive = work.groupBy("archive").agg(F.collect_list("revisit").alias("revisits")).repartition(min(max(n_archives, 1), MOST_TASKS), "archive")
    return stored(per_archive.mapInArrow(partial(_normalise, source=source, target=target), "index string, n_records bigint"), "warc")


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    system, path = open_folder(folder)
    for batch in batches:
        rows, opened, file = [], None, None
        for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True):
            if archive != opened:
                opened, file = archive, system.open_input_file(f"{path}/{archive}")
            headers, payload, _ = parse(zlib.decompress(file.read_at(length, offset), wbits=31))
            refers = headers.get("WARC-Refers-To")
            rows.append((page_of(headers["WARC-Record-ID"]), headers["WARC-Type"], refers and page_of(refers), headers["WARC-Target-URI"], None if refers else payload))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["page_id", "record_type", "refers_to", "url", "payload"])


def read_archives(spark: SparkSession, folder: str, indexes: DataFrame) -> DataFrame:
    """Read normalised archives record by record through their indexes.

    indexes: as normalise_archives returns them; index files of unfinished attempts are not read. Returns page_id,
    record_type, refers_to, url and payload (null for a revisit).
    """
    members = spark.read.schema(INDEX_COLUMNS).option("sep", "\t").csv(folder, pathGlobFilter="*.idx")
    finished = indexes.select(F.regexp_replace("index", "idx$", "warc.gz").alias("archive"))
    return members.join(finished, "archive", "left_semi").mapInArrow(partial(_read, folder=folder), "page_id bigint, record_type string, refers_to bigint, url string, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and describe each page from what is read back.

    The size and digest of a revisited payload are those of the record it refers to.
    """
    folder = workspace.run_dir(spark, "warc")
    records = write_archives(table(spark, tables_dir, "pages"), f"{folder}/whole")
    indexes = normalise_archives(records, f"{folder}/whole", f"{folder}/members")
    read = read_archives(spark, f"{folder}/members", indexes)
    described = stored(read.select("page_id", "record_type", "refers_to", F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")), "warc")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses, revisits = described.where("refers_to IS NULL"), described.where("refers_to IS NOT NULL")
    # One page may have a large share of all revisits, so each original is there once for every part of its revisits.
    referred = responses.withColumnRenamed("refers_to", "none").join(revisits.select("refers_to").distinct(), F.col("page_id") == F.col("refers_to"))
    originals = referred.groupBy("refers_to").agg(F.first("payload_bytes").alias("payload_bytes"), F.first("payload_digest").alias("payload_digest"))
    originals = originals.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(REVISIT_PARTS - 1))))
    parted = revisits.drop("payload_bytes", "payload_digest").withColumn("part", F.pmod(F.hash("page_id"), F.lit(REVISIT_PARTS)))
    return responses.select(*columns).unionByName(parted.join(originals, ["refers_to", "part"], "left").select(*columns))
