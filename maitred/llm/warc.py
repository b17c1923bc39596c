"""WARC archives: writing, normalising to one gzip member per record, reading.

Spark writes each partition of pages as one text file of WARC records, compressed as
a single gzip stream.  Such a file can only be read from its start.  The normaliser
inflates the stream once and rewrites every record as a gzip member of its own, with
an index file beside the archive that holds each record's offset and length, so any
record can be read alone.

Archives go to the session's shared work folder.  A task names its files after its
attempt, and only the files that a finished task reports are read, so lost executors
leave at most files that nobody uses.

A null page is an empty payload, a null URL an empty address.  Rows with equal
payloads of at least 100 bytes refer to the one with the smallest page_id; rows that
repeat that page_id as well are responses too.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.session import materialize, run_folder

REVISIT_BYTES = 100
FILE_RECORDS = 200_000
ID = "urn:page:"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path, and the path in it."""
    scheme, _, rest = path.partition(":")
    if not rest or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest or path).lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a:", "s3:", 1))


def record_text(refers_to: Column) -> Column:
    """One WARC record of a page; the writer adds the last line feed."""
    revisit = refers_to.isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    named = lambda page_id: F.concat(F.lit(f"<{ID}"), page_id.cast("string"), F.lit(">"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.coalesce(line("WARC-Record-ID", named(F.col("page_id"))), F.lit("")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x1F]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("Payload-Length", F.col("size")),
        F.coalesce(line("WARC-Refers-To", named(refers_to)), F.lit("")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("payload")), F.lit("\r\n\r"))


def write_streams(pages: DataFrame, folder: str) -> None:
    """Write pages as WARC files of one gzip stream each."""
    full = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    full = (full.withColumn("digest", F.sha2("payload", 256))
            .withColumn("size", F.octet_length("payload")))
    first = (full.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
             .where("first < last").select(F.col("digest").alias("_digest"), "first"))
    refers_to = F.when(F.col("page_id") > F.col("first"), F.col("first"))
    (full.join(first, F.col("digest") == F.col("_digest"), "left")
     .select(record_text(refers_to).alias("value")).write
     .option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def read_record(stream) -> tuple[bytes, dict[str, str], bytes] | None:
    """The next record's header bytes, fields and content, or None at the end."""
    head = stream.readline()
    if not head:
        return None
    lines = [head]
    while (line := stream.readline()) not in (b"\r\n", b""):
        lines.append(line)
    fields = dict(x.decode().rstrip("\r\n").partition(": ")[::2] for x in lines[1:])
    content = stream.read(int(fields["Content-Length"]))
    stream.read(4)
    return b"".join(lines), fields, content


def normalise_file(source: str, target: str, level: int = 3) -> int:
    """Rewrite one archive with a gzip member per record and an index; return the records."""
    store, path = open_store(source)
    out_store, out_path = open_store(target)
    offset = count = 0
    with (store.open_input_stream(path, compression=None) as packed, gzip.open(packed) as stream,
          out_store.open_output_stream(out_path, compression=None) as out,
          out_store.open_output_stream(out_path + ".idx", compression=None) as index):
        while record := read_record(stream):
            head, fields, content = record
            member = gzip.compress(head + b"\r\n" + content + b"\r\n\r\n", level, mtime=0)
            out.write(member)
            index.write(f"{offset}\t{len(member)}\t{fields.get('WARC-Record-ID', '')}\n".encode())
            offset, count = offset + len(member), count + 1
    return count


def normalise(streams: DataFrame, folder: str) -> DataFrame:
    """(archive, records) for each archive rewritten from the paths in ``streams``."""

    def run(batches):
        for batch in batches:
            for source in batch.column("path").to_pylist():
                target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                yield pa.RecordBatch.from_pydict(
                    {"archive": [target], "records": [normalise_file(source, target)]})

    spark = streams.sparkSession
    open_store(folder)[0].create_dir(open_store(folder)[1])
    tasks = max(1, spark.sparkContext.defaultParallelism)
    return materialize(streams.select("path").repartition(max(tasks, streams.count()), "path")
                       .mapInArrow(run, "archive string, records bigint"))


def indexed_records(archive: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and content of the records of an archive, each read by its offset."""
    store, path = open_store(archive)
    with (store.open_input_stream(path + ".idx", compression=None) as index,
          store.open_input_file(path) as packed):
        for entry in index.read().decode().splitlines():
            offset, length, _ = entry.split("\t")
            member = gzip.decompress(packed.read_at(int(length), int(offset)))
            head, _, rest = member.partition(b"\r\n\r\n")
            fields = dict(x.partition(": ")[::2] for x in head.decode().split("\r\n")[1:])
            yield fields, rest[:int(fields["Content-Length"])]


def read_archives(archives: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of every record."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    schema = pa.schema(list(zip(names, kinds)))

    def page(record_id: str | None) -> int | None:
        return int(record_id.strip("<>").removeprefix(ID)) if record_id else None

    def row(fields: dict[str, str], content: bytes) -> tuple:
        kind = fields["WARC-Type"]
        own = kind == "response"
        return (page(fields.get("WARC-Record-ID")),
                len(content) if own else int(fields["Payload-Length"]),
                hashlib.sha256(content).hexdigest() if own
                else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                kind, page(fields.get("WARC-Refers-To")))

    def run(batches):
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                rows = []
                for fields, content in indexed_records(archive):
                    rows.append(row(fields, content))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], schema=schema)

    return archives.mapInArrow(run, "page_id bigint, payload_bytes bigint, payload_digest string, "
                                    "record_type string, refers_to bigint")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages to normalised archives in ``folder``; returns (archive, records)."""
    write_streams(pages, f"{folder}/streams")
    streams = (pages.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.gz")
               .load(f"{folder}/streams").select("path"))
    return normalise(streams, f"{folder}/archives")


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and read every record back."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return read_archives(archive_pages(pages, run_folder(spark, "warc")))
