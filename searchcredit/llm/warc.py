"""Web archives (WARC 1.1) of page tables, written and read in chunks.

A payload longer than a chunk is written as a segmented record: a first record
and continuation records. Reading gives a table of chunks, a row for each
record identifier and chunk number with the chunk's bytes and the digest so far.
A reading task holds one packed archive, and unpacks it chunk by chunk.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

_CHUNKS = "record_id string, chunk int, record_type string, refers_to string, digest string, n_bytes long, running_digest string"

# Chunks are handed to Spark in batches of at most so many rows, or little more than so many bytes.
BATCH_ROWS = 5000
BATCH_BYTES = 1 << 24


def _base32(digests: pd.Series) -> pd.Series:
    return digests.map(lambda d: base64.b32encode(d).decode())


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to`` of each row of ``pages``.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the
    smallest id holds the payload and the others refer to it. A null html is an
    empty payload; null ids hold their own payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest = F.pandas_udf(_base32, "string")(F.unhex(F.sha1(payload)))
    keyed = pages.select("page_id", "url", payload.alias("payload"), digest.alias("digest"))
    first = (
        keyed.where(F.octet_length("payload") >= least_bytes)
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_pages"))
        .where("_pages > 1")
    )
    other = (F.octet_length("payload") >= least_bytes) & (F.col("_first") < F.col("page_id"))
    return keyed.join(first, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "payload", "digest", F.when(other, F.col("_first")).alias("refers_to")
    )


def write_warc(records: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Writes rows of :func:`with_revisits` as compressed archives, one for each partition, below ``path``."""
    size = F.octet_length("payload")
    revisit = F.col("refers_to").isNotNull()
    segments = F.when(revisit, F.lit(1)).otherwise(F.greatest(F.ceil(size / chunk_bytes), F.lit(1)).cast("int"))
    # Ids may repeat in the table, so each row's number is part of its record's name.
    cut = records.withColumn("_row", F.monotonically_increasing_id()).withColumn("_segments", segments).withColumn("_segment", F.explode(F.sequence(F.lit(1), F.col("_segments"))))
    block = F.when(revisit, F.lit(b"")).otherwise(
        F.substring(F.col("payload"), (F.col("_segment") - 1) * chunk_bytes + 1, F.lit(chunk_bytes))
    )
    name = F.concat_ws(":", F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.col("_row").cast("string"))
    first, many = F.col("_segment") == 1, F.col("_segments") > 1
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    optional = lambda when, key, value: F.when(when, line(key, value)).otherwise(F.lit(""))
    identifier = F.concat(F.lit("<urn:page:"), name, F.when(first, F.lit("")).otherwise(F.concat(F.lit(":"), F.col("_segment").cast("string"))), F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(~first, F.lit("continuation")).when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", identifier),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        optional(F.col("url").isNotNull(), "WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "_")),
        optional(revisit, "WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        optional(many, "WARC-Segment-Number", F.col("_segment").cast("string")),
        optional(~first, "WARC-Segment-Origin-ID", F.concat(F.lit("<urn:page:"), name, F.lit(">"))),
        optional(many & (F.col("_segment") == F.col("_segments")), "WARC-Segment-Total-Length", size.cast("string")),
        F.lit("Content-Type: text/html\r\n"),
        line("Content-Length", F.octet_length("_block").cast("string")),
        F.lit("\r\n"),
    )
    # A record ends with two line ends, which the text writer puts after each row.
    rows = cut.withColumn("_block", block).select(F.concat(head.cast("binary"), F.col("_block")).cast("string").alias("value"))
    rows.write.text(path, compression="gzip", lineSep="\r\n\r\n")


class _Stream:
    """Bytes of a gzip file, unpacked as they are asked for."""

    def __init__(self, packed: pa.Buffer, step: int = 1 << 16):
        self.packed, self.step, self.at = memoryview(packed), step, 0
        self.unpack, self.ready = zlib.decompressobj(31), b""

    def _more(self) -> bool:
        if self.unpack.eof:  # archives may be made of many gzip members
            rest = self.unpack.unused_data
            self.at -= len(rest)
            self.unpack = zlib.decompressobj(31)
        source = self.unpack.unconsumed_tail
        if not source:
            source = self.packed[self.at : self.at + self.step]
            self.at += len(source)
        if not len(source):
            return False
        self.ready += self.unpack.decompress(source, self.step)
        return True

    def line(self) -> bytes:
        while b"\n" not in self.ready:
            if not self._more():
                break
        line, _, self.ready = self.ready.partition(b"\n")
        return line.rstrip(b"\r")

    def ended(self) -> bool:
        while not self.ready:
            if not self._more():
                return True
        return False

    def take(self, most: int) -> bytes:
        if self.ended():
            raise ValueError("the archive ends within a record")
        piece, self.ready = self.ready[:most], self.ready[most:]
        return piece


def _records(packed: pa.Buffer, chunk_bytes: int) -> Iterator[tuple]:
    stream, digest, number, origin, kind, refers, told = _Stream(packed), hashlib.sha1(), 0, None, None, None, None
    while not stream.ended():
        if not stream.line().startswith(b"WARC/"):
            continue  # the empty lines between records
        fields = {}
        while line := stream.line():
            key, _, value = line.decode().partition(":")
            fields[key.lower()] = value.strip()
        if fields["warc-type"] == "continuation":
            if fields["warc-segment-origin-id"] != origin:
                raise ValueError("a continuation record doesn't follow its record")
        else:
            digest, number = hashlib.sha1(), 0
            origin, kind, refers = fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to")
            told = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        left = int(fields["content-length"])
        while left or not number:
            size, pieces = 0, []
            while left and size < chunk_bytes:
                piece = stream.take(min(left, chunk_bytes - size))
                digest.update(piece)
                pieces.append(piece)
                size, left = size + len(piece), left - len(piece)
            yield origin, number, kind, refers, told, size, base64.b32encode(digest.digest()).decode(), b"".join(pieces)
            number += 1


def read_warc(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES, payload: bool = True) -> DataFrame:
    """Chunks of all records of the archives below ``path``, with the payload's digest up to each chunk.

    Column ``payload`` holds the chunk's bytes; those who need only sizes and
    digests can leave it out. A revisit has no bytes of its own.
    """
    columns = _CHUNKS + ", payload binary" * payload

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("content"):
                rows, held = [], 0
                for row in _records(packed.as_buffer(), chunk_bytes):
                    rows.append(dict(zip(schema.names, row)))
                    held += len(row[-1]) * payload
                    if len(rows) == BATCH_ROWS or held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in columns.split(", ")])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, columns)


def archived_payloads(chunks: DataFrame) -> DataFrame:
    """One row per record of :func:`read_warc`: its size and digest, for revisits those of the record they refer to."""
    last = F.max_by("running_digest", "chunk")
    records = chunks.groupBy("record_id").agg(
        F.sum("n_bytes").alias("n_bytes"), last.alias("found_digest"), F.first("digest").alias("digest"),
        F.first("record_type").alias("record_type"), F.first("refers_to").alias("refers_to"),
    )
    held = (
        records.where("record_type = 'response'")
        .groupBy("digest")
        .agg(F.first("n_bytes").alias("_bytes"), F.first("found_digest").alias("_digest"))
    )
    revisits = records.where("record_type = 'revisit'").join(held, "digest", "left")
    others = records.where("record_type <> 'revisit'").withColumns({"_bytes": F.col("n_bytes"), "_digest": F.col("found_digest")})
    return revisits.unionByName(others).select(
        "record_id", "record_type", "refers_to", "digest",
        F.col("_bytes").alias("payload_bytes"), F.col("_digest").alias("payload_digest"),
    )
