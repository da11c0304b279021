"""Read and write WARC 1.1 archives (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    substr,
)

from tidemark.llm.documents import select_columns
from tidemark.llm.tasks import map_batches, iter_rows
from tidemark.sources.paths import qualify_path

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n|" + re.escape(_GZIP_MAGIC))
_HEADER = re.compile(
    rb"WARC/1\.[01]\r\n((?:[\w-]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*+)++)\r\n"
)
_FIELD = re.compile(r"^([\w-]+):[ \t]*([^\r]*)", re.MULTILINE)
_INFLATE_STEP = 1 << 14
_RECORDS_PER_BATCH = 256


class Record(NamedTuple):
    """A WARC record's byte range, header fields (keyed by lowercase name) and content block.

    Corrupt bytes between records are represented as a record with no fields or block.
    """

    offset: int
    length: int
    fields: dict[str, str] | None = None
    block: bytes | None = None

    @property
    def is_sound(self) -> bool:
        """Whether the record was parsed and its block matches the declared SHA-1, SHA-256 or MD5 digest, if any."""
        if self.fields is None:
            return False
        algorithm, _, expected = (
            self.fields.get("warc-block-digest", "").lower().partition(":")
        )
        if algorithm not in ("sha1", "sha256", "md5"):
            return True
        digest = hashlib.new(algorithm, self.block).digest()
        return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
            digest
        ).decode().lower().rstrip("=")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime,
    records_per_file: int = 1000,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to a new directory as uncompressed resource records, without a shuffle.

    ``fetched_at`` is in UTC. NULL html becomes an empty block, and a NULL id or URL becomes an empty field. Line breaks
    in URLs are percent-encoded. Rows are not deduplicated. Other columns are ignored.
    """
    html, url = (
        coalesce(col(name).cast("string"), lit("")) for name in ("html", "url")
    )
    page_id = coalesce(col("page_id").cast("long").cast("string"), lit(""))
    id_hash = md5(concat_ws(" ", page_id, url, "digest"))
    fields = {
        "WARC-Type": lit("resource"),
        "WARC-Record-ID": regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        ),
        "WARC-Date": lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": replace(
            replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        ),
        "WARC-Page-ID": page_id,
        "WARC-Block-Digest": concat(lit("sha256:"), "digest"),
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(html).cast("string"),
    }
    header = (concat(lit(f"{field}: "), value) for field, value in fields.items())
    hashed_pages = select_columns(pages, "page_id", "url", "html").withColumn(
        "digest", sha2(html, 256)
    )
    records = hashed_pages.select(
        concat_ws("\r\n", lit("WARC/1.1"), *header, lit(""), html).alias("record")
    )
    records.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, lineSep=_BLANK_LINE.decode()
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file under ``input_dir`` into a row with its relative path (``archive``) and ``content``.

    A task loads a whole file, so executor memory must be a few times the largest file size. Empty files are skipped.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(input_dir)
    )
    return files.select(
        substr("path", lit(len(qualify_path(spark, input_dir)) + 2)).alias("archive"),
        "content",
    )


def read_records(archives: DataFrame) -> DataFrame:
    """Return ``archive``, ``offset``, ``length``, ``fields``, ``block`` and ``is_sound`` for each :class:`Record`."""

    def parse_batches(batches):
        for archive, content in iter_rows(batches, at_once=1):
            records = split_records(content or b"")
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                columns = dict(zip(Record._fields, zip(*chunk)))
                yield {
                    "archive": [archive] * len(chunk),
                    **columns,
                    "is_sound": [record.is_sound for record in chunk],
                }

    schema = "archive STRING, offset LONG, length LONG, fields MAP<STRING, STRING>, block BINARY, is_sound BOOLEAN"
    return map_batches(
        select_columns(archives, "archive", "content"), parse_batches, schema
    )


def split_records(content: bytes) -> Iterator[Record]:
    """Yield records (plain or one per gzip member) that cover every byte. Parsing resumes after corrupt data."""
    last_record_end = position = 0
    while start := _RECORD_START.search(content, position):
        record = (
            _parse_gzip_record if start[0] == _GZIP_MAGIC else _parse_plain_record
        )(content, start.start())
        if record is None:
            position = start.end()
            continue
        if record.offset > last_record_end:
            yield Record(last_record_end, record.offset - last_record_end)
        yield record
        last_record_end = position = record.offset + record.length
    if last_record_end < len(content):
        yield Record(last_record_end, len(content) - last_record_end)


def _parse_plain_record(content: bytes, offset: int) -> Record | None:
    if not (header := _HEADER.match(content, offset)):
        return None
    fields = {
        name.lower(): value
        for name, value in _FIELD.findall(header[1].decode(errors="replace"))
    }
    if not re.fullmatch(
        r"[0-9]{1,18} *", content_length := fields.get("content-length", "")
    ):
        return None
    end = header.end() + int(content_length)
    if not content.startswith(_BLANK_LINE, end):
        return None
    return Record(
        offset, end + len(_BLANK_LINE) - offset, fields, content[header.end() : end]
    )


def _parse_gzip_record(content: bytes, offset: int) -> Record | None:
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    end = offset
    try:
        while not decompressor.eof and end < len(content):
            parts.append(
                decompressor.decompress(chunk := content[end : end + _INFLATE_STEP])
            )
            end += len(chunk)
    except zlib.error:
        return None
    record = _parse_plain_record(b"".join(parts), 0) if decompressor.eof else None
    return record and record._replace(
        offset=offset, length=end - len(decompressor.unused_data) - offset
    )
