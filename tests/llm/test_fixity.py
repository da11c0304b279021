"""Tests for WARC round trips and fixity audits. All pages are synthetic, and corruption is injected on purpose."""

import gzip
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, when

from tests.llm.support import sort_rows, generate_text, with_conflicting_columns
from tests.support import rows
from tidemark.llm.fixity import audit_replicas, diff_merkle_trees, build_merkle_trees
from tidemark.llm.scratch import checkpoint_reliably
from tidemark.llm.warc import read_archives, read_records, split_records, write_archives
from tidemark.sources.inputs import create_local_dataframe

PAGE_SCHEMA = "page_id LONG, url STRING, html STRING"


def record(number: int, size: int = 20_000) -> bytes:
    header = f"WARC/1.0\r\nWARC-Record-ID: <{number:03}>\r\nX-Folded: a\r\n b\r\nContent-Length: {size}\r\n\r\n"
    return header.encode() + b"x" * size + b"\r\n\r\n"


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def create_archives_df(spark, *files: tuple):
    return create_local_dataframe(spark, files, "archive STRING, content BINARY")


RECORD_SIZE = len(record(0))
ARCHIVE_CONTENT = b"".join(map(record, range(120)))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([record(1, 5), gzip.compress(record(2, 0)), record(3, 9)[:-6]])
        | st.binary()
    )
)
def test_records_and_gaps_cover_every_byte_once(parts):
    content = b"".join(parts)
    assert (
        b"".join(
            content[segment.offset :][: segment.length]
            for segment in split_records(content)
        )
        == content
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>é</p>")] * 2 + [
        (None, None, None),
        (2, "http://b.example/\r\nX: y", ""),
    ]
    pages += [
        (3, "http://c.example/", record(9).decode()),
        (4, "http://d.example/", generate_text(1, 100_000)),
    ]
    output_dir = str(tmp_path / "crawl 1")
    write_archives(
        with_conflicting_columns(create_local_dataframe(spark, pages, PAGE_SCHEMA)),
        output_dir,
        datetime(2024, 1, 2),
        4,
    )
    records = read_records(read_archives(spark, output_dir)).collect()
    assert len({row.archive for row in records}) == 2 and all(
        row.archive.startswith("part-") for row in records
    )
    assert all(
        row.is_sound and row.fields["warc-date"] == "2024-01-02T00:00:00Z"
        for row in records
    )
    assert sort_rows(
        (row.fields["warc-target-uri"], row.block.decode()) for row in records
    ) == sort_rows(
        ((url or "").replace("\r\n", "%0D%0A"), html or "") for _, url, html in pages
    )
    content = read_archives(spark, output_dir).first().content
    assert not list(split_records(flip_bit(content, len(content) - 6)))[-1].is_sound


def test_audit_locates_every_type_of_corruption(spark):
    members = [gzip.compress(record(number)) for number in range(3)]
    gzipped = b"".join(members)
    corrupted = {
        "intact": ARCHIVE_CONTENT,
        "block": flip_bit(ARCHIVE_CONTENT, 70 * RECORD_SIZE + 900),
        "header": flip_bit(ARCHIVE_CONTENT, 3 * RECORD_SIZE),
        "cut": ARCHIVE_CONTENT[: 119 * RECORD_SIZE - 50],
        "dropped": ARCHIVE_CONTENT[: 118 * RECORD_SIZE]
        + ARCHIVE_CONTENT[119 * RECORD_SIZE :],
        "grown": ARCHIVE_CONTENT + b"junk",
    }
    original_df = create_archives_df(
        spark,
        *((name, ARCHIVE_CONTENT) for name in corrupted),
        ("zipped", gzipped),
        ("lost", record(7)),
    )
    replica_df = create_archives_df(
        spark, *corrupted.items(), ("zipped", flip_bit(gzipped, len(members[0]) + 30))
    )
    report_df = audit_replicas(original_df, {"bad": replica_df, "good": original_df})
    assert rows(
        report_df,
        "replica",
        "archive",
        "finding",
        "record_id",
        "offset",
        "replica_offset",
    ) == [
        ("bad", "block", "altered", "<070>", 70 * RECORD_SIZE, 70 * RECORD_SIZE),
        ("bad", "cut", "altered", "<118>", 118 * RECORD_SIZE, 118 * RECORD_SIZE),
        ("bad", "cut", "missing", "<119>", 119 * RECORD_SIZE, None),
        ("bad", "dropped", "missing", "<118>", 118 * RECORD_SIZE, None),
        ("bad", "dropped", "moved", "<119>", 119 * RECORD_SIZE, 118 * RECORD_SIZE),
        ("bad", "grown", "unexpected", None, 120 * RECORD_SIZE, 120 * RECORD_SIZE),
        ("bad", "header", "altered", "<003>", 3 * RECORD_SIZE, 3 * RECORD_SIZE),
        ("bad", "lost", "missing", "<007>", 0, None),
        ("bad", "zipped", "altered", "<001>", len(members[0]), len(members[0])),
    ]


def test_merkle_diff_skips_matching_subtrees(spark):
    original_df, replica_df = (
        checkpoint_reliably(build_merkle_trees(create_archives_df(spark, ("a", c))))
        for c in (ARCHIVE_CONTENT, flip_bit(ARCHIVE_CONTENT, 900))
    )
    # Inject bad digests that the diff would only see if it descended into matching subtrees.
    in_matching_subtree = expr(
        "level = 0 AND node >= 65536 OR level = 1 AND node >= 16"
    )
    replica_df = replica_df.withColumn(
        "digest", when(in_matching_subtree, lit(b"wrong")).otherwise(col("digest"))
    )
    assert rows(diff_merkle_trees(original_df, replica_df), "finding", "record_id") == [
        ("altered", "<000>")
    ]


def test_handles_null_empty_and_duplicate_archives(spark):
    original_df = create_archives_df(
        spark,
        (None, record(1)),
        ("twice", record(2) * 2),
        ("twice", record(2) * 2),
        ("void", None),
    )
    replica_df = create_archives_df(
        spark, (None, b""), ("twice", record(2)), ("void", b"")
    )
    report_df = audit_replicas(
        with_conflicting_columns(original_df), {"copy": replica_df}
    )
    assert rows(report_df, "archive", "finding", "offset") == [
        ("", "missing", 0),
        ("twice", "missing", RECORD_SIZE),
    ]


def test_empty_input_produces_no_findings(spark, tmp_path):
    write_archives(
        create_local_dataframe(spark, [], PAGE_SCHEMA),
        str(tmp_path / "crawl"),
        datetime(2024, 1, 2),
    )
    empty_df = read_archives(spark, str(tmp_path / "crawl"))
    assert rows(audit_replicas(empty_df, {"copy": empty_df})) == []
    with pytest.raises(ValueError, match="at least one replica"):
        audit_replicas(empty_df, {})
