"""Tests for WARC round trips and records nested inside payloads."""

import gzip
from itertools import accumulate
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import run_corpus_sql, pages, add_conflicting_columns
from tests.support import assert_rows_equal, assert_tables_equal
from tillbook.llm import queries, queries_sql, warc
from tillbook.llm.warc import read_warc, restore_pages, write_warc


def record(block: bytes, extra_headers: bytes = b"") -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\n%bcontent-length: %d\r\n" % (
        extra_headers,
        len(block),
    )
    return header + b"\r\n" + block + b"\r\n\r\n"


# Sequences of valid nested records, one of which ends exactly where its enclosing record ends.
NESTED_RECORDS = record(b"forged" * 20) * 12
BLOCKS = [
    b"",
    NESTED_RECORDS,
    b"\xff\x00 plain",
    NESTED_RECORDS[:-4],
    gzip.compress(record(b"x")) * 9,
    b"WARC/1.",
]


def test_round_trip_uses_revisit_records_for_large_duplicate_payloads(
    either_plan, tmp_path
):
    large_html = "é" * 500
    small_html = "s" * 999
    multiline_html = "line\r\n\r\n" * 300_000
    original_id_by_row = {
        (1, "http://a.example/x y\r\n", large_html): 3,
        (None, "http://a.example/", large_html): 3,
        (3, None, large_html): None,
        (4, "u", small_html): None,
        (5, "u", small_html): None,
        (6, "u", None): None,
        (7, "u", NESTED_RECORDS.decode()): None,
        (8, "u", multiline_html): None,
    }
    archive_dir = str(tmp_path / "an archive")
    write_warc(
        add_conflicting_columns(pages(either_plan, [*original_id_by_row] * 2)),
        archive_dir,
    )
    records = read_warc(either_plan, archive_dir, range_bytes=2**20).collect()
    fields = ("page-id", "warc-type", "refers-to-page-id")
    assert_rows_equal(
        [(*map(row.fields.get, fields), row.payload.decode()) for row in records],
        [
            (
                (page_id and str(page_id), "revisit", str(original_id), "")
                if original_id
                else (str(page_id), "response", None, html or "")
            )
            for (page_id, _, html), original_id in [*original_id_by_row.items()] * 2
        ],
    )
    headers = {row.fields.get("page-id"): row.fields for row in records}
    assert headers["1"]["warc-refers-to"] == headers["3"]["warc-record-id"]
    assert headers["1"]["warc-target-uri"] == "http://a.example/x%20y%0D%0A"


@pytest.mark.parametrize("range_bytes", [701, 2**20])
def test_reads_only_top_level_records(spark, tmp_path, range_bytes):
    uncompressed = [record(block) for block in BLOCKS] + [
        record(b"end", b"Note: %b\r\n" % (b"n" * 5000))
    ]
    files = {
        "a.warc": uncompressed,
        "b.warc.gz": [gzip.compress(part, 0) for part in uncompressed],
        "c.warc": [],
    }
    expected = []
    for name, parts in files.items():
        (tmp_path / name).write_bytes(b"".join(parts))
        offsets = list(accumulate(map(len, parts), initial=0))[:-1]
        expected += [
            (name, *entry) for entry in zip(offsets, [*BLOCKS, b"end"], strict=False)
        ]
    records_df = read_warc(spark, str(tmp_path), range_bytes)
    file_name = F.substring_index("path", "/", -1)
    assert_rows_equal(records_df.select(file_name, "offset", "payload"), expected)


def test_truncated_archive_raises_unless_strict_is_disabled(spark, tmp_path):
    # The archive is deliberately truncated.
    (tmp_path / "a.warc").write_bytes(record(b"whole") + record(NESTED_RECORDS)[:-300])
    with pytest.raises(
        Exception, match=f"No whole WARC record at byte {len(record(b'whole'))}"
    ):
        read_warc(spark, str(tmp_path)).collect()
    assert_rows_equal(
        read_warc(spark, str(tmp_path), strict=False).select("payload"), [(b"whole",)]
    )


@pytest.mark.parametrize(
    ("gzip_level", "unpack"), [(1, gzip.decompress), (None, bytes)]
)
def test_writes_standard_warc_files_and_manifest(spark, tmp_path, gzip_level, unpack):
    rows = [(page_id, "u", f"<p>{page_id}</p>") for page_id in range(50)]
    archive_dir = tmp_path / "archive"
    write_warc(
        pages(spark, rows).repartition(3), str(archive_dir), gzip_level=gzip_level
    )
    manifest = pq.read_table(
        list((archive_dir / "_manifest").glob("*.parquet"))
    ).to_pylist()
    assert sum(entry["records"] for entry in manifest) == len(rows)
    for entry in manifest:
        file_bytes = (archive_dir / entry["file"]).read_bytes()
        assert len(file_bytes) == entry["bytes"]
        assert unpack(file_bytes).count(b"WARC/1.1\r\n") == entry["records"]
    payloads_df = read_warc(spark, str(archive_dir), range_bytes=3000).select("payload")
    assert_rows_equal(payloads_df, [(html.encode(),) for _, _, html in rows])
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, rows), str(archive_dir))


def test_task_failures_and_retries_write_each_record_exactly_once(
    spark, tmp_path, monkeypatch
):
    batch = pa.record_batch(
        {"text": [record(b"one").decode(), record(b"two").decode()]}
    )

    def fail_after_first_batch():
        yield batch
        raise ConnectionError("executor lost")

    monkeypatch.setattr(
        warc.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 4)
    )
    with pytest.raises(ConnectionError):
        list(warc._write_file(fail_after_first_batch(), tmp_path.as_uri(), 1))
    for _ in range(2):
        list(warc._write_file(iter([batch]), tmp_path.as_uri(), 1))
    monkeypatch.undo()
    assert_rows_equal(
        read_warc(spark, str(tmp_path)).select("payload"), [(b"one",), (b"two",)]
    )


def test_restores_revisit_payloads_only_when_response_exists(spark, tmp_path):
    rows = [
        *((page_id, f"u{page_id}", "é" * 600) for page_id in range(200)),
        (None, None, ""),
    ] * 2
    write_warc(pages(spark, rows), str(tmp_path / "archive"))
    records_df = read_warc(spark, str(tmp_path / "archive"))
    restored_df = restore_pages(records_df).withColumn(
        "page_id", F.col("page_id").cast("long")
    )
    assert_rows_equal(restored_df, rows)
    unmatched_df = restore_pages(records_df.filter("fields['warc-type'] = 'revisit'"))
    assert_rows_equal(unmatched_df.select("html"), [(None,)] * 398)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path / "archive"))
    assert read_warc(spark, str(tmp_path / "archive")).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, queries_sql.ARCHIVED_PAGES)
    assert_tables_equal(queries.archived_pages(spark, medium_dir).toArrow(), expected)
