"""Write web pages as WARC 1.1 archives and read archives in parallel byte ranges.

A task that starts in the middle of a file cannot distinguish a real record from one embedded in a
payload, so the reader validates record boundaries as a chain. Each task emits every candidate
offset in its range, along with the next record's offset and the offset where its chain exits the
range. Pointer jumping from the start of the file then finds the true entry offset of each range in
O(log n) steps for a file with n ranges. Only records reachable from those offsets are read.
"""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.arrays import SLICE_BYTES, SLICE_ROWS
from tillbook.llm.frames import (
    BROADCAST_BYTES,
    salted_join,
    broadcast_or_salted_join,
    compute_salt,
    collect_salts,
    sanitize_text,
)
from tillbook.llm.tasks import iter_text_slices
from tillbook.llm.warc_records import Extent, extract_payload
from tillbook.operators.joins import broadcast_if_small
from tillbook.sources.folders import Folder
from tillbook.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000
GZIP_LEVEL = 3

# WARC 1.1 revisit profile for identical payloads.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_RECORD_COLUMNS = "path string, offset long, fields map<string, string>, payload binary"
_MANIFEST_COLUMNS = "file string, records long, bytes long"


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip_level: int | None = GZIP_LEVEL,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ID becomes a ``response`` and
    the others become ``revisit`` records that refer to it. Null IDs sort lowest, and rows tied for
    the largest ID are all responses. A null ID or URL omits the corresponding header field, and
    whitespace in either is percent-encoded. Other columns are ignored, and empty input produces an
    empty archive.

    In addition to the standard fields, records have ``Page-ID``, ``Payload-Length`` and, for
    revisits, ``Refers-To-Page-ID``. Each task writes one ``.warc.gz`` file with per-record
    compression, or an uncompressed ``.warc`` if ``gzip_level`` is None. Files stay hidden until
    fully written, so executor loss cannot truncate or duplicate records. The ``_manifest`` Parquet
    table lists each ``file`` with its ``records`` and ``bytes``, and is committed after all files
    are written.
    """
    target = Folder(pages.sparkSession, folder)
    if target.exists(""):
        raise FileExistsError(folder)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    pages_df = pages.select(
        F.col("page_id").alias("id"),
        _without_whitespace(F.col("url")).alias("url"),
        sanitize_text("html").alias("payload"),
    )
    # Deduplicate on SHA-256. The WARC digest uses SHA-1, which has known collisions.
    pages_df = pages_df.select(
        "*", F.sha2("payload", 256).alias("content"), compute_salt("id", "url")
    )
    page = F.struct("id", "url")
    originals_df = (
        pages_df.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(page).alias("original"), F.count("*").alias("copies"), collect_salts()
        )
        .filter(F.col("copies") > 1)
    )
    pages_df = broadcast_or_salted_join(pages_df, originals_df, ["content"], "left")
    is_revisit = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(
        F.col("original.id")
    )
    pages_df = pages_df.withColumn("original", F.when(is_revisit, F.col("original")))
    records_df = pages_df.select(
        _build_record(page, F.col("original"), warc_date).alias("text")
    )
    uri = target.uri()
    manifest_df = records_df.mapInArrow(
        lambda batches: _write_file(batches, uri, gzip_level), _MANIFEST_COLUMNS
    )
    manifest_df.write.parquet(target.path("_manifest"))


def read_warc(
    spark: SparkSession,
    folder: str,
    range_bytes: int | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read all WARC files in a folder as rows of ``path``, ``offset``, ``fields`` and ``payload``.

    ``fields`` maps lowercase header names to their values. Files named ``*.gz`` must use per-record
    compression. A malformed or truncated record fails the read; if ``strict`` is False, the records
    preceding it in that file are returned instead. Executors read the files through ``pyarrow.fs``
    in byte ranges that default to the session's file split size.
    """
    range_bytes = range_bytes or spark._jconf.filesMaxPartitionBytes()
    files_df = spark.read.format("binaryFile").load(
        Folder(spark, folder).literal_path("")
    )
    files_df = materialize(
        files_df.select("path", F.col("length").alias("size")).filter("size > 0")
    )
    ranges_per_file = F.ceil(F.col("size") / range_bytes)
    total_ranges, max_ranges = files_df.agg(
        F.sum(ranges_per_file), F.max(ranges_per_file)
    ).first()

    range_starts = F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long")
    )
    ranges_df = files_df.withColumn("offset", F.explode(range_starts))
    candidates_df = ranges_df.repartition(
        total_ranges or 1, "path", "offset"
    ).mapInArrow(
        lambda batches: _find_candidate_offsets(batches, range_bytes),
        "path string, offset long, successor long, exit long",
    )
    entries_df = _find_entry_offsets(
        files_df, materialize(candidates_df), max_ranges or 1
    )

    schema = to_arrow_schema(StructType.fromDDL(_RECORD_COLUMNS))
    return entries_df.repartition(total_ranges or 1, "path", "offset").mapInArrow(
        lambda batches: _read_records(batches, range_bytes, strict, schema),
        _RECORD_COLUMNS,
    )


def restore_pages(records_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` as strings for each response and revisit record.

    A revisit takes the payload of the response it refers to, or null if that response is not in
    ``records_df``. Payloads are decoded as UTF-8, missing fields are null, and other record types
    are dropped. The join is salted to avoid skew when one response has many revisits.
    """
    fields = F.col("fields")
    output_columns = ("page_id", "url", "html")
    pages_df = materialize(
        records_df.filter(fields["warc-type"].isin("response", "revisit")).select(
            fields["page-id"].alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            sanitize_text("payload").alias("html"),
            (fields["warc-type"] == "revisit").alias("is_revisit"),
            fields["warc-record-id"].alias("record"),
            fields["warc-refers-to"].alias("original"),
        )
    )
    responses_df = pages_df.filter(~F.col("is_revisit"))
    revisits_df = pages_df.filter("is_revisit").select(
        "page_id", "url", "original", compute_salt("record")
    )
    referenced_df = materialize(revisits_df.groupBy("original").agg(collect_salts()))
    originals_df = (
        responses_df.select(F.col("record").alias("original"), "html")
        .join(broadcast_if_small(referenced_df, BROADCAST_BYTES), "original")
        .dropDuplicates(["original"])
    )
    restored_df = salted_join(revisits_df, originals_df, ["original"], "left")
    return responses_df.select(*output_columns).union(
        restored_df.select(*output_columns)
    )


def _without_whitespace(value: Column) -> Column:
    text = value.cast("string")
    for character in " \t\r\n":
        text = F.replace(text, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return text


def _record_id(page: Column, warc_date: str) -> Column:
    """Build a name-based UUID from a page's ID, URL, payload and date, or null for a null page."""
    name = F.concat(F.to_json(page), F.col("content"), F.lit(warc_date))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_record(page: Column, original: Column, warc_date: str) -> Column:
    """Serialize a complete WARC record. ``original`` is null for a response."""
    payload_size = F.octet_length("payload")
    is_revisit = original.isNotNull()
    http_header = F.concat(
        F.lit(_HTTP_HEADER), payload_size.cast("string"), F.lit("\r\n\r\n")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page, warc_date),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original, warc_date),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Page-ID": _without_whitespace(page["id"]),
        "Refers-To-Page-ID": _without_whitespace(original["id"]),
        "Payload-Length": payload_size,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(payload_size),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
    payload = F.when(is_revisit, "").otherwise(F.col("payload"))
    return F.concat(header, http_header, payload, F.lit("\r\n\r\n"))


def _write_file(
    batches: Iterator[pa.RecordBatch], uri: str, gzip_level: int | None
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records, if any. All task attempts use the same final file name."""
    chunks = (
        texts.cast(pa.large_binary()).to_pylist()
        for _, texts in iter_text_slices(batches)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    file_system, folder = _resolve_file_system(uri)
    file_system.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    record_count = 0
    bytes_written = 0
    with file_system.open_output_stream(temp_path, compression=None) as file:
        for records in chain([first_chunk], chunks):
            if gzip_level is not None:
                records = [
                    zlib.compress(record, gzip_level, wbits=31) for record in records
                ]
            record_count, bytes_written = record_count + len(
                records
            ), bytes_written + file.write(b"".join(records))
    suffix = "warc" if gzip_level is None else "warc.gz"
    file_name = f"part-{TaskContext.get().partitionId():05d}.{suffix}"
    file_system.move(temp_path, f"{folder}/{file_name}")
    yield pa.record_batch(
        {"file": [file_name], "records": [record_count], "bytes": [bytes_written]}
    )


def _find_entry_offsets(
    files_df: DataFrame, candidates_df: DataFrame, max_ranges: int
) -> DataFrame:
    """Find the first offset in each range that is reachable from the start of its file."""
    reached_df = files_df.select("path", F.lit(0).cast("long").alias("offset"))
    targets_df = (
        candidates_df.select("path", F.col("exit").alias("offset"))
        .union(reached_df)
        .distinct()
    )
    jumps_df = candidates_df.join(targets_df, ["path", "offset"]).select(
        "path", "offset", "exit"
    )

    # After n iterations, the first 2**n entries are reached and each jump spans 2**n entries.
    for _ in range((max_ranges - 1).bit_length()):
        jumps_df = materialize(jumps_df)
        next_entries_df = reached_df.join(jumps_df, ["path", "offset"]).select(
            "path", "exit"
        )
        reached_df = materialize(reached_df.union(next_entries_df).hint("rebalance"))
        next_jumps_df = jumps_df.toDF("path", "exit", "beyond")
        jumps_df = jumps_df.join(next_jumps_df, ["path", "exit"]).selectExpr(
            "path", "offset", "beyond AS exit"
        )
    return reached_df.join(files_df, "path").filter(F.col("offset") < F.col("size"))


def _read_extents(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[tuple[str, int, int, Extent]]:
    """For each ``path``, ``size``, ``offset`` row, read from the offset to the end of its range."""
    for batch in batches:
        for row in batch.to_pylist():
            path, start = row["path"], row["offset"]
            end = min((start // range_bytes + 1) * range_bytes, row["size"])
            file_system, resolved_path = _resolve_file_system(path)
            with file_system.open_input_file(resolved_path) as file:
                yield path, start, end, Extent(file, start, end, path.endswith(".gz"))


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for an unescaped URI, as listed by Spark."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _find_candidate_offsets(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    for path, _, _, extent in _read_extents(batches, range_bytes):
        successors, exit_offsets = dict(extent.candidates()), {}
        for offset, successor in reversed(successors.items()):
            exit_offsets[offset] = exit_offsets.get(successor, successor)
        if successors:
            yield pa.record_batch(
                {
                    "path": pa.repeat(path, len(successors)),
                    "offset": list(successors),
                    "successor": list(successors.values()),
                    "exit": [exit_offsets[offset] for offset in successors],
                }
            )


def _read_records(
    batches: Iterator[pa.RecordBatch], range_bytes: int, strict: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for path, offset, end, extent in _read_extents(batches, range_bytes):
        rows, buffered_bytes = [], 0
        while offset < end and (record := extent.record(offset)):
            values = (path, offset, record.fields, extract_payload(record))
            rows.append(dict(zip(schema.names, values, strict=True)))
            offset = record.successor
            buffered_bytes = buffered_bytes + len(record.block)
            if buffered_bytes >= SLICE_BYTES or len(rows) >= SLICE_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if offset < end and strict:
            raise ValueError(f"No whole WARC record at byte {offset} of {path}")
        yield pa.RecordBatch.from_pylist(rows, schema)
