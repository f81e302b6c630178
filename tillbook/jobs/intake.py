"""Ingestion of delivered text files into a table of numbered raw lines."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.jobs.load import FEEDS, list_feed_paths
from tillbook.operators.joins import broadcast_if_small
from tillbook.operators.ranking import with_rows_before
from tillbook.session import create_small_df
from tillbook.sources.delimited import source_file_name
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Warehouse

DELIVERED_LINES = "delivered_lines"

_LINES_SCHEMA = (
    "feed string, file_name string, line_no bigint, raw_line string, line_id bigint"
)
_COMPRESSION_SUFFIX = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"
_SPLIT_KEY = ["path", "split_start"]


def ingest_delivery(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Overwrite ``DELIVERED_LINES`` with the lines of a delivery and return them.

    ``input_dir`` contains files or directories prefixed with ``sales``, ``features`` or ``stores``;
    each feed is optional. Files may be compressed, start with a byte order mark, and use LF, CR or
    CRLF line endings. ``line_no`` is the 1-based line number within a file, and ``line_id`` is the
    line number within a feed, with files ordered by name.
    """
    spark = warehouse.spark
    feeds = [
        _select_feed_lines(
            spark.read.text(paths, recursiveFileLookup=True), FEEDS[name]
        )
        for name, paths in list_feed_paths(spark, input_dir).items()
        if paths
    ]
    lines = (
        _add_line_numbers(reduce(DataFrame.union, feeds))
        if feeds
        else create_small_df(spark, [], _LINES_SCHEMA)
    )
    warehouse.table(DELIVERED_LINES).overwrite(lines)
    return warehouse.read(DELIVERED_LINES)


def delivered_lines(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read a core table's ingested lines in the schema the close and feature merge jobs expect."""
    lines = warehouse.read(DELIVERED_LINES).filter(F.col("feed") == FEEDS[table_name])
    return lines.select("line_id", "file_name", "raw_line")


def _select_feed_lines(raw_df: DataFrame, feed: str) -> DataFrame:
    return raw_df.select(
        F.lit(feed).alias("feed"),
        F.regexp_replace(source_file_name(), _COMPRESSION_SUFFIX, "").alias(
            "file_name"
        ),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("raw_line"),
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Number the lines without sorting them, so large files stay partitioned by input split.

    A task reads each split in order, so a line's number is its position within its split plus the
    line count of all preceding splits.
    """
    lines = materialize(lines.withColumn("place", F.monotonically_increasing_id()))
    splits = lines.groupBy("feed", "file_name", *_SPLIT_KEY).agg(
        F.min("place").alias("first_place"), F.count("*").alias("lines")
    )
    order_by = [F.col(name) for name in ("file_name", *_SPLIT_KEY)]
    rows_before = F.col("rows_before")
    offsets = with_rows_before(splits, "feed", order_by, F.col("lines")).select(
        *_SPLIT_KEY,
        (rows_before - F.col("first_place") + 1).alias("shift"),
        F.min(rows_before).over(Window.partitionBy("path")).alias("before_file"),
    )
    line_id = F.col("place") + F.col("shift")
    return lines.join(broadcast_if_small(materialize(offsets)), _SPLIT_KEY).select(
        "feed",
        "file_name",
        (line_id - F.col("before_file")).alias("line_no"),
        "raw_line",
        line_id.alias("line_id"),
    )
