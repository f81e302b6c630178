"""Readers for input tables stored at ``<data_dir>/<name>.parquet`` as a file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import SCHEMAS

FILE_STREAM_OPTIONS = {
    # Split a large backlog into restartable micro-batches.
    "maxBytesPerTrigger": 64 * 1024**3,
    # By default, a file is silently skipped if it is a week older than the newest one seen.
    "maxFileAge": "36500d",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing files and any added later."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**FILE_STREAM_OPTIONS)
    # A file stream only accepts a single file via a glob, so wrap the name in braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
