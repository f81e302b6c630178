"""Readers and writers for comma-delimited text.

*Deliveries* are raw input files with no header or quoting, and may be malformed. They are read as
plain text and parsed by position, so every line becomes exactly one row. Spark's CSV reader would
skip blank lines and accept padded numbers.

*Exports* are standard quoted CSV, written to round-trip losslessly.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillbook.functions.fields import parse_flag, parse_integer, parse_number
from tillbook.schemas import TEXT_WIDTHS
from tillbook.sources.datasets import FILE_STREAM_OPTIONS
from tillbook.sources.folders import Folder

NULL_MARKER = "\\N"
LINE_END = "\n"

_BOM = "\N{BYTE ORDER MARK}"

_PARSERS = {
    LongType(): parse_integer,
    DoubleType(): parse_number,
    BooleanType(): parse_flag,
}

_EXPORT_OPTIONS = {
    "nullValue": NULL_MARKER,
    "escape": '"',
    "lineSep": LINE_END,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Relative to the export directory. Readers ignore names that start with an underscore.
_DRAFTS = "_drafts"
_EARLIER = "_earlier"
_COMPLETE = "_SUCCESS"

# Characters escaped as octal bytes in exports. Line breaks would make the files unsplittable, a
# backslash could be mistaken for the null marker, and readers drop NUL and the byte order mark.
_ESCAPES = {
    "\\": r"\134",
    "\n": r"\012",
    "\r": r"\015",
    "\0": r"\000",
    _BOM: r"\357\273\277",
}


def source_file_name() -> Column:
    """Return the name of each row's source file."""
    # Spark percent-encodes file names but leaves plus signs unencoded.
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def _select_lines_with_file_name(text: DataFrame) -> DataFrame:
    return text.select(
        source_file_name().alias("file_name"), F.col("value").alias("raw_line")
    )


def read_lines(
    spark: SparkSession, paths: str | list[str], line_sep: str | None = None
) -> DataFrame:
    """Read files, directories or globs into one ``file_name``, ``raw_line`` row per line.

    Lines are split on LF, CR or CRLF unless ``line_sep`` is set.
    """
    return _select_lines_with_file_name(spark.read.text(paths, lineSep=line_sep))


def stream_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Stream lines in the same format as ``read_lines``, processing each new file once."""
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS)
    return _select_lines_with_file_name(reader.text(path, lineSep=line_sep))


def write_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Restore an archived delivery to a new directory as text files with LF line endings."""
    line = F.col("raw_line")
    # Readers strip a BOM at the start of a file, so double it there if it is part of the data. The
    # lower 33 bits of the ID are the row number within a task, and each task writes one file.
    is_first_line = F.monotonically_increasing_id() % 2**33 == 0
    escaped_line = F.when(
        is_first_line & line.startswith(_BOM), F.concat(F.lit(_BOM), line)
    )
    lines_df.select(escaped_line.otherwise(line)).write.text(
        output_dir, lineSep=LINE_END
    )


def split_fields(num_fields: int) -> Column:
    """Split ``raw_line`` into its first ``num_fields`` fields, plus one for any remainder."""
    return F.split("raw_line", ",", num_fields + 1)


def parse_field(text: Column, field: StructField, cut: bool = True) -> Column:
    """Parse ``text`` as the field's type, or null if invalid. ``cut`` truncates long strings."""
    if field.dataType != StringType():
        return _PARSERS[field.dataType](text)
    max_width = cut and TEXT_WIDTHS.get(field.name)
    return F.when(text != NULL_MARKER, text.substr(1, max_width) if max_width else text)


def parse_lines(
    lines_df: DataFrame, schema: StructType, keep: Sequence[str] = (), cut: bool = True
) -> DataFrame:
    """Parse each line into one row of ``schema``, preceded by the columns in ``keep``.

    Missing fields are null, extra fields are ignored, and a blank line becomes a row of nulls.
    """
    fields = F.when(F.col("raw_line") != "", split_fields(len(schema)))
    parsed = [
        parse_field(F.get("_fields", i), c, cut).alias(c.name)
        for i, c in enumerate(schema)
    ]
    return lines_df.withColumn("_fields", fields).select(*keep, *parsed)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool = False
) -> DataFrame:
    """Read spreadsheet-style quoted CSV, parsing fields by position as for deliveries."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = spark.read.csv(
        path, string_schema, header=header, escape='"', nullValue=NULL_MARKER
    )
    return raw_df.select([parse_field(F.col(c.name), c).alias(c.name) for c in schema])


def _transform_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    return df.withColumns({name: transform(F.col(name)) for name in string_columns})


def _escape(text: Column) -> Column:
    for char, escaped in _ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    for char, escaped in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return text


def write_export(df: DataFrame, location: str) -> None:
    """Export ``df`` as headerless CSV files, replacing any previous export at ``location``.

    The directory must be new, empty or a previous export. The previous export is archived, intact
    and readable, in a subdirectory of ``_earlier``. The ``_SUCCESS`` marker is present only while
    the directory holds a complete export.
    """
    folder = Folder(df.sparkSession, location)
    if folder.names() and not folder.exists(_DRAFTS):
        raise FileExistsError(f"{location} holds files that are not an export")
    staging = folder.claim(_DRAFTS)
    archive = f"{_EARLIER}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    _transform_string_columns(df, _escape).write.options(**_EXPORT_OPTIONS).csv(
        folder.path(staging)
    )
    for name in filter(folder.exists, [_COMPLETE, *folder.names()]):
        if name == _COMPLETE or fnmatchcase(name, "part-*.csv"):
            folder.move(name, f"{archive}/{name}")
    for name in folder.names(staging):
        folder.move(f"{staging}/{name}", name)
    folder.create_text(_COMPLETE, "")
    folder.remove_if_own(staging)


def read_export(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read back the exact rows written by ``write_export``, failing on malformed lines."""
    reader = spark.read.schema(schema).options(mode="FAILFAST", **_EXPORT_OPTIONS)
    return _transform_string_columns(reader.csv(location), _unescape)
