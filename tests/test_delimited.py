"""Tests for reading delimited files and for lossless export round trips."""

import gzip
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_rows_equal,
    make_line_rows,
    make_dataframe,
    collect_rows,
)
from tillbook.jobs.upkeep import export_delimited
from tillbook.schemas import ACCOUNTS, SALES, SALES_LINES, SCHEMAS
from tillbook.sources.delimited import (
    LINE_END,
    parse_lines,
    read_csv,
    read_lines,
    write_lines,
)

# Synthetic lines, mostly malformed, mapped to their expected parsed rows.
LINES = {
    "1,1,05/02/2010,10.5,TRUE": (1, 1, "05/02/2010", 10.5, True),
    "1,2,05/02/2010,NA,false": (1, 2, "05/02/2010", None, False),
    "1,3,\\N,2,false,extra": (1, 3, None, 2.0, False),
    "1,4": (1, 4, None, None, None),
    "": (None, None, None, None, None),
    ",,,,": (None, None, "", None, None),
    '1, 5,"a,b",true': (1, None, '"a', None, True),
    f"1,6,{'x' * 300},1,yes": (1, 6, "x" * 255, 1.0, None),
    "store,dept,date,weekly_sales,is_holiday": (None, None, "date", None, None),
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "\\N",
    "\\",
    "\\012",
    '"',
    '""',
    '"a",b',
    "a\r\nb",
    "\0",
    "#x",
    None,
]
EDGE_CASE_STRINGS += [
    "\N{BYTE ORDER MARK}",
    ' "a" ',
    "\t",
    "\N{LINE SEPARATOR}",
    "é" * 5000,
]


def test_parses_one_row_per_line_across_files(spark, tmp_path):
    (tmp_path / "unix.csv").write_text("\n".join(LINES))
    (tmp_path / "50% more+.csv").write_bytes(
        "".join(f"{line}\r\n" for line in LINES).encode()
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(LINES).encode()))
    parsed_df = parse_lines(
        read_lines(spark, str(tmp_path)), SCHEMAS[SALES], keep=["file_name"]
    )
    file_names = [file.name for file in tmp_path.iterdir()]
    assert_rows_equal(
        parsed_df, [(name, *row) for name in file_names for row in LINES.values()]
    )


def test_archived_lines_are_restored_exactly(spark, tmp_path):
    lines = ["\N{BYTE ORDER MARK}1,2", "\N{BYTE ORDER MARK}", "a\rb\r", "", *LINES, ""]
    output_dir = str(tmp_path / "restored")
    write_lines(
        make_dataframe(spark, SALES_LINES, make_line_rows(*lines)).coalesce(1),
        output_dir,
    )
    assert_rows_equal(
        read_lines(spark, output_dir, LINE_END).select("raw_line"), zip(lines)
    )


def test_read_csv_supports_quoted_fields_and_header(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        'a,b,c,d,e\n1,"2","week ""5"", 2010",3.5,TRUE\n1,x\n'
    )
    assert_rows_equal(
        read_csv(spark, str(tmp_path), SCHEMAS[SALES], header=True),
        [(1, 2, 'week "5", 2010', 3.5, True), (1, None, None, None, None)],
    )


_INTEGERS = st.none() | st.integers(-(2**63), 2**63 - 1)
_SALES_ROWS = st.tuples(
    _INTEGERS,
    _INTEGERS,
    st.text() | st.text(' ,"\\N01234\r\n'),
    st.none() | st.floats(allow_nan=False, allow_infinity=False),
    st.none() | st.booleans(),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(_SALES_ROWS, min_size=30, max_size=60))
@example(rows=[(None, None, text, None, None) for text in EDGE_CASE_STRINGS] * 2)
def test_export_round_trip_is_lossless(spark, tmp_path_factory, rows):
    exported_df = export_delimited(
        make_dataframe(spark, SALES, rows), str(tmp_path_factory.mktemp("export"))
    )
    assert sorted(map(repr, collect_rows(exported_df))) == sorted(map(repr, rows))


def test_export_preserves_strings_in_first_column(spark, tmp_path):
    rows = [(text, text, None) for text in EDGE_CASE_STRINGS]
    repartitioned_df = make_dataframe(spark, ACCOUNTS, rows).repartition(len(rows))
    assert_rows_equal(export_delimited(repartitioned_df, str(tmp_path)), rows)


def test_rerun_replaces_export_with_headerless_csv(spark, tmp_path):
    export_delimited(
        make_dataframe(spark, SALES, [(9, 9, "old", 9.0, True)]), str(tmp_path)
    )
    export_delimited(
        make_dataframe(spark, SALES, [(1, None, "a,b", 2.5, False)]), str(tmp_path)
    )
    assert (
        "".join(file.read_text() for file in tmp_path.glob("*.csv"))
        == '1,\\N,"a,b",2.5,false\n'
    )
    assert spark.read.csv(str(tmp_path)).count() == 1
    assert "old" in "".join(
        file.read_text() for file in tmp_path.glob("_earlier/*/*.csv")
    )


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "part-of-something.csv").write_text("kept")
    with pytest.raises(FileExistsError):
        export_delimited(make_dataframe(spark, SALES, []), str(tmp_path))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["kept"]
