"""Tests for ingesting text files as numbered lines."""

import gzip

from tests.support import assert_rows_equal, collect_rows
from tillbook.jobs.intake import delivered_lines, ingest_delivery
from tillbook.schemas import FEATURES
from tillbook.sources.warehouse import Warehouse


def test_ingest_handles_line_endings_bom_compression_and_file_splits(spark, tmp_path):
    sales_lines = [f'{number}, "é" ' * (number % 4) for number in range(900)]
    inbox = tmp_path / "inbox"
    (inbox / "features" / "north").mkdir(parents=True)
    (inbox / "sales 1+[a].csv").write_bytes(
        "".join(f"{x}\r\n" for x in sales_lines).encode()
    )
    (inbox / "features" / "north" / "b.csv.gz").write_bytes(
        gzip.compress(b"third\n\nfifth")
    )
    (inbox / "features" / "a.csv").write_bytes(
        "\N{BYTE ORDER MARK}first\rsecond\r".encode()
    )
    (inbox / "features" / "empty.csv").touch()
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))

    lines_by_file = {
        ("sales", "sales 1+[a].csv"): sales_lines,
        ("features", "a.csv"): ["first", "second"],
        ("features", "b.csv"): ["third", "", "fifth"],
    }
    expected = [
        (*file, *line)
        for file, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    assert_rows_equal(ingest_delivery(warehouse, str(inbox)).drop("line_id"), expected)
    ordered_lines = [
        line for *_, line in sorted(collect_rows(delivered_lines(warehouse, FEATURES)))
    ]
    assert ordered_lines == ["first", "second", "third", "", "fifth"]
