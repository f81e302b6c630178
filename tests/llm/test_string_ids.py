"""Tests for corpora with string document IDs, as used in web crawls."""

import pytest

from tests.llm.corpus import generate_prose
from tests.support import assert_rows_equal
from tillbook.llm.exact_dedup import find_exact_duplicates
from tillbook.llm.near_dedup import drop_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.llm.warc import read_warc, write_warc
from tillbook.session import create_small_df

TEXT = generate_prose("text", 20)
OTHER = generate_prose("other", 3)
DOCS = [
    ("b\r\n", TEXT),
    ("a", TEXT),
    (None, TEXT),
    ("c", f"{TEXT} More."),
    ("é", OTHER),
]


@pytest.fixture
def docs(spark):
    return create_small_df(spark, DOCS, "doc_id string, text string")


def test_exact_dedup_keeps_lowest_id(docs):
    expected = [(doc_id, "a" if text == TEXT else doc_id) for doc_id, text in DOCS]
    assert_rows_equal(find_exact_duplicates(docs).select("doc_id", "keep_id"), expected)


def test_near_dedup_keeps_lowest_id(docs):
    assert_rows_equal(drop_near_duplicates(docs), [("a", TEXT), ("é", OTHER)])


def test_substring_dedup_keeps_passage_in_document_with_lowest_id(docs):
    expected = [("a", TEXT), ("b\r\n", ""), (None, ""), ("c", "More."), ("é", OTHER)]
    assert_rows_equal(remove_repeated_passages(docs).select("doc_id", "text"), expected)


def test_packing_preserves_doc_ids(docs):
    first_pieces_df = pack_documents(docs).filter("start = 0")
    assert_rows_equal(first_pieces_df.select("doc_id"), [doc[:1] for doc in DOCS])


def test_ids_are_escaped_in_warc_headers(spark, docs, tmp_path):
    archive_dir = str(tmp_path / "archive")
    write_warc(
        docs.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html"), archive_dir
    )
    referenced_ids_df = read_warc(spark, archive_dir).selectExpr(
        "fields['refers-to-page-id']"
    )
    assert_rows_equal(referenced_ids_df, [("b%0D%0A",)] * 2 + [(None,)] * 3)
