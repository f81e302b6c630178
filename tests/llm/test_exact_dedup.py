"""Test exact deduplication against Python and SQL references, including digest collisions."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    add_conflicting_values,
    run_corpus_sql,
    documents,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, assert_tables_equal, collect_rows
from tillbook.llm import queries, queries_sql
from tillbook.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tillbook.llm.frames import salted_join, compute_salt, collect_salts

LONG_TEXT = "word " * 400_000
DOCS = [
    *[(3, "a b"), (2, "a \t\r\n\x0b\x0c b"), (2, "a \t\r\n\x0b\x0c b"), (None, "a\nb")],
    *[(4, " a b"), (5, "A b"), (6, "a\N{NO-BREAK SPACE}b"), (6, "a c")],
    *[
        (8, None),
        (7, ""),
        (None, "alone"),
        (None, "alone"),
        (9, LONG_TEXT + "x"),
        (10, LONG_TEXT + "y"),
    ],
    *[(doc_id, "common") for doc_id in range(100, 400)],
    *[(11, "the very same row")] * 5000,
]


def groups():
    docs_by_text = defaultdict(list)
    for doc in sorted(DOCS, key=lambda doc: (doc[0] is None, doc[0] or 0)):
        docs_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", doc[1] or "")].append(doc)
    return docs_by_text.values()


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: F.length(text) % 2], ids=["good", "poor"]
)
def test_groups_by_normalised_text_regardless_of_digest(either_plan, digest):
    duplicates_df = find_exact_duplicates(
        add_conflicting_columns(documents(either_plan, DOCS)), digest=digest
    )
    expected = [
        (doc_id, group[0][0], len(group), rank == 0)
        for group in groups()
        for rank, (doc_id, _) in enumerate(group)
    ]
    assert_rows_equal(duplicates_df.drop("digest"), expected)


def test_keeps_one_row_per_group_with_all_columns(either_plan):
    deduplicated_df = drop_exact_duplicates(
        add_conflicting_columns(documents(either_plan, DOCS))
    )
    assert_rows_equal(
        deduplicated_df, add_conflicting_values(group[0] for group in groups())
    )


def test_empty_table_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_salted_join_spreads_hot_key_across_partitions(unbroadcast):
    skewed_df = unbroadcast.range(8000).select(
        F.lit(0).alias("key"), compute_salt("id")
    )
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").agg(collect_salts()).checkpoint(), ["key"]
    )
    partition_sizes = Counter(collect_rows(joined_df.select(F.spark_partition_id())))
    assert partition_sizes.total() == 8000 and max(partition_sizes.values()) < 3200


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, queries_sql.EXACT_COPIES)
    assert_tables_equal(queries.exact_copies(spark, medium_dir).toArrow(), expected)
