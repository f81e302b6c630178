"""Test benchmark decontamination against a brute-force search and the reference SQL."""

import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    add_conflicting_values,
    run_corpus_sql,
    documents,
    generate_words,
    get_physical_plan,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, assert_tables_equal
from tillbook.llm import queries, queries_sql
from tillbook.llm.decontamination import (
    SHARD_BYTES,
    NgramIndex,
    drop_contaminated,
    find_contamination,
    remove_benchmark_spans,
)
from tillbook.llm.words import Words
from tillbook.session import create_small_df

PASSAGE = generate_words("passage", 20)
BENCHMARK_ITEMS = [
    (10, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE)),
    (9, " ".join(["before", *PASSAGE[:14]])),
    (2, "Short, ÉTÉ item"),
    (None, "nameless"),
    (3, "?!"),
    (4, None),
]
DOCS = [
    (1, ", ".join(PASSAGE[3:17]).replace("a", "A")),
    (2, " ".join(PASSAGE[:12])),
    (3, " ".join(PASSAGE[12:])),
    (4, " ".join([*generate_words("long", 200_000), *PASSAGE])),
    (5, "a short ÉTÉ item, but no short été item"),
    (5, "a short ÉTÉ item, but no short été item"),
    (6, " ".join(["nameless", *generate_words(6, 19)])),
    (7, " ".join(["nameless", *generate_words(7, 20)])),
    (None, "x" * 100_000),
    (8, None),
    (9, ""),
]


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def find_contamination_brute_force(doc_id, text):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        n = min(13, len(item_words))
        ngrams = {
            item_words[start : start + n]
            for start in range(len(item_words) - n + 1)
            if n
        }
        for start in (
            start for start in range(len(words)) if words[start : start + n] in ngrams
        ):
            hit_positions.update(range(start, start + n))
            item_ids.update([] if item_id is None else [str(item_id)])
    return (
        doc_id,
        len(words),
        sorted(hit_positions),
        sorted(item_ids),
        0 < len(words) <= 20 * len(hit_positions),
    )


@pytest.fixture
def benchmark_items(spark):
    return create_small_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 200])
def test_hits_match_brute_force_search(spark, benchmark_items, shard_bytes):
    docs = add_conflicting_columns(documents(spark, DOCS)).withColumnRenamed(
        "row", "n_words"
    )
    result_df = find_contamination(docs, benchmark_items, shard_bytes=shard_bytes)
    columns = ("doc_id", "n_words", "hit_words", "item_ids", "contaminated")
    assert_rows_equal(
        result_df.select(*columns),
        [find_contamination_brute_force(*doc) for doc in DOCS],
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.ones(len(words.starts), np.uint64)
    )
    index = NgramIndex([("1", "red fox"), ("2", "old hen"), ("3", "red fox")], 13)
    starts, _, ngrams = index.occurrences(
        Words(pa.array(["a red fox runs"], pa.large_string()))
    )
    assert set(starts) == {1} and index.items_with(ngrams) == ["1", "3"]


def test_drops_only_contaminated_documents(spark, benchmark_items):
    cleaned_df = drop_contaminated(
        add_conflicting_columns(documents(spark, DOCS)), benchmark_items
    )
    assert_rows_equal(
        cleaned_df,
        add_conflicting_values(doc for doc in DOCS if doc[0] not in (1, 5, 6)),
    )


def test_removes_benchmark_spans_and_preserves_other_text(spark, benchmark_items):
    text = f"Où? {'; '.join(PASSAGE)}. A nameless end"
    docs = documents(spark, [(1, text), (2, None), (3, "Fine")])
    cleaned_df = remove_benchmark_spans(docs, benchmark_items)
    assert_rows_equal(cleaned_df, [(1, "Où? . A  end"), (2, None), (3, "Fine")])


def test_handles_empty_documents_or_benchmark(spark, benchmark_items):
    assert find_contamination(documents(spark, []), benchmark_items).isEmpty()
    cleaned_df = drop_contaminated(documents(spark, DOCS[:3]), benchmark_items.limit(0))
    assert_rows_equal(cleaned_df, DOCS[:3])


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_corpus_sql(small_dir, queries_sql.BENCHMARK_CONTAMINATION)
    assert_tables_equal(
        queries.benchmark_contamination(spark, small_dir).toArrow(), expected
    )
    assert any(expected["n_hit"].to_pylist())
