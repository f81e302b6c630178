"""Tests for substring deduplication, using a sequential reference and injected duplicates."""

from random import Random

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    run_corpus_sql,
    documents,
    generate_words,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows
from tillbook.llm import queries
from tillbook.llm.substring_dedup import remove_repeated_passages


def test_matches_sequential_dedup_in_id_order(either_plan):
    rng = Random(1)
    sentence_pool = [generate_prose(seed, 1) for seed in range(9)]
    docs = [
        (doc_id, rng.choices(sentence_pool, k=rng.randint(1, 15)))
        for doc_id in range(150)
    ]
    seen, expected = set(), []
    for doc_id, sentences in docs:
        removed = set()
        for i in range(len(sentences) - 2):
            if (span := tuple(sentences[i : i + 3])) in seen:
                removed.update(range(i, i + 3))
            seen.add(span)
        remaining_text = " ".join(
            text for i, text in enumerate(sentences) if i not in removed
        )
        n_removed_chars = len(" ".join(sentences)) - len(remaining_text)
        expected.append(
            (
                doc_id,
                remaining_text,
                *CONFLICTING_COLUMN_NAMES,
                len(sentences),
                len(removed),
                n_removed_chars,
            )
        )
    rows = [
        (doc_id, " ".join(sentences))
        for doc_id, sentences in rng.sample(docs, len(docs))
    ]
    assert_rows_equal(
        remove_repeated_passages(add_conflicting_columns(documents(either_plan, rows))),
        expected,
    )


def test_detects_duplicates_over_fifty_words_and_preserves_unique_text(spark):
    rng, rows = Random(2), []
    for seed in range(200):
        period_rate = rng.choice([0, 0.03, 0.1, 0.5])
        passage = [
            word + "." * (rng.random() < period_rate)
            for word in generate_words(seed, 51)
        ]
        for doc_id in (seed, 1000 + seed):
            unique_words = [f"own{doc_id}x{i}" for i in range(60)]
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [
                            *unique_words[: doc_id % 40],
                            *passage,
                            *unique_words[doc_id % 40 :],
                        ]
                    ),
                )
            )
    for row in remove_repeated_passages(documents(spark, rows)).collect():
        assert row.text.count(f"own{row.doc_id}x") == 60
        assert (
            len(row.text.split()) <= 111 - 25
            if row.doc_id >= 1000
            else row.n_removed_chars == 0
        )


def test_handles_edge_cases(spark):
    passage = generate_prose("passage", 3)
    long_text = generate_prose("long", 20_000)
    cases = [
        *[(1, f"{passage} Short.", f"{passage} Short.")] * 2,
        (
            2,
            f'Before.\n{passage.replace(" ", "  ")} "SHORT!" After.',
            "Before.\nAfter.",
        ),
        (3, f"One line. {passage}\nAnother.", "One line.\nAnother."),
        (None, passage, ""),
        (4, f"{long_text} {passage}", long_text),
        *[(doc_id, "Yes. No. Maybe.", "Yes. No. Maybe.") for doc_id in (5, 6)],
        *[(7, text, text) for text in (None, "", " ... ")],
    ]
    actual_df = remove_repeated_passages(
        documents(spark, [case[:2] for case in cases]).repartition(3)
    )
    assert_rows_equal(actual_df.select("doc_id", "text"), [case[::2] for case in cases])
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_query_trims_all_long_duplicates_and_preserves_unique_documents(
    spark, medium_dir
):
    texts = collect_rows(
        run_corpus_sql(medium_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )

    def find_docs_with_repeats(ngram_size):
        seen, doc_ids = set(), set()
        for doc_id, text in texts:
            words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
            for i in range(len(words) - ngram_size + 1):
                ngram_hash = hash(tuple(words[i : i + ngram_size]))
                doc_ids.update([doc_id] if ngram_hash in seen else [])
                seen.add(ngram_hash)
        return doc_ids

    cleaned = queries.without_repeated_passages(spark, medium_dir).collect()
    assert len(cleaned) == len(texts)
    assert (
        find_docs_with_repeats(51)
        <= {row.doc_id for row in cleaned if row.n_removed_chars}
        <= find_docs_with_repeats(25)
    )
