"""Tests that each pipeline stage drops the expected rows and clean documents are retained."""

from collections import Counter
from functools import partial
from itertools import pairwise
from random import Random

import corpus_pipeline
from tests.llm.corpus import generate_words, add_conflicting_columns
from tests.support import collect_rows
from tillbook.session import create_small_df

VOCABULARY = generate_words("language", 300, "aeioklmnst")


def text(seed):
    return " ".join(Random(seed).choices(VOCABULARY, k=200))


def write_corpus(spark, data_dir, docs, benchmark_items):
    docs_df = add_conflicting_columns(
        create_small_df(spark, docs, "doc_id long, text string, lang string")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_small_df(spark, benchmark_items, "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df.columns


def test_each_stage_drops_only_expected_rows(spark, tmp_path, monkeypatch):
    clean_rows = [
        *((n, text(n), "xx") for n in range(60)),
        (60, text(60), None),
        (None, text(61), "xx"),
    ]
    expected_drops = {
        "language_id": [
            (100, None, "xx"),
            (101, "12 34", "xx"),
            (102, "щука " * 50, None),
        ],
        "exact_dedup": [(103, text(1).replace(" ", "\n "), "xx"), clean_rows[2]],
        "near_dedup": [(104, f"{text(3)} {VOCABULARY[0]}", "xx")],
        "decontamination": [(105, text(105), "xx")],
    }
    corpus = [*clean_rows, *(row for rows in expected_drops.values() for row in rows)]
    columns = write_corpus(
        spark, tmp_path, corpus, [(1, " ".join(text(105).split()[50:70]))]
    )
    stage_inputs = []

    def spy_on_stage(stage, spark, docs_df, sf_dir):
        assert docs_df.columns == columns
        stage_inputs.append(Counter(collect_rows(docs_df.select(columns[:3]))))
        return stage(spark, docs_df, sf_dir)

    stages = [
        (name, partial(spy_on_stage, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))

    assert [name for name, _ in stages] == [*expected_drops, "packing"]
    for dropped, (before, after) in zip(
        expected_drops.values(), pairwise(stage_inputs), strict=True
    ):
        assert before == after + Counter(dropped)
    first_pieces = collect_rows(pieces_df.filter("start = 0").select("doc_id"))
    assert Counter(first_pieces) == Counter(row[:1] for row in clean_rows)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
