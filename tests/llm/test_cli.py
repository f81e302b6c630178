"""End-to-end CLI tests, from pages to packed sequences. The email address below is synthetic."""

import os
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from tests.llm.corpus import pages, generate_prose
from tillbook.llm.cli import main
from tillbook.llm.packing import DEFAULT_VOCABULARY
from tillbook.session import create_small_df


def test_commands_chain_end_to_end(spark, tmp_path):
    article = generate_prose("article", 4)
    question = generate_prose("question", 2)
    texts = [f"{article} Write to ann [at] example [dot] org"] * 2 + [question]
    rows = [
        (page_id, "u", f"<nav><a href=/>Home</a></nav><article><p>{text}</p></article>")
        for page_id, text in enumerate(texts)
    ]
    data_path, benchmark_path, training_path = (
        str(tmp_path / name) for name in ("pages", "items", "labelled")
    )
    pages(spark, rows).write.parquet(data_path)
    create_small_df(
        spark, [("q", question)], "item_id string, text string"
    ).write.parquet(benchmark_path)
    training_rows = [("xx", generate_prose(seed, 5)) for seed in range(60)]
    create_small_df(spark, training_rows, "lang string, text string").write.parquet(
        training_path
    )
    for command, *options in (
        ["archive"],
        ["unarchive"],
        ["extract"],
        ["languages", "--learn-from", training_path],
        ["exact-dedup"],
        ["substring-dedup"],
        ["decontaminate", "--benchmark", benchmark_path],
        ["mask-pii"],
        ["pack"],
    ):
        assert (
            main(
                [command, data_path, data_path := str(tmp_path / command), *options],
                spark,
            )
            == 0
        )
    (sequence,) = spark.read.parquet(data_path).collect()
    token_ids = np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens - 1]
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    assert tokenizer.decode(token_ids.tolist()) == f"{article} Write to [EMAIL]"


def test_rejects_existing_output_path(spark, tmp_path, capsys):
    assert main(["near-dedup", str(tmp_path / "missing"), str(tmp_path)], spark) == 1
    assert "exists already" in capsys.readouterr().err
