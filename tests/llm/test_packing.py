"""Tests that packed pieces and sequences round-trip exactly to the tokenizer's token IDs."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    get_physical_plan,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import collect_rows
from tillbook.llm import queries
from tillbook.llm.packing import DEFAULT_VOCABULARY, assemble_sequences, pack_documents
from tillbook.llm.tokens import Encoder

TEXT_FRAGMENTS = [
    *" \n\t\r.,'<|1é語\xa0\x85\u2003\u3000",
    "  ",
    "\n\n",
    "'s",
    "word",
    "A",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
    min_size=1,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@pytest.fixture(scope="module", params=[DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_chunked_encoding_matches_reference_tokenizer(encoders, texts):
    reference_tokenizer, encoder = encoders
    ids, counts = encoder.encode(pa.array(texts, pa.large_string()))
    actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [get_token_ids(reference_tokenizer, text) for text in texts]


def test_sequences_are_full_and_preserve_all_document_tokens(spark, tokenizer):
    rows = [(n, generate_prose(n, n % 7)) for n in range(40)]
    rows += [
        (40, None),
        (None, "no id"),
        (41, generate_prose("long", 3000)),
        *[(42, "twice")] * 2,
    ]
    docs_df = add_conflicting_columns(documents(spark, rows)).repartition(5)
    pieces_df = pack_documents(docs_df, sequence_length=100)
    assert "Exchange" not in get_physical_plan(pieces_df)
    sequences = sorted(assemble_sequences(pieces_df, 100, pad_id=7).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {100}

    unpacked = []
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        offset = 0
        for piece in row.boundaries:
            if piece.start == 0:
                unpacked.append([piece.doc_id])
            assert (piece.offset, piece.start) == (offset, len(unpacked[-1]) - 1)
            unpacked[-1] += ids[offset : (offset := offset + piece.length)]
        assert ids[offset:] == [7] * (100 - offset)
    expected = [(doc_id, *get_token_ids(tokenizer, text), 0) for doc_id, text in rows]
    assert Counter(map(tuple, unpacked)) == Counter(expected)


def test_last_sequence_with_power_of_two_length_is_not_padded(spark):
    (row,) = assemble_sequences(
        pack_documents(documents(spark, [(1, "")] * 4))
    ).collect()
    assert (row.n_tokens, bytes(row.ids)) == (4, bytes(16))


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).isEmpty()


def test_query_returns_checksum_for_each_piece(spark, small_dir, tokenizer):
    texts = collect_rows(
        run_corpus_sql(small_dir, "SELECT doc_id, text FROM documents")
    )
    ids_by_doc = {
        doc_id: np.array([*get_token_ids(tokenizer, text), 0], "<u4")
        for doc_id, text in texts
    }
    position = 0
    pieces_df = queries.packed_pieces(spark, small_dir)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        token_ids = ids_by_doc[piece.doc_id]
        assert divmod(position, 1024) == (piece.sequence_id, piece.offset)
        assert (
            zlib.crc32(token_ids[piece.start : piece.start + piece.length])
            == piece.ids_crc32
        )
        assert (
            piece.doc_tokens == len(token_ids) and piece.offset + piece.length <= 1024
        )
        position += piece.length
    assert position == sum(map(len, ids_by_doc.values()))
