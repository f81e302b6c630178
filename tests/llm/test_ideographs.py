"""Test text without spaces between words. The Chinese text is synthetic: random ideographs."""

import re
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents
from tests.support import assert_rows_equal
from tillbook.llm.decontamination import remove_benchmark_spans
from tillbook.llm.probminhash import Shingles
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.llm.words import Words
from tillbook.session import create_small_df

TEXTS = st.lists(st.text("a1é .漢字㐀のカ😀。、！€"), min_size=1)


def generate_chinese_text(seed: int, num_sentences: int) -> str:
    rng = Random(seed)
    ideographs = [*map(chr, range(0x4E00, 0x6000))]
    return "".join(
        "".join(rng.choices(ideographs, k=10)) + "。" for _ in range(num_sentences)
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_each_ideograph_begins_a_word(texts):
    words = Words(pa.array(texts, pa.large_string()), split_ideographs=True)
    expected = [re.findall("[^ .。、！][^ .。、！漢字㐀]*", text) for text in texts]
    tokens = words.spellings(np.arange(len(words.starts))).cast(pa.large_string())
    assert tokens.to_pylist() == sum(expected, [])
    assert words.counts.tolist() == [*map(len, expected)]


def test_text_with_one_changed_ideograph_is_near_duplicate():
    text = generate_chinese_text(1, 20)
    texts = [text, f"{text[:100]}龍{text[101:]}", generate_chinese_text(2, 20)]
    shingles = Shingles(pa.array(texts, pa.large_string()), 5)
    assert 0.9 < shingles.similarity(0, 1) < 1 and shingles.similarity(0, 2) == 0


def test_removes_repeated_passage_at_sentence_boundaries(spark):
    passage = generate_chinese_text(1, 6)
    prefix = generate_chinese_text(2, 3)
    suffix = generate_chinese_text(3, 3)
    docs = documents(spark, [(1, passage), (2, prefix + passage + suffix)])
    cleaned_df = remove_repeated_passages(docs).select("doc_id", "text")
    assert_rows_equal(cleaned_df, [(1, passage), (2, prefix + suffix)])


def test_removes_benchmark_item_within_line(spark):
    item = generate_chinese_text(1, 2)[:-1]
    prefix = generate_chinese_text(2, 1)
    suffix = generate_chinese_text(3, 1)
    benchmark_df = create_small_df(spark, [("q", item)], "item_id string, text string")
    docs = documents(spark, [(1, prefix + item + suffix), (2, suffix)])
    cleaned_df = remove_benchmark_spans(docs, benchmark_df, split_ideographs=True)
    assert_rows_equal(cleaned_df, [(1, prefix + suffix), (2, suffix)])
