"""Tests for near-duplicate clustering against a brute-force all-pairs reference."""

from collections import Counter
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    add_conflicting_values,
    documents,
    generate_words,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillbook.llm.components import connected_components
from tillbook.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillbook.llm.probminhash import Shingles
from tillbook.session import create_small_df


def weights_of(text):
    words = (text or "").strip("?!").split()
    shingle_counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + log(count) for shingle, count in shingle_counts.items()}


def similarity(x, y):
    weight_pairs = Counter((x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y)
    return sum(
        count / sum(n * max(u / a, v / b) for (u, v), n in weight_pairs.items())
        for (a, b), count in weight_pairs.items()
        if a and b
    )


def corpus():
    """Build a corpus of chained edits, pairs and singletons sharing a passage, and edge cases."""
    texts, chain, passage = (
        [],
        generate_words("chain", 120),
        generate_words("passage", 60),
    )
    for step in range(12):
        chain[5 + 9 * step] = f"edit{step}"
        texts.append(" ".join(chain))
    for i in range(40):
        suffix = generate_words(("own", i), 9)
        texts += [
            " ".join([*passage, *suffix[:length]]) for length in (9, 8)[: 1 + i % 2]
        ]
    texts += [
        " ".join([*passage, *generate_words(length, length)])
        for length in range(12, 30)
    ]
    long_doc = generate_words("long", 30_000)
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:27_000]),
        " ".join(long_doc[:15_000]),
        "one two",
        "?",
        "!",
    ]
    Random(1).shuffle(texts)
    edge_cases = [
        (900, None),
        (901, ""),
        (None, texts[0]),
        (902, "twice given"),
        (902, "twice given"),
    ]
    return [*enumerate(texts), *edge_cases, *((1000 + i, texts[1]) for i in range(50))]


DOCS = corpus()


@pytest.fixture(scope="module")
def classes():
    weights = {text or "": weights_of(text) for _, text in DOCS}
    cluster_by_text = {text: {text} for text in weights}
    for left, right in combinations(weights, 2):
        x, y = weights[left], weights[right]
        if not x.keys().isdisjoint(y.keys()) and similarity(x, y) >= 0.8:
            merged = cluster_by_text[left] | cluster_by_text[right]
            cluster_by_text |= dict.fromkeys(merged, merged)
    sorted_docs = sorted(DOCS, key=lambda doc: (doc[0] is None, doc[0] or 0))
    clusters = set(map(frozenset, cluster_by_text.values()))
    return [
        [doc for doc in sorted_docs if (doc[1] or "") in texts] for texts in clusters
    ]


@pytest.mark.parametrize("seed", range(4))
def test_signature_match_rate_approximates_exact_similarity(seed):
    lines = [" ".join(generate_words((seed, i), 7)) for i in range(5)]
    texts = [
        " ".join(Random(seed + offset).choices(lines, range(1, 6), k=40))
        for offset in (0, 9)
    ]
    shingles = Shingles(pa.array(texts, pa.large_string()), 5)
    exact = similarity(*map(weights_of, texts))
    assert shingles.similarity(0, 1) == pytest.approx(exact)
    assert np.equal(*shingles.signatures(8000)).mean() == pytest.approx(exact, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array([text or "" for _, text in DOCS[-60:]], pa.large_string())
    batch_signatures = Shingles(texts, 5).signatures(160)
    for row in range(12):
        assert (
            Shingles(texts[row : row + 1], 5).signatures(160) == batch_signatures[row]
        ).all()


def test_clusters_match_brute_force_with_small_blocks(unbroadcast, classes):
    actual_df = find_near_duplicates(
        add_conflicting_columns(documents(unbroadcast, DOCS)), block_bytes=16_000
    )
    expected = [
        (doc_id, rows[0][0], len(rows), rank == 0)
        for rows in classes
        for rank, (doc_id, _) in enumerate(rows)
    ]
    assert_rows_equal(actual_df, expected)


def test_keeps_one_complete_row_per_cluster(spark, classes):
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(documents(spark, DOCS))
    )
    assert_rows_equal(
        deduplicated_df, add_conflicting_values(rows[0] for rows in classes)
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_of_shuffled_path_and_star_graphs(unbroadcast):
    path = Random(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, n) for n in range(200, 999)),
        (150, 150),
    ]
    edges_df = create_small_df(unbroadcast, edges * 2, "a long, b long").repartition(4)
    expected = [*((n, 0) for n in range(1, 100)), *((n, 200) for n in range(201, 1000))]
    assert_rows_equal(connected_components(edges_df), expected)
