"""Test language identification against a reference Kneser-Ney model and on held-out data."""

from collections import Counter
from math import log2
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    add_conflicting_values,
    run_corpus_sql,
    documents,
    generate_words,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows
from tillbook.llm import queries
from tillbook.llm.kneser_ney import ORDER, compute_surprisals
from tillbook.llm.language import (
    filter_known_languages,
    identify_language,
    train_identifier,
)
from tillbook.session import create_small_df

SYLLABLES = {
    "north": "ka ki ko ta ti to na ni no".split(),
    "south": "bre bru lle llu ço çé sch".split(),
    "east": "да ди до мы ми 𠀀 𠀁".split(),
}


def generate_text(language, seed, num_words=60):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def labelled(spark, rows):
    return create_small_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_text(lang, seed, 5 + seed))
        for lang in SYLLABLES
        for seed in range(80)
    ]
    edge_cases = [(None, "unlabelled"), ("blank", None), ("blank", "12 34"), *rows[:5]]
    return train_identifier(add_conflicting_columns(labelled(spark, rows + edge_cases)))


def reference_cross_entropy(training_texts, text):
    def extract_ngrams(line):
        padded = "^" * (ORDER - 1) + line + " "
        return [
            padded[start : start + ORDER] for start in range(len(padded) - ORDER + 1)
        ]

    counts = {
        ORDER: Counter(
            ngram for line in training_texts for ngram in extract_ngrams(line)
        )
    }
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram):
        if not ngram:
            return 2**-16
        order_counts = counts[len(ngram)]
        n1, n2 = (list(order_counts.values()).count(frequency) for frequency in (1, 2))
        discount = min(0.9, max(0.5, n1 / (n1 + 2 * n2)))
        successor_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return compute_probability(ngram[1:])
        backoff_mass = discount * len(successor_counts) * compute_probability(ngram[1:])
        return (max(order_counts[ngram] - discount, 0) + backoff_mass) / sum(
            successor_counts
        )

    return np.mean(
        [-log2(compute_probability(ngram)) for ngram in extract_ngrams(text)]
    )


def test_cross_entropy_matches_interpolated_kneser_ney_and_ties_break_by_name(spark):
    training_texts = ["the cat sat on the mat", "the bat ate that hat", "a rat"]
    tied_identifier = train_identifier(
        labelled(spark, [(lang, line) for lang in "ba" for line in training_texts])
    )
    docs = documents(spark, [(1, "The  RAT -- sat, 2 zebras!")])
    (prediction,) = identify_language(docs, tied_identifier).collect()
    expected = reference_cross_entropy(training_texts, "the rat sat zebras")
    assert prediction.cross_entropy == pytest.approx(expected, rel=1e-5)
    assert prediction.lang_pred == "a" and prediction.score <= 0.5


def test_pruned_model_respects_max_ngrams_and_probabilities_sum_to_one(spark):
    rows = [("north", generate_text("north", seed)) for seed in range(5)]
    (model,) = train_identifier(labelled(spark, rows), max_ngrams=160).models.values()
    assert 0 < sum(len(table._hashes) - 1 for table in model.shares) <= 160
    context = int.from_bytes(" ka".encode("utf-16-be")) << 16
    assert np.exp2(
        -compute_surprisals([model], context + np.arange(2**16))
    ).sum() == pytest.approx(1, 1e-5)


def test_identifies_known_languages_and_rejects_others(spark, identifier):
    known_samples = [
        (lang, generate_text(lang, 500 + n, n))
        for lang in SYLLABLES
        for n in (3, 300, 150_000)
    ]
    unknown_texts = [" ".join(generate_words(1, 50)), "καλημέρα κόσμε " * 9]
    non_alpha_texts = [None, "", "12 + 34 ..."]
    rows = [
        (None, text)
        for text in [
            *(text for _, text in known_samples),
            *unknown_texts,
            *non_alpha_texts,
        ]
    ] * 2
    docs = add_conflicting_columns(documents(spark, rows))
    predictions = {
        row.text: row for row in identify_language(docs, identifier).collect()
    }
    assert all(
        predictions[text].lang_pred == lang and predictions[text].score > 0.9
        for lang, text in known_samples
    )
    assert all(
        predictions[text].lang_pred in SYLLABLES and predictions[text].score < 0.5
        for text in unknown_texts
    )
    assert all(
        (predictions[text].lang_pred, predictions[text].score) == ("und", 0)
        for text in non_alpha_texts
    )
    expected = [(None, text) for _, text in known_samples] * 2
    assert_rows_equal(
        filter_known_languages(docs, identifier), add_conflicting_values(expected)
    )


def test_prediction_uses_full_text(identifier):
    text = f"{generate_text('north', 1, 2000)} {generate_text('south', 1, 9000)}"
    entropies, _ = identifier.cross_entropies(pa.array([text], pa.large_string()))
    assert list(identifier.models)[entropies.argmin()] == "south"


def test_untrained_identifier_predicts_undetermined_and_rejects_only_blanks(spark):
    untrained_identifier = train_identifier(labelled(spark, [(None, "word")]))
    result_df = identify_language(
        documents(spark, [(1, "word"), (2, "")]), untrained_identifier
    )
    assert_rows_equal(
        result_df,
        [(1, "word", "und", 0.0, None, False), (2, "", "und", 0.0, None, True)],
    )


def test_rejects_too_many_distinct_labels(spark, monkeypatch):
    monkeypatch.setattr("tillbook.llm.language.MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="lang has 3 values"):
        train_identifier(labelled(spark, [(lang, "word") for lang in "abc"]))


def test_held_out_accuracy_and_rejection_rate(spark, medium_dir):
    true_labels = dict(
        collect_rows(run_corpus_sql(medium_dir, "SELECT doc_id, lang FROM documents"))
    )
    predictions = queries.document_languages(spark, medium_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert (
        len(predictions) == len(true_labels)
        and 0.15 < len(held_out) / len(predictions) < 0.25
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.97
    )
    assert np.mean([row.rejected for row in held_out]) < 0.02
