"""Language identification using character language models, with calibrated rejection.

Each text is assigned the language whose model has the lowest per-symbol cross-entropy over the full
text. A logistic calibration curve then decides whether to reject that prediction, based on how far
the cross-entropy exceeds the language's baseline. The curve is fitted on texts held out from a
trial set of models. A holdout text is a known-language example when scored by its own language's
model, and an unknown-language example when scored by the best of the other models.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.frames import sanitize_text, with_struct_fields
from tillbook.llm.kneser_ney import (
    CharacterModel,
    estimate_models,
    extract_ngrams,
    compute_surprisals,
    build_symbol_table,
)
from tillbook.llm.logistic import fit_logistic, sigmoid
from tillbook.llm.tasks import make_text_udf, share, iter_text_slices
from tillbook.sources.scratch import materialize

UNDETERMINED = "und"

# Limit the size of the broadcast models, which use at most 24 bytes per n-gram.
MAX_NGRAMS = 4_000_000
MAX_LANGUAGES = 2000

# One in this many labelled texts is held out from the trial models for calibration.
CALIBRATION_STRIDE = 10

# A false rejection costs more than a false acceptance, so rejection requires 9:1 odds.
MIN_CONFIDENCE = 0.1

# Prior for the calibration curve: even odds at 1.65 times the baseline cross-entropy.
_PRIOR_CURVE = (5.0, -10.0)

# Short texts have higher variance. At this length, excess cross-entropy gets half weight.
_TRUSTED_SYMBOLS = 50

_SLICE_BYTES = 2 * 1024**2
_ENTROPY_STEP = 0.02
_LETTER = r"\p{L}"
_FINAL, _TRIAL = "final:", "trial:"
_PREDICTION_FIELDS = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and baseline cross-entropies (``usual``), with a calibration curve."""

    models: dict[str, CharacterModel]
    symbols: np.ndarray
    usual: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, ...] = _PRIOR_CURVE

    def cross_entropies(
        self, texts: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per symbol for each text and language, and each text's symbol count."""
        ngrams, lengths = extract_ngrams(texts, self.symbols)
        ngrams = pa.array(ngrams).dictionary_encode()
        starts = lengths_to_offsets(lengths)[:-1]
        surprisals = compute_surprisals(
            list(self.models.values()), ngrams.dictionary.to_numpy()
        )
        indices = ngrams.indices.to_numpy().astype(np.intp)
        totals = np.zeros((len(texts), len(surprisals)))
        for lang_index, lang_surprisals in enumerate(surprisals):
            totals[:, lang_index] = np.add.reduceat(
                lang_surprisals.take(indices), starts
            )
        return totals / lengths[:, None], lengths

    def confidence(
        self, langs: np.ndarray, entropy: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the calibrated probability that each text is in its given language."""
        if not self.usual:
            return np.ones(len(langs))
        return sigmoid(self.evidence(langs, entropy, lengths) @ self.curve)

    def evidence(
        self, langs: np.ndarray, entropy: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Build the calibration features: an intercept and length-weighted excess cross-entropy."""
        max_baseline = max(self.usual.values())
        log_ratio = np.log(
            entropy / [self.usual.get(lang, max_baseline) for lang in langs]
        )
        length_weight = lengths / (lengths + _TRUSTED_SYMBOLS)
        return np.column_stack((np.ones(len(langs)), length_weight * log_ratio))


def train_identifier(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_ngrams: int = MAX_NGRAMS,
) -> LanguageIdentifier:
    """Train on the full text of every row that has a language label and at least one letter.

    Duplicate rows are all counted, but copies of a text fall on the same side of the holdout split.
    With too few rows for calibration, the identifier rejects only texts without letters. Raises
    ``ValueError`` for more than ``MAX_LANGUAGES`` distinct labels, since such a column is unlikely
    to contain languages.
    """
    text = sanitize_text(text_col)
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        text.alias("text"),
        (F.pmod(F.xxhash64(text), F.lit(CALIBRATION_STRIDE)) == 0).alias("unseen"),
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))

    symbol_table = build_symbol_table()
    counts = materialize(_count_ngrams(labelled, symbol_table))
    num_languages = (
        counts.filter(F.col("model").startswith(_FINAL))
        .select("model")
        .distinct()
        .count()
    )
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} has {num_languages} values, too many to be languages"
        )
    models = estimate_models(counts, max_ngrams)
    final_models, trial_models = (
        {
            name.removeprefix(prefix): model
            for name, model in models.items()
            if name.startswith(prefix)
        }
        for prefix in (_FINAL, _TRIAL)
    )
    holdout = labelled.filter(F.col("unseen") & F.col("lang").isin(list(trial_models)))
    return replace(
        _calibrate(LanguageIdentifier(trial_models, symbol_table), holdout),
        models=final_models,
    )


def identify_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    text_col: str = "text",
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add language prediction columns without a shuffle, replacing any of the same name.

    * ``lang_pred``: the language with the lowest ``cross_entropy``, with ties broken by name;
    * ``score``: the probability that the prediction is correct;
    * ``rejected``: whether the probability of any known language is below ``min_confidence``.

    Predictions depend only on the text, so duplicate rows get the same result. Text that is null or
    has no letters is labelled ``und`` and rejected, with a score of 0. If the identifier has no
    models, all other texts are also labelled ``und`` but are not rejected.
    """
    return with_struct_fields(
        docs, _prediction_column(docs, identifier, text_col, min_confidence)
    )


def filter_known_languages(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    text_col: str = "text",
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Keep only documents in a known language, leaving their columns unchanged."""
    return docs.filter(
        ~_prediction_column(docs, identifier, text_col, min_confidence)["rejected"]
    )


def _prediction_column(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    text_col: str,
    min_confidence: float,
) -> Column:
    def predict(texts: pa.LargeStringArray) -> dict:
        return _predict(broadcast_identifier.value, texts, min_confidence)

    broadcast_identifier = share(docs.sparkSession, identifier)
    return make_text_udf(predict, _PREDICTION_FIELDS, _SLICE_BYTES)(
        sanitize_text(text_col)
    )


def _predict(
    identifier: LanguageIdentifier, texts: pa.LargeStringArray, min_confidence: float
) -> dict:
    has_no_letters = pc.invert(pc.match_substring_regex(texts, _LETTER)).to_numpy(False)
    if not identifier.models:
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "cross_entropy": None}
        return {name: [value] * len(texts) for name, value in defaults.items()} | {
            "rejected": has_no_letters
        }
    entropies, lengths = identifier.cross_entropies(texts)
    langs = np.array([*identifier.models], object)[entropies.argmin(1)]
    min_entropy = entropies.min(1)
    posterior = 1 / np.exp2((min_entropy[:, None] - entropies) * lengths[:, None]).sum(
        axis=1
    )
    confidence = np.where(
        has_no_letters, 0, identifier.confidence(langs, min_entropy, lengths)
    )
    return {
        "lang_pred": np.where(has_no_letters, UNDETERMINED, langs),
        "score": confidence * posterior,
        "cross_entropy": pa.array(min_entropy, mask=has_no_letters),
        "rejected": has_no_letters | (confidence < min_confidence),
    }


def _count_ngrams(labelled: DataFrame, symbol_table: np.ndarray) -> DataFrame:
    """Count the n-grams in the training data of each final and trial model."""
    broadcast_table = labelled.sparkSession.sparkContext.broadcast(symbol_table)
    counts = labelled.mapInArrow(
        lambda batches: _count_ngrams_in_batches(batches, broadcast_table.value),
        "lang string, unseen boolean, gram long, count long",
    )
    prefixes = F.when(F.col("unseen"), F.lit([_FINAL])).otherwise(
        F.lit([_FINAL, _TRIAL])
    )
    return (
        counts.withColumn("kind", F.explode(prefixes))
        .groupBy(F.concat("kind", "lang").alias("model"), "gram")
        .agg(F.sum("count").alias("count"))
    )


def _count_ngrams_in_batches(
    batches: Iterator[pa.RecordBatch], symbol_table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indices_by_label = defaultdict(list)
        for row_index, label in enumerate(batch.select(["lang", "unseen"]).to_pylist()):
            indices_by_label[tuple(label.items())].append(row_index)
        for label, indices in indices_by_label.items():
            for _, texts in iter_text_slices([batch.take(indices)], _SLICE_BYTES):
                ngrams, counts = pc.value_counts(
                    extract_ngrams(texts, symbol_table)[0]
                ).flatten()
                label_columns = {
                    name: pa.repeat(value, len(ngrams)) for name, value in label
                }
                yield pa.record_batch(
                    {**label_columns, "gram": ngrams, "count": counts}
                )


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame
) -> LanguageIdentifier:
    """Fit baseline cross-entropies and the calibration curve to a histogram of holdout scores."""
    broadcast_identifier = share(holdout.sparkSession, identifier)
    examples = holdout.mapInArrow(
        lambda batches: _score_calibration_examples(
            batches, broadcast_identifier.value
        ),
        "model string, own boolean, entropy double, length long",
    )
    histogram = examples.groupBy(
        "model",
        "own",
        (F.ceil(F.col("entropy") / _ENTROPY_STEP) * _ENTROPY_STEP).alias("entropy"),
        F.pow(2.0, F.round(F.log2("length"))).alias("length"),
    ).count()
    bins = histogram.toArrow().sort_by(
        [(name, "ascending") for name in histogram.columns]
    )
    if not len(bins):
        return identifier
    langs, is_positive, entropy, lengths, counts = (
        column.to_numpy() for column in bins.columns
    )
    baselines = {
        lang: float(
            np.average(entropy, weights=counts * (is_positive & (langs == lang)))
        )
        for lang in set(langs[is_positive])
    }
    identifier = replace(identifier, usual=baselines)
    curve = fit_logistic(
        identifier.evidence(langs, entropy, lengths), is_positive, counts, _PRIOR_CURVE
    )
    return replace(identifier, curve=tuple(curve))


def _score_calibration_examples(
    batches: Iterator[pa.RecordBatch], identifier: LanguageIdentifier
) -> Iterator[pa.RecordBatch]:
    """Yield each text's cross-entropy under its ``own`` model and the best other model, if any."""
    langs = pa.array(list(identifier.models), pa.string())
    for batch, texts in iter_text_slices(batches, _SLICE_BYTES):
        entropies, lengths = identifier.cross_entropies(texts)
        is_true_lang = pc.index_in(batch["lang"], langs).to_numpy()[
            :, None
        ] == np.arange(len(langs))
        for is_positive in (True, False)[: len(langs)]:
            masked_entropies = np.where(is_true_lang == is_positive, entropies, np.inf)
            yield pa.record_batch(
                {
                    "model": langs.take(masked_entropies.argmin(axis=1)),
                    "own": pa.repeat(is_positive, len(texts)),
                    "entropy": masked_entropies.min(axis=1),
                    "length": lengths,
                }
            )
