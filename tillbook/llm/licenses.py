"""Detect licence statements in documents using only built-in DataFrame functions.

A multinomial logistic regression over sparse word unigrams and bigrams assigns each paragraph a
licence family or the class ``unknown``. The temperature and the ``unknown`` bias are calibrated on
held-out examples. A prediction is accepted only if it also matches one of the family's templates.

The model is fitted with Spark ML and its weights are compiled into a column expression, so a scan
is a single pass over the texts with no shuffle, join or Python worker.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import license_templates as templates
from tillbook.llm.frames import sample_texts, unpack, sanitize_text
from tillbook.sources.scratch import materialize

UNKNOWN = "unknown"

# Maximum number of corpus paragraphs to sample as negative examples.
TRAINING_PARAGRAPHS = 3000

MIN_PROBABILITY = 0.5

# Fraction of a template's n-grams that a paragraph must contain to confirm the predicted family.
MIN_CONTAINMENT = 0.85

# A newline ends a paragraph unless it is a line wrap within a sentence.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?][\r\"')]{0,2}\n))"
_NON_WORD = r"[^\p{L}\p{N}]+"

# Paragraphs with these keywords may be licence statements, so they are not used as negatives.
_LICENSE_KEYWORDS = r"(?i)licen[cs]|copyright|reserv|vorbehalten|réserv|permission|public domain|redistrib"

_HELD_OUT_STRIDE = 5
_TEMPERATURES = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8)
_UNKNOWN_BIASES = (-4.0, -3.0, -2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 4.0)


@dataclass(frozen=True)
class LicenseClassifier:
    """A fitted model: classes (``unknown`` first), their intercepts and per-n-gram weights."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    temperature: float = 1.0
    unknown_bias: float = 0.0

    def logits(self, words: Column) -> Column:
        """Return the uncalibrated logit of each class for an array of words."""
        unigrams = [ngram for ngram in self.weights if " " not in ngram]
        masked_words = F.transform(
            words, lambda word: F.when(word.isin(unigrams), word)
        )
        features = _let(
            masked_words,
            lambda tokens: _ngrams(tokens, lambda ngram: ngram.isin([*self.weights])),
        )
        weights = _nested_literal(self.weights, "map<string, array<double>>")
        return F.aggregate(
            features,
            _nested_literal(self.intercepts, "array<double>"),
            lambda acc, ngram: F.zip_with(acc, weights[ngram], lambda a, b: a + b),
        )

    def prediction(self, words: Column) -> Column:
        """Predict the class of an array of words, as a struct of ``family`` and ``probability``."""

        def select_top_class(scores: Column) -> Column:
            position = F.array_position(scores, F.array_max(scores)).cast("int")
            return F.struct(
                F.element_at(F.lit(self.classes), position).alias("family"),
                _softmax_probability(scores, F.array_max(scores)).alias("probability"),
            )

        calibration = F.lit(self.temperature), F.lit(self.unknown_bias)
        return _let(
            _calibrate_logits(self.logits(words), *calibration), select_top_class
        )


def train_license_classifier(
    docs: DataFrame, text_col: str = "text", max_paragraphs: int = TRAINING_PARAGRAPHS
) -> LicenseClassifier:
    """Train a classifier on the licence templates, with corpus paragraphs as ``unknown`` examples.

    At most ``max_paragraphs`` paragraphs are sampled. Each is also used with a template statement
    appended, so that common corpus words do not become evidence against a licence. Features are
    limited to the templates' n-grams, which bounds the model size for any corpus.
    """
    classes = [UNKNOWN, *sorted({*templates.LICENSE_NAMES, *templates.NOTICES})]
    statements = [
        (float(classes.index(family)), text)
        for family, text in _generate_template_examples()
    ]
    statement_array = _nested_literal(
        [{"label": label, "text": text} for label, text in statements],
        "array<struct<label: double, text: string>>",
    )
    template_examples = docs.sparkSession.range(1, numPartitions=1).select(
        F.inline(statement_array)
    )
    negatives = _sample_negative_paragraphs(docs, text_col, max_paragraphs)
    sampled_statement = statement_array[F.pmod(F.hash("text"), F.lit(len(statements)))]
    variants = F.array(
        F.struct(F.lit(0.0).alias("label"), "text"),
        sampled_statement.withField(
            "text", F.concat_ws(" ", "text", sampled_statement["text"])
        ),
    )
    examples = materialize(
        template_examples.withColumn("bare", F.lit(True))
        .union(negatives.select(F.inline(variants), F.lit(False)))
        .select(
            "label",
            "bare",
            _words(F.col("text")).alias("words"),
            (F.pmod(F.crc32("text"), F.lit(_HELD_OUT_STRIDE)) == 0).alias("held_out"),
        )
    )
    return _calibrate(_fit(examples, classes), examples.filter("held_out"))


def scan_licenses(
    docs: DataFrame,
    classifier: LicenseClassifier,
    text_col: str = "text",
    min_probability: float = MIN_PROBABILITY,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Add licence detection columns to the documents, replacing any with the same name.

    * ``license_findings``: one entry per ``paragraph`` (zero-based index) whose predicted
      ``family`` reaches ``min_probability``, with its ``probability``, its ``containment`` of the
      family's closest template, and whether that containment ``confirmed`` the prediction;
    * ``licenses``: the confirmed families, sorted;
    * ``license`` and ``license_probability``: the most probable confirmed finding, taking the
      earliest on ties; ``unknown`` and null if there is none, e.g. for a null or empty text.

    Every paragraph of every text is scored, and duplicate rows get the same result.
    """
    packed = docs.select(F.struct("*").alias("doc"))
    paragraphs = F.split(sanitize_text(f"doc.{text_col}"), _PARAGRAPH_BREAK)

    def classify(paragraph: Column, index: Column) -> Column:
        prediction = classifier.prediction(_words(paragraph)).alias("found")
        return F.struct(index.alias("paragraph"), paragraph.alias("text"), prediction)

    def is_candidate(row: Column) -> Column:
        prediction = row["found"]
        return (prediction["family"] != UNKNOWN) & (
            prediction["probability"] >= min_probability
        )

    def build_finding(row: Column) -> Column:
        return _let(
            _containment(row["text"], row["found"]["family"]),
            lambda containment: F.struct(
                row["paragraph"].alias("paragraph"),
                row["found"]["family"].alias("family"),
                row["found"]["probability"].alias("probability"),
                containment.alias("containment"),
                (containment >= min_containment).alias("confirmed"),
            ),
        )

    findings = F.transform(
        F.filter(F.transform(paragraphs, classify), is_candidate), build_finding
    )
    # Wrap the findings in a generator so that Spark does not re-evaluate them for each reference.
    scanned = packed.withColumn("all", F.explode(F.array(findings)))
    confirmed = F.filter("all", lambda finding: finding["confirmed"])
    max_probability = F.array_max(confirmed["probability"])
    best = F.get(
        F.filter(confirmed, lambda finding: finding["probability"] == max_probability),
        0,
    )
    summary = F.struct(
        F.coalesce(best["family"], F.lit(UNKNOWN)).alias("license"),
        max_probability.alias("license_probability"),
        F.sort_array(F.array_distinct(confirmed["family"])).alias("licenses"),
        F.col("all").alias("license_findings"),
    )
    return unpack(scanned, summary)


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _NON_WORD), "")


def _ngrams(words: Column, wanted: Callable[[Column], Column] = F.isnotnull) -> Column:
    """Return the distinct unigrams and bigrams matching ``wanted``. Null words form no bigrams."""
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.zip_with(words, next_words, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_union(F.filter(words, wanted), F.filter(bigrams, wanted))


def _calibrate_logits(
    logits: Column, temperature: Column, unknown_bias: Column
) -> Column:
    return F.transform(
        logits,
        lambda logit, index: logit / temperature
        + (index == 0).cast("int") * unknown_bias,
    )


def _softmax_probability(scores: Column, score: Column) -> Column:
    """Return the softmax probability of ``score``, an element of ``scores``."""

    def sum_shifted_exp(shift: Column) -> Column:
        return F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + F.exp(x - shift))

    return 1 / _let(score, sum_shifted_exp)


def _containment(text: Column, family: Column) -> Column:
    """Return the highest fraction of n-grams found in the text across the family's templates."""
    families = {*templates.LICENSE_NAMES, *templates.NOTICES}
    templates_by_family = {
        f: [*templates.LICENSE_NAMES.get(f, ()), *templates.NOTICES.get(f, ())]
        for f in families
    }
    family_templates = _nested_literal(
        dict(sorted(templates_by_family.items())), "map<string, array<string>>"
    )[family]
    template_ngrams = F.transform(
        family_templates, lambda template: _let(_words(template), _ngrams)
    )

    def max_containment(text_ngrams: Column) -> Column:
        scores = F.transform(
            template_ngrams,
            lambda g: F.size(F.array_intersect(text_ngrams, g)) / F.size(g),
        )
        return F.array_max(scores)

    return _let(_let(_words(text), _ngrams), max_containment)


def _generate_template_examples() -> Iterator[tuple[str, str]]:
    """Yield ``(family, text)`` training examples generated from the templates."""
    names = {**templates.LICENSE_NAMES, UNKNOWN: templates.GENERIC_LICENSE_NAMES}
    notices = {**templates.NOTICES, UNKNOWN: templates.HARD_NEGATIVES}
    for texts_by_family, formats in (
        (names, templates.GRANT_TEMPLATES),
        (notices, templates.CONTEXT_TEMPLATES),
    ):
        for family, texts in texts_by_family.items():
            yield from (
                (family, fmt.format(text)) for fmt, text in product(formats, texts)
            )
    # Add each word as a negative example: no single word is enough to identify a licence.
    template_texts = [
        *chain(*templates.LICENSE_NAMES.values(), *templates.NOTICES.values()),
        *templates.GRANT_TEMPLATES,
    ]
    yield from (
        (UNKNOWN, word)
        for word in sorted(set(re.findall(r"\w+", " ".join(template_texts))))
    )


def _sample_negative_paragraphs(
    docs: DataFrame, text_col: str, count: int
) -> DataFrame:
    paragraphs = sample_texts(docs, text_col, count).select(
        F.explode(F.array_distinct(F.split("text", _PARAGRAPH_BREAK))).alias("text")
    )
    negatives = paragraphs.filter(~F.col("text").rlike(_LICENSE_KEYWORDS))
    return negatives.orderBy(F.xxhash64("text")).limit(count)


def _fit(examples: DataFrame, classes: list[str]) -> LicenseClassifier:
    with_ngrams = examples.withColumn("grams", _ngrams(F.col("words")))
    # Put the most frequent n-grams first, where lookups in the weights map find them fastest.
    ngram_counts = (
        with_ngrams.select("bare", F.explode("grams").alias("gram"))
        .groupBy("gram")
        .agg(F.count("*").alias("uses"), F.bool_or("bare").alias("in_template"))
        .filter("in_template")
    )
    vocabulary = [
        row.gram
        for row in sorted(ngram_counts.collect(), key=lambda r: (-r.uses, r.gram))
    ]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    regression = LogisticRegression(
        family="multinomial", regParam=1e-5, standardization=False, maxIter=60, tol=1e-4
    )
    model = regression.fit(vectorizer.transform(with_ngrams.filter(~F.col("held_out"))))
    weights = model.coefficientMatrix.toArray().T.round(4).tolist()
    intercepts = model.interceptVector.toArray().round(4).tolist()
    return LicenseClassifier(
        classes, intercepts, dict(zip(vocabulary, weights, strict=True))
    )


def _calibrate(classifier: LicenseClassifier, held_out: DataFrame) -> LicenseClassifier:
    """Return the classifier with the temperature and bias that minimise held-out log loss."""
    grid = [
        {"temperature": t, "bias": b}
        for t, b in product(_TEMPERATURES, _UNKNOWN_BIASES)
    ]
    trials = materialize(
        held_out.select("label", classifier.logits(F.col("words")).alias("logits"))
    ).select(
        "*",
        F.inline(
            _nested_literal(grid, "array<struct<temperature: double, bias: double>>")
        ),
    )
    likelihood = _let(
        _calibrate_logits(F.col("logits"), F.col("temperature"), F.col("bias")),
        lambda scores: _softmax_probability(scores, scores[F.col("label").cast("int")]),
    )
    losses = trials.groupBy("temperature", "bias").agg(
        F.round(F.avg(-F.log(likelihood)), 9)
    )
    temperature, bias, _ = min(losses.collect(), key=lambda trial: (trial[2], *trial))
    return replace(classifier, temperature=temperature, unknown_bias=bias)
