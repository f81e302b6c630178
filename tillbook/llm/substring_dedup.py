"""Corpus-wide passage deduplication using sliding sentence spans.

Spans are grouped across the corpus by a 128-bit hash. The first occurrence of a span is kept and
the sentences covered by later occurrences are removed, even within the same document. Occurrences
are ordered by id (nulls last), then by text hash and position.

To avoid skew from very frequent spans, each input slice is deduplicated map-side first, so only
one occurrence per slice is shuffled by the span's hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_segment_ids
from tillbook.llm.frames import (
    join_annotations,
    sanitize_text,
    with_struct_fields,
    resolve_id_type,
)
from tillbook.llm.sentences import Sentences, SpanRule
from tillbook.llm.tasks import make_text_udf, iter_text_slices
from tillbook.sources.scratch import materialize

DEFAULT_RULE = SpanRule()

_COMBINE_BYTES = 16 * 1024**2

_SPAN_COLUMNS = (
    "high long, low long, id {id}, text_hash long, start int, length int, known boolean"
)
_RESULT_FIELDS = "text string, n_sentences long, n_removed_sentences long"


def remove_repeated_passages(
    docs: DataFrame,
    rule: SpanRule = DEFAULT_RULE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return all documents, keeping only the first occurrence of each repeated passage.

    Adds or overwrites ``n_sentences``, ``n_removed_sentences`` and ``n_removed_chars``. Texts with
    nothing to remove are returned unchanged, including nulls and texts shorter than one span. A
    fully removed text becomes an empty string. Rows with the same id and text are treated as a
    single document and get the same result.
    """
    text = sanitize_text(text_col)
    join_key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"))
    keyed_docs = docs.select(join_key.alias("key"), text.alias("text")).select(
        "key.*", "text"
    )
    spans = keyed_docs.withColumn("id_hash", F.hash("id")).mapInArrow(
        lambda batches: _extract_and_combine_spans(batches, rule),
        resolve_id_type(keyed_docs, _SPAN_COLUMNS),
    )
    annotated, temp_col = join_annotations(
        docs, join_key, materialize(_repeats_by_document(spans))
    )

    remove_udf = make_text_udf(
        lambda texts, masks: _remove_masked_sentences(texts, masks, rule),
        _RESULT_FIELDS,
    )
    result = annotated.withColumn(temp_col, remove_udf(text, F.col(temp_col)["masks"]))
    return with_struct_fields(result, _result_struct(F.col(temp_col), text_col)).drop(
        temp_col
    )


def _repeats_by_document(spans: DataFrame) -> DataFrame:
    """Return the ``key`` and duplicate-sentence ``masks`` of each document that has duplicates."""
    sort_keys = (F.asc_nulls_last("id"), "text_hash", "start")
    span_window = Window.partitionBy("high", "low").orderBy(*sort_keys)
    duplicates = spans.withColumn("place", F.rank().over(span_window)).filter(
        F.col("known") | (F.col("place") > 1)
    )
    # Use one bit per sentence so that overlapping spans are merged before the shuffle.
    sentence_ids = F.sequence("start", F.col("start") + F.col("length") - 1)
    masks = (
        duplicates.select("id", "text_hash", F.explode(sentence_ids).alias("sentence"))
        .groupBy("id", "text_hash", F.expr("sentence - sentence % 64").alias("first"))
        .agg(F.expr("bit_or(shiftleft(1L, sentence % 64))").alias("bits"))
    )
    by_document = masks.groupBy(F.struct("id", "text_hash").alias("key"))
    return by_document.agg(F.collect_list(F.struct("first", "bits")).alias("masks"))


def _result_struct(result: Column, text_col: str) -> Column:
    is_unchanged = result["n_removed_sentences"] == 0
    n_removed_chars = F.length(sanitize_text(text_col)) - F.length(result["text"])
    return F.struct(
        F.when(is_unchanged, F.col(text_col)).otherwise(result["text"]).alias(text_col),
        result["n_sentences"].alias("n_sentences"),
        result["n_removed_sentences"].alias("n_removed_sentences"),
        F.when(is_unchanged, 0)
        .otherwise(n_removed_chars)
        .cast("long")
        .alias("n_removed_chars"),
    )


def _extract_and_combine_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Yield the documents' spans, flagging duplicates within the same slice as ``known``.

    Known duplicates need no global comparison, so they are shuffled by document key instead.
    """
    for batch, _ in iter_text_slices(batches, _COMBINE_BYTES):
        batch = batch.sort_by([("id", "ascending"), ("text_hash", "ascending")])
        spans = pa.concat_batches(
            [
                _hash_spans(*part, rule)
                for part in iter_text_slices([_deduplicate_sorted(batch)])
            ]
        )
        high = spans["high"].to_numpy()
        low = spans["low"].to_numpy()
        _, first_idx, inverse = np.unique(high, return_index=True, return_inverse=True)
        is_duplicate = (first_idx[inverse] != np.arange(len(high))) & (
            low[first_idx[inverse]] == low
        )
        yield pa.record_batch(
            {
                "high": np.where(is_duplicate, spans["text_hash"].to_numpy(), high),
                "low": np.where(is_duplicate, spans["id_hash"].to_numpy(), low),
                **{
                    name: spans[name] for name in ("id", "text_hash", "start", "length")
                },
                "known": is_duplicate,
            }
        )


def _deduplicate_sorted(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate a batch on id and text hash. It must already be sorted by those columns."""
    ids = pc.rank(batch["id"], tiebreaker="dense").to_numpy()
    return batch.filter(
        np.append(True, (np.diff(ids) != 0) | (np.diff(batch["text_hash"]) != 0))
    )


def _hash_spans(
    batch: pa.RecordBatch, texts: pa.LargeStringArray, rule: SpanRule
) -> pa.RecordBatch:
    sentences = Sentences(texts, rule)
    text_ids, start, stop = sentences.spans()
    return pa.record_batch(
        {
            "high": sentences.span_hashes(start, stop, 0).view(np.int64),
            "low": sentences.span_hashes(start, stop, 1).view(np.int64),
            **{
                name: batch[name].take(text_ids)
                for name in ("id", "id_hash", "text_hash")
            },
            "start": (start - sentences.first[text_ids]).astype(np.int32),
            "length": (stop - start).astype(np.int32),
        }
    )


def _remove_masked_sentences(
    texts: pa.LargeStringArray, masks: pa.ListArray, rule: SpanRule
) -> dict:
    sentences = Sentences(texts, rule)
    offsets = sentences.first
    text_ids = lengths_to_segment_ids(masks.value_lengths().fill_null(0).to_numpy())
    mask_starts, bits = (field.to_numpy() for field in masks.flatten().flatten())
    mask_idx, bit_idx = np.nonzero(bits[:, None] >> np.arange(64) & 1)
    is_removed = np.zeros(offsets[-1], bool)
    is_removed[offsets[text_ids[mask_idx]] + mask_starts[mask_idx] + bit_idx] = True
    removed_counts = np.bincount(text_ids[mask_idx], minlength=len(texts))
    return {
        "text": [
            (
                sentences.without(i, is_removed[offsets[i] : offsets[i + 1]])
                if count
                else None
            )
            for i, count in enumerate(removed_counts)
        ],
        "n_sentences": np.diff(offsets),
        "n_removed_sentences": removed_counts,
    }
