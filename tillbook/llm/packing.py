"""Pack documents into training sequences by concatenating and chunking their tokens.

The first pass tokenises each partition and assigns partition-local token offsets. Prefix sums over
the partition totals convert these to offsets in a global stream, which the second pass splits into
fixed-length sequences. No tokens are shuffled, and only the final sequence can be short.

Documents keep the input's partition and row order. The first pass is materialised, so a task retry
cannot move a document after the totals have been computed.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    split_bytes,
    concat_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    iter_slices_by_size,
)
from tillbook.llm.frames import sanitize_text, resolve_id_type
from tillbook.llm.tasks import iter_text_slices
from tillbook.llm.tokens import Encoder
from tillbook.sources.scratch import materialize

SEQUENCE_LENGTH = 1024
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_TOKENIZE_BYTES = 4 * 1024**2

_TOKEN_COLUMNS = "id {id}, local_start long, doc_tokens long, ids binary"
_PIECE_COLUMNS = "id {id}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents, split them at sequence boundaries and return one row per piece.

    Each row has the document id; ``start``, the piece's token offset in the document; ``length``;
    ``doc_tokens``; ``sequence_id``; ``offset``, its position in that sequence; and ``ids``, the
    token ids as little-endian unsigned 32-bit integers.

    ``eos_id`` is appended to every document, so a null or empty text yields only that token. Each
    input row is a separate document, even if its id is null or duplicated. Other columns are
    ignored, and empty input produces no pieces. The vocabulary defaults to ``DEFAULT_VOCABULARY``
    in ``$TOKENIZER_DIR``; its contents are broadcast, so executors do not need the file.
    """
    sc = docs.sparkSession.sparkContext
    path = Path(
        vocabulary_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    tokenizer_json = path.read_text(encoding="utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    token_dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
    vocabulary = sc.broadcast(tokenizer_json)

    rows = docs.select(F.col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    tokens = rows.mapInArrow(
        lambda batches: _tokenize(batches, vocabulary, eos_id, token_dtype),
        resolve_id_type(rows, _TOKEN_COLUMNS),
    )
    tokens = materialize(tokens.withColumn("part", F.spark_partition_id()))
    partition_offsets = sc.broadcast(_partition_offsets(tokens))
    pieces = tokens.mapInArrow(
        lambda batches: _split_into_pieces(
            batches, partition_offsets.value, sequence_length, token_dtype
        ),
        resolve_id_type(rows, _PIECE_COLUMNS),
    )
    return pieces.withColumnRenamed("id", id_col)


def assemble_sequences(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    pad_id: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``boundaries`` and ``ids``.

    A short sequence is padded to ``sequence_length``, unless its own length is a power of two.
    ``boundaries`` lists the pieces in order, so a trainer can build its attention mask.
    """
    piece = F.struct("offset", "length", id_col, "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(ids, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", _drop_token_ids).alias("boundaries"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _drop_token_ids(piece: Column) -> Column:
    return piece.dropFields("ids")


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    eos_id: int,
    token_dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    encoder, total_tokens = None, 0
    for rows, texts in iter_text_slices(batches, _TOKENIZE_BYTES):
        encoder = encoder or Encoder(vocabulary.value)
        ids, counts = encoder.encode(texts)
        ids = np.insert(ids.astype(token_dtype), np.cumsum(counts), eos_id)
        offsets = lengths_to_offsets(counts + 1)
        yield pa.record_batch(
            {
                "id": rows["id"],
                "local_start": total_tokens + offsets[:-1],
                "doc_tokens": counts + 1,
                "ids": split_bytes(ids, offsets * token_dtype.itemsize).cast(
                    pa.binary()
                ),
            }
        )
        total_tokens += offsets[-1]


def _partition_offsets(tokens: DataFrame) -> np.ndarray:
    """Return the global token offset at which each first-pass partition starts."""
    totals = dict(tokens.groupBy("part").agg(F.sum("doc_tokens")).collect())
    return lengths_to_offsets(
        [totals.get(part, 0) for part in range(max(totals, default=0) + 1)]
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    partition_offsets: np.ndarray,
    sequence_length: int,
    token_dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices_by_size(batch["doc_tokens"].to_numpy()):
            yield _pieces(
                batch[row_slice], partition_offsets, sequence_length, token_dtype
            )


def _pieces(
    docs: pa.RecordBatch,
    partition_offsets: np.ndarray,
    sequence_length: int,
    token_dtype: np.dtype,
) -> pa.RecordBatch:
    doc_lengths = docs["doc_tokens"].to_numpy()
    doc_starts = (
        partition_offsets[docs["part"].to_numpy()] + docs["local_start"].to_numpy()
    )
    doc_ends = doc_starts + doc_lengths
    piece_counts = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    doc_indices = lengths_to_segment_ids(piece_counts)
    sequence_ids = concat_ranges(doc_starts // sequence_length, piece_counts)
    starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length) - starts
    )
    token_bytes, _ = concat_bytes(docs["ids"].cast(pa.large_binary()))
    ids = np.frombuffer(token_bytes, token_dtype).astype("<u4")
    return pa.record_batch(
        {
            "id": docs["id"].take(doc_indices),
            "start": starts - doc_starts[doc_indices],
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": sequence_ids,
            "offset": starts % sequence_length,
            "ids": split_bytes(ids, 4 * lengths_to_offsets(lengths)).cast(pa.binary()),
        }
    )
