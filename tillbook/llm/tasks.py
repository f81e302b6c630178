"""Helpers for applying batch functions to a text column in size-bounded slices."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillbook.llm.arrays import SLICE_BYTES, iter_slices_by_size


class _PickleByValue:
    """Serializes an object with its class definition and unpickles as the object itself."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object from this package. The caller is responsible for bounding its size."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.LargeStringArray]]:
    """Yield (batch slice, ``text`` column) pairs, each with about ``max_bytes`` of text."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_string())
        for row_slice in iter_slices_by_size(
            pc.binary_length(texts).to_numpy(), max_bytes
        ):
            yield batch[row_slice], texts[row_slice]
        _release_freed_memory()


def make_text_udf(
    batch_fn: Callable[..., Mapping[str, Any]],
    schema_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF that returns one struct matching ``schema_ddl`` per text.

    ``batch_fn`` receives a slice of texts followed by the same rows of any additional columns, and
    returns one array or list per field. Columns not passed to the UDF stay in the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        texts = columns[0].cast(pa.large_string())
        chunks = [pa.array([], arrow_type)]
        for row_slice in iter_slices_by_size(
            pc.binary_length(texts).to_numpy(), max_bytes
        ):
            result = batch_fn(
                texts[row_slice], *(column[row_slice] for column in columns[1:])
            )
            values = [pa.array(result[field.name], field.type) for field in arrow_type]
            chunks.append(pa.StructArray.from_arrays(values, fields=list(arrow_type)))
        _release_freed_memory()
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply, schema).asNondeterministic()


def _release_freed_memory() -> None:
    """Return freed memory to the OS; Arrow and libc would otherwise retain it in reused workers."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
