"""Handing texts and models to the Arrow and NumPy code that runs inside tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# Working arrays take some tens of bytes per byte of text, so batches are cut to about this size.
SLICE_BYTES = 1 << 20


def utf8(text: Column | str) -> Column:
    """A text column as valid UTF-8 bytes, empty for null."""
    return make_valid_utf8(coalesce(text, lit(""))).cast("binary")


def extend_schema(df: DataFrame, kept: list[str], added: str) -> StructType:
    """The schema of some columns of ``df``, followed by new ones in DDL."""
    return StructType([*(df.schema[name] for name in kept), *StructType.fromDDL(added)])


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes add up to the budget, give or take one row.

    After the last, Arrow's spare memory goes back to the system; an idle worker would keep it.
    """
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // budget)) + 1
    yield from (slice(*ends) for ends in pairwise([0, *cuts.tolist(), len(sizes)]))
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_text_batches(batches: Batches, column: str) -> Batches:
    """The same rows in batches with about ``SLICE_BYTES`` in a binary column. No text is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        yield from (batch[run] for run in slice_by_size(sizes, SLICE_BYTES))


def apply_in_slices(compute: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Compute an array from about ``SLICE_BYTES`` of the first, binary column at a time."""
    sizes = pc.binary_length(columns[0]).to_numpy()
    slices = (
        [column[run] for column in columns] for run in slice_by_size(sizes, SLICE_BYTES)
    )
    return pa.concat_arrays([compute(*arguments) for arguments in slices])


def map_texts(
    compute: Callable[..., pa.Array], result_type: str, *texts: Column | str
) -> Column:
    """A column computed from slices of text columns, which arrive as Arrow arrays of bytes."""

    def apply(*columns: pa.Array) -> pa.Array:
        return apply_in_slices(compute, *columns)

    return arrow_udf(apply, result_type)(*map(utf8, texts))


class _PickleByValue:
    """Pickles a value along with its classes, which a plain broadcast would only name."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share[T](value: T) -> Broadcast[T]:
    """Broadcast a model of bounded size.

    A Python worker keeps its copy from task to task, and with it whatever the model has cached.
    """
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(value))


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given sizes start, followed by where the last one ends."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all half-open ranges, one range after the other."""
    offsets = sizes_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
