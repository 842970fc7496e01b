"""Running NumPy code over columns of text, a cache-sized slice at a time."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 18
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def batch_udf(
    function: Callable, returns: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function that calls ``function`` with Arrow arrays.

    It returns an array or a list, or for a struct, a dict of these. A task's working memory follows ``slice_bytes``
    or the longest value of the first argument, not the batch. Only the arguments leave the JVM.
    """
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        parts = (
            function(*(column[rows] for column in columns))
            for rows in iter_slices(columns[0], slice_bytes)
        )
        result = pa.chunked_array(
            [_as_array(part, arrow_type) for part in parts], arrow_type
        ).combine_chunks()
        # Workers are reused, and an idle one would otherwise keep the most that it has ever needed.
        pa.default_memory_pool().release_unused()
        return result

    apply.__name__ = getattr(function, "func", function).__name__.strip("_<>")
    _prepare_workers()
    # The optimizer would otherwise copy the call into each filter on its result, and so run it twice.
    return arrow_udf(apply, result_type).asNondeterministic()


def map_batches(rows: DataFrame, function: Callable, schema) -> DataFrame:
    """``mapInArrow`` with a function of this package."""
    _prepare_workers()
    return rows.mapInArrow(function, schema)


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of rows that hold about ``slice_bytes`` bytes, or list elements. No value is cut."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    ends = np.cumsum(sizes.fill_null(0).to_numpy() + 1, dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // slice_bytes, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(values)]))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the ``len(texts) + 1`` offsets that bound them. Null is empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the range in ``bounds`` that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of all the given ranges, one after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def make_struct_array(**fields) -> pa.StructArray:
    """An Arrow array of structs from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(bounds: np.ndarray, values) -> pa.ListArray:
    """An Arrow array with one list of ``values`` per range in ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_python(values: pa.Array) -> list:
    """Like ``to_pylist`` for nested arrays without nulls, but with structs as tuples, and several times as fast."""
    if pa.types.is_struct(values.type):
        return list(zip(*map(to_python, values.flatten())))
    if pa.types.is_list(values.type):
        elements = to_python(values.flatten())
        bounds = values.offsets.to_numpy()
        return [
            elements[start:end]
            for start, end in pairwise((bounds - bounds[0]).tolist())
        ]
    return values.to_numpy(zero_copy_only=False).tolist()


def _as_array(values, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, dict):
        return make_struct_array(
            **{
                field.name: _as_array(values[field.name], field.type)
                for field in arrow_type
            }
        )
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _prepare_workers() -> None:
    """Bound the batches unless the session does so itself, and let workers import the library from where it is."""
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
