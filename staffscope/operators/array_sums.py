"""Element-wise summation of fixed-shape NumPy arrays across partitions, used for model fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ELEMENTS_PER_CHUNK = 2048


def sum_over_partitions(
    df: DataFrame,
    compute_arrays: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the element-wise sum of the arrays that `compute_arrays` produces for each record batch.

    Each task emits one partial sum, split into chunks that are reduced in parallel, so the driver collects only the
    final array.
    """
    size = int(np.prod(shape))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(size)
        for batch in batches:
            for array in compute_arrays(batch):
                partial_sum += array.ravel()
        for start in range(0, size, _ELEMENTS_PER_CHUNK):
            if (chunk := partial_sum[start : start + _ELEMENTS_PER_CHUNK]).any():
                yield pa.record_batch({"start": [start], "part": [chunk]})

    chunks = df.mapInArrow(sum_partition, "start bigint, part array<double>")
    result = np.zeros(size)
    for start, chunk in (
        chunks.groupBy("start")
        .agg(Summarizer.sum(array_to_vector(F.col("part"))))
        .collect()
    ):
        result[start : start + len(chunk)] = chunk.toArray()
    return result.reshape(shape)
