"""Memory-mapped, read-only objects that are too large to serialize with every task.

An object's array buffers are written to a file on shared storage, which Spark fetches once per executor, including
replacement executors. Workers memory-map the file, so they share one copy and load only the pages they access.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import SparkSession

from staffscope.sources.files import resolve_hadoop_path

_ALIGNMENT = 64


@dataclass(frozen=True)
class MappedObject:
    """A pickled object with out-of-band buffers, plus the offset and length of each buffer in the backing file."""

    file_name: str
    skeleton: bytes
    extents: Sequence[tuple[int, int]]

    @classmethod
    def ship(cls, spark: SparkSession, value: Any, directory: str) -> MappedObject:
        """Write the array buffers of `value` to a new file in `directory` and distribute it to the executors."""
        buffers = []
        extents = []
        file_name = f"arrays-{uuid.uuid4().hex}"
        pickled = cloudpickle.dumps(value, protocol=5, buffer_callback=buffers.append)
        fs, path = resolve_hadoop_path(spark, f"{directory}/{file_name}")
        with closing(fs.create(path, False)) as stream:
            for data in (buffer.raw().tobytes() for buffer in buffers):
                extents.append((stream.getPos(), len(data)))
                stream.write(data + bytes(_ALIGNMENT - len(data) % _ALIGNMENT))
        spark.sparkContext.addFile(fs.makeQualified(path).toUri().toString())
        return cls(file_name, pickled, extents)

    def open(self) -> Any:
        """Deserialize the object, backing its arrays with the memory-mapped file. Call this from within a task."""
        data = np.memmap(SparkFiles.get(self.file_name), np.uint8, "r")
        return pickle.loads(
            self.skeleton,
            buffers=[data[offset : offset + size] for offset, size in self.extents],
        )
