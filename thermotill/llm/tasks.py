"""Python worker utilities for shipping this library and processing Arrow data in bounded slices."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from thermotill.storage import scratch
from thermotill.storage.files import Files

ARCHIVE_NAME = "thermotill-tasks.zip"
SLICE_BYTES = 2 * 1024 * 1024

_SHIP_LIBRARY_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application.

    Does nothing if the library was loaded from an archive, as `--py-files` already distributed it.
    """
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _SHIP_LIBRARY_LOCK:
        if package_dir.is_dir() and not any(
            name.endswith(ARCHIVE_NAME) for name in sc.listFiles
        ):
            sc.addPyFile(_build_archive(spark, package_dir))


def _build_archive(spark: SparkSession, package_dir: Path) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            name = module.relative_to(package_dir.parent).as_posix()
            archive.writestr(name, module.read_bytes())
    path = f"{scratch.new_folder(spark, 'library')}/{ARCHIVE_NAME}"
    fs, hadoop_path = Files(spark).locate(path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return path


def iter_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous row slices covering `texts`, each of at most `n_bytes` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // n_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(texts)]):
        yield slice(start, end)
    # Workers are reused across tasks, so release unused Arrow memory that the JVM may need.
    pa.default_memory_pool().release_unused()


def unpack(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null string or binary values to a flat NumPy array and offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def pack(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from flat values and offsets. Inverse of `unpack`."""
    byte_offsets = offsets.astype(np.int64) * flat_values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(flat_values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position in the given ranges and the index of the range each belongs to."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_idx))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_idx],
        range_idx,
    )
