"""Text columns as numpy arrays, inside Arrow batches.

Splitting and counting words happens in Arrow's own kernels, so Python only
touches the distinct words of a batch and never one token at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from harvestpanel.sources.inputs import table_path

#: Text handled at once, in bytes. A longer text is handled alone.
PIECE_BYTES = 8 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Words(NamedTuple):
    """The words of some texts: ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``
    are those of text ``i``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def pieces(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # workers live on between stages


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts end to end, and where each text begins.

    A null counts as an empty text.
    """
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """The texts with every byte replaced by its entry in ``table``."""
    data, bounds = raw_bytes(texts)
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data.tobytes().translate(table))
    )


def word_array(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in a row, and where each text's words begin.

    Words are split at ASCII white space: space, and tab to carriage return.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    flat = lists.flatten()
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    filled = pc.greater(pc.binary_length(flat), 0)
    if pc.all(filled, min_count=0).as_py():
        return flat, bounds
    # A text without words comes back as one empty word.
    return flat.filter(filled), np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))[bounds]


def split_words(texts: pa.Array) -> Words:
    flat, bounds = word_array(texts)
    encoded = flat.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def with_columns(batch: pa.RecordBatch, drop: str | None = None, **added) -> pa.RecordBatch:
    """The batch without column ``drop`` and with the added columns at its end."""
    names = [n for n in batch.schema.names if n != drop]
    return pa.RecordBatch.from_arrays(
        [batch.column(n) for n in names] + list(added.values()), names=names + list(added)
    )
