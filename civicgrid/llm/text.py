"""Handing texts to Python in small batches, and splitting many into words at once, as arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 24
BATCH_ROWS = 2_000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def map_texts(docs: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``docs.mapInArrow(run, schema)`` in batches of at most ``BATCH_ROWS`` rows.

    Spark and Python each hold a few batches at a time, so those of Spark's
    usual size would take hundreds of megabytes of texts. Spark has only a
    session setting for it, which is lowered here and stays so.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(BATCH_SETTING, str(BATCH_ROWS))
    return docs.mapInArrow(run, schema)


@dataclass
class Words:
    """The words of some texts: ``ids`` number them in turn into ``distinct``, and each text has ``sizes`` of them."""

    distinct: pa.StringArray
    ids: np.ndarray
    sizes: np.ndarray


def split_words(texts: pa.StringArray) -> Words:
    """Split at ASCII white space; a null text has no words."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = split.flatten()
    real = pc.not_equal(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    sizes = np.diff(before[split.offsets.to_numpy() - split.offsets[0].as_py()])
    coded = flat.filter(real).dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), sizes)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about ``limit`` bytes, with where they start, so that memory stays bounded."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(column):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + limit, "right")))
        yield start, column.slice(start, stop - start)
        start = stop
