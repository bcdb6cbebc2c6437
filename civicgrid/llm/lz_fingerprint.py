"""Fingerprints of texts from their Lempel-Ziv phrases.

A text is parsed from left to right into phrases, each the longest one seen
before plus one character. Texts that compress well together share many
phrases, so the likeness of their phrase sets stands in for a compression
distance. The sets are compared by minimum hashes: every phrase hash falls
into one of ``SLOTS`` slots, each slot keeps its smallest, and the share of
agreeing slots estimates the sets' overlap.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

SLOTS = 128
EMPTY = 0xFFFF


def _parse(text: str, seen: dict[str, None], start: int) -> None:
    """Add the phrases of ``text`` from ``start`` on, given those before it.

    With a phrase all its beginnings are known, so the search for the longest
    may start at a likely length and go either way.
    """
    end = len(text)
    while start < end:
        length = 3 if len(seen) < 400 else 4
        phrase = text[start : start + length]
        if phrase in seen:
            stop = start + length + 1
            while (phrase := text[start:stop]) in seen and stop < end:
                stop += 1
        else:
            while length > 1 and (shorter := text[start : start + length - 1]) not in seen:
                phrase = shorter
                length -= 1
        seen[phrase] = None
        start += len(phrase)


def phrases(text: str) -> list[str]:
    """The dictionary phrases of ``text`` in order; what is left at the end is a phrase too."""
    seen: dict[str, None] = {}
    _parse(text, seen, 0)
    return list(seen)


def _common_start(a: str, b: str) -> int:
    """How many characters ``a`` and ``b`` begin with alike."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def signatures(texts: Sequence[str | None]) -> list[str]:
    """For each text the minimum hashes of its phrases, as ``SLOTS`` groups of four hex digits.

    Slots that no phrase falls into hold ``ffff``; an empty or null text has
    nothing else. Where a text begins like the one before it, the parse of
    that part is used again.
    """
    out: list[str] = []
    before, found, hashes = "", [], np.empty(0, np.uint64)
    for text in texts:
        text = text or ""
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        kept = int(np.searchsorted(ends, _common_start(before, text), "right"))
        seen = dict.fromkeys(found[:kept])
        _parse(text, seen, int(ends[kept - 1]) if kept else 0)
        before, found = text, list(seen)
        new = np.fromiter(map(xxh64_intdigest, found[kept:]), np.uint64, len(found) - kept)
        hashes = np.concatenate([hashes[:kept], new])
        least = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, (hashes % SLOTS).astype(np.intp), hashes // SLOTS)
        # The least of many hashes has leading zeros; its low bits are evenly spread.
        short = np.where(least == np.iinfo(np.uint64).max, EMPTY, least % EMPTY).astype(">u2")
        out.append(short.tobytes().hex())
    return out


def with_fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``rows`` in which each column named in ``texts`` gives way to its fingerprint.

    ``texts`` maps text columns to the names of their fingerprints. Equal
    texts have equal fingerprints; null counts as empty. Other columns stay.
    """
    clean = rows.drop(*[new for old, new in texts.items() if new != old and new in rows.columns and new not in texts])
    schema = T.StructType([T.StructField(texts.get(f.name, f.name), T.StringType() if f.name in texts else f.dataType) for f in clean.schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [i for i, name in enumerate(batch.schema.names) if name in texts]
            marked = zip(*(signatures([t.as_py() for t in row]) for row in zip(*(batch.column(i) for i in places))))
            columns = dict(enumerate(batch.columns)) | dict(zip(places, (pa.array(m, pa.string()) for m in marked)))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=schema.names)

    return clean.mapInArrow(run, schema)


@F.pandas_udf(T.DoubleType())
def _agreeing_share(a: pd.Series, b: pd.Series) -> pd.Series:
    left, right = (np.frombuffer(bytes.fromhex("".join(x)), ">u2").reshape(-1, SLOTS) for x in (a, b))
    filled = (left != EMPTY) | (right != EMPTY)
    return pd.Series(((left == right) & filled).sum(axis=1) / np.maximum(filled.sum(axis=1), 1))


def likeness(a: Column, b: Column) -> Column:
    """Share (0 to 1) of the slots filled in either fingerprint that agree; 1 for two empty texts."""
    return F.when(a == b, 1.0).otherwise(_agreeing_share(a, b))
