"""Packed index entries: hashes with their documents, dealt out by ranges of hashes.

A task passes on one row for each range instead of one for each entry, so that
an index over every word of a corpus can be shuffled in little more than eight
bytes an entry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from creditscope.llm.words import binary_column

SCHEMA = "part int, base long, entries binary, docs binary, places binary"
#: Entries that a task holds before it passes them on, and about as many as one part collects.
HELD = 1_000_000


def ranges_for(spark: SparkSession, entries: float | None) -> int:
    """How many ranges to deal ``entries`` out to, so that each fits in a task's memory and all tasks have work."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), int((entries or 0) // HELD) + 1)


def range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Number of the range that each hash falls in, of ``ranges`` equal ones."""
    return (((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int32)


def pack(value: np.ndarray, doc: np.ndarray, place: np.ndarray | None, part: np.ndarray, ranges: int) -> pa.RecordBatch:
    """One row for each part from 0 to ``ranges - 1`` that ``part`` gives entries, which keep their order."""
    order = np.argsort(part, kind="stable")
    counts = np.bincount(part, minlength=ranges)
    parts = np.flatnonzero(counts)
    first, ranges = np.concatenate([[0], np.cumsum(counts[parts])]), len(parts)
    base = int(doc.min()) if len(doc) else 0
    narrow = np.uint32 if not len(doc) or int(doc.max()) - base < 1 << 32 else np.uint64
    places = pa.nulls(ranges, pa.binary()) if place is None else binary_column(place.astype(np.uint32)[order], first)
    return pa.RecordBatch.from_arrays(
        [pa.array(parts.astype(np.int32)), pa.array(np.full(ranges, base)), binary_column(value[order], first),
         binary_column((doc - base).astype(narrow)[order], first), places], ["part", "base", "entries", "docs", "places"])


def unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Hashes, documents and places of all entries of one part, sorted by hash, then document, then place."""
    value = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in rows["entries"]])
    docs = []
    for base, packed, entries in zip(rows["base"].to_pylist(), rows["docs"], rows["entries"]):
        data, n = packed.as_buffer(), entries.as_buffer().size // 8
        docs.append(np.frombuffer(data, np.uint32 if data.size == 4 * n else np.uint64).astype(np.int64) + base)
    doc = np.concatenate(docs)
    if rows["places"].null_count:
        order = np.lexsort((doc, value))
        return value[order], doc[order], None
    place = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in rows["places"]]).astype(np.int64)
    order = np.lexsort((place, doc, value))
    return value[order], doc[order], place[order]
