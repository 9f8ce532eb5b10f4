"""An idempotent keyed sink for update-mode streaming aggregations.

Each micro-batch's updated rows are published as their own folder
``batch=<id>`` (atomically; a replayed batch id finds its folder and is
skipped), and the current table is the newest row of every key.  Together
with the query's checkpoint this gives exactly-once results across restarts
without rewriting earlier output.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.sources.files import publish_table
from creditscope.sources.raw import table_path


def stream_path(location: str, table: str) -> str:
    """Path for a file stream over a raw table: its folder, or a pattern matching its single file."""
    path = table_path(location, table)
    if "://" in path or os.path.isdir(path):
        return path
    return f"{path}*"


def keyed_batch_writer(table: str):
    """``foreachBatch`` function publishing each batch's rows under ``table/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        publish_table(batch, f"{table}/batch={batch_id:012d}")
    return write


def current_rows(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key over all published batches."""
    df = spark.read.parquet(table)
    values = [c for c in df.columns if c not in keys and c != "batch"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
