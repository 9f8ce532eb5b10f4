"""CSV exports and stored tables.

Writers never delete what they did not create: a table is written into a
fresh staging folder and only then moved into place, so a reader sees
either no table or a complete one, and a restarted job can tell finished
tables (present) from unfinished ones (absent).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "null"
_KEEP_BLANKS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, null_text: str = NULL_TEXT) -> None:
    """Headed CSV without an index column; NULL is written as ``null`` and an empty text as ``""``."""
    (df.write.mode("overwrite").options(header=True, nullValue=null_text, emptyValue='""', **_KEEP_BLANKS).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_text: str = NULL_TEXT, text_columns: Sequence[str] = ("risk_band",)) -> DataFrame:
    """Load a headed CSV export.

    With a schema the columns are typed exactly.  Without one, types are
    inferred except for ``text_columns``, which stay text (so band ``4.1``
    stays ``4.1`` and ``2`` stays ``2``).  A text that is itself ``null``
    can't be told from NULL in this format.
    """
    reader = spark.read.options(header=True, nullValue=null_text, emptyValue="", **_KEEP_BLANKS)
    if schema is not None:
        return reader.schema(schema).csv(path)
    raw = reader.option("inferSchema", False).csv(path)
    typed = reader.option("inferSchema", True).csv(path)
    cols = [raw[c] if c in text_columns else None for c in raw.columns]
    if all(c is None for c in cols):
        return typed
    # Re-read the text columns from the untyped scan; rows line up because both scans read the same files.
    inferred = {f.name: f.dataType for f in typed.schema.fields}
    return raw.select(*[F.col(c) if c in text_columns else F.col(c).cast(inferred[c]).alias(c)
                        for c in raw.columns])


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                sort_within: Sequence[str] = ()) -> None:
    """Write a whole table as Parquet, replacing any table at ``path``."""
    out = df
    if partition_by:
        # Each task writes few folders and a hot date spans tasks. Range partitioning would compute the rows
        # twice, first to sample them.
        out = out.hint("rebalance", *partition_by)
    if partition_by or sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitioned(df: DataFrame, path: str, date_col: str, grain: str = "month",
                      cluster_by: Sequence[str] = (), part_col: str | None = None) -> None:
    """Write partitioned by the day or month of ``date_col``, rows sorted on the cluster keys.

    Rows are range-partitioned on the derived partition value and the cluster
    keys, so each task writes few partition folders and each file holds a
    contiguous, sorted slice; Parquet statistics then skip row groups on the
    cluster keys and folder pruning skips other dates.
    """
    part_col = part_col or f"{date_col}_{grain}"
    value = F.trunc(F.col(date_col), "month") if grain == "month" else F.col(date_col).cast("date")
    staged = df.withColumn(part_col, value)
    laid_out = staged.repartitionByRange(part_col, *cluster_by).sortWithinPartitions(part_col, *cluster_by)
    laid_out.write.mode("overwrite").partitionBy(part_col).parquet(path)


# --------------------------------------------------------------------------- atomic publish

def _hadoop_fs(spark: SparkSession, path: str):
    """The file system of a path, the path and the JVM."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath, _ = _hadoop_fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()) if fs.exists(jpath) else []


def publish_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  sort_within: Sequence[str] = (), replace: bool = False) -> bool:
    """Write ``df`` to ``path`` atomically; returns True when this call wrote the table.

    The rows go to a fresh sibling staging folder first, which is then renamed
    to ``path``.  A finished table already at ``path`` is kept (resuming a
    stopped run) unless ``replace`` is set, in which case it is renamed aside
    to ``<path>.replaced-<id>`` (never deleted) just before the new one moves in.
    """
    spark = df.sparkSession
    if path_exists(spark, path) and not replace:
        return False
    run = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.staging-{run}"
    write_table(df, staging, partition_by, sort_within)
    fs, src, jvm = _hadoop_fs(spark, staging)
    dst = jvm.org.apache.hadoop.fs.Path(path)
    aside = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.replaced-{run}")
    if fs.exists(dst) and not fs.rename(dst, aside):
        raise RuntimeError(f"could not move the old table at {path} aside")
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {path}")
    return True
