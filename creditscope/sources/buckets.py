"""Tables stored in buckets, of which a refresh replaces only those it touches.

Rows are dealt to buckets by a hash of their key.  Every write goes to a folder of
its own and changes no file that is there.  A version is one small Parquet table
that names the folder of each bucket; Spark's success marker makes it count, so
nothing is renamed, and what a stopped write left is never read.  One writer at a
time may publish versions of a folder.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditscope.sources.files import list_folders, path_exists

BUCKETS = 64
_VERSION = "table string, schema string, bucket int, folder string, buckets int, last_arrival timestamp"


class BucketedTables:
    """The newest complete version under ``root``, and writes that lead to the next one.

    ``buckets`` counts for a new folder; one that has a version keeps its own number.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.folders: dict[str, dict[int, str]] = {}
        self.schemas: dict[str, T.StructType] = {}
        self.last_arrival: dt.datetime | None = None
        complete = [n for n in self._numbers() if path_exists(spark, f"{self.root}/version-{n}/_SUCCESS")]
        self.version = max(complete, default=None)
        if self.version is not None:
            for r in spark.read.parquet(f"{self.root}/version-{self.version}").collect():   # a row for each table and bucket
                self.buckets, self.last_arrival = r.buckets, r.last_arrival
                self.schemas[r.table] = T.StructType.fromJson(json.loads(r.schema))
                self.folders.setdefault(r.table, {}).update({r.bucket: r.folder} if r.folder else {})

    def _numbers(self) -> list[int]:
        return [int(n.removeprefix("version-")) for n in list_folders(self.spark, self.root) if re.fullmatch(r"version-\d+", n)]

    def bucket(self, key: str | None) -> Column:
        """The bucket of a row; without a key all rows share one."""
        return (F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(self.buckets)) if key else F.lit(0)).cast("int")

    def touched(self, keys: DataFrame) -> set[int]:
        """The buckets of the keys in the only column of ``keys``."""
        return {r[0] for r in keys.select(self.bucket(keys.columns[0])).distinct().collect()}

    def read(self, table: str, only: Collection[int] | None = None) -> DataFrame:
        """A table, or only some of its buckets."""
        folders = [f for b, f in sorted(self.folders[table].items()) if only is None or b in only]
        if not folders:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*folders)

    def write(self, table: str, rows: DataFrame, key: str | None, only: Collection[int] | None = None) -> None:
        """Replace a table, or only some of its buckets, in the next version."""
        self.schemas[table] = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
        kept = {} if only is None else {b: f for b, f in self.folders.get(table, {}).items() if b not in only}
        if only is None or only:
            folder = f"{self.root}/{table}/{uuid.uuid4().hex[:12]}"
            dealt = rows.withColumn("bucket", self.bucket(key))
            if only is not None:
                dealt = dealt.filter(F.col("bucket").isin(sorted(only)))
            dealt.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
            kept |= {int(n.removeprefix("bucket=")): f"{folder}/{n}" for n in list_folders(self.spark, folder) if n.startswith("bucket=")}
        self.folders[table] = kept

    def publish(self, last_arrival: dt.datetime) -> None:
        """Make all writes since the last version the next one."""
        self.version, self.last_arrival = max(self._numbers(), default=-1) + 1, last_arrival
        rows = [(table, schema.json(), bucket, folder, self.buckets, last_arrival) for table, schema in self.schemas.items()
                for bucket, folder in (self.folders[table] or {-1: None}).items()]
        self.spark.createDataFrame(rows, _VERSION).coalesce(1).write.parquet(f"{self.root}/version-{self.version}")
