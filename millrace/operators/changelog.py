"""Keyed tables as logs of changes: cheap updates and lookups of large tables on plain files.

A row of the log says what is known of one key: when it was last deleted and, for each field, its latest value and when
that was set. Two such rows of a key merge into one, in any order and as often as one likes. So an update only appends a
*run* of changes, sorted and split into buckets by the hash of the key; reading merges the runs; and compaction replaces the runs
of single buckets. An update of a few keys never rewrites the table.

An index of all live files, with their buckets and key ranges, is written with every version. Lookups read only the files that
can hold a key, and Parquet's Bloom filters leave out most row groups of these. A version counts once it is completely written,
so a job that fails or is repeated harms nothing. There may be any number of readers, but one writer at a time. Files
of older versions stay, for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators.keyed import Mapping, keyed_get, keys_frame

INDEX_SCHEMA = "file string, bucket int, run string, low string, high string, n_rows long"
DELETED = "_deleted_at"


def set_at(field: str) -> str:
    return f"_{field}_at"


class ChangeLog:
    """The table of ``mapping`` under the folder ``root``, which all machines share. ``buckets`` must not change."""

    def __init__(self, spark: SparkSession, root: str, mapping: Mapping, buckets: int = 64):
        self.spark, self.root, self.mapping, self.buckets = spark, root.rstrip("/"), mapping, buckets
        times = [T.StructField(set_at(f), T.LongType()) for f in mapping.fields]
        self.schema = T.StructType([*mapping.schema().fields, T.StructField(DELETED, T.LongType()), *times])

    # --- states of keys ----------------------------------------------------------------------------------------------

    def changes(self, writes: DataFrame, order: str, op: str = "op", delete_value: str = "delete") -> DataFrame:
        """What ``writes`` say about each key: a put sets its non-null fields, a delete removes the whole row.

        ``order`` is a whole number that tells which write came later. Writes without a key are left out.
        """
        deletes = F.col(op) == delete_value
        states = writes.where(F.col(self.mapping.key).isNotNull()).select(
            self.mapping.key, *[F.when(~deletes, F.col(f)).alias(f) for f in self.mapping.fields],
            F.when(deletes, F.col(order)).cast("long").alias(DELETED),
            *[F.when(~deletes & F.col(f).isNotNull(), F.col(order)).cast("long").alias(set_at(f)) for f in self.mapping.fields])
        return self.merged(states)

    def merged(self, states: DataFrame) -> DataFrame:
        """One row for each key. Hot keys are merged in part before they are shuffled."""
        latest = [F.max_by(f, set_at(f)).alias(f) for f in self.mapping.fields]
        times = [F.max(c).alias(c) for c in (DELETED, *map(set_at, self.mapping.fields))]
        return states.groupBy(self.mapping.key).agg(*latest, *times)

    def visible(self, states: DataFrame) -> DataFrame:
        """Rows of the table: fields that were set after the last delete, for keys that have any."""
        alive = lambda f: F.col(set_at(f)).isNotNull() & (F.col(DELETED).isNull() | (F.col(set_at(f)) > F.col(DELETED)))
        rows = states.select(self.mapping.key, *[F.when(alive(f), F.col(f)).alias(f) for f in self.mapping.fields])
        return rows.where(F.coalesce(*self.mapping.fields).isNotNull())

    # --- versions ----------------------------------------------------------------------------------------------------

    def version(self) -> int:
        """The newest complete version, 0 before the first."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions/*/_SUCCESS")
        found = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder)
        return max((int(f.getPath().getParent().getName()) for f in found or []), default=0)

    def index(self, version: int | None = None) -> DataFrame:
        """The live files: ``file, bucket, run, low, high, n_rows``, with the smallest and largest key of each."""
        version = self.version() if version is None else version
        if not version:
            return self.spark.createDataFrame([], INDEX_SCHEMA)
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.root}/versions/{version}")

    def states_in(self, files: DataFrame) -> DataFrame:
        paths = [r["file"] for r in files.select("file").distinct().collect()]  # names of files, as Spark lists them to read
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.mapping.key), F.lit(self.buckets)).cast("int")

    def add_run(self, states: DataFrame, kept: DataFrame) -> None:
        """Write ``states`` as a run and make a version of it and the files of ``kept``."""
        key, version, run = self.mapping.key, self.version() + 1, uuid.uuid4().hex
        path = f"{self.root}/runs/{run}"
        (states.withColumn("bucket", self.bucket()).repartition("bucket").sortWithinPartitions("bucket", key)
         .write.option(f"parquet.bloom.filter.enabled#{key}", "true").partitionBy("bucket").parquet(path))
        written = self.spark.read.schema(T.StructType([self.schema[key], T.StructField("bucket", T.IntegerType())])).parquet(path)
        files = written.groupBy(F.col("_metadata.file_path").alias("file"), "bucket").agg(
            F.min(key).alias("low"), F.max(key).alias("high"), F.count("*").alias("n_rows")).withColumn("run", F.lit(run))
        # a version that a failed job left half written is replaced
        kept.unionByName(files).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/versions/{version}")

    # --- the table ---------------------------------------------------------------------------------------------------

    def update(self, writes: DataFrame, order: str, op: str = "op", delete_value: str = "delete") -> None:
        """Apply writes. Late and repeated ones do no harm: ``order`` decides, not the time of the update."""
        self.add_run(self.changes(writes, order, op, delete_value), self.index())

    def rows(self) -> DataFrame:
        """All rows of the newest version."""
        return self.visible(self.merged(self.states_in(self.index())))

    def get(self, keys: Sequence[str]) -> DataFrame:
        """The rows of a short list of keys, read from the files that can hold them. Missing keys give nothing."""
        key = self.mapping.key
        wanted = keys_frame(self.spark, [k for k in keys if k is not None], key).withColumn("bucket", self.bucket())
        files = self.index().join(F.broadcast(wanted), "bucket").where(F.col(key).between(F.col("low"), F.col("high")))
        found = self.states_in(files).where(F.col(key).isin([k for k in keys if k is not None]))
        return self.visible(self.merged(keyed_get(found, wanted, key)))

    def compact(self, most_runs: int = 4) -> int:
        """Merge the runs of the buckets that have more than ``most_runs``; says how many buckets these were."""
        index = self.index()
        crowded = index.groupBy("bucket").agg(F.count_distinct("run").alias("runs")).where(F.col("runs") > most_runs)
        buckets = [r["bucket"] for r in crowded.collect()]
        if buckets:
            touched = F.col("bucket").isin(buckets)
            self.add_run(self.merged(self.states_in(index.where(touched))), index.where(~touched))
        return len(buckets)
