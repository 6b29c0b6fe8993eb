"""Stream plumbing: table streams, one-shot runs and idempotent per-batch outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.session import use_utc

BATCH = "batch_id"


def table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` from ``base``: ``<base>/<name>.parquet`` as a file, or a folder of files.

    New files dropped into a folder table are picked up by later runs. The schema is declared from the table.
    """
    use_utc(spark)
    path = f"{base.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def run_to_completion(writer, checkpoint: str) -> None:
    """Start a configured ``DataStreamWriter`` with an ``availableNow`` trigger and wait until it has drained."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing only that batch if it is retried."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches written by :func:`write_batch` (empty with ``schema`` when nothing was written yet)."""
    try:
        return spark.read.parquet(path)
    except Exception as ex:  # the folder does not exist before the first non-empty batch
        if "PATH_NOT_FOUND" in str(ex) or "UNABLE_TO_INFER_SCHEMA" in str(ex):
            fields = [f for f in schema.fields if f.name != BATCH] + [T.StructField(BATCH, T.LongType())]
            return spark.createDataFrame([], T.StructType(fields))
        raise


def last_state(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> dict | None:
    """The state row saved by the latest batch before ``batch_id`` (one small row), or None."""
    rows = (
        read_batches(spark, path, schema)
        .where(F.col(BATCH) < batch_id)
        .orderBy(F.desc(BATCH))
        .limit(1)
        .collect()
    )
    return rows[0].asDict() if rows else None


def keep_state(df: DataFrame, path: str, batch_id: int) -> None:
    """Write what a stream knows after a batch in place of what it knew two batches before.

    The state that the batch started from stays, so the batch can be repeated, and the folder doesn't grow.
    """
    (
        df.withColumns({BATCH: F.lit(batch_id).cast("long"), "_slot": F.lit(batch_id % 2)})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_slot")
        .parquet(path)
    )


def kept_state(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """What :func:`keep_state` wrote after ``batch_id``, which is the last batch or the one before it."""
    return read_batches(spark, path, schema).where(F.col(BATCH) == batch_id).select(*schema.fieldNames())


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``fn(batch_df, batch_id)`` over every micro-batch until the input is drained."""
    run_to_completion(stream.writeStream.foreachBatch(fn), checkpoint)
