"""Stream sources: text lines, edit feeds, broker topics, generated sequences, merged streams and arrival time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators.messages import tag_filter

EDIT_SCHEMA = T.StructType([
    T.StructField("edit_seq", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("user", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("summary", T.StringType()),
    T.StructField("byte_diff", T.IntegerType()),
])

BLOB_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def line_stream(spark: SparkSession, path: str | None = None, host: str | None = None, port: int | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded text lines (one ``value`` column): files dropped into ``path``, or a socket when ``host`` is set."""
    if host is not None:
        return spark.readStream.format("socket").option("host", host).option("port", port).load()
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def picture_stream(spark: SparkSession, folder: str, glob: str = "*.jpg", max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole files at any depth under ``folder``, each taken up once: ``path, modification_time, length, content``.

    Spark passes over empty files.
    """
    reader = spark.readStream.format("binaryFile").schema(BLOB_SCHEMA).option("pathGlobFilter", glob).option(
        "recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).withColumnRenamed("modificationTime", "modification_time")


def edit_stream(spark: SparkSession, path: str, schema: T.StructType = EDIT_SCHEMA) -> DataFrame:
    """Page edits arriving as JSON files in a folder, with a declared schema."""
    return spark.readStream.schema(schema).json(path)


def read_topic(messages: DataFrame, topic: str, tags: str = "*", watermark: str | None = None) -> DataFrame:
    """One topic of a message stream (or table), subscribed by tag; ``born_ts`` becomes the event time.

    ``watermark`` (for example ``"1 second"``) declares how late events may be. Topic and tag filters are plain
    predicates, so they reach the Parquet scan.
    """
    if not topic:
        raise ValueError("a topic is required")
    out = tag_filter(messages.where(F.col("topic") == topic), tags).withColumn("event_time", F.col("born_ts"))
    return out.withWatermark("event_time", watermark) if watermark else out


def sequence_stream(spark: SparkSession, lo: int, hi: int, folder: str, files: int = 4) -> DataFrame:
    """The longs ``lo..hi`` (both ends included) as a bounded stream: staged as Parquet files in ``folder``."""
    rows = spark.range(lo, hi + 1).select(F.col("id").alias("value"))
    rows.repartitionByRange(files, "value").write.mode("errorifexists").parquet(folder)
    return spark.readStream.schema("value long").parquet(folder)


def union_streams(streams: Sequence[DataFrame]) -> DataFrame:
    """Merge streams of one schema (by column name) before any watermark is applied."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def with_ingestion_time(stream: DataFrame, column: str = "ingest_ts", delay: str = "0 seconds") -> DataFrame:
    """Stamp the arrival clock of each micro-batch and use it as event time with a zero-delay watermark."""
    return stream.withColumn(column, F.current_timestamp()).withWatermark(column, delay)


def dedup_deliveries(stream: DataFrame, event_time: str, delay: str, key: str = "correlation_id") -> DataFrame:
    """Drop redeliveries of the same ``key`` arriving within ``delay`` of the first, with bounded state.

    The watermark is declared here, so pass a stream without one.
    """
    return stream.withWatermark(event_time, delay).dropDuplicatesWithinWatermark([key])
