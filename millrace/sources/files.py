"""File readers: text, nested text folders, positional CSV, multi-character delimiters, logs and blobs.

Schemas are always declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.sources.lines import LOG_FIELDS, parse_log_lines

INSPECTION_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("wafer_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("state", T.StringType()),
])


def read_text(spark: SparkSession, path: str, recursive: bool = False, with_path: bool = False) -> DataFrame:
    """One row per line (``value``); ``recursive`` reads files at any depth under a folder."""
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    df = reader.text(path)
    return df.withColumn("file_path", F.input_file_name()) if with_path else df


def read_csv(spark: SparkSession, path: str, schema: T.StructType = INSPECTION_SCHEMA, honour_quotes: bool = True,
             sep: str = ",", line_sep: str | None = None) -> DataFrame:
    """Headerless CSV into typed fields by position. Bad rows keep nulls and their text in ``_corrupt_record``.

    With ``honour_quotes=False`` quotes are ordinary characters, so a quoted field holding commas is cut at its
    first comma.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("_corrupt_record", T.StringType())])
    reader = (
        spark.read.schema(full)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("sep", sep)
    )
    if not honour_quotes:
        reader = reader.option("quote", "")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


def read_delimited(spark: SparkSession, path: str, names: list[str] = LOG_FIELDS, sep: str = "  ",
                   line_sep: str | None = None) -> DataFrame:
    """Text with a multi-character field delimiter, all fields as strings."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    reader = spark.read.schema(schema).option("header", "false").option("sep", sep).option("quote", "")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


def read_logs(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Log files under a folder tree parsed into time, level, thread, logger and message."""
    return parse_log_lines(read_text(spark, path, recursive=recursive, with_path=True), line="value")


def read_blobs(spark: SparkSession, path: str, glob: str | None = "*.jpg", recursive: bool = False) -> DataFrame:
    """Whole files as ``path, modificationTime, length, content``; not recursive unless asked."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path)
