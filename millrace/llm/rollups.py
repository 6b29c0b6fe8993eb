"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are sums, so a change needs no look at the corpus: an inserted document adds its count, a deleted one subtracts it,
a revised one does both. A batch of changes is summed by group and added to the rollup as one small file. The file
carries the batch's name; if a batch is committed again after a failure, readers take one of its files and ignore the
others, so no change counts twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.tokens import encoder, tokenizer_json
from millrace.llm.words import slices
from millrace.session import ship_package

GROUP = ("source", "lang", "tokenizer")
COMMITS = "batch string, attempt string, source string, lang string, tokenizer string, n_documents long, n_tokens long"


def counted(docs: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """``(source, lang, tokenizer, n_tokens)`` for every row of ``docs(source, lang, text)``.

    A null text has no tokens; null sources and languages are groups of their own; repeated rows count again.
    """
    ship_package(docs.sparkSession)
    definition = tokenizer_json(tokenizer_path)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = pa.array(encoder(definition).count(batch["text"]))
            yield pa.record_batch([batch["source"], batch["lang"], counts], ["source", "lang", "n_tokens"])

    found = docs.select("source", "lang", "text").mapInArrow(task, "source string, lang string, n_tokens long")
    return found.withColumn("tokenizer", F.lit(version))


def changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Signed changes from counted documents. For revised ones pass the old counts as deleted, the new as inserted."""
    parts = [counts.select(*GROUP, F.lit(sign).cast("long").alias("n_documents"), (sign * F.col("n_tokens")).alias("n_tokens"))
             for counts, sign in ((inserted, 1), (deleted, -1)) if counts is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def commit(signed: DataFrame, folder: str, batch: str) -> None:
    """Add a batch of signed changes to the rollup in ``folder``; a batch that is there already is left as it is."""
    spark = signed.sparkSession
    if not commits(spark, folder).where(F.col("batch") == batch).isEmpty():
        return
    sums = signed.groupBy(*GROUP).agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
    rows = sums.select(F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt"), *sums.columns)
    rows.repartition(1).write.mode("append").parquet(folder)  # a row for each group; one file appears whole or not at all


def commits(spark: SparkSession, folder: str) -> DataFrame:
    """All committed rows, those of repeated attempts included."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], COMMITS)
    return spark.read.schema(COMMITS).parquet(folder)


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """``(source, lang, tokenizer, n_documents, n_tokens)`` over all batches; groups without documents are left out."""
    rows = commits(spark, folder)
    once = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    sums = rows.join(once, ["batch", "attempt"]).groupBy(*GROUP).agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
    return sums.where("n_documents != 0 OR n_tokens != 0")

