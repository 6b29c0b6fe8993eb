"""Stream sinks: published topics, hourly text buckets and previews."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from millrace.streaming.runtime import run_to_completion


def write_topic(messages: DataFrame, path: str, checkpoint: str, max_records_per_file: int = 1000) -> None:
    """Publish outgoing messages (``out_topic`` and the message columns) under one folder per topic.

    The file sink commits each micro-batch once through its log, which covers the flush-per-batch, flush-on-
    checkpoint and flush-on-close modes of a broker producer; ``max_records_per_file`` bounds each file.
    """
    writer = (
        messages.writeStream.format("parquet").partitionBy("out_topic").option("path", path)
        .option("maxRecordsPerFile", max_records_per_file)
    )
    run_to_completion(writer, checkpoint)


def write_text_folders(rows: DataFrame, folder: str, path: str, staging: str, batch_id: int) -> None:
    """Write a micro-batch's text lines into ``path/<value of folder>``, each line once even if the batch is repeated.

    The batch is first written to a new folder under ``staging``, then its files are moved, which never leaves half a
    file. A repeated batch goes on with the files that a complete earlier write left to be moved.
    """
    jvm, conf = rows.sparkSession._jvm, rows.sparkSession.sparkContext._jsc.hadoopConfiguration()
    new_path = jvm.org.apache.hadoop.fs.Path
    fs = new_path(path).getFileSystem(conf)
    complete = fs.globStatus(new_path(f"{staging}/{batch_id}-*/_SUCCESS"))
    if not complete:
        rows.write.partitionBy(folder).text(f"{staging}/{batch_id}-{uuid4().hex}")
        complete = fs.globStatus(new_path(f"{staging}/{batch_id}-*/_SUCCESS"))
    written = complete[0].getPath().getParent().toString()
    for file in fs.globStatus(new_path(f"{written}/{folder}=*/*")):
        target = new_path(f"{path}/{file.getPath().getParent().getName().partition('=')[2]}")
        fs.mkdirs(target)
        if not fs.rename(file.getPath(), new_path(target, f"{batch_id}-{file.getPath().getName()}")):
            raise OSError(f"could not move {file.getPath().toString()} to {target.toString()}")


def preview(stream: DataFrame, name: str, checkpoint: str, mode: str = "append") -> DataFrame:
    """Run a stream into an in-memory table named ``name`` and return it (for small previews and tests)."""
    run_to_completion(stream.writeStream.format("memory").queryName(name).outputMode(mode), checkpoint)
    return stream.sparkSession.table(name)
