"""File readers and writers, and stream sources and sinks, on small files the tests write.

The CSV, log and message lines are made up for the tests.
"""

import base64
import os

from pyspark.sql import functions as F
from millrace.sources.files import read_blobs, read_csv, read_delimited, read_logs, read_text
from millrace.streaming import sinks, sources
from tables import message

CSV_ROWS = [
    '1,W-01,line/a/W-01,"true-1,2,3#-1-0"',
    '2,W-02,line/a/W-02,"false-1,2,3#-1-0"',
    "5,W-05,line/b/W-05,true-8#6#-1-0",
    '50,W-50,line/b/W-50,"true-1,2#-1-0"',
]


def _write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as f:
        f.write(text)


def test_read_csv_with_and_without_quotes(spark, tmp_out):
    _write(f"{tmp_out}/in/a.csv", "\n".join(CSV_ROWS) + "\n")
    quoted = read_csv(spark, f"{tmp_out}/in").orderBy("id").collect()
    assert [r.state for r in quoted][:2] == ["true-1,2,3#-1-0", "false-1,2,3#-1-0"]
    raw = read_csv(spark, f"{tmp_out}/in", honour_quotes=False).orderBy("id").first()
    assert raw.state == '"true-1'
    quoted_sql = read_csv(spark, f"{tmp_out}/in")
    quoted_sql.createOrReplaceTempView("wafer_head")
    assert spark.sql("SELECT * FROM wafer_head WHERE id IN (1, 2)").count() == 2


def test_read_delimited_and_logs(spark, tmp_out):
    text = "2019-03-06 10:00:00.001  INFO  [main]  a.B  hi  there\n2019-03-06 10:00:00.002  ERROR [main]  a.B  boom\n"
    _write(f"{tmp_out}/logs/x/2019-03-06/app.log", text)
    _write(f"{tmp_out}/logs/y/deeper/z/app.log", "\tat a.B.run(B.java:1)\n")
    split = read_delimited(spark, f"{tmp_out}/logs/x/2019-03-06/app.log").collect()
    assert split[0].msg == "hi" and split[1].log_level == "ERROR [main]"
    parsed = read_logs(spark, f"{tmp_out}/logs")
    assert parsed.count() == 3
    assert parsed.where(F.col("reject_reason").isNull()).count() == 2
    assert read_text(spark, f"{tmp_out}/logs", recursive=True).count() == 3


def test_read_blobs_takes_one_extension_without_recursion(spark, tmp_out):
    _write(f"{tmp_out}/pics/a.b.jpg", "x", "w")
    _write(f"{tmp_out}/pics/c.JPG", "y", "w")
    _write(f"{tmp_out}/pics/thumbs/d.jpg", "z", "w")
    got = read_blobs(spark, f"{tmp_out}/pics").collect()
    assert [os.path.basename(r.path) for r in got] == ["a.b.jpg"] and bytes(got[0].content) == b"x"
