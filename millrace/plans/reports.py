"""Reports over all raw inputs of the plant."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans import inspection, logs, numbers, profiles, ticks
from millrace.sources.lines import REJECT, parse_log_lines, parse_timed_lines


def input_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per source: inputs read, accepted and set aside by its parser. An empty source has a row of zeros.

    Copies of a message or write count once; a line that was received twice counts twice.
    """
    deliveries = inspection.first_deliveries(inspection.wafer_event_messages(spark, base))
    writes = profiles.profile_writes(spark, base).select("write_id", "row_key").distinct()
    sources = {
        "numbers": numbers.parsed_numbers(spark, base),
        "wafer_events": inspection.decode_wafer_events(deliveries),
        "ticks": parse_timed_lines(ticks.tick_lines(spark, base)),
        "inspections": inspection.parsed_inspections(spark, base),
        "logs": parse_log_lines(logs.log_lines(spark, base)),
        "profile_writes": writes.withColumn(REJECT, F.expr("if(row_key IS NULL, 'null_row_key', NULL)")),
    }
    counts = [rows.agg(F.lit(name).alias("source"), F.count("*").alias("n_read"), F.count(REJECT).alias("n_set_aside"))
              for name, rows in sources.items()]
    return reduce(DataFrame.unionByName, counts).select(
        "source", "n_read", F.expr("n_read - n_set_aside").alias("n_accepted"), "n_set_aside",
        F.expr("try_divide(n_set_aside, n_read)").alias("set_aside_share"))
