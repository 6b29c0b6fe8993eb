"""Small hand-built tables written as Parquet so jobs can run on them exactly as on the plant's tables.

The rows passed in by the tests are made up.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

UTC = dt.timezone.utc

SCHEMAS = {
    "tick_lines": "arrival_seq bigint, arrival_ts timestamp, line string",
    "mq_messages": ("msg_id bigint, topic string, tag string, broker string, queue_id int, queue_offset bigint, "
                    "msg_key binary, body binary, born_ts timestamp, store_ts timestamp, delay_level int, "
                    "correlation_id string"),
    "mq_offsets": ("save_id bigint, group_id string, topic string, broker string, queue_id int, next_offset bigint, "
                   "kind string, checkpoint_id bigint, saved_ts timestamp"),
    "page_edits": ("edit_seq bigint, ts timestamp, user string, title string, channel string, summary string, "
                   "byte_diff int"),
    "aoi_lines": "line_id bigint, file_name string, line_no int, line string",
    "app_log_lines": "line_id bigint, file_path string, line_no int, line string",
    "profile_updates": ("write_id bigint, batch_id bigint, row_key string, name string, sex string, age string, "
                        "op string, write_ts timestamp"),
    "picture_files": "path string, modification_time timestamp, length bigint, content binary",
    "channel_weights": "channel string, weight double",
}


def ts(seconds: float) -> dt.datetime:
    return dt.datetime(2024, 3, 4, 8, 0, 0, tzinfo=UTC) + dt.timedelta(seconds=seconds)


def write_tables(spark, base: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows to ``<base>/<name>.parquet``; other tables are written empty."""
    os.makedirs(base, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}.parquet")
    return base


def message(msg_id, topic, body, store_s=0.0, *, tag=None, key=None, broker="b0", queue_id=0, offset=None,
            born_s=None, delay_level=None, correlation_id=None):
    enc = (lambda v: None if v is None else (v if isinstance(v, (bytes, bytearray)) else v.encode()))
    return (msg_id, topic, tag, broker, queue_id, offset if offset is not None else msg_id, enc(key), enc(body),
            ts(born_s if born_s is not None else store_s), ts(store_s), delay_level, correlation_id)
