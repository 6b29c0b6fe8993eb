"""Jobs over inspection CSV lines (``aoi_lines``) and the wafer events decoded from the broker log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json_events import event_columns, parse_event_array
from millrace.functions.text import decode_utf8
from millrace.operators.messages import route_by_field
from millrace.operators.ordering import global_positions
from millrace.operators.relational import cogroup_lists
from millrace.session import scratch_path, table
from millrace.sinks.files import write_sorted_csv
from millrace.sources.lines import REJECT, accepted, parse_inspection_lines, rejected

INSPECTION_COLUMNS = ["line_id", "file_name", "id", "wafer_id", "path", "state"]
INSPECTION_VIEW = "inspection"


def aoi_lines(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "aoi_lines")


def parsed_inspections(spark: SparkSession, base: str) -> DataFrame:
    return parse_inspection_lines(aoi_lines(spark, base))


def inspections(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed inspection rows: ``line_id, file_name, id, wafer_id, path, state``."""
    return accepted(parsed_inspections(spark, base)).select(*INSPECTION_COLUMNS)


def inspection_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Malformed inspection lines set aside with ``line_id`` and reason."""
    return rejected(parsed_inspections(spark, base), "line_id")


def inspection_csv_sql(spark: SparkSession, base: str, ids: list[int] = (1, 2)) -> DataFrame:
    """Parsed inspection rows exposed as the SQL table ``inspection``, selected with ``id IN (ids)``."""
    inspections(spark, base).createOrReplaceTempView(INSPECTION_VIEW)
    id_list = ", ".join(str(int(i)) for i in ids)
    return spark.sql(
        f"SELECT line_id, file_name, id, wafer_id, path, state FROM {INSPECTION_VIEW} WHERE id IN ({id_list})"
    )


def inspection_prefix_count(spark: SparkSession, base: str, prefix: str = "5") -> DataFrame:
    """Number of raw lines that begin with ``prefix`` (no parsing or trimming)."""
    lines = aoi_lines(spark, base).select("line")
    return lines.agg(F.count(F.when(F.col("line").startswith(prefix), 1)).alias("n_lines")).select(
        F.lit(prefix).alias("prefix"), "n_lines"
    )


def inspection_first_n(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Any ``n`` well-formed inspection rows, as a preview."""
    if n <= 0:
        raise ValueError("n must be positive")
    return inspections(spark, base).limit(n)


def inspection_sorted_export(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """All well-formed rows written as one headerless CSV file in descending id order.

    Returns the rows of the file with ``pos``, their 1-based line number in it.
    """
    rows = inspections(spark, base)
    placed = global_positions(rows, [F.desc("id"), F.asc("line_id")], "pos")
    ordered = placed.select("pos", "line_id", "id", "wafer_id", "path", "state")
    write_sorted_csv(ordered.drop("line_id"), "pos", target or scratch_path(spark, "inspection-export"))
    return ordered


def inspection_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Per file: lines, well-formed rows, pass and fail states, malformed lines and repeated lines."""
    parsed = parsed_inspections(spark, base)
    good = F.col(REJECT).isNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(good, 1)).alias("n_rows"),
        F.count(F.when(good & F.col("state").startswith("true-"), 1)).alias("n_true"),
        F.count(F.when(good & F.col("state").startswith("false-"), 1)).alias("n_false"),
        F.count(F.when(~good, 1)).alias("n_malformed"),
        (F.count(F.lit(1)) - F.countDistinct("line")).alias("n_repeated"),
    )


# --- wafer events ---------------------------------------------------------------------------------------------------

WAFER_EVENT_COLUMNS = [
    "correlation_id", "msg_id", "elem_pos", "f_wafer_id", "module_name", "device_name", "lot_id", "recipe",
    "wafer_id", "start_time", "end_time",
]


def first_deliveries(msgs: DataFrame) -> DataFrame:
    """One delivery per correlation id (smallest store time, then msg_id); rows without one stay per msg_id."""
    with_id = msgs.where(F.col("correlation_id").isNotNull())
    firsts = with_id.groupBy("correlation_id").agg(
        F.min_by(F.struct("msg_id", "body", "store_ts"), F.struct("store_ts", "msg_id")).alias("_m")
    ).select("correlation_id", "_m.*")
    loose = msgs.where(F.col("correlation_id").isNull()).distinct()
    return firsts.unionByName(loose.select("correlation_id", "msg_id", "body", "store_ts"))


def decode_wafer_events(deliveries: DataFrame) -> DataFrame:
    """Parse each delivery's body; keeps every delivery with ``_events`` (null when not an array of objects)."""
    return deliveries.withColumn("_events", parse_event_array(decode_utf8("body"))).withColumn(
        REJECT, F.when(F.col("_events").isNull(), F.lit("not_an_event_array"))
    )


def explode_wafer_events(decoded: DataFrame) -> DataFrame:
    """One row per event of each readable delivery.

    There is no filter on ``_events``, and it is exploded within an expression: Spark copies the parsing of a body into
    every filter on its result, and adds such filters itself where a plain column is exploded.
    """
    events = F.coalesce("_events", F.array())
    exploded = decoded.select("correlation_id", "msg_id", "store_ts", F.posexplode(events).alias("elem_pos", "_e"))
    return exploded.select(
        "correlation_id", "msg_id", "store_ts", F.col("elem_pos").cast("int"), *event_columns(F.col("_e"))
    )


def wafer_event_messages(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "mq_messages").where(F.col("topic") == "wafer_evt").select(
        "msg_id", "correlation_id", "body", "store_ts"
    )


def wafer_events(spark: SparkSession, base: str) -> DataFrame:
    """Typed wafer events from first deliveries, one row per array element (batch form of the ingest job)."""
    decoded = decode_wafer_events(first_deliveries(wafer_event_messages(spark, base)))
    return explode_wafer_events(decoded).select(*WAFER_EVENT_COLUMNS)


def wafer_event_rejects(spark: SparkSession, base: str) -> DataFrame:
    decoded = decode_wafer_events(first_deliveries(wafer_event_messages(spark, base)))
    return decoded.where(F.col(REJECT).isNotNull()).select("msg_id", REJECT)


def wafer_event_routing(spark: SparkSession, base: str, topic_field: str | None = "lot_id",
                        default_topic: str = "wafer_unrouted", tag_field: str | None = "device_name",
                        default_tag: str = "") -> DataFrame:
    """Topic and tag of each wafer event taken from its own fields, with defaults for null or absent fields."""
    ev = wafer_events(spark, base)
    return ev.select(
        "msg_id", "elem_pos",
        route_by_field(ev, topic_field, default_topic).alias("out_topic"),
        route_by_field(ev, tag_field, default_tag).alias("out_tag"),
    )


# --- inspections with events ----------------------------------------------------------------------------------------


def _sides(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    left = inspections(spark, base).where(F.col("wafer_id").isNotNull())
    right = wafer_events(spark, base).where(F.col("wafer_id").isNotNull())
    return left, right


def inspection_event_join(spark: SparkSession, base: str) -> DataFrame:
    """Each inspection row paired with each wafer event of the same wafer id."""
    left, right = _sides(spark, base)
    j = left.select("wafer_id", "line_id", "id", "state").join(
        right.select("wafer_id", "msg_id", "elem_pos", "device_name", "start_time"), "wafer_id"
    )
    return j.select("wafer_id", "line_id", "id", "state", "msg_id", "elem_pos", "device_name", "start_time")


def inspection_event_left(spark: SparkSession, base: str) -> DataFrame:
    """Left outer join; an inspection without events shows the text ``null`` as device."""
    left = inspections(spark, base).select("line_id", "wafer_id")
    right = wafer_events(spark, base).where(F.col("wafer_id").isNotNull()).select(
        "wafer_id", "msg_id", "elem_pos", "device_name"
    )
    j = left.join(right.withColumn("_matched", F.lit(True)), "wafer_id", "left")
    device = F.when(F.col("_matched").isNull(), F.lit("null")).otherwise(F.col("device_name"))
    return j.select("line_id", "wafer_id", "msg_id", "elem_pos", device.alias("device"))


def inspection_event_right(spark: SparkSession, base: str) -> DataFrame:
    """Right outer join: every event, with the matching inspections or nulls."""
    left = inspections(spark, base).where(F.col("wafer_id").isNotNull()).select("wafer_id", "line_id", "state")
    right = wafer_events(spark, base).select("wafer_id", "msg_id", "elem_pos")
    j = left.join(right, "wafer_id", "right")
    return j.select("msg_id", "elem_pos", "wafer_id", "line_id", "state")


def inspection_event_full(spark: SparkSession, base: str) -> DataFrame:
    """Full outer join on wafer id; ``wafer_id`` is the non-null side's.

    Rows without a wafer id match nothing. They are added after the join, which would send them all to one task.
    """
    left = inspections(spark, base).select(F.col("wafer_id").alias("l_wafer"), "line_id")
    right = wafer_events(spark, base).select(F.col("wafer_id").alias("r_wafer"), "msg_id", "elem_pos")
    known_left, known_right = left.where("l_wafer IS NOT NULL"), right.where("r_wafer IS NOT NULL")
    joined = known_left.join(known_right, F.col("l_wafer") == F.col("r_wafer"), "full").withColumn(
        "wafer_id", F.coalesce("l_wafer", "r_wafer")).drop("l_wafer", "r_wafer")
    for side, name in ((left, "l_wafer"), (right, "r_wafer")):
        alone = side.where(F.col(name).isNull()).withColumnRenamed(name, "wafer_id")
        joined = joined.unionByName(alone, allowMissingColumns=True)
    return joined.select("wafer_id", "line_id", "msg_id", "elem_pos")


def inspection_event_cogroup(spark: SparkSession, base: str) -> DataFrame:
    """Per wafer id on either side: both groups' sizes and their sorted line ids and event keys."""
    left, right = _sides(spark, base)
    grouped = cogroup_lists(
        left, right, "wafer_id", F.col("line_id").cast("long"),
        (F.col("msg_id") * 100 + F.col("elem_pos")).cast("long"),
    )
    return grouped.select(
        "wafer_id", F.col("n_left").alias("n_inspections"), F.col("n_right").alias("n_events"),
        F.col("left_items").alias("line_ids"), F.col("right_items").alias("event_keys"),
    )



# --- reference SQL (DuckDB), used by the tests to check the jobs above ----------------------------------------------

_F = '("(?:[^"]|"")*"|[^,]*)'
_CSV_RE = f"^{_F},{_F},{_F},{_F}(?:,.*)?$"


def _unq(i: int) -> str:
    f = f"regexp_extract(t, '{_CSV_RE}', {i})"
    return (f"CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
            f"THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END")


PARSED_INSPECTIONS_SQL = f"""
SELECT line_id, file_name, line, ok, CASE WHEN ok THEN CAST(trim(id_text, ' ') AS INTEGER) END AS id,
       CASE WHEN ok THEN w END AS wafer_id, CASE WHEN ok THEN p END AS path, CASE WHEN ok THEN s END AS state
FROM (SELECT *, t <> '' AND regexp_matches(t, '{_CSV_RE}')
               AND regexp_full_match(trim(id_text, ' '), '[+-]?[0-9]+')
               AND try_cast(trim(id_text, ' ') AS INTEGER) IS NOT NULL AS ok
      FROM (SELECT *, {_unq(1)} AS id_text, {_unq(2)} AS w, {_unq(3)} AS p, {_unq(4)} AS s
            FROM (SELECT *, regexp_replace(line, '\\r$', '') AS t FROM aoi_lines)))
"""

INSPECTION_CSV_SQL_SQL = f"""
SELECT line_id, file_name, id, wafer_id, path, state FROM ({PARSED_INSPECTIONS_SQL}) WHERE ok AND id IN (1, 2)
"""

INSPECTION_PREFIX_COUNT_SQL = """
SELECT '5' AS prefix, count(*) FILTER (WHERE starts_with(line, '5')) AS n_lines FROM aoi_lines
"""

INSPECTION_FILE_REPORT_SQL = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE ok) AS n_rows,
       count(*) FILTER (WHERE ok AND starts_with(state, 'true-')) AS n_true,
       count(*) FILTER (WHERE ok AND starts_with(state, 'false-')) AS n_false,
       count(*) FILTER (WHERE NOT ok) AS n_malformed, count(*) - count(DISTINCT line) AS n_repeated
FROM ({PARSED_INSPECTIONS_SQL}) GROUP BY file_name
"""

_FIRST_DELIVERIES = """
SELECT correlation_id, msg_id, try(decode(body)) AS text FROM mq_messages WHERE topic = 'wafer_evt'
QUALIFY row_number() OVER (PARTITION BY coalesce(correlation_id, 'msg:' || msg_id) ORDER BY store_ts, msg_id) = 1
"""


def _json_text(field: str) -> str:
    return (f"CASE WHEN json_type(e, '$.{field}') = 'VARCHAR' THEN json_extract_string(e, '$.{field}') END")


def _json_time(field: str) -> str:
    return f"try_strptime({_json_text(field)}, '%b %d, %Y %I:%M:%S %p')"


WAFER_EVENT_INGEST_SQL = f"""
WITH d AS ({_FIRST_DELIVERIES}),
ok AS (SELECT * FROM d
       WHERE text IS NOT NULL AND json_valid(text) AND json_type(text) = 'ARRAY'
         AND coalesce(list_bool_and(list_transform(json_extract(text, '$[*]'), lambda x: json_type(x) = 'OBJECT')), TRUE)),
el AS (SELECT correlation_id, msg_id, CAST(p AS INTEGER) AS elem_pos, json_extract(text, '$[' || p || ']') AS e
       FROM (SELECT *, unnest(range(CAST(json_array_length(text) AS BIGINT))) AS p FROM ok))
SELECT correlation_id, msg_id, elem_pos,
       CASE WHEN json_type(e, '$.fWaferID') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(e, '$.fWaferID') AS BIGINT) END AS f_wafer_id,
       {_json_text('moduleName')} AS module_name, {_json_text('deviceName')} AS device_name,
       {_json_text('lotId')} AS lot_id, {_json_text('recipe')} AS recipe, {_json_text('waferId')} AS wafer_id,
       {_json_time('startTime')} AS start_time, {_json_time('endTime')} AS end_time
FROM el
"""

WAFER_EVENT_ROUTING_SQL = f"""
SELECT msg_id, elem_pos, coalesce(lot_id, 'wafer_unrouted') AS out_topic, coalesce(device_name, '') AS out_tag
FROM ({WAFER_EVENT_INGEST_SQL})
"""

_LEFT = f"SELECT line_id, wafer_id, id, state FROM ({PARSED_INSPECTIONS_SQL}) WHERE ok"
_RIGHT = f"SELECT wafer_id, msg_id, elem_pos, device_name, start_time FROM ({WAFER_EVENT_INGEST_SQL})"

INSPECTION_EVENT_JOIN_SQL = f"""
SELECT l.wafer_id, l.line_id, l.id, l.state, r.msg_id, r.elem_pos, r.device_name, r.start_time
FROM ({_LEFT}) l JOIN ({_RIGHT}) r ON l.wafer_id = r.wafer_id
"""

INSPECTION_EVENT_LEFT_SQL = f"""
SELECT l.line_id, l.wafer_id, r.msg_id, r.elem_pos, CASE WHEN r.msg_id IS NULL THEN 'null' ELSE r.device_name END
       AS device
FROM ({_LEFT}) l LEFT JOIN ({_RIGHT}) r ON l.wafer_id = r.wafer_id
"""

INSPECTION_EVENT_RIGHT_SQL = f"""
SELECT r.msg_id, r.elem_pos, r.wafer_id, l.line_id, l.state
FROM ({_LEFT}) l RIGHT JOIN ({_RIGHT}) r ON l.wafer_id = r.wafer_id
"""

INSPECTION_EVENT_FULL_SQL = f"""
SELECT coalesce(l.wafer_id, r.wafer_id) AS wafer_id, l.line_id, r.msg_id, r.elem_pos
FROM ({_LEFT}) l FULL JOIN ({_RIGHT}) r ON l.wafer_id = r.wafer_id
"""

INSPECTION_EVENT_COGROUP_SQL = f"""
WITH l AS (SELECT wafer_id, count(*) AS n, list_sort(list(line_id)) AS ids FROM ({_LEFT})
           WHERE wafer_id IS NOT NULL GROUP BY wafer_id),
r AS (SELECT wafer_id, count(*) AS n, list_sort(list(msg_id * 100 + elem_pos)) AS ks FROM ({_RIGHT})
      WHERE wafer_id IS NOT NULL GROUP BY wafer_id)
SELECT coalesce(l.wafer_id, r.wafer_id) AS wafer_id, coalesce(l.n, 0) AS n_inspections, coalesce(r.n, 0) AS n_events,
       coalesce(l.ids, []) AS line_ids, coalesce(r.ks, []) AS event_keys
FROM l FULL JOIN r ON l.wafer_id = r.wafer_id
"""
