"""Jobs over the page edit feed (``page_edits``) and the fixed channel weights (``channel_weights``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.text import format_record
from millrace.operators.iterate import connected_components, iterate_delta
from millrace.operators.ordering import (
    global_positions, latest_before, ranked_within_groups, previous_in_order, unique_ids,
)
from millrace.operators.relational import cross_product
from millrace.session import stored, table


def edits_raw(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "page_edits")


def edits(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    """One row per edit with ``cols``. A replay repeats the whole row, so ``distinct`` over the projected columns
    keeps one row per ``edit_seq`` and runs as a hash aggregate."""
    raw = edits_raw(spark, base)
    return (raw.select(*cols) if cols else raw).distinct()


def weights(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "channel_weights")


def edit_channel_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and UTC day: edits, distinct editors, bytes added and bytes removed."""
    e = edits(spark, base, "edit_seq", "ts", "user", "channel", "byte_diff")
    d = F.col("byte_diff")
    return e.groupBy("channel", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_edits"),
        F.countDistinct("user").alias("n_editors"),
        F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).cast("long").alias("bytes_added"),
        F.coalesce(F.sum(F.when(d < 0, -d)), F.lit(0)).cast("long").alias("bytes_removed"),
    )


def edit_weighted_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Edits joined to channel weights on differently named keys: editor's byte difference times the weight."""
    e = edits(spark, base, "edit_seq", "user", "channel", "byte_diff")
    w = weights(spark, base).select(F.col("channel").alias("w_channel"), "weight")
    joined = e.join(w, e["channel"] == w["w_channel"])
    return joined.select(
        "edit_seq", "user", "channel", (F.col("byte_diff").cast("double") * F.col("weight")).alias("weighted")
    )


def edit_cross_weighted(spark: SparkSession, base: str) -> DataFrame:
    """Every (edit, weight row) pair: editor, the weight's channel and byte difference times weight."""
    e = edits(spark, base, "edit_seq", "user", "channel", "byte_diff").withColumnRenamed("channel", "edit_channel")
    w = weights(spark, base).select(F.col("channel").alias("weight_channel"), "weight")
    return cross_product(e, w).select(
        "edit_seq", "user", "edit_channel", "weight_channel",
        (F.col("byte_diff").cast("double") * F.col("weight")).alias("weighted"),
    )


def edit_dense_index(spark: SparkSession, base: str) -> DataFrame:
    """Dense 0-based index of every distinct edit in feed order."""
    e = edits(spark, base, "edit_seq", "user", "ts")
    return global_positions(e, ["edit_seq"], "idx", start=0).select("idx", "edit_seq", "user", "ts")


def edit_sort_global(spark: SparkSession, base: str) -> DataFrame:
    """All edits in time order (ties by feed order) with a 1-based position."""
    e = edits(spark, base, "edit_seq", "ts", "user", "title")
    return global_positions(e, ["ts", "edit_seq"], "pos").select("pos", "edit_seq", "ts", "user", "title")


def edit_sort_group(spark: SparkSession, base: str) -> DataFrame:
    """Each editor's edits in time order with their position and the time printed in UTC."""
    e = edits(spark, base, "edit_seq", "ts", "user")
    ranked = ranked_within_groups(e, ["user"], ["ts", "edit_seq"], "pos")
    return ranked.select(
        "user", "pos", "edit_seq", "ts", F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSS").alias("ts_text")
    )


def edit_unique_ids(spark: SparkSession, base: str) -> DataFrame:
    """A unique 64-bit id for every edit row, replays included, in one pass."""
    return unique_ids(edits_raw(spark, base).select("edit_seq"), "uid")


def edit_format_record(spark: SparkSession, base: str) -> DataFrame:
    """Each edit as one labelled text record; null fields print as ``null``."""
    e = edits(spark, base, "edit_seq", "user", "title", "channel", "byte_diff")
    record = format_record([("user", "user"), ("title", "title"), ("channel", "channel"), ("byteDiff", "byte_diff")])
    return e.select("edit_seq", record.alias("record"))


def stamp_processing_time(spark: SparkSession, base: str) -> DataFrame:
    """Every edit row stamped with the wall clock of the run (one value per query)."""
    return edits_raw(spark, base).select("edit_seq", F.current_timestamp().alias("stamped_at"))


def edit_graph_components(spark: SparkSession, base: str, max_rounds: int = 60) -> DataFrame:
    """Connected components of the editor-title graph, each labelled by its smallest title.

    Nodes are texts with their kind in front: ``0`` for titles and ``1`` for editors, so a title is always the
    smallest node of its component. A title links to itself, which keeps titles that only unnamed editors touched.
    """
    e = edits_raw(spark, base).select("user", "title").where(F.col("title").isNotNull())
    title = F.concat(F.lit("0"), "title")
    links = e.select(F.coalesce(F.concat(F.lit("1"), "user"), title).alias("node"), title.alias("other"))
    found = connected_components(links, "node", "other", max_rounds)
    return found.select(
        F.when(F.col("node").startswith("1"), "user").otherwise("title").alias("node_kind"),
        F.expr("substring(node, 2)").alias("node"), F.expr("substring(component, 2)").alias("component_title"),
    )


def sessions(rows: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions of continuous work: an editor's edit more than ``gap`` after the one before it starts a new one.

    Works for editors with any number of edits, since no step needs all edits of one editor in a task.
    """
    named = rows.where("user IS NOT NULL").select("edit_seq", "ts", "user", "title", "byte_diff").distinct()
    order = ["ts", "edit_seq"]
    placed = previous_in_order(named, ["user"], order, "ts", "before")
    starts = F.when(F.col("before").isNull() | (F.col("ts") > F.col("before") + F.expr(f"INTERVAL {gap}")), F.col("ts"))
    held = latest_before(placed.withColumn("start", starts), ["user"], order, {"since": F.col("start")})
    return held.groupBy("user", F.coalesce("start", "since").alias("session_start")).agg(
        F.max("ts").alias("session_end"), F.count("*").alias("n_edits"), F.countDistinct("title").alias("n_titles"),
        F.coalesce(F.sum(F.col("byte_diff").cast("long")), F.lit(0)).alias("total_byte_diff"))


def edit_graph_hops(spark: SparkSession, base: str, start: str = "MaintBot-7", max_rounds: int = 1000) -> DataFrame:
    """Smallest number of links from editor ``start`` to every editor and title; null where no path leads.

    A delta iteration: each round follows the links of the nodes reached in the round before, until it reaches no new
    one. :class:`~millrace.operators.iterate.RoundLimitReached` is raised if ``max_rounds`` do not suffice.
    """
    e = edits_raw(spark, base).select("user", "title")
    user, title = F.concat(F.lit("1"), "user"), F.concat(F.lit("0"), "title")
    links = e.where("user IS NOT NULL AND title IS NOT NULL").select(user.alias("node"), title.alias("next")).distinct()
    links = stored(links.union(links.select("next", "node")), "links")
    nodes = e.select(F.explode(F.array(user, title)).alias("node")).where("node IS NOT NULL").distinct()
    first = nodes.where(F.col("node") == F.lit("1" + start)).withColumn("hops", F.lit(0))

    def follow(reached: DataFrame, edge: DataFrame) -> tuple[DataFrame, DataFrame]:
        found = links.join(edge, "node").select(F.col("next").alias("node"), F.expr("hops + 1").alias("hops"))
        new = found.distinct().join(reached, "node", "left_anti")
        return new, new

    hops = iterate_delta(first, first, "node", follow, max_rounds, fail_at_limit=True)
    return nodes.join(hops, "node", "left").select(
        F.when(F.col("node").startswith("1"), "user").otherwise("title").alias("node_kind"),
        F.expr("substring(node, 2)").alias("node"), "hops")


RATING_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("category_rank", T.IntegerType()),
    T.StructField("points", T.IntegerType()),
])
# Ratings as (name, rank of the category among channels in byte order, points): p and r rate the first channel,
# q the second.
RATING_ROWS = [("p", 1, 50), ("q", 2, 10), ("r", 1, 100)]


def literal_ratings_join(spark: SparkSession, base: str) -> DataFrame:
    """Typed literal ratings joined to category weights built from the channel weights: name, points x weight."""
    w = weights(spark, base).select(F.col("channel").alias("category"), "weight")
    first = w.select("category").orderBy("category").limit(max(rank for _, rank, _ in RATING_ROWS))  # as few rows as are rated
    ranked = first.withColumn("category_rank", F.row_number().over(Window.orderBy("category")).cast("int"))
    ratings = spark.createDataFrame(RATING_ROWS, RATING_SCHEMA)
    categories = ranked.select("category_rank", "category")
    typed = ratings.join(categories, "category_rank").select("name", "category", "points")
    joined = typed.join(w, "category")
    return joined.select("name", (F.col("points") * F.col("weight")).alias("score"))


# --- reference SQL (DuckDB), used by the tests to check the jobs above ----------------------------------------------

_EDITS = "(SELECT * FROM page_edits QUALIFY row_number() OVER (PARTITION BY edit_seq) = 1)"

EDIT_CHANNEL_DAILY_SQL = f"""
SELECT channel, CAST(ts AS DATE) AS day, count(*) AS n_edits, count(DISTINCT "user") AS n_editors,
       CAST(coalesce(sum(byte_diff) FILTER (WHERE byte_diff > 0), 0) AS BIGINT) AS bytes_added,
       CAST(coalesce(sum(-byte_diff) FILTER (WHERE byte_diff < 0), 0) AS BIGINT) AS bytes_removed
FROM {_EDITS} GROUP BY ALL
"""

EDIT_WEIGHTED_BYTES_SQL = f"""
SELECT e.edit_seq, e."user", e.channel, CAST(e.byte_diff AS DOUBLE) * w.weight AS weighted
FROM {_EDITS} e JOIN channel_weights w ON e.channel = w.channel
"""

EDIT_CROSS_WEIGHTED_SQL = f"""
SELECT e.edit_seq, e."user", e.channel AS edit_channel, w.channel AS weight_channel,
       CAST(e.byte_diff AS DOUBLE) * w.weight AS weighted
FROM {_EDITS} e CROSS JOIN channel_weights w
"""

EDIT_DENSE_INDEX_SQL = f"""
SELECT row_number() OVER (ORDER BY edit_seq) - 1 AS idx, edit_seq, "user", ts FROM {_EDITS}
"""

EDIT_SORT_GLOBAL_SQL = f"""
SELECT row_number() OVER (ORDER BY ts, edit_seq) AS pos, edit_seq, ts, "user", title FROM {_EDITS}
"""

EDIT_SORT_GROUP_SQL = f"""
SELECT "user", row_number() OVER (PARTITION BY "user" ORDER BY ts, edit_seq) AS pos, edit_seq, ts,
       strftime(ts, '%Y-%m-%d %H:%M:%S.%g') AS ts_text
FROM {_EDITS}
"""

EDIT_FORMAT_RECORD_SQL = f"""
SELECT edit_seq, 'user=' || coalesce("user", 'null') || ', title=' || coalesce(title, 'null') ||
       ', channel=' || coalesce(channel, 'null') || ', byteDiff=' || coalesce(CAST(byte_diff AS VARCHAR), 'null')
       AS record
FROM {_EDITS}
"""

LITERAL_RATINGS_JOIN_SQL = """
WITH c AS (SELECT channel, weight, row_number() OVER (ORDER BY CAST(channel AS BLOB)) AS r FROM channel_weights),
ratings AS (SELECT * FROM (VALUES ('p', 1, 50), ('q', 2, 10), ('r', 1, 100)) v(name, r, points))
SELECT name, points * weight AS score FROM ratings JOIN c USING (r)
"""

EDIT_WINDOW_SUMMARY_SQL = f"""
SELECT "user", window_start, window_start + INTERVAL 5 SECOND AS window_end, last.t AS title, last.c AS channel,
       last.s AS summary, n_edits, total_byte_diff
FROM (SELECT "user", time_bucket(INTERVAL 5 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
             max_by({{'t': title, 'c': channel, 's': summary}}, edit_seq) AS last, count(*) AS n_edits,
             CAST(coalesce(sum(byte_diff), 0) AS BIGINT) AS total_byte_diff
      FROM {_EDITS} WHERE "user" IS NOT NULL GROUP BY ALL)
"""

EDIT_SESSIONS_SQL = f"""
WITH e AS (SELECT *, lag(ts) OVER (PARTITION BY "user" ORDER BY ts, edit_seq) AS before
           FROM {_EDITS} WHERE "user" IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR ts > before + INTERVAL 30 MINUTE)
                    OVER (PARTITION BY "user" ORDER BY ts, edit_seq) AS no FROM e)
SELECT "user", min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_edits,
       count(DISTINCT title) AS n_titles, coalesce(sum(byte_diff), 0) AS total_byte_diff
FROM s GROUP BY "user", no
"""
