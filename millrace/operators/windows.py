"""Event-time windows with a global watermark, allowed lateness, late output and firings.

Rules (times in ms, ``seq`` is arrival order):

1. A row at ``t`` belongs to every window ``[s, s + size)`` containing ``t`` with ``s`` a multiple of ``slide``.
2. The watermark a row meets is the largest event time among rows that arrived before it, minus ``delay``; it spans
   all keys and never goes back. The first row meets no watermark (null).
3. A (row, window) pair is ``dropped`` when ``end - 1 + lateness <= wm``, else ``late`` when ``end - 1 <= wm``,
   else ``on_time``. A window's final content is its pairs that are not dropped.
4. A row goes to the late output when all its pairs are dropped.

The watermark is a running maximum over arrival order, computed range by range with :func:`largest_before`, so it never
runs in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.ordering import largest_before, ranked_within_groups
from millrace.session import frozen

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward minus infinity."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def window_starts(t: Column, size: int, slide: int) -> Column:
    """Array of the starts of every window containing ``t`` (epoch-aligned, ``slide`` apart)."""
    hi = floor_div(t, slide)
    lo = floor_div(t - F.lit(size), slide) + 1
    return F.transform(F.sequence(lo, hi), lambda k: k * F.lit(slide))


def with_watermark_column(
    df: DataFrame, seq: str, t: str, delay: int, name: str = "watermark_ms", carried_max: int | None = None
) -> DataFrame:
    """Attach the watermark each row meets: max ``t`` over rows with a smaller ``seq``, minus ``delay``.

    ``carried_max`` is the largest ``t`` of rows that arrived before ``df`` (earlier stream batches).
    """
    out = largest_before(df, seq, t, "_wm_max")
    seen = F.col("_wm_max")
    if carried_max is not None:
        seen = F.greatest(seen, F.lit(carried_max).cast("long"))
    return out.withColumn(name, seen - F.lit(delay)).drop("_wm_max")


def pair_status(end: Column, wm: Column, lateness: int) -> Column:
    """``dropped``, ``late`` or ``on_time`` for a window ending at ``end`` (exclusive) met by watermark ``wm``."""
    last = end - 1
    return (
        F.when(wm.isNotNull() & (last + F.lit(lateness) <= wm), F.lit(DROPPED))
        .when(wm.isNotNull() & (last <= wm), F.lit(LATE))
        .otherwise(F.lit(ON_TIME))
    )


def classify_pairs(
    rows: DataFrame, t: str, size: int, slide: int, lateness: int, wm: str = "watermark_ms"
) -> DataFrame:
    """One row per (row, window) pair with ``window_start_ms``, ``window_end_ms`` and ``status``."""
    exploded = rows.withColumn("window_start_ms", F.explode(window_starts(F.col(t), size, slide)))
    end = F.col("window_start_ms") + F.lit(size)
    return exploded.withColumn("window_end_ms", end).withColumn(
        "status", pair_status(F.col("window_end_ms"), F.col(wm), lateness)
    )


def all_windows_dropped(t: Column, wm: Column, size: int, slide: int, lateness: int) -> Column:
    """True when every window of a row is dropped: its latest window is, since it ends last."""
    last_end = floor_div(t, slide) * F.lit(slide) + F.lit(size)
    return wm.isNotNull() & (last_end - 1 + F.lit(lateness) <= wm)


def rank_in_window(pairs: DataFrame, keys: list[str], order: list[str], name: str = "pos") -> DataFrame:
    """1-based position inside each (key, window) group; a window holding a burst of rows is split over many
    tasks (see ``ranked_within_groups``)."""
    return ranked_within_groups(pairs, keys, order, pos=name).withColumn(name, F.col(name).cast("int"))


def first_passing(rows: DataFrame, windows: DataFrame, seq: str, t: str, size: int, slide: int, delay: int) -> DataFrame:
    """For each ``window_start_ms``: the first arrival after which the watermark has passed the window's end.

    ``trigger_seq`` is null where none does. A row passes all windows up to a last one, so rows with the same last window
    count as one, and what is searched has one row for each step of ``slide``.
    """
    last = floor_div(F.col(t) - F.lit(size - 1 + delay), slide)
    # Later windows come first in this order; a window looks at its own step and at those of all later windows.
    passed = rows.groupBy((-last).alias("_step")).agg((-F.min(seq)).alias("_back"))
    asked = windows.select((1 - floor_div(F.col("window_start_ms"), slide)).alias("_step"), "window_start_ms")
    found = largest_before(passed.unionByName(asked, allowMissingColumns=True), "_step", "_back", "_first")
    return found.where("window_start_ms IS NOT NULL").select("window_start_ms", (-F.col("_first")).alias("trigger_seq"))


def window_firings(
    pairs: DataFrame,
    rows: DataFrame,
    keys: list[str],
    seq: str,
    t: str,
    size: int,
    slide: int,
    delay: int,
) -> DataFrame:
    """Every firing of each (key, window): the on-time firing when the watermark passes the window's end, one
    re-firing per late pair, and an end-of-input firing for windows whose rows never fired.

    ``pairs`` is the output of :func:`classify_pairs`; ``rows`` are all rows (for the watermark).
    Returns ``keys, window_start_ms, window_end_ms, firing_no, trigger_seq, n_rows``.
    """
    win = [*keys, "window_start_ms", "window_end_ms"]
    on_time = F.when(F.col("status") == ON_TIME, 1).otherwise(0)
    # The watermark never goes back, so the pairs of a window are first on time, then late, then dropped.
    pairs = ranked_within_groups(pairs.select(*win, seq, "status"), win, [seq], pos="_pos", value=on_time, total="_on")
    late = pairs.where(F.col("status") == LATE).select(
        *win, (F.col("_pos") - F.col("_on") + F.when(F.col("_on") > 0, 1).otherwise(0)).alias("firing_no"),
        F.col(seq).alias("trigger_seq"), F.col("_pos").alias("n_rows"))
    triggers = first_passing(rows, pairs.select("window_start_ms").distinct(), seq, t, size, slide, delay)
    first = pairs.where(F.col("status") == ON_TIME).groupBy(*win).agg(F.count("*").alias("n_rows")).join(
        triggers, "window_start_ms").select(*win, F.lit(1).alias("firing_no"), "trigger_seq", "n_rows")
    return first.unionByName(late).withColumn("firing_no", F.col("firing_no").cast("int"))


def continued_firings(pairs: DataFrame, rows: DataFrame, held: DataFrame, win: list[str], seq: str, t: str, size: int,
                      slide: int, delay: int) -> tuple[DataFrame, DataFrame]:
    """Firings that a further batch of rows causes, and what is then known of each window.

    ``pairs`` are the batch's pairs that are not dropped, ``rows`` all its rows. ``held`` has for each window (columns ``win``)
    that earlier rows fell into ``n_on_time``, ``n_late`` and ``fired``, and so has the second result.
    """
    on_time = F.when(F.col("status") == ON_TIME, 1).otherwise(0)
    ranked = ranked_within_groups(pairs.select(*win, seq, "status"), win, [seq], pos="_pos", value=on_time, total="_on")
    earlier = ranked.where(F.col("status") == LATE).join(held, win, "left").withColumns({
        "_on": F.col("_on") + F.coalesce("n_on_time", F.lit(0)),
        "_pos": F.col("_pos") + F.coalesce(F.col("n_on_time") + F.col("n_late"), F.lit(0))})
    late = earlier.select(
        *win, (F.col("_pos") - F.col("_on") + F.when(F.col("_on") > 0, 1).otherwise(0)).cast("int").alias("firing_no"),
        F.col(seq).alias("trigger_seq"), F.col("_pos").alias("n_rows"))
    added = pairs.groupBy(*win).agg(F.sum(on_time).alias("n_on_time"), F.sum(1 - on_time).alias("n_late")).withColumn(
        "fired", F.lit(False))
    counts = held.unionByName(added).groupBy(*win).agg(
        F.sum("n_on_time").alias("n_on_time"), F.sum("n_late").alias("n_late"), F.max("fired").alias("fired"))
    triggers = first_passing(rows, counts.select("window_start_ms").distinct(), seq, t, size, slide, delay)
    known = frozen(counts.join(triggers, "window_start_ms", "left"))
    first = known.where("NOT fired AND n_on_time > 0 AND trigger_seq IS NOT NULL").select(
        *win, F.lit(1).alias("firing_no"), "trigger_seq", F.col("n_on_time").alias("n_rows"))
    return first.unionByName(late), known.withColumn("fired", F.col("fired") | F.col("trigger_seq").isNotNull())


def count_trigger(
    rows: DataFrame, keys: list[str], window_start: str, order: list[str], value: str, every: int = 3
) -> DataFrame:
    """Cumulative sum of ``value`` in each (key, window) after every ``every``-th row in ``order``.

    State is never cleared and nothing fires at the end of a window, so a remainder is never reported. The per-window
    counts and sums are computed without gathering a window into one task.
    """
    ranked = ranked_within_groups(rows, [*keys, window_start], order, pos="_n", value=value, total="_cum")
    return ranked.where(F.col("_n") % every == 0).withColumn("fire_no", (F.col("_n") / every).cast("int")).withColumn(
        "n_rows", F.col("_n").cast("long")
    )
