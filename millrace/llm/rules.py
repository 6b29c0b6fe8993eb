"""Quality rules with thresholds that adapt to each language and source.

Fixed cutoffs for symbols, capitals or repeated lines suit one kind of text and hurt another. Here every measure is
summarised by a quantile sketch for each language and source. From the sketch follows the fence beyond which a document
is an outlier among its own kind. Sketches merge, so small groups borrow those of their language or of the corpus, and
the sketches of a new delivery can be merged with stored ones instead of reading old documents again.

All of it is SQL functions: Spark measures, sketches, joins and filters without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import stored, table

WINDOW_WORDS = 8
#: A document has at least so many words, and at most this percentage of them in windows that repeat within it.
LEAST_WORDS = 20
MOST_REPEATED = 30
#: For each measure the spread that any group is granted at least, so that uniform groups tolerate small differences.
LEAST_SPREAD = {"symbols": 0.05, "capitals": 0.05, "doubled": 0.05, "repeated_lines": 0.10, "word_length": 0.80}
#: Fences lie this many spreads beyond the median; the spread is the distance from the median to the upper quartile.
FENCE = 4.0
#: Groups with fewer documents use the sketch of their language, or else that of the corpus.
LEAST_DOCUMENTS = 200
SKETCH_SIZE = 200


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """How many words lie in windows that occur at least twice in the array, the first occurrence included."""
    def covered(places: Column) -> Column:
        # Each window adds the words that the one before it does not reach.
        new = F.transform(places, lambda x, i: F.least(
            F.lit(window), x - F.coalesce(F.get(places, i - 1), F.lit(-window))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    def places(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: F.coalesce(x["hash"] == F.get(ordered, i - 1)["hash"], F.lit(False))
                         | F.coalesce(x["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def among(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(let(ordered, places), covered)).otherwise(0)

    def windows(each: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(each) - window)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(each, i + k) for k in range(window)]))

    hashed = let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return F.when(F.size(words) > window, let(hashed, among)).otherwise(0).cast("long")


def measures(text: Column) -> Column:
    """A struct of counts for one text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    words = F.array_remove(F.split(text, r"\s+"), "")
    return F.struct(
        let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.filter(w, lambda x, i: F.coalesce(x == F.get(w, i - 1), F.lit(False)))).alias("n_doubled"),
            repeated_words(w).alias("n_repeat_words"))).alias("words"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_capitals"))


def measured(docs: DataFrame, keep: list[str], text: str = "text", lang: str = "lang",
             source: str = "source") -> DataFrame:
    """The columns ``keep`` as a struct ``row``, the group, the counts and the ratios that the fences judge."""
    m = docs.select(F.struct(*keep).alias("row"), F.col(lang).alias("lang"), F.col(source).alias("source"),
                    measures(F.col(text)).alias("m"))
    m = m.select("row", "lang", "source", "m.words.*", "m.lines.*", "m.n_symbols", "m.n_capitals")
    some, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return m.select("*", failed.alias("base_failed"), F.struct(
        (F.col("n_symbols") / some).alias("symbols"), (F.col("n_capitals") / some).alias("capitals"),
        (F.col("n_doubled") / some).alias("doubled"),
        (F.col("n_dup_lines") / lines).alias("repeated_lines"), (F.col("word_chars") / some).alias("word_length"),
    ).alias("ratios"))


def sketches(rows: DataFrame) -> DataFrame:
    """One quantile sketch of each ratio for each language and source, over rows that pass the base rules."""
    return rows.where("NOT base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"), *[
        F.kll_sketch_agg_double(f"ratios.{name}", F.lit(SKETCH_SIZE)).alias(name) for name in LEAST_SPREAD])


def merged(groups: DataFrame, *by: str) -> DataFrame:
    """Sketches of coarser groups, merged from those of finer ones."""
    return groups.groupBy(*by).agg(F.sum("n").alias("n"), *[
        F.kll_merge_agg_double(name).alias(name) for name in LEAST_SPREAD])


def fences(groups: DataFrame) -> DataFrame:
    """The upper fence of every ratio for each language and source."""
    langs = merged(groups, "lang").select(F.col("lang").alias("of"), F.struct("n", *LEAST_SPREAD).alias("wide"))
    corpus = merged(groups).select(F.struct(*LEAST_SPREAD).alias("all"))
    own = groups.join(langs, groups["lang"].eqNullSafe(langs["of"]), "left").join(corpus)  # one row

    def fence(name: str, spread: float) -> Column:
        sketch = (F.when(F.col("n") >= LEAST_DOCUMENTS, F.col(name))
                  .when(F.col("wide.n") >= LEAST_DOCUMENTS, F.col(f"wide.{name}")).otherwise(F.col(f"all.{name}")))
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        return (middle + FENCE * F.greatest(upper - middle, F.lit(spread))).alias(name)

    return own.select(F.struct("lang", "source").alias("group"),
                      F.struct(*[fence(*x) for x in LEAST_SPREAD.items()]).alias("fence"))


def judged(rows: DataFrame) -> DataFrame:
    """``rows`` of :func:`measured` with ``kept``: whether the base rules and the fences of the group are met."""
    limits = stored(fences(sketches(rows)), "fences")  # its size is known then, so Spark needn't shuffle the documents
    inside = reduce(Column.__and__, [F.col(f"ratios.{name}") <= F.col(f"fence.{name}") for name in LEAST_SPREAD])
    same = rows["lang"].eqNullSafe(limits["group.lang"]) & rows["source"].eqNullSafe(limits["group.source"])
    return rows.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))


def quality_verdicts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    Null and empty texts have no words and fail the base rules. Null languages and sources are groups of their own.
    Repeated rows get equal verdicts.
    """
    rows = judged(stored(measured(docs, [key]), "measures"))
    return rows.select(f"row.{key}", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    return judged(stored(measured(docs, docs.columns), "measures")).where("kept").select("row.*")


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_verdicts(table(spark, base, "documents"))
