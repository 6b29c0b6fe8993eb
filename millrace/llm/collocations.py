"""Phrases whose words stand together more often than their parts suggest, for each language.

Phrases are counted exactly, within pieces of text between punctuation marks. A phrase is common only if every pair of
neighbouring words in it is. So each shard first asks for the totals of its words and pairs, then for those of the longer
phrases that common pairs leave. Of the shards that have a common phrase, one writes it out with its total.

The counts are then kept as sorted streams. In prefix order a phrase meets the count of its first words, in suffix order
that of its last words, and in the order of their parts longer phrases meet the shorter ones that they extend. All of these are merge
joins of sorted streams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.shards import QUESTION, answers, dealt_to_shards, question, told
from millrace.llm.words import mixed, rolling, split_words
from millrace.session import ship_package, stored, table

MAX_WORDS = 5
MIN_COUNT = 100
#: Marks that end a piece of text, besides line breaks.
PIECE_END = r"[.,;:!?\x0A-\x0D]+"
#: A phrase goes if a longer one has at least this percentage of its occurrences.
ABSORBED_PERCENT = 100
UNKNOWN_LANG = "und"
EXACT = "decimal(38,0)"


def run_lengths(good: np.ndarray) -> np.ndarray:
    """For each position, how many true values follow without a gap, its own included."""
    ends = np.append(np.flatnonzero(~good), len(good))
    return ends[np.searchsorted(ends, np.arange(len(good)))] - np.arange(len(good))


class Pieces:
    """The words of several texts with a full stop behind each piece, and the hashes of their phrases by language."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        spaced = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), PIECE_END, " . ")
        self.words = split_words(pc.binary_join_element_wise(spaced, ".", " "))
        self.langs = pc.fill_null(langs, UNKNOWN_LANG).dictionary_encode()
        self.hashes = self.words.hashes()
        stop = pc.index(self.words.vocabulary, pa.scalar(".", self.words.vocabulary.type)).as_py()
        self.inner = self.words.codes != stop
        own = np.array([xxhash.xxh64_intdigest(x) for x in self.langs.dictionary.to_pylist()], np.uint64)
        self.lang = np.repeat(self.langs.indices.to_numpy(), self.words.counts())
        self.salt = own[self.lang] if len(own) else np.zeros(0, np.uint64)

    def keys(self, lengths: range, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys, starts and lengths of all phrases for whose words there is ``room``."""
        starts = [np.flatnonzero(room >= n) for n in lengths]
        keys = [mixed(rolling(self.hashes, n)[at] + self.salt[at] * np.uint64(2 * n + 1)) for n, at in zip(lengths, starts)]
        return np.concatenate(keys), np.concatenate(starts), np.repeat(list(lengths), [len(x) for x in starts])

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        words = lambda at: self.words.vocabulary.take(pa.array(self.words.codes[at]))
        parts = [pc.binary_join_element_wise(*[words(starts[lengths == n] + i) for i in range(n)], " ")
                 for n in np.unique(lengths).tolist()]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = MAX_WORDS,
                  min_count: int = MIN_COUNT, **dealing: int) -> DataFrame:
    """``(lang, phrase, n_words, n)``: all phrases of up to ``max_words`` words found at least ``min_count`` times.

    A-Z is lower-cased; words are joined by one space. The row with an empty phrase has the number of all words. Null
    texts have no words; texts without a language count as ``und``. Repeated rows count again.
    """
    ship_package(docs.sparkSession)
    rows, shards = dealt_to_shards(docs, {"text": F.col(text), "lang": F.col(lang)}, **dealing)
    short, long = range(1, 3), range(3, max_words + 1)

    def opened(part: pa.Table) -> tuple[Pieces, np.ndarray]:
        pieces = Pieces(part["text"].combine_chunks(), part["lang"].combine_chunks())
        return pieces, run_lengths(pieces.inner)

    def ask_short(part: pa.Table) -> pa.Table:
        pieces, room = opened(part)
        keys, counts = np.unique(pieces.keys(short, room)[0], return_counts=True)
        return question(1, part["shard"][0].as_py(), keys, counts, shards)

    def common_short(pieces: Pieces, room: np.ndarray, answered: pa.Table) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """The common words and pairs to write out, and the room that all common pairs leave for longer phrases."""
        every, starts, lengths = pieces.keys(short, room)
        _, first, own = np.unique(every, return_index=True, return_inverse=True)
        totals, mine = told(1, answered)
        linked = np.zeros(len(room), bool)
        linked[starts[(totals >= min_count)[own] & (lengths == 2)]] = True
        mine &= totals >= min_count
        return (starts[first[mine]], lengths[first[mine]], totals[mine]), run_lengths(linked) + 1

    def ask_long(part: pa.Table, answered: pa.Table) -> pa.Table:
        pieces, room = opened(part)
        keys, counts = np.unique(pieces.keys(long, common_short(pieces, room, answered)[1])[0], return_counts=True)
        return question(2, part["shard"][0].as_py(), keys, counts, shards)

    def write_common(part: pa.Table, answered: pa.Table) -> pa.Table:
        pieces, room = opened(part)
        found, room = common_short(pieces, room, answered)
        every, starts, lengths = pieces.keys(long, room)
        first = np.unique(every, return_index=True)[1]
        totals, mine = told(2, answered)
        mine &= totals >= min_count
        more = starts[first[mine]], lengths[first[mine]], totals[mine]
        starts, lengths, counts = (np.concatenate(x) for x in zip(found, more))
        order = np.argsort(lengths, kind="stable")
        names, totals = pieces.langs.dictionary, np.bincount(pieces.lang[pieces.inner], minlength=len(pieces.langs.dictionary))
        return pa.table({
            "lang": pa.concat_arrays([names, names.take(pa.array(pieces.lang[starts[order]]))]),
            "phrase": pa.concat_arrays([pa.array([""] * len(names), pa.string()), pieces.phrases(starts[order], lengths[order])]),
            "n_words": np.append(np.zeros(len(names), np.int64), lengths[order]), "n": np.append(totals, counts[order])})

    by_shard = rows.groupBy("shard")
    known = answers(by_shard.applyInArrow(ask_short, QUESTION), shards)
    if long:
        asked = by_shard.cogroup(known.groupBy("shard")).applyInArrow(ask_long, QUESTION)
        known = known.unionByName(answers(asked, shards))
    written = by_shard.cogroup(known.repartition(shards, "shard").groupBy("shard")).applyInArrow(
        write_common, "lang string, phrase string, n_words long, n long")
    return written.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))  # shards have their own numbers of words


def collocations(counts: DataFrame, absorbed_percent: int = ABSORBED_PERCENT) -> DataFrame:
    """Phrases of two words or more scored by their weakest cut: ``lang, phrase, a, l, r, n, score``.

    ``counts`` is what :func:`phrase_counts` returns. ``a`` is the phrase's count, ``l`` and ``r`` are those of the parts before and
    behind the cut, ``n`` is the number of words. The score is ``1000 * a * n / (l * r)``, rounded down, by exact arithmetic. Among
    equal scores the first cut counts. Phrases that hardly occur outside a longer one are left out.
    """
    phrases = counts.where("n_words >= 2").withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    parts = lambda name: counts.where("n_words > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(f"n_{name}"))

    # a phrase has no more occurrences than what stands within it, so the most frequent longer phrase is longer by one word
    shorter = F.array(part(F.lit(1), F.col("n_words") - 1), part(F.lit(2), F.col("n_words") - 1))
    longer = phrases.where("n_words > 2").select("lang", F.explode(shorter).alias("phrase"), F.col("n").alias("n_longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n_longer").alias("n_longer"))
    kept = phrases.join(longer.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("n_longer").isNull() | (100 * F.col("n_longer") < absorbed_percent * F.col("n")))

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), F.inline(F.transform(
        F.sequence(F.lit(1), F.col("n_words") - 1), lambda k: F.struct(
            k.alias("k"), part(F.lit(1), k).alias("first"), part(k + 1, F.col("n_words") - k).alias("rest")))))
    cuts = cuts.join(parts("first").hint("merge"), ["lang", "first"]).join(parts("rest").hint("merge"), ["lang", "rest"])
    sizes = counts.where("n_words = 0").select("lang", F.col("n").alias("n_all"))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    score = F.expr("1000BD * a * n_all div (n_first * n_rest)")
    cuts = cuts.join(sizes, "lang").withColumns({c: exact(c) for c in ("a", "n_all", "n_first", "n_rest")})
    weakest = F.min(F.struct(score.alias("score"), "k", F.col("n_first").alias("l"), F.col("n_rest").alias("r")))
    best = cuts.groupBy("lang", "phrase", "a", "n_all").agg(weakest.alias("cut"))
    return best.select("lang", "phrase", *[F.col(c).cast("long").alias(n) for c, n in (
        ("a", "a"), ("cut.l", "l"), ("cut.r", "r"), ("n_all", "n"), ("cut.score", "score"))])


def document_collocations(spark: SparkSession, base: str, first: int = 2000) -> DataFrame:
    """The strongest phrases of each language in the corpus, with their rank."""
    counts = stored(phrase_counts(table(spark, base, "documents")), "phrase-counts")
    place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(counts).withColumn("rank", F.row_number().over(place).cast("long")).where(F.col("rank") <= first)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
