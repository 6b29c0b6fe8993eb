"""How likely texts are, by a language model that is learnt from the corpus and run as a weighted automaton.

The model is a backoff automaton over n-grams. Its states are the contexts of up to two words that the model knows. A state has
an arc for each word that followed it in training, with the word's log-probability, and a failure arc to the state without
the first word, with the weight of backing off. A text is read once from left to right: in each state, a word takes its arc,
or the failure arc until a shorter state has one. The state is carried on to the next word.

Probabilities are smoothed by adding ``STRENGTH`` imaginary words after each context, shared out as the shorter context
says. Below all contexts stands the share of each word in the corpus, where one unknown word was counted too. So the
probabilities of all words after any context add up to one.

The model is never held as a whole. Documents are dealt to shards of bounded size, and each shard learns from the others how often
its own n-grams occur in the training documents. Its part of the automaton has the states and arcs that its texts can reach.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.shards import QUESTION, answers, dealt_to_shards, question, told
from millrace.llm.wordhash import word_hashes
from millrace.llm.words import rolling
from millrace.session import ship_package, table

#: Imaginary words after each context, by its length: more make the shorter context count for more.
STRENGTH = {1: 300.0, 2: 30.0}
#: Pairs of words that occur less often are no state: they say little that their second word does not.
MIN_CONTEXT = 4
END = np.uint64(0)


@dataclass
class Tokens:
    """All tokens of a shard: the words of each text and an end. The end also stands for what is before the next text."""

    hashes: np.ndarray
    counts: np.ndarray
    training: np.ndarray

    @classmethod
    def of(cls, part: pa.Table) -> Tokens:
        hashes, counts = word_hashes(part["text"].combine_chunks())
        training = part["training"].combine_chunks().to_numpy(zero_copy_only=False).astype(bool)
        return cls(np.insert(hashes, np.cumsum(counts), END), counts + 1, np.repeat(training, counts + 1))

    def keys(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct n-grams, how often they are in training texts, and which one ends at each token."""
        padded = np.append(np.full(n - 1, END, np.uint64), self.hashes)
        keys, own = np.unique(rolling(padded, n), return_inverse=True)
        return keys, np.bincount(own, self.training, len(keys)).astype(np.int64), own


class Automaton:
    """States and arcs for the tokens of a shard, addressed by the token at which their n-gram ends.

    ``seen[n]`` says how often the n-gram that ends at each token occurs in training, ``size`` and ``distinct`` how many
    tokens there are.
    """

    def __init__(self, seen: dict[int, np.ndarray], ends: np.ndarray, size: int, distinct: int):
        before = lambda values: np.append(values[-1:], values[:-1])  # an end stands before the first token, as at the last
        chance = (seen[1] + 1) / (size + distinct + 1)
        self.arcs, self.failures = [np.log10(chance)], [np.zeros(len(chance))]
        for n in (1, 2):
            context, strength = before(seen[n]), STRENGTH[n]
            chance = (seen[n + 1] + strength * chance) / (context + strength)
            self.arcs.append(np.where(seen[n + 1] > 0, np.log10(chance), np.nan))
            self.failures.append(np.log10(strength / (context + strength)))
        #: The longest state that a text can be in behind each token.
        self.longest = np.where((seen[2] >= MIN_CONTEXT) & ~ends, 2, (seen[1] > 0).astype(np.int64))

    def read(self) -> np.ndarray:
        """The log-probability of each token, by one pass from left to right.

        The pass runs through many stretches of the tokens at the same time. A stretch starts two tokens early, from the
        state without context; after them it is in the same state as a pass from the beginning.
        """
        n = len(self.longest)
        stretch = int(n ** 0.5) + 1
        at = np.arange(0, n, stretch) - 2
        out, state = np.zeros(n), np.zeros(len(at), np.int64)
        for step in range(stretch + 2):
            here = at % n  # before the first token as before any text: behind an end
            total = np.zeros(len(at))
            for length in (2, 1):
                arc = self.arcs[length][here]
                in_state = state == length
                fails = in_state & np.isnan(arc)
                total += np.where(fails, self.failures[length][here], 0)
                state = np.where(fails, length - 1, state)
            total += np.choose(state, [arcs[here] for arcs in self.arcs])
            state = np.minimum(state + 1, self.longest[here])
            if step >= 2:
                out[here] = total
            at = at + 1
            inside = at < n
            if not inside.all():
                at, state = at[inside], state[inside]
        return out


def text_scores(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text", **dealing: int) -> DataFrame:
    """Every row's key, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows for which ``training`` is true. Words are compared without case of A-Z; the end of a text
    is a token too. ``score`` is the log10 probability of the text, ``base_score`` that by the words alone. ``n_known`` counts
    the tokens that are in training texts, ``train_tokens`` all tokens of these. Null texts are empty. Repeated rows count again.
    """
    ship_package(docs.sparkSession)
    rows, shards = dealt_to_shards(docs, {
        "key": F.col(key), "text": F.col(text), "training": F.coalesce(training, F.lit(False))}, **dealing)
    kind = rows.schema["key"].dataType.simpleString()

    def ask(part: pa.Table, tokens: Tokens, *lengths: int) -> pa.Table:
        shard = part["shard"][0].as_py()
        return pa.concat_tables([question(n, shard, *tokens.keys(n)[:2], shards) for n in lengths])

    def known_pairs(tokens: Tokens, answered: pa.Table) -> np.ndarray:
        return told(2, answered)[0][tokens.keys(2)[2]]

    def triples(tokens: Tokens, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Triples of tokens whose first two are a state: keys, counts, which one ends where, and where any does."""
        state = (pairs >= MIN_CONTEXT) & (tokens.hashes != END)
        at = np.flatnonzero(np.append(False, state[:-1]))
        every = rolling(np.append([END, END], tokens.hashes), 3)[at]
        keys, own = np.unique(every, return_inverse=True)
        return keys, np.bincount(own, tokens.training[at], len(keys)).astype(np.int64), own, at

    def ask_short(part: pa.Table) -> pa.Table:
        return ask(part, Tokens.of(part), 1, 2)

    def ask_triples(part: pa.Table, answered: pa.Table) -> pa.Table:
        tokens = Tokens.of(part)
        return question(3, part["shard"][0].as_py(), *triples(tokens, known_pairs(tokens, answered))[:2], shards)

    def score(part: pa.Table, answered: pa.Table) -> pa.Table:
        tokens = Tokens.of(part)
        seen = {1: told(1, answered)[0][tokens.keys(1)[2]], 2: known_pairs(tokens, answered)}
        _, _, own, at = triples(tokens, seen[2])
        seen[3] = np.zeros(len(tokens.hashes), np.int64)
        seen[3][at] = told(3, answered)[0][own]
        of_words = answered.filter(pc.equal(answered["level"], 1))
        size, distinct = (pc.sum(of_words[c]).as_py() for c in ("all_counts", "all_keys"))
        chances = Automaton(seen, tokens.hashes == END, size, distinct).read()
        starts = np.cumsum(tokens.counts) - tokens.counts
        by_text = lambda values: np.add.reduceat(values, starts)
        return pa.table({
            "key": part["key"], "n_tokens": tokens.counts, "n_known": by_text((seen[1] > 0).astype(np.int64)),
            "train_tokens": np.full(len(starts), size), "score": by_text(chances),
            "base_score": by_text(np.log10((seen[1] + 1) / (size + distinct + 1)))})

    by_shard = rows.groupBy("shard")
    known = answers(by_shard.applyInArrow(ask_short, QUESTION), shards)
    asked = by_shard.cogroup(known.repartition(shards, "shard").groupBy("shard")).applyInArrow(ask_triples, QUESTION)
    known = known.unionByName(answers(asked, shards))
    scored = by_shard.cogroup(known.repartition(shards, "shard").groupBy("shard")).applyInArrow(
        score, f"key {kind}, n_tokens long, n_known long, train_tokens long, score double, base_score double")
    return scored.withColumnRenamed("key", key)


def document_text_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probabilities of all documents by a model of six sevenths of them; the others are held out."""
    docs = table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = text_scores(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
