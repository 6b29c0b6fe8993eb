"""Token ids of whole texts by a tokenizer file, for use inside tasks."""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.wordhash import LETTERS, SIGNS, bytes_of, span_hashes, word_spans

#: Marks that most tokenizers split from letters and digits before anything else.
MARKS = "!#$%&*,.:;?"
#: Places for the words that a Python process remembers, as a power of two. Each word may stand in two places.
PLACE_BITS = 21
#: Ids that are remembered before the process starts anew.
REMEMBERED_IDS = 1 << 24

IS_MARK = np.isin(np.arange(256), [ord(m) for m in MARKS])
IS_PLAIN = np.isin(np.arange(256), [ord(x) for x in string.ascii_letters + string.digits])


def tokenizer_json(path: str) -> str:
    """The tokenizer's definition, read where the job is built and sent to the tasks with their code."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes many texts at once.

    A tokenizer that drops white space gives each word the same ids wherever it stands, so it is asked for a word once. If it
    also splits letters from marks, words are cut there; if it ignores case, so does the memory. Both leave fewer different
    words. Words are known by their hashes, and most are found in the memory without becoming a Python object.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        #: Tokens that are looked for in the raw text, before anything else.
        self.raw = [t["content"] for t in json.loads(definition).get("added_tokens") or []]
        a, b, both = self.ids(["a", "b", "\n a \t b "])
        self.by_word = both == a + b
        self.by_part = self.by_word and not set(MARKS) & set("".join(self.raw)) and self.joins(
            [(x, m * n) for m in MARKS for n in (1, 2, 3) for x in ("the", "é", "7")])
        words = [*string.ascii_uppercase, "E\u0301", "THE", "Don'T"]
        self.any_case = self.ids(words) == self.ids([w.lower() for w in words])
        self.by_letters = self.any_case and self.prepare_letters(json.loads(definition))
        self.forget()

    def prepare_letters(self, definition: dict) -> bool:
        """Set up a shorter way for words of plain letters, which no rule before the merges changes or splits.

        Many such words are encoded as one text. The mark that the tokenizer puts on a word's last part tells them apart.
        """
        mark = definition["model"].get("end_of_word_suffix")
        if not mark:
            return False
        short = definition | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}
        self.letters = type(self.tokenizer).from_str(json.dumps(short))
        vocabulary = self.letters.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        words = [*string.ascii_lowercase, "the", "unspeakable", "zzxq" * 9]
        return [x.tobytes() for x in np.split(*self.letter_ids(words))][:-1] == self.ids(words)

    def letter_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of lower-case words of plain letters in a row, and where the ids of each word end."""
        found = self.letters.encode_batch_fast([" ".join(words[i:i + 1000]) for i in range(0, len(words), 1000)],
                                               add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, "<u4"), *[np.array(x.ids, "<u4") for x in found]])
        return ids, np.flatnonzero(self.is_end[ids]) + 1

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words in a row, in any order: where those of each word begin in the memory, and how many there are."""
        plain = np.array([w.isascii() and w.isalpha() for w in words]) if self.by_letters else np.zeros(len(words), bool)
        sizes = np.zeros(len(words), np.int32)
        ids, ends = self.letter_ids([words[i].lower() for i in np.flatnonzero(plain)]) if plain.any() else (np.zeros(0, "<u4"), [])
        sizes[plain] = np.diff(ends, prepend=0)
        others = [words[i] for i in np.flatnonzero(~plain)]
        found = [x for i in range(0, len(others), 10_000) for x in self.ids(others[i:i + 10_000])]
        sizes[~plain] = [len(x) // 4 for x in found]
        order = np.append(np.flatnonzero(plain), np.flatnonzero(~plain))
        begin = np.empty(len(words), np.int32)
        begin[order] = self.remember(ids.tobytes() + b"".join(found)) + np.cumsum(sizes[order]) - sizes[order]
        return begin, sizes

    def joins(self, pairs: list[tuple[str, str]]) -> bool:
        """Whether two parts have the same ids together, in either order."""
        pairs = pairs + [(b, a) for a, b in pairs]
        each = [self.ids(list(x)) for x in zip(*pairs)]
        return self.ids([a + b for a, b in pairs]) == [a + b for a, b in zip(*each)]

    def ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def forget(self) -> None:
        self.known = np.zeros(1 << PLACE_BITS, np.uint64)
        self.places = np.zeros((2, 1 << PLACE_BITS), np.int32)  # first id and number of ids
        self.memory, self.n_ids = np.zeros(1 << 20, "<u4"), 0

    def remember(self, ids: bytes) -> int:
        """Add ids to the memory and say where they begin."""
        start, size = self.n_ids, len(ids) // 4
        while start + size > len(self.memory):
            self.memory = np.append(self.memory, np.zeros_like(self.memory))
        self.memory[start:start + size] = np.frombuffer(ids, "<u4")
        self.n_ids += size
        return start

    def recalled(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each word begin and how many there are, and which words are not known."""
        place = hashes >> np.uint64(64 - PLACE_BITS)
        first, sizes = self.places[:, place]
        rest = np.flatnonzero(self.known[place] != hashes)
        place = hashes[rest] & np.uint64((1 << PLACE_BITS) - 1)
        first[rest], sizes[rest] = self.places[:, place]
        return first, sizes, rest[self.known[place] != hashes[rest]]

    def settle(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Give new words their first place; who stood there moves to the second one, and what stood there is forgotten."""
        place = keys >> np.uint64(64 - PLACE_BITS)
        moved, old = self.known[place], self.places[:, place]
        second = moved & np.uint64((1 << PLACE_BITS) - 1)
        for at, own, value in ((second, moved, old), (place, keys, values)):
            order = np.unique(at, return_index=True)[1]  # one of those that meet
            self.known[at[order]], self.places[:, at[order]] = own[order], value[:, order]

    def looked_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every word where its ids begin in the memory and how many there are; and where the words of each text begin."""
        if self.n_ids > REMEMBERED_IDS:
            self.forget()
        data, offsets = bytes_of(texts)
        cuts = None
        if self.by_part:
            mark, plain = IS_MARK[data], IS_PLAIN[data]
            cuts = np.append(False, (plain[:-1] & mark[1:]) | (mark[:-1] & plain[1:]))[:len(data)]
        starts, ends = word_spans(data, offsets, cuts)
        hashes = span_hashes(data, starts, ends, LETTERS if self.any_case and not self.has_raw(data) else SIGNS)
        first, sizes, new = self.recalled(hashes)
        if len(new):
            keys, at, own = np.unique(hashes[new], return_index=True, return_inverse=True)
            text = data.tobytes()
            words = [text[i:j].decode() for i, j in zip(starts[new[at]].tolist(), ends[new[at]].tolist())]
            begin, n = self.word_ids(words)
            first[new], sizes[new] = begin[own], n[own]
            self.settle(keys, np.stack([begin, n]))
        return first, sizes, np.searchsorted(starts, offsets)

    def has_raw(self, data: np.ndarray) -> bool:
        """Whether a token of the raw text might be there, in any case."""
        if not self.raw:
            return False
        text = data.tobytes().lower()
        return any(token.encode().lower() in text for token in self.raw)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has; a null text has none."""
        if not self.by_word:
            each = self.ids(pc.fill_null(texts, "").to_pylist())
            return np.frombuffer(b"".join(each), "<u4"), np.array([len(x) // 4 for x in each], np.int64)
        first, sizes, offsets = self.looked_up(texts)
        ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
        return self.memory[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])], np.diff(ends[offsets])

    def count(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has."""
        if not self.by_word:
            return self.encode(texts)[1]
        _, sizes, offsets = self.looked_up(texts)
        return np.diff(np.append(0, np.cumsum(sizes, dtype=np.int64))[offsets])


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each tokenizer and Python process."""
    return Encoder(definition)
