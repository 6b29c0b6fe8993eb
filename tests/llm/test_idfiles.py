"""Token-id files: exact round trips against the tokenizer itself. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from millrace.llm import idfiles
from millrace.llm.tokens import Encoder, tokenizer_json

ODD = [None, "", " \r\n\x0b", "<|endoftext|>a <|startoftext|> b", "It's  THE  'll dog's ...x<|endoftext|>", "É ́a é\x85b",
       "ΑΣ ΑΣ. ΌΣΟΣ　Σ", "1234 a1b2\x1cc\x00d", "漢字 かな 한국어 각 🤷🏽‍♀️ <|endof text|>", "a" * 5000, "İstanbul ﬁ ≮ < ̸"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_tokenizer(name):
    rng = random.Random(1)
    signs = "aBcé'sS.,!*<|> \n\t x1²Ⅷ_Σ́한漢\x85 "
    texts = ODD + ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(3000)]
    own, plain = Encoder(tokenizer_json(tokenizer(name))), Tokenizer.from_file(tokenizer(name))
    ids, counts = own.encode(pa.array(texts))
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert own.by_word == name.startswith("word")
    assert counts.tolist() == [len(x) for x in expected] == own.count(pa.array(texts)).tolist()
    assert ids.tolist() == [i for x in expected for i in x]


def test_planes_round_trip():
    ids = np.random.default_rng(0).integers(0, 1 << 32, 1001, dtype=np.uint32)
    for some in (ids, ids % 50_000, ids[:0], np.zeros(5, np.uint32)):
        assert idfiles.unpack(idfiles.pack(some), len(some)).tolist() == some.tolist()


@pytest.mark.parametrize("block_ids", [7, 1 << 18])
def test_files_hold_all_documents_in_order(spark, tmp_out, block_ids):
    rows = [(i * 7 % 40, ODD[i % len(ODD)] if i % 3 else f"text {i} " * (i * 5)) for i in range(40)]
    rows += [(3, "again"), (3, "again"), (None, "no key")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int").repartition(5)
    files = idfiles.write_ids(docs, tmp_out, tokenizer("word_bpe_49k.json"), block_ids=block_ids)
    plain, start, expected = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), 0, []
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    assert [tuple(r) for r in idfiles.read_ids(files).orderBy("start").collect()] == expected
    assert files.agg({"n_ids": "sum"}).first()[0] == start


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert idfiles.encoded_documents(docs, tokenizer("word_bpe_49k.json")).collect() == []
