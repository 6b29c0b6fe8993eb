"""Token rollups: totals after changes equal a count of what is left. All texts are made up."""

import os
import random
from collections import Counter

from tokenizers import Tokenizer

from millrace.llm import rollups

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def counted(spark, rows, version="v1"):
    return rollups.counted(spark.createDataFrame(rows, "source string, lang string, text string, tokenizer int"), PATH, version)


def test_totals_follow_changes(spark, tmp_out):
    rng, plain = random.Random(8), Tokenizer.from_file(PATH)
    row = lambda: (rng.choice(["a", "b", None]), rng.choice(["en", None]), rng.choice([None, "", "some words"]) or "x " * rng.randrange(9), 1)
    docs = [row() for _ in range(50)]
    folder = f"{tmp_out}/rollup"
    load = rollups.changes(inserted=counted(spark, docs))
    rollups.commit(load, folder, "load")
    rollups.commit(load, folder, "load")
    revised = [row() for _ in range(10)]
    rollups.commit(rollups.changes(inserted=counted(spark, revised), deleted=counted(spark, docs[:20])), folder, "update")
    late = rollups.commits(spark, folder).where("batch = 'update'").selectExpr("batch", "'~' AS attempt", *rollups.GROUP, "n_documents", "n_tokens")
    late.coalesce(1).write.mode("append").parquet(folder)  # a second attempt that was thought lost
    left, expected = docs[20:] + revised, {}
    for source, lang, text, _ in left:
        total = expected.setdefault((source, lang, "v1"), Counter())
        total.update(documents=1, tokens=len(plain.encode(text or "", add_special_tokens=False).ids))
    found = {tuple(r)[:3]: (r.n_documents, r.n_tokens) for r in rollups.totals(spark, folder).collect()}
    assert found == {k: (v["documents"], v["tokens"]) for k, v in expected.items()}


def test_deleting_all_leaves_nothing(spark, tmp_out):
    docs = counted(spark, [("a", "en", "one two", 1), ("a", "en", "one two", 1)])
    rollups.commit(rollups.changes(inserted=docs), f"{tmp_out}/r", "1")
    rollups.commit(rollups.changes(deleted=docs), f"{tmp_out}/r", "2")
    assert rollups.totals(spark, f"{tmp_out}/r").collect() == []


def test_no_rows(spark, tmp_out):
    rollups.commit(rollups.changes(inserted=counted(spark, [])), f"{tmp_out}/r", "1")
    assert rollups.totals(spark, f"{tmp_out}/r").collect() == []
