"""The corpus pipeline: every stage on what the one before kept, and odd rows."""

import corpus_pipeline


def test_stages(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).cache()
        assert docs.columns == columns, name
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] >= kept[3] > 0.5 * kept[0]
    out = corpus_pipeline.run(spark, base)
    assert out.count() == docs.count() and out.agg({"start": "min"}).first()[0] == 0


def test_odd_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            rows = stage(spark, rows, f"{data_dir}/odd").cache()
            rows.count()
