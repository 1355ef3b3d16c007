"""The corpus pipeline from documents to token files, odd rows included."""

import os

import corpus_pipeline


def test_pipeline_writes_every_word_it_keeps(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", None, 0), (-3, " \n", "en", "x", 2), (-3, " \n", "en", "x", 2)], docs.schema)
    docs.unionByName(odd).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda row: row.start)
    assert rows
    assert [row.start for row in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    assert {row.doc_id for row in rows} <= {row.doc_id for row in docs.select("doc_id").collect()}
