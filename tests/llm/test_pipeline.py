"""The stages of the corpus pipeline over a small made-up corpus."""

import corpus_pipeline


def test_every_stage_keeps_columns_of_any_name(spark, make_docs, prose, tmp_path):
    texts = [prose(40, i) for i in range(40)]
    docs = make_docs([*texts, texts[0], None, "", prose(40, 99)]).selectExpr("*", "1 as `crawl-date`", "2 as `my col`", "3 as `meta.lang`")
    labels = [(i, 1, int(i % 10 == 0)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(40, 99))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        assert [c for c in result.columns if c not in ("shard", "slot")] == docs.columns, name
        docs = result if name == "shards" else spark.createDataFrame(result.collect(), docs.schema)
    rows = docs.collect()
    assert {r["meta.lang"] for r in rows} == {3} and {r["my col"] for r in rows} == {2}
    assert not {40, 43} & {r["doc_id"] for r in rows}  # a copy and a benchmark passage
