import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_stages_keep_clean_documents(spark, data_root, tmp_path, table):
    folder = os.path.join(data_root, table)
    docs = corpus_pipeline.read(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        after = docs.count()
        assert docs.columns == columns
        assert 0.8 * before <= after <= before
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_documents_with_everyday_phrases_stay(spark, tmp_path):
    passage = "the quick survey of nine northern harbours began in early spring"
    items = [(1, "France"), (2, "What is the capital of France"), (3, passage)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [(1, "What is the capital of France?"), (2, f"We read that {passage}."), (3, "Trains in France")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in kept) == [1, 3]


def test_an_empty_table_passes_all_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = corpus_pipeline.read(spark, folder, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.collect() == []
        if docs.columns[:2] != ["doc_id", "text"]:
            break
