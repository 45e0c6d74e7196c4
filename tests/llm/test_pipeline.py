import os

import corpus_pipeline


def test_stages_keep_the_columns_and_the_last_packs_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder)
        left = {r.doc_id for r in after.select("doc_id").collect()}
        assert left and left <= ids, name
        if (name, stage) != corpus_pipeline.STAGES[-1]:
            assert after.columns == docs.columns, name
            docs, ids = after, left
    assert left == ids and after.where("length > 2048 or sequence_id is null").count() == 0
