import os

import corpus_pipeline
from pixelflow.sources.tables import read_table


def test_stages_keep_the_columns_and_the_last_packs_what_is_kept(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, root, "documents")
    columns, kept = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, root), "tested_stage")
        assert docs.columns == columns and 0.5 * kept < docs.count() <= kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.count()
