"""The stages on small made-up documents."""

import corpus_pipeline
from tests.llm.rows import texts


def test_stages_handle_odd_rows(spark, data_dir):
    rows = [(k, t, "en", "a", len(t or ""), 1) for k, t in enumerate(texts())]
    docs = spark.createDataFrame([*rows, rows[0], (None,) * 6],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, toxicity int")
    for start in (docs, docs.where("false")):
        left = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            now = stage(spark, left, f"{data_dir}/sf0.001").checkpoint()
            assert now.columns == docs.columns and now.count() <= left.count()
            left = now
        packed = corpus_pipeline.STAGES[-1][1](spark, left, f"{data_dir}/sf0.001")
        assert packed.select("doc_id").distinct().count() == left.select("doc_id").distinct().count()
