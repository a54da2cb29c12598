"""The whole corpus pipeline over a small table."""

import corpus_pipeline


def test_the_pipeline_ends_in_tokens_of_mixed_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    tokens = corpus_pipeline.run(spark, small_tables)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = tokens.collect()
    assert len(rows) > 50 and all(r.text == (texts[r.doc_id] or "") and len(r.ids) > 0 for r in rows)
    assert len({r.text.lower() for r in rows}) == len({r.doc_id for r in rows})


def test_texts_are_not_encoded_and_decoded_in_the_same_tasks(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    tokens = corpus_pipeline.tokenize(spark, docs, small_tables)
    assert tokens._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {(r.doc_id, r.text) for r in tokens.collect()} == {(r.doc_id, r.text or "") for r in docs.collect()}
