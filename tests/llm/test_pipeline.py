import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, tiny, scratch):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        if n:
            assert docs.columns == columns
        stage(spark, docs, tiny).write.parquet(f"{scratch}/{n}")
        docs = spark.read.parquet(f"{scratch}/{n}")
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    assert docs.where("offset + length > 4096").isEmpty()
