import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_good_documents_and_drop_copies(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumns({"host": F.lit(1), "size": F.lit("x"), "accepted": F.lit(None).cast("int")})
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    columns, good = docs.columns, labels.where("quality = 1")
    for name, stage in corpus_pipeline.STAGES[:2]:
        before = docs.join(good, "doc_id").count()
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "test")
        assert docs.columns == columns
        assert docs.join(good, "doc_id").count() >= 0.98 * before, name
    assert docs.join(labels.where("quality = 0"), "doc_id").count() < 0.3 * labels.where("quality = 0").count()
    once = corpus_pipeline.stored(corpus_pipeline.drop_copies(spark, docs, tables), "test")
    assert once.columns == columns and once.count() == once.select("text").distinct().count() < docs.count()
    mix = corpus_pipeline.stored(corpus_pipeline.mix_sources(spark, once, tables), "test")
    assert mix.columns == columns and mix.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
    packed = corpus_pipeline.pack_sequences(spark, mix, tables)
    assert packed.select("doc_id").distinct().count() == mix.select("doc_id").distinct().count()


def test_odd_and_empty_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            rows = corpus_pipeline.stored(stage(spark, rows, f"{data_dir}/odd"), "test")
