import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_takes_effect_and_clean_documents_stay(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    own = docs.where("lang = 'en'").orderBy(F.length("text").desc()).first().text
    # Made up for the test: a text without words, one that quotes the benchmark, a copy, and one with nulls.
    made = [(-1, "12 34 !!", "en", "s"), (10**9, f"the and {item} of the", "en", "s"), (10**9 + 1, own, "en", "s"), (10**9 + 2, None, None, None)]
    docs = docs.unionByName(spark.createDataFrame(made, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long")))
    ids, columns = [{r.doc_id for r in docs.collect()}], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert ids[-1] <= ids[-2]
        assert docs.columns == columns or len(ids) == 6
    assert ids[0] - ids[1] == {-1, 10**9 + 2}
    assert 10**9 + 1 not in ids[3] and 10**9 in ids[3] and 10**9 not in ids[4]
    assert ids[5] == ids[4] and len(ids[5]) > 0.6 * len(ids[0])
    assert {"sequence_id", "ids"} <= set(docs.columns)
