"""Stages of corpus preparation. All texts are made up for the tests."""

from corpus_pipeline import drop_benchmark_leaks


def test_documents_with_benchmark_items_go_whatever_their_id(spark, scratch):
    item = "which of the seven lamps did the keeper leave burning on the last night of winter"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"quiz: {item}?"), (None, "a clean text without an id"), (None, None), (1, item),
                                  (2, "a clean text"), (2, f"{item} again")], "doc_id long, text string")
    left = drop_benchmark_leaks(spark, docs, scratch).collect()
    assert {tuple(row) for row in left} == {(None, "a clean text without an id"), (None, None), (2, "a clean text")} and len(left) == 3
