"""Every stage of the corpus pipeline on a few rows, odd ones included."""

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    long = " ".join(f"word{i % 90} w{i}" for i in range(200))
    texts = ["plain english text about nothing at all", None, "12 34", "equal text of some words", "equal text of some words", long, f"{long} more", f"before {item} after"]
    rows = [(i, t, "en", "extra") for i, t in enumerate(texts)]
    folder = str(tmp_path)
    schema = "doc_id long, text string, lang string, kept string"
    spark.createDataFrame(rows + rows[:1], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dropped = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema == docs.schema
        before, after = ({r.doc_id for r in d.collect()} for d in (docs, kept))
        dropped.append((name, before - after))
        if name == "exact duplicates":
            assert kept.count() == docs.select("text").distinct().count() < docs.count() - 1
        docs = kept
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert dropped == [("language", {1, 2}), ("exact duplicates", {3}), ("near duplicates", {6}), ("decontamination", {7})]
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {0, 4, 5}


def test_rows_with_repeated_shared_or_no_ids_are_judged_each(spark, tmp_path):
    item = "one two three four five six seven eight nine ten"
    long = " ".join(f"word{i % 90} w{i}" for i in range(200))
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "c"), (None, "d"), (None, "d"), (5, ""), (5, None), (6, long), (7, f"{long} more"), (7, "e"), (None, f"{long} end"), (None, item), (8, item), (8, "f")]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = corpus_pipeline.distinct_texts(spark, docs, str(tmp_path))
    texts = sorted((r.text or "", r.doc_id) for r in docs.collect())
    assert texts == sorted([("a", 1), ("b", 2), ("c", 3), ("d", None), ("", 5), (long, 6), (f"{long} more", 7), ("e", 7), (f"{long} end", None), (item, 8), ("f", 8)])
    docs = corpus_pipeline.distinct_contents(spark, docs, str(tmp_path))
    docs = corpus_pipeline.free_of_benchmarks(spark, docs, str(tmp_path))
    assert sorted(r.text or "" for r in docs.collect()) == sorted(["a", "b", "c", "d", "", long, "e", "f"])


def test_columns_may_have_the_names_that_stages_use(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", "x", 1), (2, "a", "y", 2), (3, "b", "x", 3)], "doc_id long, text string, copied_text string, copied_doc int")
    kept = corpus_pipeline.distinct_texts(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept)) == [(2, "a", "y", 2), (3, "b", "x", 3)]
