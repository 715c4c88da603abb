from corpus_pipeline import STAGES, keep_one_of_each_group, run


def test_each_stage_drops_what_it_should(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    columns, kept = docs.columns, [{r.doc_id for r in docs.select("doc_id").collect()}]
    for _, stage in STAGES:
        docs = stage(spark, docs, sf_dir).cache()
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.columns == columns or stage is STAGES[-1][1]
        assert docs.count() == len(kept[-1]) and kept[-1] <= kept[-2]
    assert len(kept[1]) == len(kept[0])  # every document has letters of a known language
    dropped = [labels[i].quality for i in kept[1] - kept[2] if i in labels]
    assert dropped and sum(dropped) < len(dropped) / 2
    assert len(kept[3]) < len(kept[2]) and len(kept[4]) < len(kept[3]) and kept[5] == kept[4]


def test_odd_rows_and_an_empty_table(spark, tmp_path):
    rows = [(None, "the cat and the dog", "en", "s", 1), (1, None, None, None, None), (2, "", "en", "s", 0),
            (3, "the house is on the hill", None, "s", 2), (3, "the house is on the hill", None, "s", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(3, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "q w e r t y")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).where("doc_id = 3").count() == 1
    empty = docs.limit(0)
    for _, stage in STAGES:
        empty = stage(spark, empty, str(tmp_path))
        assert empty.count() == 0


def test_different_texts_under_one_id_stay(spark):
    texts = ["one two three four five six", "the bread is baked at night", "a river runs through the old town", "one two three four five six"]
    rows = [(7, texts[0], "a"), (7, texts[1], "b"), (7, texts[1], "b"), (None, texts[2], "c"), (None, texts[2], "c"), (8, texts[3], "d")]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    assert sorted(r.text for r in kept) == sorted(set(texts))
