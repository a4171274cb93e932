import corpus_pipeline


def test_texts_in_several_languages_stay(spark, workdir):
    texts = {"de": "der Hund und die Katze schlafen heute", "en": "the dog and the cat are sleeping today",
             "fr": "le chien et les chats dorment aujourd'hui"}
    rows = [(i, f"{texts[lang]} " * 3, lang) for i, lang in enumerate(list(texts) * 20)]
    mixed = ". ".join(texts.values())  # no language has half of its letters
    rows += [(100, mixed, None), (100, "12 !", None), (101, "", None), (102, None, None), (None, mixed, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(f"{workdir}/documents.parquet")
    kept = corpus_pipeline.known_language(spark, docs, workdir)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, [r for r in docs.collect() if r["text"] and r["text"] != "12 !"]))


def test_pipeline_ends_in_the_ids_of_one_copy_of_each_text(spark, workdir):
    text = {k: " ".join(f"{k}{chr(97 + i % 26)}{k * (i % 5)}" for i in range(60)) for k in "xyz"}
    rows = [(1, text["x"], "en"), (1, text["x"], "en"), (2, text["y"], "en"), (None, text["z"], "en"), (None, text["z"], "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{workdir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, workdir).collect()
    found = {}
    for r in sorted(pieces, key=lambda r: r["start"]):
        found.setdefault(r["doc_id"], []).extend(r["ids"])
    assert set(found) == {1, 2, None}
    assert all(len(found[r["doc_id"]]) == r["doc_tokens"] for r in pieces)
