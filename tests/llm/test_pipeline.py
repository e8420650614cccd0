import corpus_pipeline


def test_stages_act_on_what_is_left(spark, tmp_path):
    passage = " ".join(f"shared{i}" for i in range(60))
    own = [" ".join(f"own{n}x{i}" for i in range(80)) for n in range(4)]
    texts = [own[0], own[0].replace(" ", "\n"), f"{own[1]}\n{passage}", f"{own[2]}  {passage}", None, "?!", own[3] + "\n\nend", passage]
    docs = spark.createDataFrame(
        [(i, t, "en", len(t or ""), "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_chars long, rest string"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test")
        assert docs.columns == ["doc_id", "text", "lang", "n_chars", "rest"]
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == {0, 2, 3, 6}
    assert left[2].text == texts[2] and left[6].text == texts[6]
    assert left[3].text == own[2] and left[3].n_chars == len(own[2])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {0, 2, 3, 6}


def test_texts_without_any_label_stay(spark, tmp_path):
    texts = ["one plain text", "ein anderer Satz", "\u4e2d\u6587", "123 ?!", "", None]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 1, 2}


def test_rows_with_repeated_or_no_ids_are_packed_once(spark, tmp_path):
    texts = [" ".join(f"word{n}x{i}" for i in range(30)) for n in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[0])]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test")
    left = docs.collect()
    assert sorted(r.text for r in left) == texts
    assert len({r.doc_id for r in left} - {None}) == 4 and {1, 2} < {r.doc_id for r in left}


def test_columns_may_have_any_name(spark, tmp_path):
    texts = [" ".join(f"word{n}x{i}" for i in range(30)) for n in range(3)]
    rows = [(i, t, "en", 0.5 + i, i * 7, "x", 9) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, score double, row long, lang_pred string, n_words int"
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test")
    assert sorted(tuple(r) for r in docs.collect()) == rows
