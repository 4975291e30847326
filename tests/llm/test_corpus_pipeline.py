"""The stages keep clean documents and pass on the columns of their input."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(6)

    def text(n):  # made-up words
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))

    clean = [text(rng.randint(40, 300)) for _ in range(60)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(clean)]
    rows += [(100, clean[0], "en", "s1", 1), (101, clean[1] + " more", "en", None, 1), (102, "spam " * 99, "en", "s1", 1),
             (103, None, None, None, None), (104, text(60) + " write to somebody@mail.example.com", "en", "s2", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    docs, after = table, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table.columns
        after[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(after["quality"]) == set(range(60)) | {100, 101, 104}
    assert len(after["near copies"]) == 61 and set(range(2, 60)) | {104} <= set(after["near copies"])
    assert after["personal data"][104].endswith(" write to [EMAIL]")
    assert set(after["mix"]) <= set(after["personal data"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_empty_table_and_clashing_columns(spark, tmp_path):
    table = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int, row int, at int, size int")
    docs = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table.columns
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == 0
