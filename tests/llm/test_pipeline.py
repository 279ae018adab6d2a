"""The corpus pipeline on a few made-up documents."""

import random

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    r = random.Random(1)
    words = ["the", "of", "harbour", "window", "seven", "under", "letter", "garden", "walks"]
    texts = [" ".join(r.choices(words, k=80)) for _ in range(60)]
    # The credential is made up.
    texts += [texts[0], None, "", "123", texts[1] + " password=0a1b2c3d4e5f6a7b8c token"]
    rows = [(i, t, "en", f"s{i % 3}", "kept", 1.5) for i, t in enumerate(texts)] + [(7, texts[7], "en", None, "x", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "k string, score double").repartition(4)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        seen[name] = out.toPandas()
        docs = spark.createDataFrame(out.collect(), docs.schema)
    assert not seen["language_id"]["doc_id"].isin([61, 62, 63]).any()
    assert 60 not in set(seen["near_duplicates"]["doc_id"])
    assert seen["near_duplicates"]["doc_id"].is_unique
    assert not seen["secrets"]["text"].str.contains("0a1b2c3d").any()
    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert final and all(x["round_trip"] and x["n_tokens"] > 0 for x in final)


def test_documents_with_letters_stay_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words", None, "s"), (2, "12 3", None, "s"), (3, None, None, "s")],
                                 "doc_id long, text string, lang string, source string")
    assert [r["doc_id"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [1]


def test_texts_unlike_both_of_two_languages_go(spark):
    # The texts are made up.
    rows = [(i, ("lorem dolo sita " if i % 2 else "zug weck trüb ") * 9, "ab"[i % 2], "s") for i in range(80)]
    docs = spark.createDataFrame([*rows, (99, "жщ", None, "s")],
                                 "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert kept == set(range(80))
