"""The stages in order on made-up documents."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(2)
    words = ["river", "stone", "the", "of", "and", "light", "evening", "walked", "across", "field", "quiet", "harbour", "wind"]
    prose = lambda n: " ".join(rng.choices(words, k=n)) + "."
    texts = {i: prose(120 + i) for i in range(60)}
    texts |= {60 + i: " ".join(f"{w}###" for w in rng.choices(words, k=90)) for i in range(8)}  # made-up junk
    texts[70], texts[71] = texts[3], texts[4] + " again"  # an exact and a near copy
    passage = prose(40)
    texts[72], texts[73] = prose(100) + " " + passage, prose(100) + " " + passage
    texts[74], texts[75] = None, ""
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(68)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = documents, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == documents.columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == {*range(60), 70, 71, 72, 73}
    assert set(kept[1]) >= {*range(60), 72, 73}
    assert set(kept[2]) == {*range(60), 72, 73}
    assert passage in kept[3][72] and passage not in kept[3][73]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(kept[3])
