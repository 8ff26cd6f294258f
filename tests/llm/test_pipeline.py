"""All stages over small tables with missing, repeated and clashing values. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline
from reelmetrics.llm.tables import written


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    item = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, item


def texts(item):
    r = random.Random(9)
    say = lambda start: " ".join(start + r.choice("abcdefgh") + r.choice("stuv") + r.choice("aeiou") for _ in range(60))
    line = "This line stands in many of the documents."
    rows = {i: say("th" if i % 2 else "sch") for i in range(40)}
    rows |= {50: f"{rows[1]}\n{line}", 51: f"{say('th')}\n{line}", 52: line, 60: f"{item} and more", 70: None, 71: "", 72: "12 34", 80: rows[3], None: say("th")}
    return [(i, t, None if i in (4, 5) else "en" if i is None or i % 2 else "de") for i, t in rows.items()]


@pytest.mark.parametrize("languages", [True, False])
def test_stages_keep_clean_documents_and_their_columns(spark, folder, languages):
    path, item = folder
    rows = [(i, t, lang if languages else None, 0, 7.5, "x", "y", "z") for i, t, lang in texts(item)]
    rows += [r for r in rows if r[0] == 7]
    schema = "doc_id long, text string, lang string, n_chars long, score double, n_words string, id string, _id string"
    docs = spark.createDataFrame(rows, schema).repartition(3)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = written(stage(spark, docs, path))
        assert after.columns == docs.columns, name
        docs = after
    kept = docs.collect()
    assert {(r.score, r.n_words, r.id, r._id) for r in kept} == {(7.5, "x", "y", "z")}
    # 50 keeps the line that stands there first, 52 only repeats a line, 60 is contaminated, 70 to 72 have no words of a language, 80 is a copy of 3.
    assert sorted((r.doc_id for r in kept), key=lambda i: -1 if i is None else i) == [None, *range(7), 7, 7, *range(8, 40), 50, 51]
    said = {r.doc_id: r for r in kept}
    assert said[50].text == "This line stands in many of the documents." and said[51].text.count("\n") == 0
    if languages:
        assert said[4].lang == "de" and said[5].lang == "en"
    packed = corpus_pipeline.pack_sequences(spark, docs, path)
    assert packed.count() == len(kept)


def test_no_documents(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, folder[0]))
        assert docs.count() == 0
