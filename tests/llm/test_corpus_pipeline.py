"""The stages of the corpus pipeline over small invented documents; the secrets in them are made up for the test."""

import random

import pytest

import corpus_pipeline

WORDS = ["river", "stone", "walks", "under", "quiet", "bridge", "morning", "of", "the", "green", "and", "boats", "seven", "wind", "over", "hills"]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id string"
ITEM = "which of these seven quiet rivers carries green stone boats over the morning hills in winter and back"


def _prose(rnd):
    return " ".join(rnd.choice(WORDS) for _ in range(60))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0 to 199 are good and 200 to 399 bad; both are labelled. Those from 1000 on are the cases."""
    rnd, where = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    texts = {k: _prose(rnd) if k < 200 else " ".join(w + "&&&" for w in _prose(rnd).split()) for k in range(400)}
    texts |= {1000: texts[5], 1001: texts[6] + " once more", 1002: f"{texts[7]} {ITEM} {_prose(rnd)}",
              1003: _prose(rnd) + ' password = "Xk29fLq81mZp" ' + _prose(rnd), 1004: None, 1005: ""}
    rows = [(k, t, "en", None, len(t or ""), "x") for k, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([(k, int(k < 200), 0) for k in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    return where


def test_stages_drop_and_mask_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    good = {r.doc_id for r in corpus_pipeline.keep_good_quality(spark, docs, folder).collect()}
    assert {*range(200), 1000, 1001, 1002, 1003} <= good and not good & set(range(200, 400))
    single = {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs.union(docs), folder).collect()}
    assert single == set(texts) - {1000, 1001, 1005}
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert {r.doc_id for r in clean.collect()} == set(texts) - {1002} and clean.columns == docs.columns
    masked = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs, folder).collect()}
    assert {k for k, r in masked.items() if (r.text or "") != (texts[k] or "")} == {1003}
    assert "Xk29fLq81mZp" not in masked[1003].text and all(r.n_chars in (None, len(r.text or "")) for r in masked.values())


def test_all_stages_in_turn(spark, folder):
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert {*range(200), 1003} <= set(out) and not set(out) & {*range(200, 400), 1000, 1001, 1002, 1005}
    assert all(r.n_tokens == len(r.ids) for r in out.values())


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_tables_stay_empty(spark, folder, stage):
    assert stage(spark, spark.createDataFrame([], COLUMNS), folder).count() == 0
