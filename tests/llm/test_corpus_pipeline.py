"""The stages of the pipeline on small made-up tables."""

import random

import pytest

import corpus_pipeline as pipeline
from kibble.llm.jaccard_join import keep_one_of_each
from kibble.llm.suffix_dedup import remove_repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _copy string, _key string, _padded_text string"


def phrase(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: clean and insulting ones, near copies, a shared passage, odd rows."""
    folder = tmp_path_factory.mktemp("corpus")
    shared = phrase("shared", 60)
    texts = {i: phrase(i, 40) for i in range(80)}
    texts |= {100 + i: f"{phrase(i, 40)} more" for i in range(10)}
    texts |= {200: f"{phrase(200, 20)} {shared}", 201: f"{shared} {phrase(201, 20)}"}
    texts |= {300 + i: f"{phrase(300 + i, 20)} zzyx zzyxed zzyxing" for i in range(40)}
    texts |= {400: None, 401: "", 402: "one"}
    rows = [(i, t, None, "made", len(t or ""), "c", "k", "p") for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, int(300 <= i < 400)) for i in texts if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_act_and_keep_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    clean = pipeline.drop_toxic(spark, docs, tables)
    kept = {r.doc_id for r in clean.collect()}
    assert kept == {r.doc_id for r in docs.collect() if not 300 <= r.doc_id < 400}
    single = pipeline.drop_near_copies(spark, clean, tables)
    assert {r.doc_id for r in single.collect()} == {i for i in kept if not 100 <= i < 200}
    cut = pipeline.cut_repeats(spark, single, tables)
    texts = {r.doc_id: r for r in cut.collect()}
    assert len(texts[200].text) < 250 and len(texts[201].text) < 250 and texts[0].text == phrase(0, 40)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) and (r._copy, r._key, r._padded_text) == ("c", "k", "p") for r in texts.values())
    mixed = pipeline.mix_by_quality(spark, cut, tables)
    assert {r.doc_id for r in mixed.collect()} == set(texts)
    assert all(stage.columns == docs.columns for stage in (clean, single, cut, mixed))


def test_whole_run_packs_what_stays(spark, tables):
    pieces = pipeline.run(spark, tables).collect()
    packed = {r.doc_id for r in pieces}
    assert {0, 200, 201, 402} <= packed and not packed & {100, 300, 339}


def test_nothing_toxic_is_known(spark, tables, tmp_path):
    spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == docs.count()


def test_rows_with_one_id_count_as_one_document(spark):
    a, b = phrase("a", 30), phrase("b", 30)
    docs = spark.createDataFrame([(3, a), (5, a), (5, b), (6, None), (6, None), (None, b)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text or "") for r in keep_one_of_each(docs).collect()) == [(0, b), (3, a), (6, "")]
    assert keep_one_of_each(docs.limit(0)).count() == remove_repeats(docs.limit(0)).count() == 0
