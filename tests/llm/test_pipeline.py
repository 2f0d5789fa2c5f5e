from collections import Counter

import pytest

import corpus_pipeline
from tidemark.llm.jobs import read_corpus

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def documents(spark, texts):
    """One row per given id and text."""
    return spark.createDataFrame([(i, t, "en", "host", len(t or "")) for i, t in texts], SCHEMA)


def kept(stage, spark, texts, root=""):
    docs = documents(spark, texts)
    rows = stage(spark, docs, root)
    assert set(rows.columns) == set(docs.columns)
    return Counter((r.doc_id, r.text) for r in rows.collect())


def test_repeated_rows_stay_as_many_when_passages_are_cut(spark):
    passage, own = " ".join(f"shared{i}" for i in range(60)), " ".join(f"own{i}" for i in range(5))
    rows = [(1, passage), (2, f"{passage} {own}"), (2, f"{passage} {own}"), (3, passage), (4, None), (5, "")]
    docs = spark.createDataFrame([(d, t, "en", "a", len(t or "")) for d, t in rows], SCHEMA)
    found = corpus_pipeline.repeated_passages(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.doc_id, " ".join(r.text.split()), r.n_chars == len(r.text)) for r in found.collect()) == [
        (1, passage, True), (2, own, True), (2, own, True)]


def test_quality_stage_drops_short_and_missing_texts(spark):
    prose = words("word", 60)
    rows = [(1, prose)] * 12 + [(2, None), (3, ""), (4, "short")]  # a host of mostly good documents
    assert kept(corpus_pipeline.quality_rules, spark, rows) == {(1, prose): 12}


def test_near_duplicate_stage_keeps_the_first_of_a_group(spark):
    text, other = words("word", 100), words("other", 100)
    rows = [(5, other), (2, text), (2, text), (3, text.replace("word50 ", "new ")), (4, text), (6, None), (7, "")]
    assert kept(corpus_pipeline.near_duplicates, spark, rows) == {(2, text): 2, (5, other): 1, (6, None): 1, (7, ""): 1}


def test_leak_stage_drops_documents_with_benchmark_items(spark, sf001):
    item = max((r.text for r in read_corpus(spark, sf001, "benchmark").collect() if r.text), key=len)
    clean = words("word", 80)
    rows = [(1, f"{clean} {item}"), (2, clean), (2, clean), (3, None), (4, "")]
    assert kept(corpus_pipeline.benchmark_leaks, spark, rows, sf001) == {(2, clean): 2, (3, None): 1, (4, ""): 1}


def test_packing_stage_packs_every_row(spark):
    rows = corpus_pipeline.packed_sequences(spark, documents(spark, [(1, words("word", 3000)), (2, None), (3, ""), (3, "")]), "").collect()
    assert Counter(r.doc_id for r in rows if r.doc_id > 1) == {2: 1, 3: 2}
    whole = sorted((r for r in rows if r.doc_id == 1), key=lambda r: r.start)
    assert len(whole) > 1 and sum(r.length for r in whole) == whole[0].doc_tokens


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, sf001, name, stage):
    assert stage(spark, documents(spark, []), sf001).count() == 0
