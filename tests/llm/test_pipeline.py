"""Tests for the corpus pipeline. The documents and email address are synthetic."""

import pytest

import corpus_pipeline
from slabhouse.scratch import materialize
from tests.llm.support import replace_words, generate_text
from tests.support import create_df, collect_sorted_rows, write_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, words int, kept int"
ITEM = generate_text(20, "item")
ADDRESS = "ann.berg@example.org"


@pytest.fixture
def corpus(tmp_path):
    write_rows(tmp_path / "benchmark.parquet", "item_id long, text string", [(1, ITEM)])
    return tmp_path


def test_each_stage_removes_only_expected_data(spark, corpus):
    clean = {
        doc_id: generate_text(20_000 if doc_id == 9 else 100, doc_id)
        for doc_id in range(60)
    }
    low_quality = {
        doc_id: " | ".join(generate_text(50, doc_id).split())
        for doc_id in range(100, 110)
    } | {110: None, 111: ""}
    duplicates = {200: clean[0], 201: replace_words(clean[1], [50], "edit")}
    contaminated = {300: f"{generate_text(50, 300)} {ITEM}"}
    with_pii = {400: f"{generate_text(99, 400)} {ADDRESS}"}
    texts = [
        *(clean | low_quality | duplicates | contaminated | with_pii).items(),
        (2, clean[2]),
        (None, generate_text(40, 1000)),
    ]
    rows = [
        (doc_id, text, None, "web" if doc_id and doc_id % 2 else None, None, 1, 2, 3)
        for doc_id, text in texts
    ]

    docs = create_df(spark, DOCUMENTS_SCHEMA, rows)
    stage_outputs = {}
    input_schema = docs.schema.simpleString()
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema.simpleString() == input_schema
        docs = materialize(stage(spark, docs, str(corpus)))
        stage_outputs[name] = collect_sorted_rows(docs, "doc_id", "text")

    assert {doc_id for doc_id, _ in stage_outputs["quality"]} == {
        None,
        *clean,
        *duplicates,
        *contaminated,
        *with_pii,
    }
    assert stage_outputs["near_duplicates"] == list(
        (clean | contaminated | with_pii).items()
    )
    assert stage_outputs["decontamination"] == list((clean | with_pii).items())
    *unchanged, (_, pseudonymized) = stage_outputs["pseudonyms"]
    assert unchanged == list(clean.items())
    assert (len(pseudonymized), ADDRESS in pseudonymized) == (len(with_pii[400]), False)
    assert all(
        dict(stage_outputs["pseudonyms"])[doc_id].startswith(text)
        for doc_id, text in stage_outputs["mixing"]
    )
    word_counts = dict(docs.groupBy("source").sum("words").collect())
    assert word_counts == {"web": round(26_000 * 5 / 7), None: round(26_000 * 2 / 7)}


def test_mixing_recomputes_n_chars_for_truncated_text(spark, corpus):
    texts = {"news": generate_text(100, 1), "web": generate_text(100, 2)}
    rows = [
        (doc_id, text, None, source, len(text), 1, 2, 3)
        for doc_id, (source, text) in enumerate(texts.items())
    ]
    mixed_df = corpus_pipeline.mix_sources(
        spark, create_df(spark, DOCUMENTS_SCHEMA, rows), str(corpus)
    )
    actual = collect_sorted_rows(mixed_df, "words", "text", "n_chars")
    assert [num_words for num_words, _, _ in actual] == [43, 57, 100]
    assert all(len(text) == n_chars for _, text, n_chars in actual)


def test_empty_input_produces_no_shards(spark, corpus):
    write_rows(corpus / "documents.parquet", DOCUMENTS_SCHEMA, [])
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(corpus))) == []
