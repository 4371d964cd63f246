import zlib
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest

from slabhouse.llm import ppm, queries
from slabhouse.llm.language import train_language_model
from tests.llm.support import documents, generate_text, read_table_rows
from tests.support import create_df, collect_sorted_rows, write_rows

# Two synthetic languages.
SYLLABLES = {"aa": "ba de fi go hu".split(), "zz": "sch ö rz ük ba".split()}
TRAINING_SAMPLES = [
    (lang, generate_text(150, seed, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(3)
]


def compute_reference_bits(training_texts, text, order):
    """Compute the PPM code length of `text` in bits, byte by byte, using escape method C with exclusions."""
    context_counts = defaultdict(Counter)

    def iter_byte_contexts(sample):
        padded = b"\xff" * order + sample.encode()
        for end in range(order, len(padded)):
            yield [
                padded[end - length : end] for length in range(order, -1, -1)
            ], padded[end]

    for contexts, byte in (
        pair for sample in training_texts for pair in iter_byte_contexts(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0
    for contexts, byte in iter_byte_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total_count = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += log2(total_count / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


def create_labelled_df(spark, rows):
    return create_df(
        spark, "lang string, text string, gram int", [(*row, 1) for row in rows]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_labelled_df(
            spark, [*TRAINING_SAMPLES, (None, "qqq"), ("aa", None), ("mute", "")]
        )
    )


def test_code_lengths_match_reference_implementation(model, monkeypatch):
    texts = [generate_text(40, 9, SYLLABLES["aa"]), "", "Schöba unseen 📈 bade", "x"]
    expected = [
        [
            compute_reference_bits(
                [sample for label, sample in TRAINING_SAMPLES if label == lang], text, 3
            )
            for lang in SYLLABLES
        ]
        for text in texts
    ]
    for chunk_size in (1 << 20, 7):
        monkeypatch.setattr(ppm, "_BYTES_AT_ONCE", chunk_size)
        np.testing.assert_allclose(
            model.code_lengths([text.encode() for text in texts]), expected
        )


@pytest.mark.parametrize("order", [1, 5])
def test_sharded_model_matches_reference_code_lengths(spark, order):
    model = train_language_model(
        create_labelled_df(spark, TRAINING_SAMPLES), order, grams_per_task=60
    )
    assert model.shards > 1
    texts = [
        *(generate_text(40, 9, syllables) for syllables in SYLLABLES.values()),
        "Schöba unseen 📈 bade",
        "x",
        "x",
    ]
    expected = [
        min(
            (
                compute_reference_bits(
                    [sample for label, sample in TRAINING_SAMPLES if label == lang],
                    text,
                    order,
                ),
                lang,
            )
            for lang in SYLLABLES
        )
        for text in texts
    ]
    rows = [(None, "12"), *zip([1, 2, 3, 4, 4], texts), (5, None), (6, "")]
    predictions = collect_sorted_rows(
        model.identify(create_df(spark, "doc_id long, text string", rows)),
        "doc_id",
        "bits",
        "lang_pred",
    )
    undetermined = [(None, "und")]
    identified = [(pytest.approx(bits), lang) for bits, lang in expected]
    assert [
        row[1:] for row in predictions
    ] == undetermined + identified + undetermined * 2
    assert collect_sorted_rows(model.identify(documents(spark, []))) == []


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    mostly_zz_text = generate_text(5_000, 1, SYLLABLES["aa"]) + generate_text(
        200_000, 2, SYLLABLES["zz"]
    )
    rows = [
        (1, mostly_zz_text),
        (2, None),
        (3, ""),
        (None, "12 + ½ !"),
        (4, "bade figo"),
        (4, "bade figo"),
    ]
    predictions = collect_sorted_rows(
        model.identify(create_df(spark, "doc_id long, text string", rows)),
        "lang_pred",
        "score",
    )
    assert predictions == [
        *[("aa", pytest.approx(1))] * 2,
        *[("und", 0)] * 3,
        ("zz", 1),
    ]


def test_breaks_language_ties_alphabetically(spark):
    model = train_language_model(
        create_labelled_df(spark, [("b", "same"), ("a", "same")])
    )
    assert collect_sorted_rows(
        model.identify(documents(spark, ["some"])), "lang_pred", "score"
    ) == [("a", 0.5)]


def test_predicts_undetermined_with_empty_training_set(spark):
    model = train_language_model(create_labelled_df(spark, []))
    assert collect_sorted_rows(model.identify(documents(spark, ["text"]))) == [
        (0, "und", 0, None)
    ]
    assert collect_sorted_rows(model.identify(documents(spark, []))) == []


def is_held_out(key):
    return zlib.crc32(str(key).encode()) % 4 == 2


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    languages = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(corpus_dir, "documents")
    }
    rows = queries.document_languages(spark, corpus_dir).collect()
    assert sorted((row.doc_id, row.held_out) for row in rows) == [
        (key, is_held_out(key)) for key in sorted(languages)
    ]
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    rows = [
        (key, *(("hidden", "zzz") if is_held_out(key) else ("shown", "aaa")))
        for key in range(12)
    ]
    write_rows(
        tmp_path / "documents.parquet", "doc_id long, lang string, text string", rows
    )
    predictions = set(
        collect_sorted_rows(
            queries.document_languages(spark, str(tmp_path)), "held_out", "lang_pred"
        )
    )
    assert predictions == {(False, "shown"), (True, "shown")}
