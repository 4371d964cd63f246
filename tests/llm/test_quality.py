"""Tests for the document quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from slabhouse.llm import queries
from slabhouse.llm.quality import train_quality_model
from slabhouse.llm.weak_labels import fit_label_model
from tests.llm.support import documents, generate_text, read_table_rows
from tests.support import create_df, collect_sorted_rows


def junk(seed):
    words = generate_text(60, seed).split()
    return [
        " | ".join(words),
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        f"{words[1]} " * 80,
    ][seed % 4]


def test_label_model_learns_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.5])
    y_true = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((40_000, 5)) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.015)
    predictions = model.posterior(votes) > 0.5, votes.sum(axis=1) >= 0
    model_accuracy, majority_vote_accuracy = (
        np.mean(y_pred == (y_true[:, 0] > 0)) for y_pred in predictions
    )
    assert model_accuracy > majority_vote_accuracy + 0.03


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *(generate_text(20 + seed, seed) for seed in range(150)),
        *map(junk, range(40)),
        *[junk(1)] * 300,
        None,
        " ",
    ]
    return train_quality_model(
        documents(spark, texts).withColumn("hash", lit("clash")), sample_size=120
    )


def test_classifies_unseen_texts(spark, model):
    high_quality = [
        generate_text(num_words, 500 + num_words) for num_words in (8, 40, 100_000)
    ]
    low_quality = [*map(junk, range(100, 108))]
    low_quality.append(
        generate_text(300, 1) + " | ".join(generate_text(20_000, 2).split())
    )
    predictions = collect_sorted_rows(
        model.classify(documents(spark, high_quality + low_quality)), "doc_id", "keep"
    )
    assert [keep for _, keep in predictions] == [True] * len(high_quality) + [
        False
    ] * len(low_quality)


def test_handles_nulls_blanks_duplicates_and_column_name_collisions(spark, model):
    rows = [
        (None, generate_text(30, 1), "x"),
        *[(1, generate_text(30, 2), "x")] * 2,
        (2, None, "x"),
        (3, "", "x"),
        (4, "\n ", "x"),
    ]
    docs = create_df(spark, "doc_id long, text string, score string", rows)
    assert collect_sorted_rows(model.keep_good(docs)) == rows[:3]
    assert collect_sorted_rows(model.classify(docs))[3:] == [
        (doc_id, 0, False) for doc_id in (2, 3, 4)
    ]


@pytest.mark.parametrize(
    "texts",
    [[], [generate_text(30, seed) for seed in range(5)]],
    ids=["no texts", "only good texts"],
)
def test_model_trained_without_negative_examples_keeps_all_prose(spark, texts):
    model = train_quality_model(documents(spark, texts))
    assert (
        model.keep_good(documents(spark, [*texts, generate_text(50, 99)])).count()
        == len(texts) + 1
    )


def test_query_agrees_with_held_out_labels(spark, corpus_dir):
    predictions = dict(
        collect_sorted_rows(
            queries.document_quality(spark, corpus_dir), "doc_id", "keep"
        )
    )
    labels = read_table_rows(corpus_dir, "labels")
    assert (
        np.mean(
            [predictions[label["doc_id"]] for label in labels if label["quality"] == 1]
        )
        > 0.99
    )
    assert (
        np.mean(
            [predictions[label["doc_id"]] for label in labels if label["quality"] == 0]
        )
        < 0.05
    )
