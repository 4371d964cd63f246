"""Test helpers for generating synthetic text and reading the corpus tables."""

import random

import duckdb
import pyarrow.parquet as pq

from tests.support import create_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def generate_text(num_words, seed, syllables=_SYLLABLES):
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def replace_words(text, indices, prefix):
    """Replace the words at the given indices with placeholder tokens."""
    return " ".join(
        f"{prefix}x{index}" if index in indices else word
        for index, word in enumerate(text.split())
    )


def documents(spark, texts):
    return create_df(
        spark,
        "doc_id long, text string",
        texts.items() if isinstance(texts, dict) else enumerate(texts),
    )


def read_table_rows(corpus_dir, table):
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(corpus_dir, table, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return conn.sql(query).to_arrow_table()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
