import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from slabhouse.llm import queries, queries_sql
from slabhouse.llm.components import EDGE_SCHEMA, connected_components
from slabhouse.llm.minhash import MinHash
from slabhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from slabhouse.llm.tiles import find_similarity_components
from tests.llm.support import documents, replace_words, generate_text, run_duckdb_query
from tests.support import assert_matches, create_df, collect_sorted_rows, settings


def find_connected_components(ids, edges):
    roots = {node: node for node in ids}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def cluster_duplicates_brute_force(texts, shingle_size, threshold_pct):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            b" ".join(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles = dict(enumerate(map(get_shingles, texts)))
    pairs = (pair for pair in combinations(shingles, 2) if shingles[pair[0]])
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(shingles, edges).items()
    ]


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_duckdb_query(
        corpus_dir, "documents", queries_sql.NEAR_DUPLICATES_SQL
    )
    assert_matches(queries.near_duplicates(spark, corpus_dir), expected)


def test_groups_exceeding_block_size_match_brute_force(spark):
    rng = random.Random(1)
    base = generate_text(90, 1)
    chain = [generate_text(120, 2)]
    near_threshold = [
        replace_words(base, rng.sample(range(90), rng.randint(1, 4)), n)
        for n in range(70)
    ]
    for step in range(20):
        chain.append(replace_words(chain[-1], [step * 6], "step"))
    edge_cases = [
        None,
        "",
        " \t\n",
        None,
        "One",
        "oNE\x0b",
        "É",
        "é",
        "a b",
        "a\u00a0b",
        "a a a a a a a",
        "a a a a a",
    ]
    long_texts = [
        generate_text(30_000, 3),
        replace_words(generate_text(30_000, 3), range(29_000, 30_000), "end"),
        generate_text(15_000, 3),
    ]
    texts = [
        *near_threshold,
        base,
        *chain,
        *[generate_text(30, 4)] * 40,
        *edge_cases,
        *long_texts,
    ]
    rng.shuffle(texts)
    expected = cluster_duplicates_brute_force(texts, 5, 80)
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 70
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(documents(spark, texts), block_size=8)
        )
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(102)]
    texts = [" ".join(words), " ".join(words[:87]), " ".join(words[16:])]
    groups = find_near_duplicate_groups(
        documents(spark, texts), MinHash(shingle_words=3, threshold=0.85)
    )
    assert collect_sorted_rows(groups) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 84, 2, True),
    ]


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    text = generate_text(20, 1)
    schema = "root string, doc_id long, text string, kept int, unwanted int, row int"
    rows = [
        ("r", *row, 1, 2, 3)
        for row in [(4, text), (4, text), (4, None), (5, text), (None, "x"), (-6, None)]
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(create_df(spark, schema, rows))
    ) == [rows[5], rows[0]]


def test_handles_empty_input(spark):
    assert collect_sorted_rows(find_near_duplicate_groups(documents(spark, []))) == []


def estimate_pair_similarities(minhash, texts):
    (sketches,) = minhash.sketch(
        [
            pa.record_batch(
                {"doc_id": range(len(texts)), "text": pa.array(texts, pa.binary())}
            )
        ]
    )
    signatures = np.frombuffer(b"".join(sketches["signature"].to_pylist()), np.uint64)
    signatures = signatures.reshape(len(texts), minhash.hashes * minhash.bits // 64)
    return minhash.estimate(signatures[::2], signatures[1::2])


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shared", [0, 100, 180])
def test_jaccard_estimate_corrects_for_hash_collisions(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    texts = [
        " ".join(f"{pair}.{n + shift}" for n in range(200))
        for pair in range(60)
        for shift in (0, 200 - shared)
    ]
    assert estimate_pair_similarities(minhash, texts).mean() == pytest.approx(
        shared / (400 - shared), abs=0.02
    )


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimate_does_not_prune_short_pairs_at_threshold(bits):
    minhash = MinHash(bits=bits)
    texts = [
        " ".join(f"{pair}.{n}" for n in range(num_words))
        for pair in range(10_000)
        for num_words in (8, 9)
    ]
    assert estimate_pair_similarities(minhash, texts).min() >= minhash.lowest_estimate


def test_rejects_too_few_hashes_for_threshold():
    with pytest.raises(ValueError, match="can't find"):
        MinHash(threshold=0.05, hashes=64)


def test_tiled_components_match_all_pairs_comparison(spark):
    def make_proximity_predicate(rows):
        positions = rows["place"].to_numpy()
        return lambda left, right: abs(positions[left] - positions[right]) <= 3

    rng = random.Random(2)
    positions = {doc_id: rng.randrange(900) for doc_id in range(300)}
    groups = [rng.sample(range(300), size) for size in (200, 60, 9, 2, 1)]
    edges = [
        (a, b)
        for group in groups
        for a, b in combinations(group, 2)
        if abs(positions[a] - positions[b]) <= 3
    ]
    members = [
        (group_id, doc_id, 1)
        for group_id, group in enumerate(groups)
        for doc_id in group
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        members = create_df(spark, "group long, doc_id long, weight int", members)
        result_df = find_similarity_components(
            members,
            create_df(spark, "doc_id long, place long", positions.items()),
            make_proximity_predicate,
            16,
        )
    assert collect_sorted_rows(result_df) == [
        (doc_id, root)
        for doc_id, root in find_connected_components(positions, edges).items()
        if doc_id != root
    ]


def test_merges_connected_components_across_tasks(spark):
    ids = random.Random(3).sample(range(-500, 500), 90)
    edges = [*zip(ids[:59], ids[1:60]), *((ids[60], leaf) for leaf in ids[60:])]
    expected = sorted(
        (node, root)
        for node, root in find_connected_components(ids, edges).items()
        if node != root
    )
    assert (
        collect_sorted_rows(
            connected_components(
                create_df(spark, EDGE_SCHEMA, edges), links_per_task=45
            )
        )
        == expected
    )
