"""Tests for near-duplicate clustering against brute-force pairwise alignment."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm.components import connected_components
from loadloom.llm.kernels.alignment import are_similar, count_banded_matches
from loadloom.llm.kernels.hashing import SpanHasher
from loadloom.llm.kernels.order_minhash import order_minhash_sketches, shingle_hashes
from loadloom.llm.kernels.ragged import to_ragged_bytes
from loadloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from loadloom.sources.scratch import materialize
from tests.llm.corpora import (
    count_rows,
    documents,
    edit_words,
    edge_case_rows,
    random_text,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=30)


def lcs_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_symbol in left:
        prev_row = row.copy()
        for j, right_symbol in enumerate(right):
            row[j + 1] = (
                prev_row[j] + 1
                if left_symbol == right_symbol
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def hash_shingles(texts):
    return shingle_hashes(
        to_ragged_bytes(pa.array(texts, pa.string())), 5, SpanHasher()
    )


def component_labels(n_nodes: int, edges) -> list[int]:
    labels = np.arange(n_nodes)
    for src, dst in edges:
        labels[labels == max(labels[src], labels[dst])] = min(labels[src], labels[dst])
    return labels.tolist()


def near_duplicate_rows() -> list[tuple]:
    rng = random.Random(0)
    base_text = random_text(1, 150)
    chain_text = random_text(2, 200)
    boilerplate = random_text(3, 120)
    return [
        *(
            (
                n,
                edit_words(
                    base_text, *rng.sample(range(150), rng.randint(1, 4)), mark=str(n)
                ),
            )
            for n in range(50)
        ),
        *((100 + n, edit_words(chain_text, *range(0, 21 * n, 7))) for n in range(9)),
        *(
            (200 + n, f"{boilerplate} {random_text(200 + n // 2, 50)} {n}")
            for n in range(30)
        ),
        *((300 + n, random_text(4, 60)) for n in range(5)),
        (400, f"{random_text(5, 100)} {random_text(6, 100)}"),
        (401, f"{random_text(6, 100)} {random_text(5, 100)}"),
        (402, "Two words"),
        (403, "two\nwords"),
        (404, "again " * 300),
        (405, "again " * 280),
        (406, "again " * 100),
        (407, edit_words(random_text(9005, 40_000), *range(0, 40_000, 2000))),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(samples=1, repetitions=1, chunk_shingles=900),
    ],
)
def test_clusters_match_brute_force_alignment_of_candidate_pairs(spark, similarity):
    rows = near_duplicate_rows()
    texts = [row[1] or "" for row in rows]
    shingles = hash_shingles(texts)
    sketches = order_minhash_sketches(
        shingles, similarity.repetitions, similarity.samples
    )

    def is_duplicate_pair(i, j):
        left = shingles.row(i).tolist()
        right = shingles.row(j).tolist()
        is_candidate = similarity == SimilarityConfig() or set(sketches.row(i)) & set(
            sketches.row(j)
        )
        return texts[i] == texts[j] or (
            left and is_candidate and are_similar(left, right, 0.8)
        )

    labels = component_labels(
        len(rows),
        (
            pair
            for pair in combinations(range(len(rows)), 2)
            if is_duplicate_pair(*pair)
        ),
    )
    ids_by_label = {
        label: [row[0] for row, row_label in zip(rows, labels) if row_label == label]
        for label in labels
    }
    min_id_by_label = {
        label: min(set(members) - {None}, default=None)
        for label, members in ids_by_label.items()
    }

    result_df = group_near_duplicates(documents(spark, rows, clashing=True), similarity)
    expected = Counter(
        (row[0], min_id_by_label[label], len(ids_by_label[label]))
        for row, label in zip(rows, labels)
    )
    assert count_rows(result_df, "doc_id", "class_id", "class_size") == expected
    assert count_rows(result_df.filter("kept"), "doc_id") == Counter(
        (doc_id,) for doc_id in min_id_by_label.values()
    )


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    text = f"{random_text(1, 99)} {random_text(2, 99)}"
    swapped = f"{random_text(2, 99)} {random_text(1, 99)}"
    rows = [
        (2, text),
        (2, text),
        (3, edit_words(text, 50)),
        (None, text),
        (4, swapped),
        (5, None),
        (6, ""),
        (None, "own"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows, clashing=True))
    assert count_rows(deduped_df) == count_rows(
        documents(spark, [rows[0], rows[4], rows[5], rows[7]], clashing=True)
    )


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [random_text(n, 200) for n in range(4)]
    texts = [
        " ".join(parts),
        edit_words(" ".join(parts), 400),
        " ".join(reversed(parts)),
        " ".join(parts * 3),
    ]
    original, *variants = order_minhash_sketches(
        hash_shingles(texts), 400, 4
    ).values.reshape(4, -1)
    edited_similarity, reordered_similarity, tripled_similarity = (
        (variant == original).mean() for variant in variants
    )
    assert (
        edited_similarity > 0.85
        and reordered_similarity < 0.1
        and tripled_similarity < 0.1
    )


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 8))
def test_banded_alignment_matches_lcs_length(left, right, strip_size):
    expected = lcs_length(left, right)
    assert (
        count_banded_matches(
            left, right, max(len(left), len(right)) - expected, strip_size
        )
        == expected
    )
    assert count_banded_matches(left, right, 0, strip_size) <= expected
    assert are_similar(left, right, 0.5) == (
        2 * expected >= len(left) + len(right) - expected
    )


def test_connected_components_merge_across_partitions(spark):
    nodes = random.Random(1).sample(range(80), 80)
    edges = [
        *zip(nodes[:24], nodes[1:25]),
        *((nodes[40], node) for node in nodes[41:]),
        (nodes[1], nodes[0]),
        (7, 7),
    ]
    edges_df = spark.createDataFrame(edges, "one bigint, other bigint").repartition(4)
    expected = Counter(
        (node, root)
        for node, root in enumerate(component_labels(80, edges))
        if node != root
    )
    assert (
        count_rows(connected_components(edges_df, materialize, edges_per_task=8))
        == expected
    )
