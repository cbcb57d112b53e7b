"""Test passage-level and byte-level deduplication against brute-force implementations."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm import repeat_routing
from loadloom.llm.kernels.anchors import AnchorConfig
from loadloom.llm.kernels.interval_tree import find_maximal_repeats
from loadloom.llm.kernels.phrase_automaton import (
    find_occurrences,
    find_recurring_passages,
)
from loadloom.llm.kernels.ragged import to_ragged_bytes
from loadloom.llm.maximal_repeats import build_repeat_index, remove_repeats
from loadloom.llm.phrase_dedup import find_repeated_passages, remove_repeated_passages
from loadloom.llm.repeat_routing import SHARD_BYTES, search_repeats
from loadloom.sources import scratch
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    assert_columns_preserved,
    count_rows,
    documents,
    edit_words,
    edge_case_rows,
    random_text,
    split,
)

PASSAGE = random_text(1, 90)
BASE = random_text(2, 260)
SMALL_TEXTS = st.lists(
    st.text("ab", min_size=3, max_size=14), min_size=1, max_size=5, unique=True
)


def repetitive_rows() -> list[tuple]:
    return [
        *(
            (n, f"{random_text(100 + n, n)} {PASSAGE}\n{random_text(200 + n, 45)}")
            for n in range(25)
        ),
        *((30 + n, edit_words(BASE, 9 * n, 250 - 4 * n)) for n in range(20)),
        *((60 + n, random_text(3, 120)) for n in range(8)),
        (70, PASSAGE.replace(" ", " \t")),
        (71, " ".join(PASSAGE.split()[:49])),
        (72, " ".join(PASSAGE.split()[20:70])),
        (73, f"{random_text(4, 80)} and {random_text(4, 80)}"),
        (74, "z" * 400),
        (75, "y" * 401),
        (76, "ha " * 700),
        (77, "ha " * 60),
        (78, random_text(5, 3000, vocabulary=2)),
        (79, random_text(9005, 40_000)[1000:]),
        (None, BASE),
        *edge_case_rows(),
    ]


def remove_covered_units(units, window_size, should_remove):
    removed = np.zeros(len(units), bool)
    for start in range(len(units) - window_size + 1):
        removed[start : start + window_size] |= should_remove(
            units[start : start + window_size]
        )
    return [unit for unit, is_removed in zip(units, removed) if not is_removed], removed


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 3000])
def test_passage_deduplication_matches_brute_force(spark, shard_bytes):
    rows = repetitive_rows()
    first_doc_ids = defaultdict(lambda: float("inf"))
    expected = Counter()
    for doc_id, words in (
        (row[0], tuple(split(row[1]))) for row in rows if row[0] is not None
    ):
        for start in range(len(words) - 49):
            first_doc_ids[words[start : start + 50]] = min(
                first_doc_ids[words[start : start + 50]], doc_id
            )
    for doc_id, text, *_ in rows:
        kept, removed = remove_covered_units(
            tuple(split(text)),
            50,
            lambda ngram: doc_id is not None and first_doc_ids[ngram] < doc_id,
        )
        expected[doc_id, removed.sum(), tuple(kept)] += 1

    result = remove_repeated_passages(
        documents(spark, rows, clashing=True), shard_bytes=shard_bytes
    )
    assert (
        Counter(
            (row.doc_id, row.n_removed, tuple(split(row.kept_text)))
            for row in result.collect()
        )
        == expected
    )
    assert_columns_preserved(result, {"removed_spans"})


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 3000])
def test_byte_deduplication_matches_brute_force(spark, shard_bytes):
    rows = [(row[0], (row[1] or "").encode()) for row in repetitive_rows()]
    expected = Counter()
    counts = Counter(
        data[start : start + 400]
        for _, data in rows
        for start in range(len(data) - 399)
    )
    for doc_id, data in rows:
        kept, removed = remove_covered_units(data, 400, lambda ngram: counts[ngram] > 1)
        expected[
            doc_id,
            removed.sum(),
            (np.diff(removed.astype(int), prepend=0) == 1).sum(),
            bytes(kept),
        ] += 1

    result = remove_repeats(
        documents(spark, repetitive_rows(), clashing=True), shard_bytes=shard_bytes
    )
    actual = Counter(
        (row.doc_id, row.n_removed, len(row.removed_spans), row.kept_bytes)
        for row in result.collect()
    )
    assert actual == expected
    assert_columns_preserved(result, {"removed_spans"})


def test_passage_shared_by_all_documents_does_not_skew_shards(spark):
    rows = [
        (n, f"{random_text(n + 10, 40)} {PASSAGE} {random_text(n + 900, 40)}")
        for n in range(400)
    ]

    def measure_shard_size(shard):
        return {
            "size": pa.repeat(len(to_ragged_bytes(shard["content"]).values), len(shard))
        }

    routed = search_repeats(
        documents(spark, rows),
        AnchorConfig(True, 50, 26, 4096),
        measure_shard_size,
        "size bigint",
        20_000,
    )
    assert max(row.size for row in routed.findings.collect()) <= 20_000
    assert routed.places.select("doc_id").distinct().count() == 400


def test_multi_band_routing_matches_single_band(spark, monkeypatch):
    docs = documents(spark, repetitive_rows())
    expected = count_rows(build_repeat_index(docs).routed.places)
    monkeypatch.setattr(repeat_routing, "BLOCKS_PER_BAND", 2)
    assert expected and count_rows(build_repeat_index(docs).routed.places) == expected


def test_block_plan_sorts_texts_once_per_pass_without_hash_aggregate(
    spark, monkeypatch
):
    plans, original_store = [], scratch._store

    def store_spy(df, path):
        plans.append(get_physical_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_store", store_spy)
    rows = [
        *[(1, PASSAGE)] * 3,
        (1, BASE),
        (2, PASSAGE),
        *[(None, BASE)] * 2,
        (None, None),
        (3, random_text(6, 90)),
    ]
    locations = build_repeat_index(documents(spark, rows)).routed.places
    assert count_rows(locations, "doc_id", "copies", "start") == Counter(
        [(1, 3, 0), (1, 1, 0), (2, 1, 0), (None, 2, 0)]
    )
    [cogroup_plan] = [plan for plan in plans if "FlatMapCoGroupsInArrow" in plan]
    # Expect one sort for each of the two passes over the texts, one for the anchors and one for their shard assignments.
    assert "HashAggregate" not in cogroup_plan and cogroup_plan.count(") Sort\n") == 4


def test_finds_every_occurrence_of_repeated_passage(spark):
    rows = [(5, f"one two {PASSAGE}"), (3, f"{PASSAGE} three {PASSAGE}"), (4, BASE)]
    result = find_repeated_passages(documents(spark, rows))
    assert set(count_rows(result, "doc_id", "start", "length", "first_doc")) == {
        (5, 2, 90, 3),
        (3, 0, 90, 3),
        (3, 91, 90, 3),
    }
    assert len(count_rows(result, "passage_id")) == 1


def test_nested_repeats_list_all_occurrences(spark):
    rows = [
        (1, "1shared start, long end2"),
        (2, "33shared start, long end4"),
        (3, "555shared start!"),
        (4, "other"),
    ]
    groups = defaultdict(set)
    for row in (
        build_repeat_index(documents(spark, rows), shortest=12).occurrences().collect()
    ):
        groups[row.repeat_id].add((row.doc_id, row.start, row.length))
    assert {(1, 1, 12), (2, 2, 12), (3, 3, 12)} in groups.values()
    for occurrences in groups.values():
        [repeat] = {
            dict(rows)[doc_id][start : start + length]
            for doc_id, start, length in occurrences
        }
        assert len(occurrences) == sum(text.count(repeat) for _, text in rows) > 1


@pytest.mark.parametrize("remove", [remove_repeats, remove_repeated_passages])
def test_empty_corpus_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).select("n_removed", "kept_text").collect() == []


@settings(deadline=None, max_examples=200)
@given(SMALL_TEXTS, st.booleans())
def test_find_maximal_repeats_matches_brute_force(texts, duplicate_first):
    contexts = defaultdict(list)
    for row, text in enumerate(texts + texts[:duplicate_first]):
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                neighbours = text[start - 1 : start] or row, text[end : end + 1] or row
                contexts[text[start:end]].append(
                    ((row % len(texts), start), *neighbours)
                )
    expected = {
        (len(repeat), frozenset(position for position, _, _ in occurrences))
        for repeat, occurrences in contexts.items()
        if len({left for _, left, _ in occurrences}) > 1
        and len({right for _, _, right in occurrences}) > 1
    }

    leaves, repeats = find_maximal_repeats(
        to_ragged_bytes(pa.array(texts)), np.arange(len(texts)) < duplicate_first, 3
    )
    positions = list(zip(leaves.row, leaves.start))
    assert {
        (length, frozenset(positions[first : last + 1]))
        for _, length, first, last in zip(*repeats)
    } == expected


@settings(deadline=None, max_examples=200)
@given(SMALL_TEXTS)
def test_passage_occurrences_cover_each_shared_window_once(texts):
    windows = {
        (row, start): text[start : start + 3]
        for row, text in enumerate(texts)
        for start in range(len(text) - 2)
    }
    shared_positions = [
        position
        for position, window in windows.items()
        if sum(window in text for text in texts) > 1
    ]

    symbols = to_ragged_bytes(pa.array(texts))
    doc_ids = np.arange(len(texts))
    symbols = symbols._replace(values=symbols.values.astype(np.int32))
    passages = symbols.cut(*find_recurring_passages(symbols, doc_ids, doc_ids, 3))
    matches = find_occurrences(passages, symbols).T
    assert (
        sorted(
            (row, start + offset)
            for row, start, passage_id in matches
            for offset in range(passages.lengths[passage_id] - 2)
        )
        == shared_positions
    )
