"""Test the token store against the reference tokenizer, and grammar compression round trips."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadloom.llm.kernels.grammar import Grammar, compress
from loadloom.llm.kernels.ragged import to_ragged_bytes
from loadloom.llm.kernels.tokenizing import CachingTokenizer
from loadloom.llm.token_store import TokenStore, write_token_store
from tests.comparison import get_physical_plan
from tests.llm.corpora import documents, edge_case_rows, random_text

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "a",
    "The",
    "é",
    "à",
    "語",
    "😀",
]
FRAGMENTS += ["'s", "'", "7", ".", "\x00", "<|endoftext|>"]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_tokenizer_matches_reference_tokenizer(name):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    caching_tokenizer = CachingTokenizer(Path(tokenizer_file(name)).read_text())

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
        )
    )
    def assert_same_token_ids(texts):
        encoded = caching_tokenizer.encode(
            to_ragged_bytes(pa.array(texts, pa.string()))
        )
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [encoded.row(row).tolist() for row in range(len(texts))] == expected

    assert_same_token_ids()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 70_000]), min_size=1, max_size=40),
    st.integers(1, 30),
    st.data(),
)
def test_grammar_decodes_any_range(pattern, repeats, data):
    ids = np.array(pattern * repeats, np.uint32)
    grammar = Grammar.from_bytes(*(field.tobytes() for field in compress(ids)))
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert grammar.decode().tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("distinct", [1, 500, 70_000])
def test_compresses_repeats_for_any_vocabulary_size(distinct):
    ids = np.concatenate(
        [np.arange(distinct), np.tile(np.arange(min(distinct, 50)), 5000)]
    ).astype(np.uint32)
    grammar = compress(ids)
    assert len(grammar.sequence) < distinct + len(ids) / 25
    assert grammar.expansions.max() >= 50 and np.array_equal(grammar.decode(), ids)


def test_store_round_trips_all_rows_in_doc_id_order(spark, tmp_path):
    rows = [
        (n * 37 % 101, random_text(n, 30 + n, 60)) for n in range(100)
    ] + edge_case_rows()
    path = str(tmp_path / "store")
    write_token_store(
        documents(spark, rows, clashing=True), path, tokenizer_file(), shard_bytes=4000
    )
    store = TokenStore(spark, path)
    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)

    reference_tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = [
        (
            row[0],
            [
                *reference_tokenizer.encode(row[1] or "", add_special_tokens=False).ids,
                0,
            ],
        )
        for row in rows
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [row.doc_id for row in stored_rows] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0] + [row.n_tokens for row in stored_rows]
    )[:-1].tolist()

    stream = b"".join(row.ids for row in stored_rows)
    total_tokens = store.n_tokens
    boundaries = [
        *sorted(row.start for row in store.shards(0, total_tokens).collect()),
        total_tokens,
    ]
    for start, stop in [
        (1234, 9876),
        (boundaries[1], boundaries[-2]),
        (-5, 1),
        (total_tokens - 1, total_tokens + 5),
        (9, 9),
    ]:
        chunks = sorted(store.read_range(start, stop).collect())
        assert len(chunks) == sum(
            max(begin, start) < min(end, stop)
            for begin, end in zip(boundaries, boundaries[1:])
        )
        assert (
            b"".join(chunk.ids for chunk in chunks)
            == stream[4 * max(start, 0) : 4 * stop]
        )
    assert 1 < store.shards(1234, 9876).count() < len(boundaries) - 1
    [pushed_filters] = re.findall(
        "PushedFilters: .*", get_physical_plan(store.read_range(1234, 9876))
    )
    assert "GreaterThan(end," in pushed_filters and "LessThan(begin," in pushed_filters


def test_empty_corpus_writes_empty_store(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path / "store"), tokenizer_file())
    store = TokenStore(spark, str(tmp_path / "store"))
    assert (
        store.n_tokens == 0
        and store.documents().collect() == store.read_range(0, 9).collect() == []
    )
