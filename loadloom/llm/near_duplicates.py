"""Group near-duplicate documents using Order MinHash for candidate generation and banded alignment for verification.

Exact duplicates are merged first. Texts with a matching sketch share a bucket, and each is aligned only with its
bucket leader, which resolves a cluster of any size in linear time. Buckets that still contain multiple groups go to
:mod:`~loadloom.llm.open_buckets`, so the result is the same as aligning all pairs in every bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    count,
    explode,
    monotonically_increasing_id,
    sha2,
    struct,
)

from loadloom.llm.components import connected_components, with_root
from loadloom.llm.expressions import unique_column_name, nulls_last_key, text_or_empty
from loadloom.llm.kernels.alignment import are_similar
from loadloom.llm.kernels.hashing import SpanHasher
from loadloom.llm.kernels.order_minhash import order_minhash_sketches, shingle_hashes
from loadloom.llm.kernels.ragged import Ragged, to_ragged_bytes, batch_slices
from loadloom.llm.open_buckets import find_remaining_edges
from loadloom.llm.spreading import salted_join
from loadloom.sources.scratch import Store, materialize, temporary_tables

_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts are near duplicates if their shingles of ``shingle_words`` words align with a similarity of at least
    ``threshold``. Each text has ``repetitions`` sketches of ``samples`` ordered shingles. With the defaults, the
    false negative rate is about 1 in 40,000 at the threshold and negligible at a similarity of 0.9.
    ``chunk_shingles`` limits the work per comparison task and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 4
    repetitions: int = 20
    chunk_shingles: int = 1 << 16


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``class_size``, ``kept`` and the text ``digest``.

    A class is a connected component of the near-duplicate graph. Exactly one row per class is marked ``kept``:
    the one with the smallest id. That id is also the ``class_id``, which is NULL only if all member ids are NULL.

    Words are split on ASCII whitespace and compared ignoring ASCII case. Texts without words are grouped only
    with identical texts, and NULL is treated as empty. Duplicate rows share a class, other columns are ignored,
    and empty input gives an empty result.
    """
    sketch_udf = _make_shingle_udf(
        config,
        lambda shingles: order_minhash_sketches(
            shingles, config.repetitions, config.samples
        ),
    )
    sketched = docs.select(
        "doc_id",
        sha2(text_or_empty(), 256).alias("digest"),
        sketch_udf("text").alias("sketch"),
    )
    with temporary_tables(docs.sparkSession) as store:
        rows = store(sketched.withColumn("row", monotonically_increasing_id()))
        distinct_texts = store(
            rows.groupBy("digest", "sketch").agg(
                F.min("row").alias("node"), F.min("doc_id").alias("doc_id")
            )
        )
        groups = with_root(
            distinct_texts.select("digest", "node"),
            _find_duplicate_components(docs, distinct_texts, config, store),
            "group",
        )
        grouped = store(
            salted_join(rows.drop("sketch"), groups.drop("node"), "digest", ["row"])
        )

        representative = F.min(
            struct(nulls_last_key("doc_id").alias("id"), "digest", "row")
        ).alias("first")
        classes = grouped.groupBy("group").agg(
            representative, count("*").alias("class_size")
        )
        output_exprs = (
            "first.id.value AS class_id",
            "class_size",
            "row = first.row AS kept",
        )
        return materialize(
            salted_join(grouped, classes, "group", ["row"]).selectExpr(
                "doc_id", *output_exprs, "digest"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, returning the original rows that :func:`group_near_duplicates` marks as ``kept``."""
    return _lookup_docs(
        docs,
        group_near_duplicates(docs, config).filter("kept").select("doc_id", "digest"),
    )


def _find_duplicate_components(
    docs: DataFrame, distinct_texts: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    bucket_entries = distinct_texts.select("node", explode("sketch").alias("bucket"))
    buckets = (
        bucket_entries.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("size"))
        .filter("size > 1")
    )
    members = store(
        salted_join(bucket_entries, buckets.drop("size"), "bucket", ["node"]).filter(
            "node != leader"
        )
    )
    pairs = store(members.select("node", "leader").distinct())

    candidate_texts = distinct_texts.join(
        pairs.select(explode(array("node", "leader")).alias("node")).distinct(), "node"
    )
    shingles = _make_shingle_udf(config, lambda hashes: hashes)("text").alias(
        "shingles"
    )
    candidates = store(
        _lookup_docs(docs.select("doc_id", "text"), candidate_texts).select(
            "node", "sketch", shingles
        )
    )

    components = connected_components(
        _filter_similar_pairs(pairs, candidates, config.threshold), store
    )
    remaining_edges = find_remaining_edges(
        members, components, candidates, config.threshold, config.chunk_shingles, store
    )
    return (
        components
        if remaining_edges.isEmpty()
        else connected_components(components.union(remaining_edges), store)
    )


def _filter_similar_pairs(
    pairs: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return the (``node``, ``leader``) pairs that meet the similarity threshold."""

    def check_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        sequence_pairs = (
            (shingles.values.to_numpy().tolist() for shingles in pair)
            for pair in zip(left, right)
        )
        return pa.array(
            [are_similar(*pair, threshold) for pair in sequence_pairs], pa.bool_()
        )

    leaders = candidates.selectExpr("node AS leader", "shingles AS leading")
    joined = salted_join(pairs, leaders, "leader", ["node"]).join(candidates, "node")
    return joined.filter(
        arrow_udf(check_similarity, "boolean")("shingles", "leading")
    ).select("node", "leader")


def _lookup_docs(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per (``doc_id``, ``digest``) in ``lookup``, plus the other columns of ``lookup``."""
    join_key = unique_column_name(docs, "_key")
    doc_id = col("doc_id").cast("string")
    keyed_docs = docs.withColumn(
        join_key, concat_ws(":", sha2(text_or_empty(), 256), doc_id)
    )
    keyed_lookup = lookup.withColumn(join_key, concat_ws(":", "digest", doc_id)).drop(
        "doc_id", "digest"
    )
    return (
        keyed_docs.join(keyed_lookup.hint("merge"), join_key)
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def _make_shingle_udf(
    config: SimilarityConfig, transform: Callable[[Ragged], Ragged]
) -> Callable[[str], Column]:
    """Build a UDF that hashes the shingles of a text column and applies ``transform`` to the hashes."""

    def compute_hashes(column: pa.Array) -> pa.Array:
        texts = to_ragged_bytes(column)
        hasher = SpanHasher()
        hash_arrays = []
        for batch_slice in batch_slices(texts.lengths, _BATCH_BYTES):
            hashes = transform(
                shingle_hashes(texts.part(batch_slice), config.shingle_words, hasher)
            )
            hash_arrays.append(
                pa.ListArray.from_arrays(
                    hashes.bounds.astype(np.int32), hashes.values.view(np.int64)
                )
            )
        return pa.concat_arrays(hash_arrays)

    return arrow_udf(compute_hashes, "array<bigint>")
