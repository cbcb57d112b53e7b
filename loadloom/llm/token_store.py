"""Store a corpus as a single stream of token ids, with per-shard grammar compression and random access.

A store is a directory of Parquet files with one row per shard. Each shard holds whole documents: their ``doc_ids``
and ``lengths``, plus the four binary fields of its :class:`~loadloom.llm.kernels.grammar.Grammar`. A shard covers
token offsets ``[begin, end)`` within its partition (``part``), and the stream is the partitions concatenated in order.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from loadloom.llm.expressions import nulls_last_key, text_or_empty
from loadloom.llm.kernels.grammar import Grammar, compress
from loadloom.llm.kernels.ragged import (
    Ragged,
    to_binary_array,
    lengths_to_offsets,
    to_ragged_bytes,
    batch_slices,
)
from loadloom.llm.kernels.tokenizing import CachingTokenizer
from loadloom.llm.prefix_sums import (
    collect_partition_offsets,
    sort_into_partitions,
    partition_offset,
)
from loadloom.session import setting

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "begin": pa.int64(),
        "end": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        **dict.fromkeys(Grammar._fields, pa.binary()),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
# Rows are large, so limit each row group to a few rows to reduce read amplification.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "compression": "none",
}
_PART_BYTES = 192 << 20


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int = 0,
    shard_bytes: int = 4 << 20,
) -> None:
    """Tokenize each document, append ``eos_id``, and write the token ids to a new directory in ``doc_id`` order.

    ``tokenizer_file`` is a local file in the ``tokenizers`` library format. A shard holds up to ``shard_bytes`` of
    text, or a single oversized document. NULL or empty text is stored as just ``eos_id``. Rows with duplicate ids
    are all kept, ordered by a hash of their text, and NULL ids sort last. Other columns are ignored, and empty
    input produces an empty store.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = CachingTokenizer(tokenizer_json.value)
        end = 0
        for batch in batches:
            texts = to_ragged_bytes(batch["text"])
            for shard_slice in batch_slices(texts.lengths, shard_bytes):
                encoded = tokenizer.encode(texts.part(shard_slice))
                ids = np.insert(
                    encoded.values.astype(np.uint32), encoded.bounds[1:], eos_id
                )
                begin, end = end, end + len(ids)
                metadata = (
                    batch["part"][0],
                    begin,
                    end,
                    batch["doc_id"][shard_slice].to_pylist(),
                    encoded.lengths + 1,
                )
                shard = *metadata, *(field.tobytes() for field in compress(ids))
                yield pa.record_batch(
                    [[value] for value in shard], schema=_SHARD_SCHEMA
                )

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Each task tokenizes a distinct word only once, so use large partitions, in a multiple of the core count.
    total_bytes = texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    num_cores = sc.defaultParallelism
    num_partitions = num_cores * math.ceil(total_bytes / _PART_BYTES / num_cores)
    sorted_df = sort_into_partitions(
        texts_df, [nulls_last_key("doc_id"), xxhash64("text")], num_partitions
    ).select("part", "row.*")
    # An Arrow batch includes the row that crosses the limit, so leave headroom to usually get one shard per batch.
    # This also bounds the amount of text a worker holds in memory.
    with setting(
        docs.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(shard_bytes * 9 // 10),
    ):
        sorted_df.mapInArrow(encode, from_arrow_schema(_SHARD_SCHEMA)).write.options(
            **_PARQUET_OPTIONS
        ).parquet(path)


class TokenStore:
    """Token store reader. Partition offsets are computed once on open; range reads fetch only overlapping row groups."""

    def __init__(self, spark: SparkSession, path: str):
        shards_df = spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(path)
        [self._bounds] = collect_partition_offsets(shards_df, col("end") - col("begin"))
        self._shards = shards_df.withColumn(
            "start", partition_offset(self._bounds) + col("begin")
        )

    @property
    def n_tokens(self) -> int:
        """Total number of tokens in the stream."""
        return self._bounds[-1]

    def documents(self) -> DataFrame:
        """Return each document's ``start`` offset, ``n_tokens``, and ``ids`` as little-endian 32-bit integers."""

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _iter_grammars(batches):
                offsets = lengths_to_offsets(np.array(shard["lengths"]))
                ids = to_binary_array(
                    Ragged(grammar.decode().view(np.uint8), 4 * offsets)
                ).cast(pa.binary())
                columns = [
                    shard["doc_ids"],
                    shard["start"] + offsets[:-1],
                    shard["lengths"],
                    ids,
                ]
                yield pa.record_batch(columns, schema=_DOCUMENT_SCHEMA)

        return self._shards.mapInArrow(decode, from_arrow_schema(_DOCUMENT_SCHEMA))

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read the tokens in ``[start, stop)``, returning one row of ``start`` and ``ids`` per overlapping shard."""

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _iter_grammars(batches):
                ids = grammar.decode(start - shard["start"], stop - shard["start"])
                yield pa.record_batch(
                    {"start": [max(start, shard["start"])], "ids": [ids.tobytes()]}
                )

        return self.shards(start, stop).mapInArrow(decode, "start bigint, ids binary")

    def shards(self, start: int, stop: int) -> DataFrame:
        """Return the shards that overlap ``[start, stop)``, each with its ``start`` offset in the stream.

        The filter uses only stored columns, which allows predicate pushdown.
        """
        start = max(start, 0)
        stop = min(stop, self.n_tokens)
        if start >= stop:
            return self._shards.where(lit(False))
        part = col("part")
        first_part = bisect_right(self._bounds, start) - 1
        last_part = bisect_left(self._bounds, stop) - 1
        ends_after_start = (part > first_part) | (
            col("end") > start - self._bounds[first_part]
        )
        begins_before_stop = (part < last_part) | (
            col("begin") < stop - self._bounds[last_part]
        )
        return self._shards.where(
            part.between(first_part, last_part) & ends_after_start & begins_before_stop
        )


def _iter_grammars(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_idx in range(len(batch)):
            [shard] = batch.slice(row_idx, 1).to_pylist()
            yield shard, Grammar.from_bytes(
                *(shard[field] for field in Grammar._fields)
            )
