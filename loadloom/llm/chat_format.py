"""Render conversations as training text with a loss mask, and parse the rendered text."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, left, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from loadloom.llm.expressions import nulls_last_key, text_or_empty
from loadloom.llm.prefix_sums import with_row_numbers, with_running_totals
from loadloom.llm.templates.compiler import ChatTemplate
from loadloom.llm.templates.escaping import Escaper
from loadloom.operators.salting import join_lookup

TAGGED_TURNS_TEMPLATE = """
{%- for message in messages -%}
    {{ turn_start }}{{ message.role | escape }}{{ text_start }}
    {%- if message.role == model_role -%}
        {% generation %}{{ message.text | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.text | escape }}
    {%- endif -%}
    {{ turn_end ~ '\\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start ~ model_role ~ text_start }}{% endif -%}
"""
_TAGS = {"turn_start": "<turn>", "text_start": "<text>", "turn_end": "</turn>"}
_TAGGED_TURN_PATTERN = re.compile(
    "{turn_start}(.*?){text_start}(.*?){turn_end}\n".format(**_TAGS), re.DOTALL
)

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": _SPANS_TYPE,
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_PART_CHARS = 1 << 22
_ROWS_PER_BATCH = 1024
_SORT_PREFIX_CHARS = 256


def tagged_turns_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Build the ``<turn>role<text>text</turn>`` chat template, with loss on assistant text only."""
    constants = {
        **_TAGS,
        "model_role": "assistant",
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatTemplate(TAGGED_TURNS_TEMPLATE, list(_TAGS.values()), constants)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, part_turns: int = 1024
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with a chat template, ignoring other columns.

    The result has ``conv_id``, ``text`` and ``loss_spans`` (code point offsets into the text). Most conversations fit
    in one ``whole`` row. Longer ones are split every ``part_turns`` turns or ``_PART_CHARS`` characters, and are spread
    across tasks regardless of how turns are numbered. Concatenating parts in ``first_turn`` order gives the full text.

    NULL turn numbers sort last. Ties are broken by role, the first 256 characters of the text, and then the text's
    hash. Duplicate rows are all rendered, a NULL role or text is treated as empty, rows with a NULL ``conv_id``
    form one conversation, and empty input returns no rows.
    """
    normalized_df = turns_df.select(
        col("conv_id").cast("long"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    ).withColumn("conversation", nulls_last_key("conv_id"))
    turn_counts_df = normalized_df.groupBy("conversation").agg(
        count("*").alias("total")
    )
    long_convs_df = with_running_totals(
        turn_counts_df.where(col("total") > part_turns), [col("conversation")], "total"
    )
    joined_df = join_lookup(
        normalized_df, long_convs_df.select("row.*", "offset"), ["conversation"]
    )

    def render_parts(rows: Iterable[dict]) -> Iterator[dict]:
        for (conv_id, first_turn, total_turns), group in groupby(
            rows, itemgetter("conv_id", "before", "total")
        ):
            for part in _chunk_rows(group, part_turns):
                messages = [{"role": row["role"], "text": row["text"]} for row in part]
                text, spans = template.render(messages, first_turn, total_turns)
                yield dict(
                    zip(
                        _PART_SCHEMA.names,
                        (conv_id, first_turn, len(part) == total_turns, text, spans),
                    )
                )
                first_turn += len(part)

    def render_partitions(sorted_df: DataFrame) -> DataFrame:
        projected_df = sorted_df.select("conv_id", "before", "total", "role", "text")
        return projected_df.mapInArrow(
            lambda batches: _to_record_batches(
                render_parts(_rows(batches)), _PART_SCHEMA
            ),
            from_arrow_schema(_PART_SCHEMA),
        )

    rendered_short_df = render_partitions(
        _sort_short_conversations(joined_df.where("total IS NULL"))
    )
    return rendered_short_df.union(
        render_partitions(
            _partition_long_conversations(
                joined_df.where("total IS NOT NULL"), part_turns
            )
        )
    )


def summarize_tagged_turns(formatted_df: DataFrame) -> DataFrame:
    """Parse stored :func:`tagged_turns_template` output, and hash each conversation's turns and loss text.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline, and ``loss_sha256`` covers the
    ``loss_chars`` characters in the loss spans, all unescaped. Only multi-part conversations are shuffled. Hashing
    is sequential, so each one's parts are streamed through a single task without all being held in memory.
    """
    multipart_df = (
        formatted_df.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), itemgetter("conv_id"))
        return _to_record_batches(
            (
                _summarize_conversation(conv_id, parts)
                for conv_id, parts in conversations
            ),
            _SUMMARY_SCHEMA,
        )

    schema = from_arrow_schema(_SUMMARY_SCHEMA)
    return (
        formatted_df.where("whole")
        .mapInArrow(summarize, schema)
        .union(multipart_df.mapInArrow(summarize, schema))
    )


def _turn_sort_keys() -> list[Column]:
    """Return the turn sort keys. Range partitioning samples them, so tie-breakers must stay short for long texts."""
    return [
        nulls_last_key("turn"),
        col("role"),
        left("text", lit(_SORT_PREFIX_CHARS)),
        xxhash64("text"),
    ]


def _sort_short_conversations(df: DataFrame) -> DataFrame:
    """Co-locate each short conversation's turns in one partition and sort them."""
    position_cols = {
        "before": lit(0),
        "total": count("*").over(Window.partitionBy("conv_id")),
    }
    return df.withColumns(position_cols).sortWithinPartitions(
        "conv_id", *_turn_sort_keys()
    )


def _partition_long_conversations(df: DataFrame, part_turns: int) -> DataFrame:
    """Number the turns of long conversations globally, each starting at its ``offset``, and repartition by part."""
    numbered_df = with_row_numbers(
        df, [col("conversation"), *_turn_sort_keys()]
    ).select("row.*", "number")
    position = col("number") - col("offset")
    parts_df = numbered_df.withColumn("before", position - position % part_turns)
    return parts_df.repartition("conv_id", "before").sortWithinPartitions("number")


def _summarize_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in _TAGGED_TURN_PATTERN.findall(part["text"]):
            turns_hash.update(
                f"{Escaper.unescape(role)}\n{Escaper.unescape(text)}\n".encode()
            )
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = Escaper.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_SUMMARY_SCHEMA.names, values))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in _chunk_rows(rows, _ROWS_PER_BATCH)
    )


def _chunk_rows(rows: Iterable[dict], max_rows: int) -> Iterator[list[dict]]:
    """Yield chunks of consecutive rows, bounded by both row count and total text length."""
    chunk, n_chars = [], 0
    for row in rows:
        chunk.append(row)
        n_chars += len(row.get("text", ""))
        if len(chunk) == max_rows or n_chars >= _PART_CHARS:
            yield chunk
            chunk, n_chars = [], 0
    if chunk:
        yield chunk
