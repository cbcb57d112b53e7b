"""Remove word or byte spans from documents."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    isnotnull,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from loadloom.llm.expressions import text_or_empty, with_struct_fields, join_doc_results
from loadloom.llm.kernels.ragged import to_ragged_bytes
from loadloom.llm.kernels.words import split_on_whitespace
from loadloom.llm.repeat_routing import content_key

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
_RESULT_TYPE = pa.struct(
    {"removed_spans": _SPANS_TYPE, "n_removed": pa.int64(), "kept_bytes": pa.binary()}
)


def remove_spans(docs: DataFrame, matches: DataFrame, by_words: bool) -> DataFrame:
    """Add the merged ``removed_spans``, their total length ``n_removed``, and the remaining text as ``kept_bytes``.

    ``matches`` may have any number of rows per ``doc_id`` and ``content_key``, each with an array of possibly
    overlapping ``spans``. Only texts with spans to remove are sent to the Python UDF.
    """
    intervals = transform(
        "spans", lambda span: array(span.start, span.start + span.length)
    )
    matches_by_doc = matches.where(size("spans") > 0).groupBy("doc_id", "content_key")
    docs_with_spans = join_doc_results(
        docs,
        matches_by_doc.agg(flatten(collect_list(intervals)).alias("removed_spans")),
        content_key(),
    )

    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        span_lists = (row_spans.as_py() for row_spans in spans)
        return pa.array(
            [
                row_spans and _remove_text_spans(texts.slice(i, 1), row_spans, by_words)
                for i, row_spans in enumerate(span_lists)
            ],
            _RESULT_TYPE,
        )

    affected_text = when(isnotnull("removed_spans"), col("text"))
    defaults = {
        "removed_spans": array(),
        "n_removed": lit(0),
        "kept_bytes": text_or_empty().cast("binary"),
    }
    result = with_struct_fields(
        docs_with_spans,
        arrow_udf(remove_batch_spans, from_arrow_type(_RESULT_TYPE))(
            affected_text, "removed_spans"
        ),
    )
    return result.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )


def _remove_text_spans(text: pa.Array, spans: list[list[int]], by_words: bool) -> dict:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])

    text_bytes, byte_spans = to_ragged_bytes(text), merged
    if by_words:
        words = split_on_whitespace(text_bytes)
        byte_spans = [
            (words.starts[start], words.ends[end - 1]) for start, end in merged
        ]
    boundaries = [
        0,
        *(offset for span in byte_spans for offset in span),
        len(text_bytes.values),
    ]
    return {
        "removed_spans": [(start, end - start) for start, end in merged],
        "n_removed": sum(end - start for start, end in merged),
        "kept_bytes": b"".join(
            text_bytes.values[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
    }
