"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with NULL replaced by an empty string."""
    return coalesce("text", lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the :func:`words` in ``text``."""
    return size(words(text)).cast("long")


def nulls_last_key(name: str) -> Column:
    """Build a non-null sort key that orders by the column with NULLs last."""
    return F.struct(isnull(name).alias("missing"), col(name).alias("value"))


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the precision loss of doubles."""
    return call_function("div", dividend, lit(divisor))


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array that is a single plan node regardless of length. ``values`` must not be empty."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def covered_length(spans: Column) -> Column:
    """Return the total length of the union of ``spans``, an array of structs with ``start`` and ``length``."""
    intervals = sort_array(
        transform(spans, lambda span: array(span.start, span.start + span.length))
    )

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc.end, span[1])
        return F.struct(
            (acc.total + end - greatest(acc.end, span[0])).alias("total"),
            end.alias("end"),
        )

    return aggregate(
        intervals,
        expr("named_struct('total', 0L, 'end', 0L)"),
        merge_span,
        lambda acc: acc.total,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add an expensive struct's fields as columns, evaluating it once per row regardless of downstream filters."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, explode(array(struct)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_doc_results(
    docs: DataFrame, results: DataFrame, content_key: Column
) -> DataFrame:
    """Left join the columns of ``results`` onto ``docs``; unmatched documents get NULL.

    ``results`` must be unique on the join key (``doc_id``, ``content_key``). The content key distinguishes
    documents with duplicate or NULL ids, and the id prevents skew from duplicate texts. Results grow with the
    corpus, so they are never broadcast. Text is shuffled only if it is read downstream.
    """
    key_col = unique_column_name(docs, "_key")
    results_col = unique_column_name(docs, "_findings")
    keyed_df = docs.withColumn(
        key_col,
        F.struct(expr("bigint(doc_id) AS doc_id"), content_key.alias("content_key")),
    )
    added_columns = [
        column for column in results.columns if column not in ("doc_id", "content_key")
    ]
    packed_df = results.selectExpr(
        f"struct(bigint(doc_id) AS doc_id, content_key) AS {key_col}",
        f"struct(*) AS {results_col}",
    )
    joined_df = keyed_df.join(packed_df.hint("merge"), key_col, "left")
    return joined_df.withColumns(
        {column: col(results_col)[column] for column in added_columns}
    ).drop(key_col, results_col)


def with_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as an ``original`` struct, so added columns cannot overwrite its values."""
    return docs.select(*columns, F.struct("*").alias("original"))
