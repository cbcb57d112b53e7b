"""Remove boilerplate lines shared by many documents of a host, and drop documents that are mostly boilerplate."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    isnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from loadloom.llm.expressions import (
    bind_once,
    text_or_empty,
    join_doc_results,
    with_original_row,
    word_count,
)
from loadloom.llm.spreading import salted_join
from loadloom.llm.text_statistics import with_text_statistics
from loadloom.sources.scratch import materialize, temporary_tables

_DOC_KEYS = ["doc_id", "content_key"]


@dataclass(frozen=True)
class LineFrequencyThresholds:
    """Thresholds for detecting boilerplate lines and documents that are mostly boilerplate.

    A line that appears in at most ``always_allowed`` documents of a host is never boilerplate. Above that, it
    is boilerplate if its document count exceeds ``max_documents`` or ``max_share`` of the host's documents.
    A document is flagged as ``depleted`` if the fraction of its words removed exceeds ``max_loss``.
    """

    always_allowed: int = 4
    max_documents: int = 100
    max_share: float = 0.02
    max_loss: float = 0.5


def flag_by_line_frequency(
    docs: DataFrame,
    host_column: str = "source",
    limits: LineFrequencyThresholds = LineFrequencyThresholds(),
) -> DataFrame:
    """Add text statistics, boilerplate removal results and filter flags to each document.

    The new columns are ``n_removed_lines``, ``n_removed_words``, ``clean_text``, ``depleted`` and ``kept``,
    which is true for documents that pass the base rules and are not depleted. Line comparison ignores case,
    punctuation, whitespace and numeric values. Lines without letters or digits are never removed. Identical
    texts count as one document, so mirrored pages are not treated as boilerplate, and documents with a NULL
    host are grouped as one host. NULL or empty text has no words and is not kept, duplicate rows get the same
    result, and empty input returns an empty DataFrame.
    """
    content_key = xxhash64(host_column, text_or_empty())
    with temporary_tables(docs.sparkSession) as store:
        lines = store(_hash_lines(docs, host_column, content_key))
        removed_lines = salted_join(
            lines.drop("host"), _find_frequent_lines(lines, limits), "line", _DOC_KEYS
        ).distinct()
        aggregations = collect_list("number").alias("removed_lines"), F.sum(
            "words"
        ).alias("n_removed_words")
        removals_per_doc = materialize(
            removed_lines.groupBy(_DOC_KEYS).agg(*aggregations)
        )

    removed_line_numbers = sort_array(coalesce("removed_lines", array()))
    n_removed_words = coalesce("n_removed_words", lit(0))
    is_depleted = n_removed_words > limits.max_loss * col("n_words")
    result_columns = {
        "removed_lines": removed_line_numbers,
        "n_removed_lines": size(removed_line_numbers).cast("long"),
        "n_removed_words": n_removed_words,
        "clean_text": when(isnull("removed_lines"), col("text")).otherwise(
            _remove_lines(removed_line_numbers)
        ),
        "depleted": is_depleted,
        "kept": ~col("base_failed") & ~is_depleted,
    }
    return join_doc_results(
        with_text_statistics(docs), removals_per_doc, content_key
    ).withColumns(result_columns)


def filter_by_line_frequency(
    docs: DataFrame,
    host_column: str = "source",
    limits: LineFrequencyThresholds = LineFrequencyThresholds(),
) -> DataFrame:
    """Return the documents that pass :func:`flag_by_line_frequency`, with the input columns and boilerplate removed."""
    kept_docs = flag_by_line_frequency(
        with_original_row(docs, "doc_id", "text", host_column), host_column, limits
    ).filter("kept")
    return kept_docs.select(
        col("original").withField("text", col("clean_text")).alias("clean")
    ).select("clean.*")


def _hash_lines(docs: DataFrame, host_column: str, content_key: Column) -> DataFrame:
    """Return one narrow row per line. The line hash includes the host, so a large host is spread across all tasks."""
    lines = docs.select(
        "doc_id",
        "text",
        content_key.alias("content_key"),
        xxhash64(host_column).alias("host"),
    )
    lines = lines.select(
        *_DOC_KEYS, "host", posexplode(split("text", "\n")).alias("number", "line")
    )
    normalized_line = trim(regexp_replace(lower("line"), r"[^\p{L}\p{M}\p{N}]+", " "))
    line_hash = xxhash64("host", regexp_replace(normalized_line, "[0-9]+", "0"))
    alphanumeric_lines = lines.filter(col("line").rlike(r"[\p{L}\p{N}]"))
    return alphanumeric_lines.withColumns(
        {"line": line_hash, "words": word_count(col("line"))}
    )


def _find_frequent_lines(
    lines: DataFrame, limits: LineFrequencyThresholds
) -> DataFrame:
    doc_count = count_distinct("content_key")
    docs_per_host = lines.groupBy("host").agg(doc_count.alias("on_host"))
    candidate_lines = (
        lines.groupBy("host", "line")
        .agg(doc_count.alias("found"))
        .filter(col("found") > limits.always_allowed)
    )
    max_doc_count = least(lit(limits.max_documents), limits.max_share * col("on_host"))
    return (
        salted_join(candidate_lines, docs_per_host, "host", ["line"])
        .filter(col("found") > max_doc_count)
        .select("line")
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        kept_line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(kept_line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return bind_once(split("text", "\n"), join_remaining_lines)
