"""Text quality signals computed independently for each document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loadloom.llm.expressions import (
    WORD_PATTERN,
    bind_once,
    text_or_empty,
    with_struct_fields,
    words,
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 3


def with_text_statistics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add per-document counts (all 0 for empty text) and the ``base_failed`` quality flag.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` counts markup characters,
    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line, and ``n_repeat_words`` counts
    words covered by a repeated trigram. A document fails if it has fewer than ``min_words`` words or if
    ``n_repeat_words`` exceeds ``max_repeat_percent`` percent of its words.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_stats(tokens: Column) -> Column:
        stats = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": when(
                size(tokens) > _NGRAM_SIZE, _count_repeated_words(tokens)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    stats_df = with_struct_fields(docs, bind_once(words(text), compute_stats))
    return stats_df.withColumn(
        "base_failed", (col("n_words") < min_words) | is_repetitive
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent, keeping the cost near linear."""

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", *_ngram_at(tokens, start)).alias("text"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.text == get(sorted_ngrams, index - 1).text) | (
                ngram.text == get(sorted_ngrams, index + 1).text
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(_NGRAM_SIZE)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return bind_once(
        bind_once(
            sort_array(transform(_candidate_ngram_starts(tokens), build_ngram)),
            find_duplicate_starts,
        ),
        count_covered_words,
    )


def _candidate_ngram_starts(tokens: Column) -> Column:
    """Return the start positions of n-grams with a duplicate 32-bit hash. Integers sort much faster than strings."""

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*_ngram_at(tokens, start)), 32).bitwiseOR(start)

    def find_candidate_starts(sorted_keys: Column) -> Column:
        def has_duplicate_hash(key: Column, index: Column) -> Column:
            matches_prev, matches_next = (
                shiftright(key.bitwiseXOR(get(sorted_keys, index + offset)), 32) == 0
                for offset in (-1, 1)
            )
            return matches_prev | matches_next

        return transform(
            F.filter(sorted_keys, has_duplicate_hash),
            lambda key: key.bitwiseAND(0xFFFFFFFF).cast("int"),
        )

    return bind_once(
        sort_array(
            transform(sequence(lit(0), size(tokens) - _NGRAM_SIZE), pack_hash_and_start)
        ),
        find_candidate_starts,
    )


def _ngram_at(tokens: Column, start: Column) -> list[Column]:
    return [
        tokens[start],
        *(tokens[start + offset] for offset in range(1, _NGRAM_SIZE)),
    ]
