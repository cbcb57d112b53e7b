"""Report jobs for a corpus directory. Each applies one operator to a full table and summarizes the result per row."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    struct,
)

from loadloom.llm.decontamination import find_contamination
from loadloom.llm.expressions import (
    bind_once,
    nulls_last_key,
    text_or_empty,
    with_struct_fields,
    words,
)
from loadloom.llm.license_scan import scan_licenses
from loadloom.llm.line_frequency import flag_by_line_frequency
from loadloom.llm.maximal_repeats import remove_repeats
from loadloom.llm.mixing import MixConfig, plan_mix, round_robin_weights
from loadloom.llm.near_duplicates import group_near_duplicates
from loadloom.llm.phrase_dedup import remove_repeated_passages
from loadloom.llm.sharding import assign_shards, stored_size
from loadloom.llm.token_store import TokenStore, write_token_store
from loadloom.sources.scratch import unique_path

SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
TRAINING_MIX = MixConfig(budget=1.5, max_epochs=2)
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, the amount of boilerplate removed, and whether it is kept."""
    flagged_df = flag_by_line_frequency(read_corpus_table(spark, data_dir))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return flagged_df.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, their terms of use, and the sentences that identified them."""
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir))
    return scanned_df.select("doc_id", "licenses", "terms", "sentence_ids", "n_unknown")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of consecutive ids and near-equal byte size, and add a text checksum.

    ``grown_shard`` is always NULL because byte-balanced assignments are not stable when a shard is added.
    """
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    manifest_df = read_corpus_table(spark, data_dir).select(
        "doc_id", stored_size().alias("size"), checksum
    )
    sort_keys = [nulls_last_key("doc_id"), col("text_crc32"), col("size")]
    sharded_df = assign_shards(manifest_df, SHARDS, col("size"), sort_keys)
    return sharded_df.selectExpr(
        *manifest_df.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, the match positions, and whether it is contaminated."""
    flagged_df = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
        "matches",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples from each document, and their destination shards."""
    plan_df = plan_mix(
        read_corpus_table(spark, data_dir),
        round_robin_weights(SOURCE_WEIGHTS),
        TRAINING_MIX,
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed from each document as duplicates of earlier documents, and a digest of the rest."""

    def summarize(kept_words: Column) -> Column:
        digest = sha2(concat_ws(" ", kept_words), 256)
        return struct(
            (size(kept_words) + col("n_removed")).alias("n_words"),
            digest.alias("kept_sha256"),
        )

    deduplicated_df = remove_repeated_passages(read_corpus_table(spark, data_dir))
    summary_df = with_struct_fields(
        deduplicated_df, bind_once(words(col("kept_text")), summarize)
    )
    return summary_df.select(
        "doc_id", "n_words", "n_removed", "kept_sha256", "removed_spans"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed from each document as long corpus-wide repeats, and a digest of the rest."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster of exact and near duplicates, and whether it is the retained copy."""
    return group_near_duplicates(read_corpus_table(spark, data_dir)).drop("digest")


def token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read it back and summarize each document."""
    return write_and_summarize_tokens(read_corpus_table(spark, data_dir), output_dir)


def write_and_summarize_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's offset, token count and token id checksum.

    If ``path`` is omitted, the store is written to a new directory under ``spark.checkpoint.dir``. The location
    is logged. The default tokenizer is loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
    """
    path = path or unique_path(docs.sparkSession, "tokens")
    write_token_store(
        docs,
        path,
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    logging.getLogger(__name__).info("The token store is in %s", path)
    stored_df = TokenStore(docs.sparkSession, path).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
