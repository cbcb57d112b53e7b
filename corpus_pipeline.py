"""Five-stage pipeline that turns raw documents into a compressed stream of training tokens.

Each stage takes a SparkSession, the output of the previous stage, and the data directory.
All stages except the last preserve the input columns, regardless of their names.
Texts are never truncated, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from loadloom.llm.decontamination import decontaminate
from loadloom.llm.jobs import (
    SOURCE_WEIGHTS,
    TRAINING_MIX,
    read_corpus_table,
    write_and_summarize_tokens,
)
from loadloom.llm.line_frequency import filter_by_line_frequency
from loadloom.llm.mixing import mix_sources, round_robin_weights
from loadloom.llm.near_duplicates import drop_near_duplicates
from loadloom.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-host boilerplate lines, and drop documents that are short, repetitive or mostly boilerplate.

    NULL and empty texts are dropped. Duplicate rows are kept or dropped together; NULL sources count as one host.
    """
    filtered_df = filter_by_line_frequency(docs)
    return (
        filtered_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else filtered_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of exact and near duplicates.

    The document with the smallest id is kept (NULLs last). Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by the benchmark table in the data directory.

    Matching uses only the text, so duplicate rows are kept or dropped together. NULL and empty texts are kept.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight, and shuffle the result into shards.

    Texts with no words are dropped. NULL sources form the last source, and duplicate rows are counted separately.
    """
    return mix_sources(
        docs, round_robin_weights(SOURCE_WEIGHTS), TRAINING_MIX, shard_column=None
    )


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store, then read it back and summarize each row of the mix.

    Upsampled documents are stored once per occurrence. A NULL text encodes to just the end token; NULL ids sort last.
    """
    return write_and_summarize_tokens(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_target_weights),
    ("token_ids", write_token_ids),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
