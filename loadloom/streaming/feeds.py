"""File stream sources for the tables in a data directory.

A directory feed is read in place, and files that land there later are picked up by the stream.
A file stream cannot split a file across batches, so a single-file archive is first split, once, by arrival time.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.streaming import DataStreamReader

from loadloom.columns import TS
from loadloom.functions.clock import parse_utc
from loadloom.sources.files import Folder
from loadloom.sources.job_folder import JobFolder
from loadloom.sources.storage import StoredTable
from loadloom.sources.tables import SCHEMAS, normalize_nulls, read_table
from loadloom.sources.wide_files import (
    READ_OPTIONS,
    as_single_lines,
    check_header,
    read_wide,
    required_columns,
    wide_schema,
)

# Process a backlog in at least this many batches so that an interruption does not lose all progress.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 4000


def _split_archive(
    archive_df: DataFrame, arrival: Column, landing_table: StoredTable
) -> str:
    if not landing_table.exists():
        num_files = (
            MIN_BATCHES * archive_df.sparkSession.sparkContext.defaultParallelism
        )
        # Including the input partition ID lets rows with the same arrival time be split across files.
        tagged_df = archive_df.withColumn("_block", spark_partition_id())
        landing_table.replace(
            tagged_df.repartitionByRange(num_files, arrival, "_block").drop("_block")
        )
    return landing_table.locations()[0]


def _build_stream_reader(backlog_df: DataFrame) -> DataStreamReader:
    files_per_batch = min(
        math.ceil(len(backlog_df.inputFiles()) / MIN_BATCHES), MAX_FILES_PER_BATCH
    )
    return backlog_df.sparkSession.readStream.schema(backlog_df.schema).option(
        "maxFilesPerTrigger", max(files_per_batch, 1)
    )


def read_feed_stream(
    folder: JobFolder, data_dir: str, table_name: str, arrival: str = "received_at"
) -> DataFrame:
    """Read a long-format feed as a stream, normalizing missing values to NULL."""
    spark = folder.spark
    path = f"{data_dir}/{table_name}.parquet"
    if not Folder(spark, path).is_folder():
        path = _split_archive(
            read_table(spark, data_dir, table_name),
            col(arrival),
            folder.table(f"landing/{table_name}"),
        )
    return normalize_nulls(
        _build_stream_reader(
            spark.read.schema(SCHEMAS[table_name]).parquet(path)
        ).parquet(path)
    )


def read_wide_stream(folder: JobFolder, data_dir: str, table_name: str) -> DataFrame:
    """Read wide-format CSV files with headers as a stream. A file with a mismatched header fails the stream."""
    spark = folder.spark
    path = f"{data_dir}/{table_name}.csv"
    feed = Folder(spark, path)
    if feed.is_folder() and all(entry.startswith("_") for entry in feed.names()):
        header = required_columns(table_name)
    else:
        wide_df = read_wide(spark, data_dir, table_name)
        header = wide_df.columns
        check_header(table_name, header)
        if not feed.is_folder():
            path = _split_archive(
                as_single_lines(wide_df),
                parse_utc(TS),
                folder.csv_table(f"landing/{table_name}"),
            )
    return (
        _build_stream_reader(spark.read.schema(wide_schema(header)).csv(path))
        .options(**READ_OPTIONS)
        .csv(path)
    )
