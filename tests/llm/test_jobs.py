"""End-to-end tests for the corpus reports and the corpus pipeline."""

import os
import re
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loadloom import cli
from loadloom.llm import jobs
from loadloom.sources.scratch import materialize
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    count_rows,
    documents,
    edit_words,
    edge_case_rows,
    random_text,
)

FOOTER = "Follow us for more"
QUESTION = random_text(500, 30)
CLEAN_ROWS = [(n, random_text(n, 80), "abc"[n % 3]) for n in range(60)]
ROWS = [
    *((doc_id, f"{text}\n{FOOTER}", source) for doc_id, text, source in CLEAN_ROWS),
    (100, "too short", "a"),
    (101, "over and over " * 40, "a"),
    (102, CLEAN_ROWS[1][1], "a"),
    (103, edit_words(CLEAN_ROWS[2][1], 40), "a"),
    (104, f"{random_text(104, 80)} {QUESTION}", "a"),
    *edge_case_rows(),
]


def write_corpus(spark, path: Path, rows) -> str:
    table = (
        documents(spark, rows, clashing=True)
        .selectExpr("*", "bigint(length(text)) AS n_chars")
        .toArrow()
    )
    pq.write_table(table, path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [7], "text": [QUESTION]}), path / "benchmark.parquet"
    )
    return str(path)


@pytest.mark.parametrize("name", ["balanced_shards", "repeated_passages"])
def test_report_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(
            Path(jobs.__file__).with_name("sql").joinpath(f"{name}.sql").read_text()
        )
        assert_same_rows(
            getattr(jobs, name)(spark, sample_dir).select(expected.columns),
            expected.to_arrow_table(),
        )


def test_reports_summarize_operator_output_with_counts_and_hashes(spark, tmp_path):
    repeated_passage = random_text(1, 90).encode()
    data_dir = write_corpus(
        spark,
        tmp_path,
        [(1, f"<{random_text(1, 90)}|{random_text(1, 90)}>"), (2, QUESTION), (3, None)],
    )
    repeat_stats = {
        row.doc_id: row[1:5] for row in jobs.repeated_bytes(spark, data_dir).collect()
    }
    assert repeat_stats[1] == (
        2 * len(repeated_passage) + 3,
        2 * len(repeated_passage),
        2,
        sha256(b"<|>").hexdigest(),
    )
    assert repeat_stats[3] == (0, 0, 0, sha256().hexdigest())
    overlap_stats = {
        row.doc_id: row[1:7]
        for row in jobs.benchmark_overlap(spark, data_dir).collect()
    }
    assert overlap_stats[2] == (30, 30, 1, sha256(b"7").hexdigest(), True, 30)
    assert overlap_stats[3] == (0, 0, 0, sha256().hexdigest(), False, 0)


@pytest.mark.parametrize(
    "job",
    [jobs.line_quality, jobs.license_report, jobs.balanced_shards, jobs.source_mix],
)
def test_native_report_has_no_python_udfs_or_text_shuffle(spark, sample_dir, job):
    assert not re.search(
        r"Python|InPandas|InArrow|\) Exchange\nInput.*\btext#",
        get_physical_plan(job(spark, sample_dir)),
    )


def test_reports_run_from_cli(spark, sample_dir, tmp_path):
    cli.main(
        ["license_report", sample_dir, "--result", str(tmp_path / "licenses")],
        cli.get_module_jobs(jobs),
    )
    assert (
        spark.read.parquet(str(tmp_path / "licenses")).count()
        == jobs.read_corpus_table(spark, sample_dir).count()
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, ROWS)
    stage_dfs = [jobs.read_corpus_table(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    raw_df, clean_df, deduped_df, decontaminated_df, mixed_df, tokens_df = stage_dfs

    def count_dropped_ids(before_df, after_df) -> Counter:
        return Counter(
            doc_id
            for (doc_id,) in (
                count_rows(before_df, "doc_id") - count_rows(after_df, "doc_id")
            ).elements()
        )

    assert all(df.dtypes == raw_df.dtypes for df in stage_dfs[:-1])
    assert count_dropped_ids(raw_df, clean_df) == Counter(
        [100, 101, 9001, 9002, 9003, 9004, None]
    )
    assert set(count_rows(clean_df.where("doc_id < 60"), "text", "n_chars")) == {
        (text, len(text)) for _, text, _ in CLEAN_ROWS
    }
    assert count_dropped_ids(clean_df, deduped_df) == Counter([102, 103, 9006])
    assert count_dropped_ids(deduped_df, decontaminated_df) == Counter([104])
    assert set(count_rows(mixed_df)) <= set(count_rows(decontaminated_df)) and set(
        count_rows(mixed_df.where("source = 'a'")).values()
    ) == {2}

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    encoded_docs = [
        (row.doc_id, np.array([*tokenizer.encode(row.text).ids, 0], "<u4"))
        for row in mixed_df.collect()
    ]
    assert count_rows(tokens_df.drop("start")) == Counter(
        (doc_id, len(token_ids), zlib.crc32(token_ids))
        for doc_id, token_ids in encoded_docs
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    tokens_df = corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path, []))
    assert (
        tokens_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and tokens_df.isEmpty()
    )
