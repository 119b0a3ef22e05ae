import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from caselake.llm import jobs
from caselake.llm.__main__ import main
from caselake.llm.corpus import repartition_small_input
from caselake.sources.tables import read_table
from caselake.storage.scratch import materialize
from tests.compare import assert_rows
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_documents,
    generate_text,
    tokenizer_file,
)

TABLES = ("documents", "labels", "benchmark", "embeddings", "pages")
DEFINED = (
    jobs.nearest_vectors,
    jobs.url_verdicts,
    jobs.frequent_line_report,
    jobs.contamination_report,
    jobs.repeated_passage_report,
)


def copy_tables_with_changes(source: str, target: Path, **transforms) -> str:
    """Copy the corpus tables, applying an optional transform, keyed by table name, to each table's list of rows."""
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = transforms.get(name, list)(table.to_pylist())
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return str(target)


@pytest.mark.parametrize("job", [*jobs.JOBS, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, small_tables, tmp_path, job):
    assert (
        job(
            spark,
            copy_tables_with_changes(
                small_tables, tmp_path, **dict.fromkeys(TABLES, lambda _: [])
            ),
        ).collect()
        == []
    )


def test_repartitions_only_inputs_with_too_few_files(spark, small_tables):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        jobs.read_documents(spark, small_tables).rdd.getNumPartitions() == parallelism
    )
    multi_file_df = materialize(
        spark.range(0, 10 * parallelism, 1, parallelism).toDF("doc_id")
    )
    assert repartition_small_input(multi_file_df) is multi_file_df


def test_job_runs_from_cli(spark, small_tables, tmp_path):
    main(
        [
            "contamination_report",
            f"--tables={small_tables}",
            f"--output={tmp_path}/report",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/report").count()
        == read_table(spark, small_tables, "documents").count()
    )


def test_token_store_report_has_expected_offsets_and_checksums(spark, small_tables):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(jobs.STORE_TOKENIZER))
    expected = []
    offset = 0
    for row in read_table(spark, small_tables, "documents").orderBy("doc_id").collect():
        token_ids = np.array(
            [*reference_tokenizer.encode(row.text, add_special_tokens=False).ids, 2],
            "<u4",
        )
        expected.append((row.doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_rows(jobs.token_store_report(spark, small_tables), expected)


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.document_languages])
def test_held_out_labels_and_source_column_do_not_leak_into_model(
    spark, small_tables, tmp_path, job
):
    def make_corrupting_transform(num_folds, held_out_fold, **overrides):
        return lambda rows: [
            row
            | {"source": "elsewhere"}
            | (
                overrides
                if zlib.crc32(str(row["doc_id"]).encode()) % num_folds == held_out_fold
                else {}
            )
            for row in rows
        ]

    transforms = {
        "labels": make_corrupting_transform(5, 0, quality=0),
        "documents": make_corrupting_transform(4, 2, lang="xx"),
    }
    corrupted_tables = copy_tables_with_changes(small_tables, tmp_path, **transforms)
    assert_rows(job(spark, corrupted_tables), job(spark, small_tables).collect())


def test_every_stage_takes_effect(spark, medium_tables):
    docs_df = read_table(spark, medium_tables, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(
            stage(spark, stage_outputs[-1] if stage_outputs else docs_df, medium_tables)
        )
        assert result_df.dtypes == docs_df.dtypes
        stage_outputs.append(result_df)
    filtered_df, trimmed_df, deduped_df, decontaminated_df = stage_outputs
    accepted_df = jobs.quality_scores(spark, medium_tables).filter("predicted = 1")
    assert_rows(filtered_df.select("doc_id"), accepted_df.select("doc_id").collect())
    assert (
        trimmed_df.filter("n_chars != length(text)").isEmpty()
        and not trimmed_df.exceptAll(filtered_df).isEmpty()
    )
    assert (
        docs_df.count()
        > filtered_df.count()
        == trimmed_df.count()
        > deduped_df.count()
        > decontaminated_df.count()
        > 0.7 * docs_df.count()
    )
    assert deduped_df.select("text").distinct().count() == deduped_df.count()
    assert_rows(
        corpus_pipeline.run(spark, medium_tables).select("doc_id").distinct(),
        decontaminated_df.select("doc_id").collect(),
    )


def test_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, small_tables, tmp_path
):
    # The benchmark item and the footer are synthetic.
    benchmark_text = generate_text(77, 12)
    tables_dir = copy_tables_with_changes(
        small_tables,
        tmp_path,
        labels=lambda _: [],
        benchmark=lambda _: [{"text": benchmark_text}],
    )
    rows_with_footer = [
        (doc_id, f"{generate_text(doc_id, 30)}\nAll rights reserved")
        for doc_id in range(10, 20)
    ]
    docs_df = input_df = make_corpus(
        spark,
        [
            *make_edge_case_documents(),
            *rows_with_footer,
            (30, f"{generate_text(30, 50)} {benchmark_text}"),
        ],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, tables_dir))
        assert docs_df.dtypes == input_df.dtypes
    expected_ids = [
        -(2**63),
        *range(10, 20),
        900,
        903,
        904,
        905,
        906,
        907,
        908,
        910,
        912,
    ]
    assert_rows(
        docs_df.select("doc_id", "n_lines"),
        [(doc_id, "mine") for doc_id in expected_ids],
    )
    assert docs_df.filter("text LIKE '%reserved'").isEmpty()
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, tables_dir)
    assert_rows(
        packed_df.filter("start = 0").select("doc_id"),
        [[doc_id] for doc_id in expected_ids],
    )
