"""The insults and the password in these tests are synthetic."""

import hashlib

import pytest

import corpus_pipeline
from lintel.sources.commits import load_table, save_table
from lintel.sources.tables import read_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_row_counts,
)


def test_each_stage_affects_only_its_target_rows(spark, tables, tmp_path):
    benchmark_text = read_table(spark, tables, "benchmark").first().text
    target_rows_by_stage = {
        "toxicity": [(20, f"{generate_text(3_000, 1)} worthless scum, you clown")],
        "near_duplicates": [
            (22, generate_text(3_000, 2).replace(" k", "\nK")),
            *EDGE_CASE_ROWS[1:3],
            EDGE_CASE_ROWS[5],
        ],
        "decontamination": [(23, f"{generate_text(50, 3)} {benchmark_text}")],
        "secrets": [(24, "The password=open-sesame-now works")],
    }
    rows = [
        *EDGE_CASE_ROWS,
        (21, generate_text(3_000, 2)),
        *(target_rows[0] for target_rows in target_rows_by_stage.values()),
    ]
    docs_df = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = save_table(stage(spark, docs_df, tables), str(tmp_path / name))
        assert output_df.dtypes == docs_df.dtypes
        assert collect_row_counts(docs_df, "*") - collect_row_counts(
            output_df, "*"
        ) == collect_row_counts(documents(spark, target_rows_by_stage[name]), "*")
        docs_df = output_df
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, tables)
    digest_counts = collect_row_counts(tokens_df, "doc_id", "decoded_sha256")
    assert (
        digest_counts[24, hashlib.sha256(b"The password=[SECRET] works").hexdigest()]
        == 1
    )
    assert digest_counts.total() == docs_df.count()


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, small_tables, stage):
    assert stage(spark, documents(spark, []), small_tables).count() == 0


def test_run_saves_every_stage(spark, small_tables, tmp_path):
    tokens_df = corpus_pipeline.run(spark, small_tables, str(tmp_path))
    row_counts = [
        load_table(spark, str(tmp_path / name)).count()
        for name, _ in corpus_pipeline.STAGES
    ]
    assert (
        read_table(spark, small_tables, "documents").count()
        > row_counts[0]
        > row_counts[1]
        > row_counts[2]
        == tokens_df.count()
    )
