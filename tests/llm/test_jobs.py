"""Tests for stage orchestration and the two CLI entry points."""

import logging

import pytest

import corpus_pipeline
from tests.support import simulate_executor_loss, collect_sorted_tuples
from velotally import storage
from velotally.llm import queries
from velotally.llm.__main__ import main
from velotally.llm.stages import run_stages


def test_intermediate_result_is_deleted_after_next_stage_materializes(
    spark, small_dir, caplog
):
    input_files, exists_by_stage = [], []

    def halve(spark, docs, data_dir):
        input_files.append(docs.inputFiles()[0])
        exists_by_stage.append([storage.exists(spark, path) for path in input_files])
        return storage.materialize(docs.where(docs.doc_id < docs.count() / 2))

    with caplog.at_level(logging.INFO, "velotally"):
        result_df = run_stages(spark, [("halve", halve)] * 3, small_dir)
    simulate_executor_loss(spark)
    assert collect_sorted_tuples(result_df, "doc_id") == [
        (doc_id,) for doc_id in range(25)
    ]
    assert exists_by_stage == [[True], [True, True], [True, False, True]]
    assert [storage.exists(spark, path) for path in input_files] == [True, False, False]
    assert caplog.messages == [f"halve kept {n} documents" for n in (100, 50, 25)]


def test_pipeline_cli_writes_output_and_refuses_to_overwrite(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    output_path = str(tmp_path / "kept")
    corpus_pipeline.main([small_dir, output_path])
    with pytest.raises(FileExistsError):
        corpus_pipeline.main([small_dir, output_path])
    expected_df = queries.quality_verdicts(spark, small_dir).where("kept")
    assert collect_sorted_tuples(
        spark.read.parquet(output_path), "doc_id"
    ) == collect_sorted_tuples(expected_df, "doc_id")
