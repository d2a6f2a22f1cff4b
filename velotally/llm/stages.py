"""Run a corpus pipeline in which each stage reads the previous stage's Parquet output."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from velotally import storage
from velotally.llm.steps import releasing_shuffles
from velotally.sources.tables import Tables

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def _run_and_write_stage(
    stage: Stage, docs: DataFrame, data_dir: str, path: str
) -> DataFrame:
    (name, transform), spark = stage, docs.sparkSession
    with releasing_shuffles(spark), storage.scratch_scope(spark):
        output_docs = storage.materialize(transform(spark, docs, data_dir), path)
    if log.isEnabledFor(logging.INFO):
        log.info("%s kept %d documents", name, output_docs.count())
    return output_docs


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    output_path: str | None = None,
) -> DataFrame:
    """Apply the stages to the ``documents`` table and write the final result to ``output_path``.

    The path must not exist and defaults to a scratch location. Each intermediate result is deleted
    once the next is written, so at most two versions of the corpus are stored at any time.
    """
    if output_path and storage.exists(spark, output_path):
        raise FileExistsError(output_path)
    docs = Tables(spark, data_dir).read("documents")
    *intermediate_stages, final_stage = stages
    with ExitStack() as stack:
        for stage in intermediate_stages:
            with stack.pop_all():
                scratch_dir = stack.enter_context(
                    storage.scratch_folder(spark, "stage")
                )
                docs = _run_and_write_stage(
                    stage, docs, data_dir, f"{scratch_dir}/kept"
                )
        return _run_and_write_stage(
            final_stage,
            docs,
            data_dir,
            output_path or storage.new_scratch_path(spark, "corpus"),
        )
