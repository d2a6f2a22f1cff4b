"""Contract tests for all operators: empty tables, edge-case rows, extra columns and query plans."""

import re
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_CORPUS_IDS
from tests.support import simulate_executor_loss
from velotally.llm import queries
from velotally.llm.queries import REPORTS


@pytest.mark.parametrize("report", REPORTS)
def test_returns_one_row_per_input_row(spark, odd_corpus, empty_corpus, report):
    result_df = report(spark, odd_corpus)
    empty_df = report(spark, empty_corpus)
    simulate_executor_loss(spark)
    assert Counter(row[0] for row in result_df.collect()) == Counter(
        EDGE_CASE_CORPUS_IDS
    )
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [queries.quality_verdicts, queries.url_verdicts])
def test_rule_based_reports_avoid_python_udfs_and_nested_loop_joins(
    spark, small_dir, report
):
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop",
        get_physical_plan(report(spark, small_dir)),
    )


@pytest.mark.parametrize("report", [*REPORTS[:6], queries.document_token_counts])
def test_per_document_reports_do_not_shuffle(spark, small_dir, report):
    plan = get_physical_plan(report(spark, small_dir))
    assert "Exchange" not in plan and "source" not in plan
