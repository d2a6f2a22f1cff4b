import pytest

from tests.support import simulate_executor_loss, collect_sorted_tuples
from velotally import storage
from velotally.llm import queries


@pytest.mark.parametrize(
    "report",
    [
        queries.near_duplicate_components,
        queries.repeated_passage_removal,
        queries.stored_token_checksums,
        queries.predicted_languages,
    ],
)
def test_result_is_unchanged_by_executor_loss_after_each_step(
    spark, small_dir, monkeypatch, report
):
    expected = collect_sorted_tuples(report(spark, small_dir))
    materialize = storage.materialize
    step_dfs = []

    def materialize_with_executor_loss(*args):
        step_dfs.append(materialize(*args))
        simulate_executor_loss(spark)
        return step_dfs[-1]

    monkeypatch.setattr(storage, "materialize", materialize_with_executor_loss)
    result_df = report(spark, small_dir)
    simulate_executor_loss(spark)
    assert step_dfs and collect_sorted_tuples(result_df) == expected
