import pytest

from tests.support import assert_same_rows, run_sql
from velotally.cli import main
from velotally.queries.exploration import YEARLY_TOTALS_SQL


def test_pipeline_runs_end_to_end(small_dir, tables):
    output_dir = tables.folder
    grids = '{"ridge": {"alpha": [1, 10]}}'
    main(
        [
            "prepare",
            small_dir,
            output_dir,
            "--outliers",
            "flag",
            "--first-day",
            "2020-01-01",
        ]
    )
    main(
        [
            "train",
            tables.path("daily"),
            output_dir,
            "--grids",
            grids,
            "--explained-rows",
            "9",
        ]
    )
    main(["dashboard", small_dir, output_dir, output_dir])
    main(["predict", output_dir, f"{small_dir}/score_requests.parquet", output_dir])
    assert "is_outlier" in tables.read("hourly").columns
    assert tables.read("daily").where("year < 2020").isEmpty()
    assert tables.read("top_features").count() == 14
    assert 0 < tables.read("weather_curves").count() <= 4 * 9
    assert tables.read("predictions").where("status = 'scored'").count() > 0


def test_query_command_prints_and_saves_result(small_dir, tables, capsys):
    main(["query", small_dir, "exploration.yearly_totals", "--save", tables.folder])
    assert "total_label" in capsys.readouterr().out
    assert_same_rows(
        tables.read("yearly_totals"), run_sql(YEARLY_TOTALS_SQL, small_dir)
    )


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["query", "in", "exploration.nothing"], "there is no query"),
        (["train", "in", "out", "--grids", '{"lasso": {}}'], "ridge, random_forest"),
        (["train", "in", "out", "--grids", '{"ridge": {"beta": [1]}}'], "beta"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err
