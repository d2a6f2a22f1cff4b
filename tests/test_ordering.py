import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    simulate_executor_loss,
    force_multi_partition_shuffles,
    collect_sorted_tuples,
)
from velotally.operators import ordering


@pytest.fixture
def skewed(spark):
    """Return skewed data: half of the rows have a null group key and a third share one value."""
    return spark.range(0, 3000, 1, 4).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, id % 7) AS team",
        "double(if(id % 3 = 0, 5, hash(id) % 200)) AS value",
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_row_position_matches_window_row_number(spark, skewed, within):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy(*within)
    expected_df = skewed.select(
        "*",
        (F.row_number().over(window.orderBy(*order_by)) - 1)
        .cast("long")
        .alias("position"),
        F.count("*").over(window).alias("group_size"),
    )
    with force_multi_partition_shuffles(spark):
        numbered_df = ordering.with_row_position(skewed, order_by, within)
        assert len(numbered_df.inputFiles()) == 7
        simulate_executor_loss(spark)
        assert_same_rows(numbered_df, expected_df)


def test_quantiles_are_exact(spark, skewed):
    probabilities = [0, 0.05, 0.5, 0.777, 1]
    position_fns = {
        f"q{i}": lambda n, p=p: (n - 1) * p for i, p in enumerate(probabilities)
    }
    with force_multi_partition_shuffles(spark):
        positions_df = ordering.compute_value_positions(skewed, "value", ["team"])
        actual = ordering.interpolate_quantiles(
            positions_df, "value", ["team"], position_fns
        ).collect()
    rows = skewed.collect()
    assert len(actual) == 8
    for team, n_distinct, *quantiles in actual:
        values = [row.value for row in rows if row.team == team]
        assert n_distinct == len(set(values))
        assert quantiles == pytest.approx(np.quantile(values, probabilities))


@pytest.mark.parametrize("size", [1, 300, 2999, 3000, 5000])
def test_sample_has_exact_size_and_is_independent_of_partitioning(skewed, size):
    sample = collect_sorted_tuples(ordering.sample_exact(skewed, ["id"], size, seed=42))
    assert len(set(sample)) == min(size, 3000) and set(sample) <= set(
        collect_sorted_tuples(skewed)
    )
    assert sample == collect_sorted_tuples(
        ordering.sample_exact(skewed.repartition(3), ["id"], size, seed=42)
    )


def test_sample_is_uniform_and_varies_by_seed(spark):
    df = spark.range(100_000)
    samples = (ordering.sample_exact(df, ["id"], 5000, seed) for seed in (1, 2))
    first_ids, second_ids = ({row.id for row in sample.collect()} for sample in samples)
    decile_fractions = np.bincount([row_id // 10_000 for row_id in first_ids]) / 5000
    assert np.abs(decile_fractions - 0.1).max() < 5 * np.sqrt(0.1 * 0.9 / 5000)
    assert len(first_ids & second_ids) < 400
