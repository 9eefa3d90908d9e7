"""Tests that multi-step jobs clean up intermediate tables they no longer need."""

import pytest
from pyspark.errors import PySparkException

from tallyport.operators.components import connected_components
from tallyport.steps import Steps


def test_advance_deletes_earlier_checkpoints_unless_retained(
    spark, empty_shared_folder
):
    unrelated_dir = empty_shared_folder / "0123456789abcdef"
    unrelated_dir.mkdir()
    steps = Steps()
    first_df = steps.advance(spark.range(3))
    second_df = steps.advance(first_df.selectExpr("id + 10 AS id"), keep=[first_df])
    assert len(list(empty_shared_folder.iterdir())) == 3
    last_df = steps.advance(first_df.union(second_df))
    assert len(list(empty_shared_folder.iterdir())) == 2
    assert unrelated_dir.exists()
    assert sorted(row.id for row in last_df.collect()) == [0, 1, 2, 10, 11, 12]


def test_failed_step_retains_only_previous_checkpoint(spark, empty_shared_folder):
    steps = Steps()
    first_df = steps.advance(spark.range(3))
    with pytest.raises(PySparkException):
        steps.advance(first_df.where("assert_true(id < 2) IS NULL"))
    assert len(list(empty_shared_folder.iterdir())) == 1
    assert first_df.count() == 3


def test_connected_components_cleans_up_intermediate_checkpoints(
    spark, empty_shared_folder
):
    components_df = connected_components(
        spark.range(1, 20).selectExpr("id AS node", "id - 1 AS parent")
    )
    assert sorted(map(tuple, components_df.collect())) == [
        (node, 0) for node in range(1, 20)
    ]
    assert len(list(empty_shared_folder.iterdir())) == 2
