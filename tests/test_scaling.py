"""Tests for query plan properties and settings that only matter at scale."""

import pytest
from pyspark.sql.functions import count

from tallyport import queries, runtime
from tallyport.operators.skew import with_group_aggregates
from tests.support import assert_rows, physical_plan

JOBS = queries.discover_jobs()


@pytest.fixture
def plan_of(spark, sample_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return lambda name: physical_plan(JOBS[name](session, sample_tables))


@pytest.mark.parametrize(
    "name, n_shuffles",
    [
        ("match_url_rules", 0),
        ("conform_projection", 1),
        ("checkout_conversion", 1),
        ("checkout_near_misses", 1),
        ("approx_duplicate_screen", 1),
        ("domain_variation", 2),
        ("visitor_baseline_model", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan_of, name, n_shuffles
):
    plan = plan_of(name)
    assert plan.count("Exchange") == n_shuffles
    assert not any(
        node in plan for node in ("Python", "Pandas", "Cartesian", "NestedLoop")
    )


def test_variation_check_pushes_down_date_filter_and_prunes_columns(plan_of):
    plan = plan_of("qa_daily_variation")
    assert "GreaterThan(udate,2014-12-28)" in plan
    assert "ReadSchema: struct<udate:date,uniquevisitors:int>" in plan


@pytest.mark.parametrize(
    "name", ["loan_applications_aggregated", "backfill_quality_checks"]
)
def test_partial_deduplication_runs_before_shuffle(plan_of, name):
    limits = [line for line in plan_of(name).splitlines() if "WindowGroupLimit" in line]
    assert any(line.endswith("Partial") for line in limits)


def test_skewed_group_is_split_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(50_000, numPartitions=8).selectExpr(
        "if(id % 50 = 0, id, 0) AS key", "id"
    )
    counted_df = with_group_aggregates(df, ["key"], count("*").alias("n_rows"))
    # Carry id through the join; otherwise the skewed key's rows compress to almost nothing.
    grouped_df = counted_df.groupBy("key", "n_rows").max("id")
    single_row_groups = [(key, 1, key) for key in range(50, 50_000, 50)]
    assert_rows(grouped_df, [(0, 49_001, 49_999), *single_row_groups])
    assert "skew=true" in physical_plan(grouped_df)


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert runtime.scratch_folder(spark).startswith(
        spark.conf.get(runtime.CHECKPOINT_SETTING)
    )


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 numbers"):
        runtime.collect_bounded(spark.range(4), "numbers", limit=3)
