"""Tests that physical plans scale to large tables and that scratch tables stay in the shared directory."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from lodgewatch import jobs
from lodgewatch.operators.combine import join_lookup
from lodgewatch.scratch import materialize, shared_root, temp_table_scope, store
from tests.comparison import physical_plan, runs


@pytest.mark.parametrize("job", jobs.__all__)
@pytest.mark.parametrize("data", ["awkward"])
def test_plans_avoid_cartesian_joins_nested_loops_and_row_udfs(result):
    assert result.executed_plans
    for plan in [result.plan, *result.executed_plans]:
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@runs("silver_crimes", "awkward")
def test_crimes_are_joined_to_addresses_once(result):
    assert (
        sum(
            len(re.findall(r"FileScan parquet \[dr_no", plan))
            for plan in result.executed_plans
        )
        == 1
    )


@runs("stream_zip_mtbc", "awkward")
def test_stream_reads_address_register_only_before_first_batch(result):
    first_batch_index = next(
        index for index, plan in enumerate(result.executed_plans) if "id_crime" in plan
    )
    assert not any(
        "formatted_address" in plan
        for plan in result.executed_plans[first_batch_index:]
    )


@pytest.mark.parametrize(
    ("comments", "join"), [(1, "BroadcastHashJoin"), (3000, "SortMergeJoin")]
)
def test_broadcast_depends_on_uncompressed_size_not_file_size(spark, comments, join):
    listings_df = spark.range(5).selectExpr("string(id) AS id")
    comments_df = listings_df.selectExpr(
        "id", f"array_repeat(repeat('Great stay. ', 100), {comments}) AS all_comments"
    )
    joined_df = join_lookup(listings_df, comments_df, ["id"], "left").selectExpr(
        "size(all_comments)"
    )
    assert joined_df.collect() == [(comments,)] * 5
    assert set(re.findall(r"\w+Join", physical_plan(joined_df))) == {join}


@runs("crime_timestamps", "sample")
def test_scan_prunes_unused_columns(result):
    assert (
        "ReadSchema: struct<dr_no:string,date_occ:string,time_occ:string>"
        in result.plan
    )


@runs("typed_comments", "sample")
def test_duplicates_are_dropped_before_shuffle(result):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", result.plan
    )


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined_df = join_lookup(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in physical_plan(joined_df)


def test_temp_table_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3), "lasting")
    with temp_table_scope(spark):
        path = store(spark.range(3), "passing")
        assert path.startswith(shared_root(spark))
        assert Path(path.removeprefix("file:")).exists()
    assert not Path(path.removeprefix("file:")).exists()
    assert unscoped_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=cluster_context, conf={}))
