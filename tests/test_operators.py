"""Tests that operators match plain Python implementations, including when groups span many partitions."""

import math
import re
import statistics
from datetime import datetime, timedelta
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from lodgewatch.operators.catalog import describe_columns, with_column_comments
from lodgewatch.operators.cleaning import (
    MissingColumnsError,
    drop_missing,
    keep_integer_keys,
    nan_to_null,
    select_and_rename,
)
from lodgewatch.operators.collect import collect_in_order, collect_pages
from lodgewatch.operators.components import connected_components
from lodgewatch.operators.gaps import sessionize_events, with_gaps
from lodgewatch.operators.running import (
    exact_median,
    running_sum,
    assign_range_slices,
    with_running_aggregates,
)
from lodgewatch.operators.skew import split_by_group_size
from lodgewatch.operators.spreading import propagate_labels
from tests.comparison import assert_same_rows, physical_plan
from tests.tables import DEFAULT_LOCATION, make_df, north_of

START = datetime(2021, 1, 1)


@pytest.fixture(scope="module")
def many_tasks(spark):
    """Return a session with auto-broadcast and partition coalescing disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def group_by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    return {
        key: list(group)
        for key, group in groupby(sorted(rows, key=nulls_first), itemgetter(0))
    }


def generate_skewed_rows(count: int, generate_values) -> list[tuple]:
    """Generate rows with about half on one hot key, then append many duplicates and a single-row key."""
    rng = Random(count)
    rows = [
        (rng.choice(["hot"] * 5 + list("abcde")), *generate_values(rng))
        for _ in range(count)
    ]
    return [*rows, *[("hot", *rows[0][1:])] * (count // 3), ("alone", *rows[0][1:])]


@pytest.fixture(params=["spark", "many_tasks"])
def any_session(request):
    return request.getfixturevalue(request.param)


def test_gaps_match_python_reference(any_session):
    times = [None] * 10 + [
        START + timedelta(hours=6 * step * step) for step in range(80)
    ]
    events = generate_skewed_rows(
        500, lambda rng: (rng.choice(times), str(rng.randrange(1000)))
    )
    expected = []
    for group in group_by_key(events).values():
        previous_times = [None, *(time for _, time, _ in group[:-1])]
        gaps = [
            a and b and float(math.floor((b - a) / timedelta(1) + 0.5))
            for a, (_, b, _) in zip(previous_times, group)
        ]
        non_null_gaps = [gap for gap in gaps if gap is not None]
        mean = (
            float(math.floor(statistics.mean(non_null_gaps) + 0.5))
            if non_null_gaps
            else None
        )
        expected += [
            (*event, previous, gap, mean)
            for event, previous, gap in zip(group, previous_times, gaps)
        ]

    events_df = make_df(any_session, "key string, at timestamp_ntz, id string", events)
    assert_same_rows(with_gaps(events_df, ["key"], "at", "id").collect(), expected)


@pytest.mark.parametrize("hot_time", ["id", "0"])
def test_hot_key_does_not_cause_partition_skew(many_tasks, hot_time):
    events_df = many_tasks.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key",
        f"timestampadd(MINUTE, if(id % 3 = 0, {hot_time}, id), timestamp_ntz'2021-01-01') AS at",
    )
    gaps_df = with_gaps(events_df, ["key"], "at", "key")
    slice_sizes_df = (
        many_tasks.read.parquet(*gaps_df.inputFiles()).groupBy("slice").count()
    )
    assert max(size for _, size in slice_sizes_df.collect()) < 1.5 * 60_000 / 8
    assert re.search(
        r"lag\(at#\d+, -1, null\) windowspecdefinition\(key#\w+, slice#",
        physical_plan(gaps_df),
    )


def test_only_hot_keys_are_sliced_and_gaps_are_unchanged(spark):
    events_df = spark.range(60).selectExpr(
        "if(id < 40, 0, id % 12) AS key",
        "if(id % 7 = 0, NULL, timestampadd(HOUR, id * id % 500, timestamp_ntz'2021-01-01')) AS at",
        "id",
    )
    gaps_df = with_gaps(events_df, ["key"], "at", "id", whole_up_to=10)
    assert_same_rows(
        gaps_df.collect(), with_gaps(events_df, ["key"], "at", "id").collect()
    )
    sliced_df = spark.read.parquet(
        *(path for path in gaps_df.inputFiles() if "/slices-" in path)
    )
    assert sliced_df.select("key").distinct().collect() == [(0,)]


def test_gaps_are_rounded_before_they_are_averaged(any_session):
    events = [("a", START + timedelta(days)) for days in (0, 0.5, 0.9)]
    events_df = make_df(any_session, "key string, at timestamp_ntz", events)
    gaps_df = with_gaps(events_df, ["key"], "at", "key").select(
        "gap_days", "mean_gap_days"
    )
    assert_same_rows(gaps_df.collect(), [(None, 1.0), (1.0, 1.0), (0.0, 1.0)])


def test_sessionization_max_gap_is_inclusive(spark):
    times = [
        START + timedelta(minutes=minute) for minute in (0, 0, 60, 120, 181, 400, 459)
    ]
    sessions_df = sessionize_events(
        make_df(spark, "key int, at timestamp_ntz", [(1, ts) for ts in times]),
        ["key"],
        "at",
        3600,
        2,
    )
    expected = [(times[0], times[3], 4)] * 4 + [(times[5], times[6], 2)] * 2
    assert_same_rows(
        sessions_df.select("run_start", "run_end", "run_events").collect(), expected
    )


@pytest.mark.parametrize("rows_per_task", [100, 10_000])
def test_collected_values_are_complete_and_ordered(many_tasks, rows_per_task):
    rows = generate_skewed_rows(
        600,
        lambda rng: (
            rng.choice([None, *range(40)]),
            rng.choice(["", "B", "a", "ｚ", "🙂"]),
        ),
    )
    df = make_df(many_tasks, "key string, turn int, text string", rows)
    expected = {
        key: [text for *_, text in group] for key, group in group_by_key(rows).items()
    }
    assert (
        dict(
            collect_in_order(
                df, "key", "text", ["turn"], "texts", rows_per_task
            ).collect()
        )
        == expected
    )


def test_pages_concatenate_to_full_array(many_tasks):
    rows = generate_skewed_rows(300, lambda rng: (rng.randrange(50), str(rng.random())))
    pages_df = collect_pages(
        make_df(many_tasks, "key string, turn int, text string", rows),
        "key",
        "text",
        ["turn"],
        "x",
        7,
    )
    expected = [
        (key, start // 7 + 1, [text for *_, text in group[start : start + 7]])
        for key, group in group_by_key(rows).items()
        for start in range(0, len(group), 7)
    ]
    assert_same_rows(pages_df.collect(), expected)


def test_range_slices_split_a_single_group(many_tasks):
    sizes = (
        assign_range_slices(many_tasks.range(8000), [F.lit("hot"), "id"])
        .groupBy("slice")
        .count()
        .collect()
    )
    assert len(sizes) == 8
    assert max(count for _, count in sizes) < 2000


def test_running_totals_carry_over_between_slices(many_tasks):
    rows = [
        (key, index, value)
        for index, (key, value) in enumerate(
            generate_skewed_rows(400, lambda rng: [rng.randrange(9)])
        )
    ]
    df = make_df(many_tasks, "key string, turn int, value bigint", rows)
    expected = [
        (*row, total)
        for group in group_by_key(rows).values()
        for row, total in zip(
            group, accumulate((value for *_, value in group), initial=0)
        )
    ]
    assert_same_rows(
        with_running_aggregates(
            df, ["key"], ["turn"], {"total": running_sum("value")}
        ).collect(),
        expected,
    )


def test_exact_median_matches_python_reference(many_tasks):
    rows = generate_skewed_rows(301, lambda rng: [float(rng.randrange(200))])
    medians_df = exact_median(
        make_df(many_tasks, "key string, value double", [*rows, ("a", None)]),
        ["key"],
        "value",
        "mid",
    )
    expected = {
        key: statistics.median(value for _, value in group)
        for key, group in group_by_key(rows).items()
    }
    assert dict(medians_df.collect()) == expected


def test_split_by_group_size_keeps_groups_intact(spark):
    df = make_df(spark, "key string", [("a",)] * 3 + [("b",)] * 4)
    small_df, large_df = split_by_group_size(df, ["key"], limit=3)
    assert (small_df.collect(), large_df.collect()) == ([("a",)] * 3, [("b",)] * 4)
    assert split_by_group_size(df, ["key"], limit=4).large is None


@pytest.mark.parametrize("last_pass_links", [0, 3200, 100_000])
def test_connected_components_handles_long_chains_and_stars(
    many_tasks, last_pass_links
):
    chain = Random(1).sample(range(3000), 3000)
    star = list(range(5000, 5500))
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (-1, 2**63 - 1),
        (9000, 9000),
    ]
    edges_df = make_df(
        many_tasks, "a bigint, b bigint", [*edges, *((b, a) for a, b in edges[:100])]
    )
    component_rows = (
        connected_components(edges_df, last_pass_links=last_pass_links)
        .select("component", "node")
        .collect()
    )
    members = [
        [node for _, node in group] for group in group_by_key(component_rows).values()
    ]
    assert sorted(members) == [[-1, 2**63 - 1], sorted(chain), star]


def test_labels_propagate_across_spatial_partitions(spark):
    path_points = [north_of(DEFAULT_LOCATION, 150 * step) for step in range(41)]
    sources_df = make_df(
        spark,
        "latitude double, longitude double, label string",
        [(*path_points[0], "b"), (*path_points[-1], "a")],
    )
    isolated_point = north_of(DEFAULT_LOCATION, -201)
    targets_df = make_df(
        spark, "latitude double, longitude double", [*path_points[1:-1], isolated_point]
    )
    expected = [
        (*path_points[step], min(step, 40 - step), "b" if step < 20 else "a")
        for step in range(1, 40)
    ]
    assert_same_rows(
        propagate_labels(sources_df, targets_df, 200, patch_size=12).collect(),
        [*expected, (*isolated_point, None, None)],
    )


def test_projection_renames_columns_and_reports_missing_ones(spark):
    df = make_df(spark, "a int, b int, c int", [(1, 2, 3)])
    assert select_and_rename(df, {"c": "x", "a": "a"}).first().asDict() == {
        "x": 3,
        "a": 1,
    }
    with pytest.raises(MissingColumnsError, match="d, e"):
        select_and_rename(df, {"a": "a", "d": "d", "e": "e"})


def test_filters_drop_missing_values_and_non_integer_keys(spark):
    df = make_df(
        spark,
        "text string",
        [(text,) for text in (None, "None", "none", " 07", "12.5", str(2**62))],
    )
    assert [row.text for row in drop_missing(df, "text", ["None"]).collect()] == [
        "none",
        " 07",
        "12.5",
        str(2**62),
    ]
    assert [row.text for row in keep_integer_keys(df, "text").collect()] == [
        " 07",
        str(2**62),
    ]


def test_nan_becomes_null_in_numeric_columns_only(spark):
    df = make_df(spark, "number double, text string", [(math.nan, "NaN"), (1.5, None)])
    assert nan_to_null(df).collect() == [(None, "NaN"), (1.5, None)]


def test_column_comments(spark):
    df = make_df(spark, "a int, b string", [])
    catalog_df = describe_columns(with_column_comments(df, {"b": "The second."}))
    assert catalog_df.collect() == [
        ("a", 1, "int", None),
        ("b", 2, "string", "The second."),
    ]
    with pytest.raises(MissingColumnsError, match="columns: c"):
        with_column_comments(df, {"c": "Not there."})
