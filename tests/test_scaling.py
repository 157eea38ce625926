"""Tests for correctness and skew handling in joins, rankings and connected components."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from linetally.scaling import joins
from linetally.scaling.components import connected_components
from linetally.scaling.concurrency import run_concurrently
from linetally.scaling.joins import lookup_join
from linetally.scaling.ordering import (
    top_n_per_group,
    with_preceding_max,
    with_row_numbers,
    with_running_total,
)
from linetally.settings import default_settings
from linetally.sources.inbox import inbox_lines
from linetally.sources.tables import SCHEMAS
from tests.support.frames import (
    collect_as_dict,
    create_df,
    sorted_rows,
    get_plan_with_stats,
)
from tests.support.tables import START


@pytest.fixture(autouse=True)
def like_a_large_job(spark):
    """Disable partition coalescing and automatic broadcasts, which can hide bad plans on small data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings):
        yield


def create_skewed_df(spark, num_rows):
    """Create a DataFrame in which half of the rows have key 0."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id % 501) AS key", "id"
    )


def max_partition_fraction(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts().max() / len(partition_ids)


@pytest.mark.parametrize("how", ["left", "inner", "anti"])
@pytest.mark.parametrize("limit", [0, 300, 10**6])
def test_lookup_join_matches_plain_join(spark, tiny_broadcasts, how, limit):
    spark.conf.set(joins.BROADCAST_SETTING, limit)
    df = create_skewed_df(spark, 2000)
    lookup_df = spark.range(0, 900, 3).selectExpr(
        "id AS key", "nullif(id % 7, 0) AS value"
    )
    expected = sorted_rows(df.join(lookup_df, "key", how))
    assert sorted_rows(lookup_join(df, lookup_df, ["key"], how)) == expected


@pytest.mark.parametrize(
    "first_key", [0, 1], ids=["hot key listed", "hot key unlisted"]
)
def test_lookup_join_with_large_table_avoids_hot_key_skew(
    spark, tiny_broadcasts, first_key
):
    lookup_df = spark.range(first_key, 501).selectExpr("id AS key", "-id AS value")
    assert (
        max_partition_fraction(
            lookup_join(create_skewed_df(spark, 20_000), lookup_df, ["key"])
        )
        < 0.15
    )


@pytest.mark.parametrize(
    "limit", [0, 2000, 40_000], ids=["none sent", "some sent", "all sent"]
)
def test_join_totals_with_skewed_counts_matches_plain_join(spark, limit):
    df = create_skewed_df(spark, 2000)
    totals_df = df.groupBy("key").count()
    with default_settings(spark, {joins.BROADCAST_SETTING: str(limit)}):
        joined_df = joins.join_totals(df, totals_df, ["key"], "count", steep=True)
    assert sorted_rows(joined_df) == sorted_rows(df.join(totals_df, "key"))


def test_broadcast_respects_limit_when_key_counts_tie(spark):
    df = create_skewed_df(spark, 2004)
    with default_settings(spark, {joins.BROADCAST_SETTING: "2000"}):
        joined_df = joins.join_totals(
            df, df.groupBy("key").count(), ["key"], "count", steep=True
        )
    assert len(joined_df.collect()) == 2004
    assert set(
        re.findall(
            r"BroadcastQueryStage.*rowCount=(.+)\)", get_plan_with_stats(joined_df)
        )
    ) == {"1"}


@pytest.mark.parametrize("size", [2, 1100])
def test_top_n_per_group_returns_ranked_rows(spark, size):
    df = spark.range(0, 5000, 1, 8).selectExpr("nullif(id % 2, 1) AS key", "id")
    expected = [
        (key, max_id - 2 * index, index + 1)
        for key, max_id in [(None, 4999), (0, 4998)]
        for index in reversed(range(size))
    ]
    assert sorted_rows(top_n_per_group(df, size, [F.desc("id")], ["key"])) == expected


def test_row_numbers_are_consecutive_across_uneven_partitions(spark):
    df = spark.range(0, 1000, 1, 10).where("id < 150 OR id % 7 = 0 AND id > 400")
    row_numbers = [number for _, number in sorted_rows(with_row_numbers(df, "number"))]
    assert row_numbers == list(range(1, df.count() + 1))


def test_running_totals_continue_across_range_partitions(spark):
    totals_df = with_running_total(spark.range(1000), [F.desc("id")], "id")
    ids = range(999, -1, -1)
    expected = zip(
        ids, itertools.count(1), itertools.accumulate(ids), itertools.repeat(sum(ids))
    )
    assert sorted_rows(totals_df) == sorted(expected)
    assert max_partition_fraction(totals_df) < 0.2


@pytest.mark.parametrize("block_bits", [(), (3,), (2, 3)])
def test_preceding_max_propagates_across_blocks(spark, block_bits):
    rng = random.Random(2)
    rows = [
        (group, position, rng.choice([None, None, position + rng.randint(-90, 90)]))
        for group in (None, "a")
        for position in sorted(rng.sample(range(-200, 400), 120))
    ]

    def get_preceding_max(group, position):
        preceding_values = [
            v for g, p, v in rows if g == group and p < position and v is not None
        ]
        return max(preceding_values, default=None)

    df = create_df(spark, rows, "key string, position bigint, value int")
    result_df = with_preceding_max(df, ["key"], "position", "value", "best", block_bits)
    expected = [(*row, get_preceding_max(*row[:2])) for row in rows]
    assert sorted_rows(result_df.select(*df.columns, "best")) == expected


def test_preceding_max_distributes_large_group_across_partitions(spark):
    df = spark.range(300_000).selectExpr("0 AS key", "id", "id % 1000 AS value")
    assert (
        max_partition_fraction(with_preceding_max(df, ["key"], "id", "value", "best"))
        < 0.25
    )


def test_inbox_lines_distributes_large_file_across_partitions(spark):
    files = [
        (1, "d", "huge", START, f"{'tide ' * 20}\r\n" * 20_000),
        (2, "d", "small", START, "a"),
    ]
    lines_df = inbox_lines(create_df(spark, files, SCHEMAS["inbox_files"]))
    assert collect_as_dict(lines_df.groupBy("line").count()) == {
        "tide " * 20: 20_000,
        "a": 1,
    }
    assert max_partition_fraction(lines_df) < 0.15


@pytest.mark.parametrize("tasks", [1, 8])
def test_connected_components_handles_chain_star_and_self_loop(spark, tasks):
    chain = random.Random(3).sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(chain),
        *((900, leaf) for leaf in range(500, 600)),
        (7, 7),
        (2, 1),
    ]
    edges_df = create_df(
        spark, edges + edges[:5], "node bigint, other bigint"
    ).repartition(tasks)
    expected = dict.fromkeys(chain, 100) | dict.fromkeys([900, *range(500, 600)], 500)
    assert collect_as_dict(connected_components(edges_df)) == expected | {1: 1, 2: 1}


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
