"""Tests for query plan shapes and for large-data and skew code paths, forced on small inputs."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from leaksieve.operators import campaigns, credentials, grid_areas, ordering, skew
from leaksieve.operators.components import connected_components
from leaksieve.operators.copies import with_text
from leaksieve.operators.redaction import mask_samples
from leaksieve.plans.label_quality import call_retry_outcomes
from leaksieve.plans.labelling import LabellingInputs
from leaksieve.sources import tables
from leaksieve.sources.tables import Tables
from tests import made_up
from tests.brute_force import grids, labels, leaks
from tests.brute_force.campaigns import failure_streaks
from tests.brute_force.folder import DataFolder, group_by
from tests.comparing import assert_same_rows


@pytest.fixture
def no_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffled_rows(node):
    """Return the total shuffle records written by all exchanges in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(node.children().apply(n))
        for n in range(node.children().size())
    )


@pytest.mark.parametrize("partitions", [1, 4, 31])
def test_row_numbers_are_contiguous_across_partitions(no_broadcast, partitions):
    no_broadcast.conf.set("spark.sql.shuffle.partitions", partitions)
    rng = random.Random(4)
    rows = [
        (rng.choice([5, 5, rng.randrange(40)]), rng.randrange(9), n)
        for n in range(3000)
    ]
    df = no_broadcast.createDataFrame(rows, "g int, k int, id int")
    expected_global = [(*row, pos) for pos, row in enumerate(sorted(rows), 1)]
    assert ordering.number_rows(df, ["g", "k", "id"]).collect() == expected_global
    groups = group_by(sorted(rows), lambda row: row[0]).values()
    expected_per_group = [
        (*row, pos) for group in groups for pos, row in enumerate(group, 1)
    ]
    assert (
        ordering.number_rows_per_group(df, "g", ["k", "id"]).collect()
        == expected_per_group
    )
    assert ordering.number_rows(df.limit(0), ["id"]).isEmpty()
    assert ordering.number_rows_per_group(df.limit(0), "g", ["id"]).isEmpty()


@pytest.mark.parametrize("keep_empty", [True, False])
@pytest.mark.parametrize("block_width", [1, 7, 1000])
def test_aggregate_between_markers_is_independent_of_block_width(
    spark, block_width, keep_empty
):
    rng = random.Random(5)
    points = [
        (group, pos, rng.random() < group / 10, rng.choice([0, 0, 1, 2]))
        for group in range(11)
        for pos in sorted(rng.sample(range(-60, 60), 50))
    ]
    expected = []
    for group, group_points in group_by(points, lambda point: point[0]).items():
        markers = [pos for _, pos, is_marker, _ in group_points if is_marker]
        for low, high in zip([None, *markers], [*markers, None]):
            segment = range(-60 if low is None else low, 60 if high is None else high)
            positions = [
                pos
                for _, pos, _, weight in group_points
                if pos in segment
                for _ in range(weight)
            ]
            if positions or keep_empty:
                bounds = min(positions, default=None), max(positions, default=None)
                expected.append((group, low, high, len(positions), *bounds))
        if markers and markers[0] == group_points[0][1] and keep_empty:
            expected.remove((group, None, markers[0], 0, None, None))
    df = spark.createDataFrame(
        points, "g int, at bigint, is_marker boolean, weight bigint"
    )
    assert_same_rows(
        ordering.aggregate_between_markers(df, "g", block_width, keep_empty), expected
    )


@pytest.mark.parametrize("keep_empty", [True, False])
def test_aggregate_between_markers_merges_duplicates_in_split_and_unsplit_groups(
    spark, keep_empty
):
    rng = random.Random(6)
    points = [
        (
            rng.choice([None, 0, 1, 2, 3]),
            rng.randrange(-40, 40),
            rng.random() < 0.4,
            rng.choice([0, 0, 1, 2]),
        )
        for _ in range(900)
    ]
    df = spark.createDataFrame(
        points, "g int, at bigint, is_marker boolean, weight bigint"
    )
    merged_df = df.groupBy("g", "at").agg(
        F.bool_or("is_marker").alias("is_marker"), F.sum("weight").alias("weight")
    )
    actual_df = ordering.aggregate_between_markers(
        df, "g", 7, keep_empty, heavier_than=1, is_large=F.col("g") > 1
    )
    assert_same_rows(
        actual_df,
        ordering.aggregate_between_markers(merged_df, "g", 7, keep_empty)
        .where("weight > 1")
        .collect(),
    )


def test_detects_hot_keys_by_row_fraction_or_row_count(spark):
    df = spark.range(20_000).selectExpr("if(id % 5 = 0, -1, id div 20) AS key")
    hot_key_df = df.where(skew.build_hot_key_condition(df, "key", 10**6))
    assert hot_key_df.where("key = -1").count() == 4_000 and hot_key_df.count() < 5_000
    assert df.where(~skew.build_hot_key_condition(df, "key", 15)).isEmpty()
    assert df.where(skew.build_hot_key_condition(df.limit(0), "key", 15)).isEmpty()


def test_failure_streaks_shuffle_events_about_once_and_preaggregate_bursts(
    spark, tmp_path
):
    rng = random.Random(7)

    def make_event(campaign_id, hours):
        timestamp = datetime(1969, 12, 1) + timedelta(hours=rng.randrange(hours))
        return str(timestamp), campaign_id, rng.choice(["failure", "success"])

    sparse_events = [make_event(n % 200, 2_000) for n in range(4_000)]
    hot_key_events = [make_event(-1, 100) for _ in range(600)]
    timestamps = [None, "", "1970-02-30 00:00:00", sparse_events[0][0]]
    dirty_events = list(
        product(timestamps, [None, -1, 0], [None, "Failure", "failure", "success"])
    )
    burst_events = [make_event(-2, 1) for _ in range(3_000)]
    events = [
        *sparse_events,
        *sparse_events[:300],
        *hot_key_events,
        *dirty_events,
        *dirty_events,
        *burst_events,
    ]
    data = DataFolder(
        made_up.write_tables(
            tmp_path, ad_events=events, ad_campaigns=[], ad_customers=[]
        )
    )
    events_df = Tables(spark, data.path).read("ad_events")
    streaks_df = campaigns.failure_streaks(events_df)
    assert_same_rows(streaks_df, failure_streaks(data))
    assert (
        len(sparse_events)
        < count_shuffled_rows(streaks_df._jdf.queryExecution().executedPlan())
        < 1.3 * (len(events) - len(burst_events))
    )
    assert campaigns.failure_streaks(events_df.limit(0)).isEmpty()


@pytest.mark.parametrize("final_share", [0, 0.02, 0.4])
def test_retry_storm_is_split_into_requests_across_partitions(
    no_broadcast, tmp_path, final_share
):
    rng = random.Random(8)
    no_broadcast.conf.set("spark.sql.shuffle.partitions", 23)
    statuses = [
        rng.choice([200, 400] if rng.random() < final_share else [429, None])
        for _ in range(403)
    ]
    calls = [
        made_up.call(n, 1, None, status=status) for n, status in enumerate(statuses)
    ]
    data = DataFolder(made_up.write_tables(tmp_path, model_calls=calls))
    assert_same_rows(
        call_retry_outcomes(no_broadcast, data.path), labels.call_retry_outcomes(data)
    )


def test_number_rows_per_group_does_not_shuffle_after_sort(no_broadcast, plan_of):
    no_broadcast.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    numbered_df = ordering.number_rows_per_group(
        no_broadcast.range(300).selectExpr("id div 70 AS g", "id"), "g", ["id"]
    )
    assert "Exchange" not in plan_of(numbered_df)
    assert numbered_df.where("id % 2 = 0").collect() == [
        (n // 70, n, n % 70 + 1) for n in range(0, 300, 2)
    ]


def test_text_is_joined_only_after_labels_are_resolved(spark, odd, plan_of):
    inputs = LabellingInputs(spark, odd.path)
    results_df = inputs.bare_results(explained=True)
    assert "first(text" not in plan_of(results_df)
    plan = plan_of(with_text(results_df.where("needs_review"), inputs.raw_samples()))
    assert plan.index(") BroadcastHashJoin") < plan.index("partial_first(text")


def test_salted_join_distributes_hot_key_across_partitions(no_broadcast):
    skewed_df = no_broadcast.range(8000).selectExpr(
        "id", "if(id % 100 = 0, nullif(id, 0), 7) AS key"
    )
    lookup_df = no_broadcast.range(1000).selectExpr("id AS key", "-id AS value")
    joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
    joined_rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:3] for row in joined_rows],
        skewed_df.join(lookup_df, "key", "left").collect(),
    )
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 2


@pytest.mark.parametrize("limit, is_broadcast", [(10, True), (9, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    no_broadcast, plan_of, limit, is_broadcast
):
    df = no_broadcast.range(100).selectExpr("id", "id % 20 AS key")
    joined_df = skew.broadcast_or_salted_join(
        df, no_broadcast.range(10).toDF("key"), ["key"], ["id"], limit
    )
    assert ("Broadcast" in plan_of(joined_df)) == is_broadcast
    assert joined_df.count() == 50


@pytest.mark.parametrize("edges_per_task", [0, 40, 10_000])
def test_connected_components_of_chain_star_and_pairs(spark, edges_per_task):
    chain = range(-120, 0)
    star = range(1000, 1200)
    pairs = [(2000, 2001), (2003, 2002)]
    edges = [
        *zip(chain, chain[1:]),
        *((1100, leaf) for leaf in star),
        *pairs,
        *pairs,
        (5, 5),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task
    )
    components = group_by(components_df.collect(), lambda row: row.component).values()
    actual = sorted(sorted(row.node for row in component) for component in components)
    assert actual == [list(chain), list(star), *map(sorted, pairs)]


@pytest.mark.parametrize("tile, edges_per_task", [(32, 150), (64, 10_000)])
def test_grid_components_are_merged_across_tiles(spark, odd, tile, edges_per_task):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    cells_df = Tables(session, odd.path).read("grid_cells")
    assert_same_rows(
        grid_areas.find_mine_clusters(cells_df, tile, edges_per_task),
        grids.grid_mine_clusters(odd),
    )
    assert_same_rows(
        grid_areas.find_open_regions(cells_df, tile, edges_per_task),
        grids.grid_open_regions(odd),
    )


def test_finds_sharing_groups_using_only_graph_contraction(spark, odd):
    exposures_df = credentials.find_exposures(Tables(spark, odd.path).samples())
    assert_same_rows(
        credentials.find_sharing_groups(exposures_df, 0),
        leaks.credential_sharing_groups(odd),
    )


def test_results_survive_loss_of_shuffle_outputs_and_cached_blocks(spark, odd):
    regions_df = grid_areas.find_open_regions(
        Tables(spark, odd.path).read("grid_cells"), tile=32
    )
    requests_df = call_retry_outcomes(spark, odd.path)
    expected = [sorted(df.collect()) for df in (regions_df, requests_df)]
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert [sorted(df.collect()) for df in (regions_df, requests_df)] == expected


def test_masking_runs_in_scan_stage_and_is_not_duplicated_in_filters(
    spark, odd, plan_of
):
    masked_df = mask_samples(Tables(spark, odd.path).read("text_samples"))
    plan = plan_of(masked_df.where("total > 0").select("sample_id", "found"))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("contrasena") == 1
    assert "ReadSchema: struct<sample_id:bigint,text:string>" in plan


def test_labelling_large_tables_uses_one_shuffle_without_text_columns(
    spark, odd, plan_of, monkeypatch
):
    monkeypatch.setattr(tables, "_FEW_ROW_GROUPS", 0)
    plan = plan_of(
        LabellingInputs(spark, odd.path).masked_results().select("outcome", "found")
    )
    (exchange,) = (node for node in plan.split("\n\n")[1:] if ") Exchange" in node)
    assert "text#" not in exchange and "redacted#" not in exchange


def test_failure_filter_is_pushed_down_to_scan(spark, odd, plan_of):
    source_tables = Tables(spark, odd.path)
    plan = plan_of(
        campaigns.count_failures_by_customer(
            source_tables.read("ad_events"), source_tables.read("ad_campaigns")
        )
    )
    assert "EqualTo(status,failure)" in plan
    assert "ReadSchema: struct<campaign_id:bigint,status:string>" in plan


def test_repartitioning_bounds_rows_per_task(spark, tmp_path):
    spark.range(3_000, numPartitions=5).write.parquet(str(tmp_path / "rows"))
    repartitioned_df = tables.spread(
        spark.read.parquet(str(tmp_path / "rows")), rows_per_task=100
    )
    rows = repartitioned_df.select("id", F.spark_partition_id().alias("task")).collect()
    assert sorted(row.id for row in rows) == list(range(3_000))
    assert max(Counter(row.task for row in rows).values()) <= 105
