"""Tests for query plan properties that matter at scale and code paths used only for large inputs."""

import random
import re
import uuid
from contextlib import contextmanager
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyhall.core import joins, storage
from tallyhall.core.grouping import with_group_aggregates, with_running_max
from tallyhall.core.tables import KeyedLayout, KeyedTable
from tallyhall.functions.times import parse_instant
from tallyhall.operators import counts, integrity, updates, validation
from tallyhall.operators.components import connected_components
from tallyhall.plans import sql
from tallyhall.plans.catalog import discover_plans
from tallyhall.schemas import LONG, VALID_TOPIC, VOTE, struct
from tallyhall.sources.dataset import Dataset
from tests.builders import make_df
from tests.comparing import assert_matches_sql, assert_rows_equal, open_in_duckdb


@contextmanager
def shuffle_reads(spark):
    """Yield a list that is filled on exit with the shuffle read record count of each task run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    records_read = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield records_read
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job_id in tracker.getJobIdsForGroup(job_group):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            tasks = sc._jsc.sc().statusStore().taskList(stage_id, 0, 1000)
            for index in range(tasks.size()):
                records_read.append(
                    tasks.apply(index)
                    .taskMetrics()
                    .get()
                    .shuffleReadMetrics()
                    .recordsRead()
                )


def get_shuffled_columns(plan):
    return " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan))


def test_routing_parses_payload_once_and_does_not_shuffle_it(
    spark, large_dataset, explain
):
    dataset = Dataset(spark, large_dataset)
    valid_df = validation.parse_raw_messages(
        dataset["vote_log"], dataset["candidates"], VALID_TOPIC, VOTE.names
    )
    assert (
        explain(valid_df.filter("city_code != '' AND channel = 'booth'")).count(
            "parseJson("
        )
        == 1
    )
    routed_df = validation.route_messages(dataset["vote_log"], dataset["candidates"])
    assert "candidate_id" in get_shuffled_columns(explain(routed_df))
    assert "msg_value" not in get_shuffled_columns(explain(routed_df))


def test_updates_are_parsed_once(spark, small_dataset, explain):
    plan = explain(
        updates.filter_valid_updates(
            updates.decode_updates(Dataset(spark, small_dataset)["count_updates"])
        )
    )
    assert plan.count("parseJson(") == 1 and "from_json" not in plan


def test_all_changelogs_share_one_scan(spark, small_dataset, explain):
    dataset = Dataset(spark, small_dataset)
    classified_df = validation.classify_votes(dataset["votes"], dataset["candidates"])
    assert (
        explain(
            counts.build_changelog_messages(classified_df, parse_instant("event_time"))
        ).count("/votes.parquet")
        == 1
    )


def test_large_tables_are_not_broadcast_regardless_of_compression(spark, folder):
    compressible_df = spark.range(5_000_000).selectExpr(
        "string(id div 5000) AS city_code", "id % 5 AS votes"
    )
    compressible_df = storage.materialize(compressible_df, f"{folder}/dense")
    assert storage.estimate_size_bytes(
        compressible_df
    ) < joins.BROADCAST_LIMIT_BYTES / 10 and not joins.is_small(compressible_df)
    assert joins.is_small(compressible_df.filter("city_code = '7'"))
    assert not joins.is_small(
        spark.range(100).select(F.array(F.repeat(F.lit("x"), 1_000_000)).alias("notes"))
    )


def test_filter_possible_matches_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key < 50000")
    filtered_df = joins.filter_possible_matches(df, keys_df)
    assert keys_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() < 51_000


def test_salted_lookup_join_spreads_hot_key_across_partitions(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(4000).selectExpr("id", "IF(id < 3990, 0, id) AS key")
    joined_df = joins.join_lookup(
        skewed_df,
        spark.range(3995).selectExpr("id AS key", "true AS listed"),
        "key",
        ["id"],
        "left",
    )
    assert_rows_equal(joined_df.groupBy("listed").count(), [(True, 3995), (None, 5)])
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2000
    )


@pytest.mark.parametrize(
    "hot", [("vote_id",), ("voter_hash",), ("vote_id", "voter_hash")]
)
@pytest.mark.parametrize("audit", [integrity.duplicate_ids, integrity.surplus_votes])
def test_audit_does_not_shuffle_hot_key_to_single_task(
    spark, folder, configure, audit, hot
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")
    unique_col = F.col("id").cast("string")
    skewed_col = F.when(F.col("id") % 3 == 0, "hot").otherwise(unique_col)
    columns = {name: skewed_col if name in hot else unique_col for name in VOTE.names}
    valid_df = storage.materialize(
        spark.range(9000).withColumns(columns).drop("id"), f"{folder}/valid"
    )
    with shuffle_reads(spark) as records_read:
        audit(valid_df).collect()
    assert 0 < max(records_read) < 1500


def test_connected_components_does_not_shuffle_hub_edges_to_single_task(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")
    edges_df = spark.range(9000).selectExpr("id", "4500L AS hub")
    with shuffle_reads(spark) as records_read:
        components_df = connected_components(edges_df)
    assert_rows_equal(components_df.groupBy("component").count(), [(0, 9000)])
    assert 0 < max(records_read) < 3000


def test_parquet_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dataset, explain
):
    plan = explain(discover_plans()["turnout_by_department"](spark, small_dataset))
    assert "EqualTo(signature_ok,true)" in plan
    assert (
        "struct<vote_id:string,city_code:string,candidate_id:string,signature_ok:boolean>"
        in plan
    )


def test_lookup_uses_predicate_pushdown_and_top_n(spark, small_dataset, explain):
    plan = explain(discover_plans()["city_history"](spark, small_dataset))
    assert "EqualTo(city_code,41007)" in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["audit_sample", "candidate_best_communes"])
def test_top_n_per_group_applies_limit_before_shuffle(
    spark, small_dataset, explain, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        explain(discover_plans()[name](spark, small_dataset)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_vote_audit",
        "enrich_votes",
        "merge_file_votes",
        "stream_rejected_then_accepted",
    ],
)
def test_results_match_sql_when_tables_exceed_broadcast_limit(
    spark, odd_dataset, monkeypatch, configure, explain, name
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = discover_plans()[name](spark, odd_dataset)
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: (.*)", explain(result_df)
    )
    assert all("filter_bits" in columns for columns in broadcast_inputs)
    assert_matches_sql(
        result_df, open_in_duckdb(odd_dataset), sql.load_statements()[name]
    )


def test_skew_join_splits_hot_key_when_lookup_exceeds_broadcast_limit(
    spark, monkeypatch, configure, explain
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(20_000, numPartitions=8).selectExpr(
        "id", "IF(id % 100 = 0, id, 0) AS key"
    )
    joined_df = skewed_df.join(
        joins.materialize_lookup(skewed_df.groupBy("key").count()), "key", "left"
    )
    assert len(joined_df.collect()) == 20_000 and "skew=true" in explain(joined_df)


def test_group_aggregates_spread_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(4000).withColumn("key", F.col("id") < 3990)
    joined_df = with_group_aggregates(
        skewed_df, "key", "id", F.min("id").alias("lowest"), F.count("*").alias("size")
    )
    assert_rows_equal(
        joined_df.groupBy("lowest", "size").count(), [(0, 3990, 3990), (3990, 10, 10)]
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_running_max_carries_across_spans(spark):
    rng, rows, expected = random.Random(0), [], []
    for key in "ab":
        positions = sorted(rng.sample(range(-200, 200), 100))
        values = [rng.choice([None, rng.randrange(1, 1000)]) for _ in positions]
        maxima = accumulate((value or 0 for value in values), max)
        rows += [(key, *pair) for pair in zip(positions, values)]
        expected += [
            (key, position, running_max or None)
            for position, running_max in zip(positions, maxima)
        ]
    result_df = with_running_max(
        make_df(spark, "key string, at long, v long", rows), ["key"], "at", "v", span=7
    )
    assert_rows_equal(result_df.select("key", "at", "running_max"), expected)


def test_upsert_into_large_table_keeps_highest_version(spark, folder):
    layout = KeyedLayout(
        struct(key=LONG, version=LONG), ("key",), versioned_by=("version",)
    )
    table = KeyedTable(spark, folder, layout)
    table.create(
        spark.range(50_000).selectExpr("nullif(id, 0) AS key", "5L AS version")
    )
    table.upsert(make_df(spark, layout.schema, [(None, 6), (1, 4), (2, 6), (-1, 1)]))
    assert table.read().count() == 50_001
    assert_rows_equal(
        table.read().filter("key IS NULL OR key < 4"),
        [(None, 6), (-1, 1), (1, 5), (2, 6), (3, 5)],
    )


def test_unchanged_rows_are_not_shuffled_when_upserts_exceed_broadcast_limit(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    table = KeyedTable(
        spark, folder, KeyedLayout(struct(key=LONG, votes=LONG), ("key",))
    )
    table.create(spark.range(200_000).selectExpr("id AS key", "1L AS votes"))
    table.upsert(spark.range(0, 200_000, 50).selectExpr("id AS key", "2L AS votes"))
    with shuffle_reads(spark) as records_read:
        assert table.read().agg(F.sum("votes")).first()[0] == 204_000
    assert sum(records_read) < 15_000


def test_temp_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "is_local", lambda session: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_temp_path(spark, "test")
