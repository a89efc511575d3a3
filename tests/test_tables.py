import pytest
from pyspark.sql import functions as F

from tallyhall.core import storage
from tallyhall.core.tables import BatchFolder, KeyedLayout, KeyedTable
from tallyhall.operators.validation import classify_votes
from tallyhall.schemas import LONG, TEXT, struct
from tallyhall.sources import logs
from tallyhall.sources.replay import Replay
from tallyhall.sources.vote_tables import VoteTables
from tallyhall.streaming.runtime import await_queries
from tests.builders import NOON, make_df, make_vote, votes
from tests.comparing import assert_rows_equal, rows_of

SCORE_SCHEMA = struct(name=TEXT, score=LONG, version=LONG)


def make_scores_df(spark, *rows):
    return make_df(spark, SCORE_SCHEMA, rows)


def test_append_is_idempotent_per_label(spark, folder):
    table = BatchFolder(spark, folder)
    for label in ("job-1", "job-1", "1", "job-11"):
        table.append(make_scores_df(spark, (label, 1, 1)), label)
    assert rows_of(table.read(SCORE_SCHEMA), "name") == [
        ("1",),
        ("job-1",),
        ("job-11",),
    ]


def test_replace_is_atomic_and_preserves_reader_snapshots(spark, folder):
    table = BatchFolder(spark, folder)
    snapshot_df = table.replace(make_scores_df(spark, ("old", 1, 1)))

    def write_and_fail(path):
        make_scores_df(spark, ("half", 1, 1)).write.parquet(path)
        raise OSError("staged failure")

    with pytest.raises(OSError, match="staged failure"):
        table.commit(write_and_fail, full=True)
    assert (
        rows_of(table.read(SCORE_SCHEMA), "name")
        == rows_of(spark.read.parquet(folder), "name")
        == [("old",)]
    )

    table.replace(make_scores_df(spark, ("new", 1, 1)))
    assert (
        rows_of(table.read(SCORE_SCHEMA), "name"),
        rows_of(snapshot_df, "name"),
    ) == ([("new",)], [("old",)])


def test_upsert_keeps_highest_version_per_key_after_compaction(spark, folder):
    layout = KeyedLayout(SCORE_SCHEMA, ("name",), versioned_by=("version",))
    table = KeyedTable(spark, folder, layout, compact_after=3)
    table.create(make_scores_df(spark, ("a", None, None), ("b", 1, None)))
    table.create(make_scores_df(spark, ("ignored", 1, None)))
    table.upsert(make_scores_df(spark, ("b", 9, 5), (None, 9, 1)))
    table.upsert(make_scores_df(spark, ("b", 3, 4), (None, 2, 1)))
    assert len(table.folder.current_batches()) == 1
    table.upsert(make_scores_df(spark, ("b", 7, 3)))
    assert_rows_equal(table.read(), [("a", None, None), ("b", 9, 5), (None, 2, 1)])


def test_small_upserts_are_compacted_without_rewriting_base(spark, folder):
    table = KeyedTable(
        spark, folder, KeyedLayout(SCORE_SCHEMA, ("name",)), compact_after=4
    )
    table.create(
        spark.range(30_000).selectExpr(
            "string(id) AS name", "xxhash64(id) AS score", "0L AS version"
        )
    )
    base_batches = table.folder.current_batches()
    for version in range(1, 9):
        table.upsert(
            make_scores_df(spark, ("7", 0, version), (f"new {version}", 0, version))
        )
        assert len({path.split("/")[-2] for path in table.read().inputFiles()}) < 4
    assert table.folder.current_batches()[:1] == base_batches
    assert_rows_equal(
        table.read().filter("version > 0"),
        [("7", 0, 8), *((f"new {n}", 0, n) for n in range(1, 9))],
    )


def test_appended_messages_get_unique_increasing_offsets(spark, log):
    for value in ("first", "second"):
        messages_df = spark.range(10, numPartitions=3).selectExpr(
            "'t' topic", "'k' msg_key", f"'{value}' msg_value"
        )
        log("log").append(messages_df)
    written_rows = log("log").read("t").orderBy("msg_offset").collect()
    assert [row.msg_value for row in written_rows] == ["first"] * 10 + ["second"] * 10
    assert len({(row.partition_no, row.msg_offset) for row in written_rows}) == 20
    assert log("log").read("other").isEmpty()


def test_kafka_record_conversion_round_trips(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = logs.from_kafka_records(
        make_df(spark, schema, [(b"\xff", "é".encode(), "t", 2, 7, NOON)])
    )
    assert_rows_equal(messages_df, [(7, 2, "t", NOON, b"\xff", "é")])
    assert logs.to_kafka_records(messages_df).first().asDict() == {
        "topic": "t",
        "key": b"\xff",
        "value": "é",
    }
    assert logs.open_log(spark, "kafka://broker:9092") == logs.KafkaLog(
        spark, "broker:9092"
    )


def collect_batches(replay, run):
    batches = []
    for stream in replay:
        await_queries(
            run.start(
                stream,
                lambda batch_df, label: batches.append(
                    sorted(row.id for row in batch_df.collect())
                ),
            )
        )
    return batches


def test_replay_delivers_ordered_batches_and_resumes_after_interruption(
    spark, folder, run
):
    replay = Replay(
        spark.range(300).select((F.col("id") * 7 % 300).alias("id")),
        ["id"],
        f"{folder}/replay",
    )
    next(iter(replay))
    batches = collect_batches(replay, run)
    assert len(batches) == 3 and sum(batches, []) == list(range(300))
    assert collect_batches(replay, run) == []


def test_replay_batch_count_scales_with_table_size(spark, folder):
    rows_per_core = 100_000 // spark.sparkContext.defaultParallelism
    small_count, large_count = (
        len(list(Replay(spark.range(n), ["id"], f"{folder}/{n}", 1, rows_per_core)))
        for n in (50_000, 500_000)
    )
    assert large_count >= 5 * small_count


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = storage.new_temp_path(spark, "test")
    second_path = storage.new_temp_path(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and first_path.startswith(checkpoint_dir)
    with storage.scratch_folder(spark, "test") as scratch_dir:
        assert storage.exists(spark, scratch_dir)
    assert not storage.exists(spark, scratch_dir)


def test_revalidation_moves_newly_valid_votes_exactly_once(spark, folder, candidates):
    votes_df = votes(
        spark,
        make_vote(),
        make_vote(),
        make_vote(candidate_id="C02"),
        make_vote(vote_id=""),
        make_vote(candidate_id="C99"),
    )
    tables = VoteTables(spark, folder)
    tables.add(classify_votes(votes_df, candidates.filter("candidate_id != 'C01'")))
    assert (tables.valid().count(), tables.rejected().count()) == (1, 4)

    for newly_valid_count in (2, 0):
        assert (
            tables.revalidate(candidates).filter("new_reason IS NULL").count()
            == newly_valid_count
        )
        assert rows_of(tables.classified()) == rows_of(
            classify_votes(votes_df, candidates)
        )
    assert tables.valid().columns == votes_df.columns
